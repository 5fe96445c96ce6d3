"""Erased investors stay erased through rebuilds, and files of any layout load into one table."""

from __future__ import annotations

import pytest

from fundmart.plans.warehouse_jobs import new_warehouse
from fundmart.schemas import TRANSACTION_FEED
from fundmart.sources.layouts import read_changing_layouts

from conftest import D, INVESTORS, TXNS, day, ts


def test_erased_investors_stay_erased_after_a_rebuild(spark, feeds_dir):
    wh = new_warehouse(spark, "erase")
    wh.refresh(feeds_dir)
    asked = spark.createDataFrame([(11,), (11,), (777,), (None,)], "investor_id bigint")
    for _ in range(2):  # erasing twice is erasing once
        assert wh.erase_investors(asked) == []
        wh.refresh(feeds_dir)
        people = {r["investor_id"]: tuple(r) for r in wh.table("raw_investors").collect()}
        assert people == {10: INVESTORS[0], 11: (11, None, None, None, None, None, 10), 12: INVESTORS[2]}
        txns = sorted(tuple(r) for r in wh.table("raw_transactions").collect())
        assert txns == sorted(t[:8] + (None,) if t[1] == 11 else t for t in TXNS)
    assert sorted(r["investor_id"] for r in wh.table("erased_investors").collect()) == [11, 777]
    logged = wh.load_log().where("table_name LIKE 'erased_from%'").orderBy("loaded_at", "table_name").collect()
    assert [(r["table_name"], r["rows"]) for r in logged] == [
        ("erased_from_raw_investors", 1), ("erased_from_raw_transactions", 1),
        ("erased_from_raw_investors", 0), ("erased_from_raw_transactions", 0),
    ]


def test_erasure_names_versions_of_earlier_runs(spark, feeds_dir):
    earlier = new_warehouse(spark, "erase")
    earlier.refresh(feeds_dir)
    later = type(earlier)(spark, earlier.database, earlier.location)
    left = later.erase_investors(spark.createDataFrame([(10,)], "investor_id bigint"))
    assert len(left) == 1 and left[0].startswith("raw_investors__v")
    assert later.table("raw_investors").where("investor_id = 10 AND last_name IS NOT NULL").count() == 0


# Made-up delivered files: the oldest without a memo, then upper case in another order, then one more column.
OLD = """transaction_id,investor_id,fund_id,txn_date,txn_type,amount,received_at,source_file
1,10,1,2022-01-10, capital_call ,1000.00,2022-01-11T09:00:00.123456Z,a.csv
"""
MOVED = """MEMO,SOURCE_FILE,RECEIVED_AT,AMOUNT,TXN_TYPE,TXN_DATE,FUND_ID,INVESTOR_ID,TRANSACTION_ID
"two
lines, and a ""quote""\t",b.csv,2023-01-11T09:00:00Z,-5.10,"",,2,,2
,b.csv,2023-01-12 10:00:00,1.00,fee,2023-01-10,2,11,3
"""
NEW = """transaction_id,investor_id,fund_id,txn_date,txn_type,amount,received_at,source_file,memo,Currency
4,10,1,2024-01-10,fee,,2024-01-11T09:00:00Z,c.csv,,USD
"""


def _deliver(tmp_path, **files):
    for name, text in files.items():
        (tmp_path / f"{name} [1].csv").write_text(text, encoding="utf-8")
    return str(tmp_path)


def test_files_of_three_layouts_load_into_one_table(spark, tmp_path):
    wh = new_warehouse(spark, "layouts")
    stored = wh.load_changing_files(_deliver(tmp_path, old=OLD, moved=MOVED, new=NEW, empty=""))
    assert stored.dtypes == [(f.name, f.dataType.simpleString()) for f in TRANSACTION_FEED] + [("currency", "string")]
    assert sorted(tuple(r) for r in stored.collect()) == [
        (1, 10, 1, day("2022-01-10"), " capital_call ", D("1000.00"), ts("2022-01-11 09:00:00.123456"), "a.csv", None, None),
        (2, None, 2, None, "", D("-5.10"), ts("2023-01-11 09:00:00"), "b.csv", 'two\nlines, and a "quote"\t', None),
        (3, 11, 2, day("2023-01-10"), "fee", D("1.00"), ts("2023-01-12 10:00:00"), "b.csv", None, None),
        (4, 10, 1, day("2024-01-10"), "fee", None, ts("2024-01-11 09:00:00"), "c.csv", None, "USD"),
    ]
    files = {r["file"].rsplit("/", 1)[1].split()[0]: (r["missing_columns"], r["new_columns"]) for r in wh.table("raw_transactions_files").collect()}
    assert files == {"old": (["memo"], []), "moved": ([], []), "new": ([], ["currency"])}


def test_a_header_with_a_repeated_column_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="twice"):
        read_changing_layouts(spark, _deliver(tmp_path, bad="memo,MEMO\na,b\n"), TRANSACTION_FEED)
