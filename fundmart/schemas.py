"""Declared schemas of the four feeds and of the warehouse tables, and the
fixed vocabularies the marts and checks rely on."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
UNITS = T.DecimalType(18, 4)
UNITS_SUM = T.DecimalType(28, 4)

FUND_FEED = T.StructType([
    T.StructField("fund_id", T.LongType()),
    T.StructField("fund_name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("structure", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("vintage_year", T.LongType()),
    T.StructField("inception_date", T.DateType()),
])

INVESTOR_FEED = T.StructType([
    T.StructField("investor_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("referral_source", T.StringType()),
    T.StructField("referred_by_investor_id", T.LongType()),
])

TRANSACTION_FEED = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("investor_id", T.LongType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("memo", T.StringType()),
])

NAV_FEED = T.StructType([
    T.StructField("fund_id", T.LongType()),
    T.StructField("as_of_month", T.DateType()),
    T.StructField("nav_per_unit", T.DoubleType()),
    T.StructField("reported_at", T.TimestampType()),
])

COMMITMENT_FEED = T.StructType([
    T.StructField("commitment_id", T.LongType()),
    T.StructField("investor_id", T.LongType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("commitment_date", T.DateType()),
    T.StructField("amount", MONEY),
])

UNIT_FEED = T.StructType([
    T.StructField("unit_entry_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("investor_id", T.LongType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("units", UNITS),
])

# Feed name -> declared schema, for the feeds that the warehouse loads.
FEEDS = {
    "transaction_feed": TRANSACTION_FEED,
    "fund_feed": FUND_FEED,
    "investor_feed": INVESTOR_FEED,
    "nav_feed": NAV_FEED,
}

# Registers kept beside the warehouse: capital committed and units held, entry by entry.
REGISTERS = {
    "commitment_feed": COMMITMENT_FEED,
    "unit_feed": UNIT_FEED,
}

# Raw warehouse table -> the feed it is loaded from.
RAW_TABLES = {
    "raw_transactions": "transaction_feed",
    "raw_funds": "fund_feed",
    "raw_investors": "investor_feed",
    "raw_nav_monthly": "nav_feed",
}

NAV_BY_MONTH = T.StructType([
    T.StructField("fund_id", T.IntegerType()),
    T.StructField("as_of_month", T.DateType()),
    T.StructField("nav_per_unit", T.DoubleType()),
])

LOAD_LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("grain", T.StringType()),
    T.StructField("net_cash_flow", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Transaction types, as the cash-flow sign rule and the accepted-values check use them.
# Outflows are money the investor pays in; inflows are money paid back to the investor.
OUTFLOW_TYPES = ("capital_call", "fee")
INFLOW_TYPES = ("distribution", "redemption")
ACCEPTED_TYPES = ("subscription", "capital_call", "distribution", "redemption", "fee")

# Grain labels recorded in the load log.
GRAIN_DIM_FUND = "one row per fund"
GRAIN_FCT_CASH_FLOW = "one row per transaction (additive measures)"

# Monthly NAV calendar: first month and the exclusive end month.
CALENDAR_START = _dt.date(2021, 1, 1)
CALENDAR_END = _dt.date(2025, 7, 1)
# Last day of booked activity covered by the calendar.
CALENDAR_LAST_DAY = _dt.date(2025, 6, 30)

# Referral sources a cleaned investor row may carry; anything else becomes 'other'.
REFERRAL_SOURCES = ("organic", "referral", "paid_search", "partner")
