"""Remove passages that stand word for word anywhere else in the corpus.

Every start of a passage of ``PASSAGE`` bytes is a suffix of some text. Suffixes that
agree for a whole passage are found without comparing each with all others:

1. Each passage has an anchor: the 50-byte string in it with the smallest hash. Equal
   passages have equal anchors at the same place, and neighbouring passages mostly share
   one, so only one row per anchor leaves the scan. Anchors that occur once are dropped.
2. The places of repeated anchors are joined back to their texts, and what surrounds each
   is sent to the task of that anchor. There prefix
   polynomial hashes give the hash of any suffix's first ``PASSAGE`` bytes in constant
   time. The suffixes are sorted by it, equal neighbours are repeats.
3. Where repeats meet in the sorted order, binary search over prefix hashes extends them
   to the longest common stretch, whose bytes are then compared to rule out collisions.

Anchors with very many occurrences are not gathered. The extent of their repeats is found
by halving the range of passages around them, with Spark counting equal strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.llm.corpus import map_texts, read_corpus, stored
from fundmart.llm.textblocks import LONG_BYTES, ByteBlock, TextBlock

PASSAGE = 200
ANCHOR = 50
PLACE_BITS = np.uint64(LONG_BYTES.bit_length())
"""Low bits of a ranked hash that hold the place in the block; the same in all blocks, so equal passages rank alike."""
CROWDED = 20_000
"""Occurrences from which an anchor's passages are counted by Spark instead of in one task."""
GROUP_BYTES = 1 << 20
CUT_ROWS = 10_000
LOOKUP_ROWS = 1_000_000


def anchors(block: ByteBlock) -> tuple[np.ndarray, ...]:
    """Hash, row, place, first and last passage start of every anchor in a block."""
    lengths = block.ends - block.starts
    count = np.maximum(lengths - PASSAGE + 1, 0)
    none = np.zeros(0, np.int64)
    if not count.any():
        return none.view(np.uint64), none, none, none, none
    grams = block.rolling(ANCHOR)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0x9FB21C651E98DF25)
    places = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    span, wanted = 1, PASSAGE - ANCHOR + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[: span - wanted], least[wanted - span :])
    starts = np.arange(count.sum()) + np.repeat(block.starts - np.cumsum(count) + count, count)
    rows = np.repeat(np.arange(block.rows), count)
    anchor = (least[starts] & places).astype(np.int64)
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return grams[anchor[first]], rows[first], anchor[first], starts[first], starts[last]


def _surroundings(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per place of a ``repeated`` anchor, with the bytes of all its passages."""

    def placed(block: ByteBlock, rows: pa.RecordBatch) -> dict:
        grams, row, place, first, last = anchors(block)
        shift = block.offset - block.starts[row]
        return {
            "anchor": grams.view(np.int64), "text_id": rows.column("text_id").take(pa.array(row)),
            "first": first + shift, "place": place + shift, "size": last - first + PASSAGE,
        }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                raw, places = memoryview(batch["text"][i].as_buffer()), batch["places"][i].values
                for begin in range(0, len(places), CUT_ROWS):
                    anchor, first, place, size = places[begin : begin + CUT_ROWS].flatten()
                    spans = [raw[a : a + n].tobytes() for a, n in zip(first.to_pylist(), size.to_pylist())]
                    ids = pa.repeat(batch["text_id"][i], len(spans))
                    yield pa.RecordBatch.from_arrays([anchor, ids, first, place, pa.array(spans, pa.binary())], ["anchor", "text_id", "first", "place", "bytes"])

    found = map_texts(texts, placed, "anchor long, text_id string, first long, place long, size long", overlap=PASSAGE - 1)
    wanted = found.join(repeated.select("anchor"), "anchor", "left_semi").groupBy("text_id").agg(F.collect_list(F.struct("anchor", "first", "place", "size")).alias("places"))
    return texts.join(wanted, "text_id").mapInArrow(cut, "anchor long, text_id string, first long, place long, bytes binary")


def _common(block: ByteBlock, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, at most ``limit``, by binary search."""
    low, high = np.zeros(len(a), np.int64), limit.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        equal = block.hashes(a, a + middle) == block.hashes(b, b + middle)
        low, high = np.where(open_ & equal, middle, low), np.where(open_ & ~equal, middle - 1, high)
    return low


def repeated_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in ``data`` whose passage also starts at another position.

    The strings from ``starts`` to ``ends`` are independent texts of at least one passage.
    """
    block = ByteBlock(data, starts, ends)
    count = ends - starts - PASSAGE + 1
    suffixes = np.arange(count.sum()) + np.repeat(starts - np.cumsum(count) + count, count)
    stops = np.repeat(ends, count)
    hashes = block.rolling(PASSAGE)[suffixes]
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    partner = np.full(len(suffixes), -1)
    partner[order[same]] = suffixes[order[same + 1]]
    partner[order[same + 1]] = suffixes[order[same]]
    stop_of = np.full(len(data) + 1, 0)
    stop_of[suffixes] = stops
    repeated = partner >= 0
    shift = partner - suffixes
    follows = np.append(False, repeated[1:] & repeated[:-1] & (shift[1:] == shift[:-1]) & (suffixes[1:] == suffixes[:-1] + 1))
    heads = np.flatnonzero(repeated & ~follows)
    a, b = suffixes[heads], partner[heads]
    length = _common(block, a, b, np.minimum(stops[heads] - a, stop_of[b] - b))
    raw = data.tobytes()
    for i, (x, y, n) in enumerate(zip(a.tolist(), b.tolist(), length.tolist())):
        if raw[x : x + n] != raw[y : y + n]:
            repeated[heads[i] : np.searchsorted(suffixes, x + n - PASSAGE, side="right")] = False
    return suffixes[repeated]


def _spans(groups: DataFrame) -> DataFrame:
    """``text_id``, ``start`` and ``end`` of the repeated stretches around each anchor.

    The rows come in the order of their anchors, and a task holds those of a few at a time.
    """

    def spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor = table["anchor"].to_numpy()
        lengths = pc.binary_length(table["bytes"]).to_numpy().astype(np.int64)
        order = np.argsort(anchor, kind="stable")
        edges = np.append(np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1])), len(order))
        total = np.concatenate(([0], np.cumsum(lengths[order])))
        begin = 0
        while begin < len(edges) - 1:
            end = max(begin + 1, int(np.searchsorted(total[edges], total[edges[begin]] + GROUP_BYTES, side="right")) - 1)
            chosen = order[edges[begin] : edges[end]]
            begin = end
            own = table.take(pa.array(chosen))
            data = np.frombuffer(b"".join(own["bytes"].to_pylist()), np.uint8)
            ends = np.cumsum(lengths[chosen])
            found = repeated_starts(data, ends - lengths[chosen], ends)
            if len(found):
                row = np.searchsorted(ends, found, side="right")
                new = np.append(True, (found[1:] != found[:-1] + 1) | (row[1:] != row[:-1]))
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(found)) - 1
                offset = own["first"].to_numpy()[row[head]] - (ends - lengths[chosen])[row[head]]
                ids = own["text_id"].combine_chunks().take(pa.array(row[head]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found[head] + offset), pa.array(found[tail] + offset + PASSAGE)], ["text_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            open_ = pc.index(held["anchor"], held["anchor"][-1]).as_py() if held.num_rows else 0
            if open_ and held.nbytes > GROUP_BYTES:
                yield from spans(held.slice(0, open_))
                held = held.slice(open_)
        if held is not None and held.num_rows:
            yield from spans(held)

    return groups.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "text_id string, start long, end long")


def _crowded_spans(rows: DataFrame) -> DataFrame:
    """The same for anchors with very many occurrences, without bringing those together.

    A row stands for the passages that begin ``low`` to ``high`` bytes before its anchor.
    If all its bytes occur in other such rows, they are repeated as a whole, and one of
    them stays to be compared with the rest. The ranges of the rest are halved, at the
    same offsets in all rows, and a half goes on only if what its passages have in common
    is repeated.
    """
    high, shortest = F.col("place") - F.col("first"), F.octet_length("bytes") - PASSAGE
    rows = rows.select("text_id", "anchor", "place", (high - shortest).alias("low"), high.alias("high"), "bytes")
    width = 1 << (PASSAGE - ANCHOR).bit_length()
    found, keys = [], ["anchor", "low", "high", "digest"]
    while True:
        rows = stored(rows.withColumn("digest", F.md5("bytes")))
        place = F.struct("text_id", "place")
        whole = stored(rows.groupBy(*keys).agg(F.count("place").alias("n"), F.min(place).alias("one")).where("n > 1").drop("n"))
        start = F.col("place") - F.col("high")
        found.append(rows.join(whole, keys).select("text_id", start.alias("start"), (start + F.octet_length("bytes")).alias("end")))
        if width == 1:
            return reduce(DataFrame.union, found)
        width //= 2
        begin = F.floor(F.col("low") / (2 * width)) * (2 * width)
        open_rows = rows.join(whole, keys, "left").where(F.col("one").isNull() | (F.col("one") == place))
        halves = open_rows.withColumn("from", F.explode(F.array(begin, begin + width)))
        halves = halves.withColumn("near", F.greatest("low", "from")).withColumn("far", F.least("high", F.col("from") + width - 1)).where("near <= far")
        bytes_ = F.substring("bytes", (F.col("high") - F.col("far") + 1).cast("int"), (F.col("far") - F.col("near") + PASSAGE).cast("int"))
        halves = halves.select("text_id", "anchor", "place", "from", F.col("near").alias("low"), F.col("far").alias("high"), bytes_.alias("bytes"))
        shared = F.substring("bytes", (F.col("high") - F.col("from") + 1).cast("int"), F.lit(PASSAGE - width + 1))
        halves = halves.withColumn("shared", F.md5(shared))
        again = halves.groupBy("anchor", "from", "shared").agg(F.count("place").alias("n")).where("n > 1").select("anchor", "from", "shared")
        rows = halves.join(again, ["anchor", "from", "shared"], "left_semi").select("text_id", "anchor", "place", "low", "high", "bytes")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``text_id``, ``start`` and ``end`` in bytes of repeated stretches in distinct ``texts``; they may overlap."""

    def columns(block: ByteBlock, rows: pa.RecordBatch) -> dict:
        return {"anchor": anchors(block)[0].view(np.int64)}

    counted = map_texts(texts, columns, "anchor long", overlap=PASSAGE - 1).groupBy("anchor").agg(F.count("anchor").alias("n")).where("n > 1")
    repeated = stored(counted)
    rows = _surroundings(texts, repeated)
    crowded = repeated.where(F.col("n") > CROWDED).select("anchor")
    if crowded.isEmpty():
        return _spans(rows)
    rows = stored(rows)
    calm = lookup_join(rows, crowded, "anchor", "left_anti")
    return _spans(calm).union(_crowded_spans(lookup_join(rows, crowded, "anchor", "left_semi")))


def _merged(spans: Column) -> Column:
    """The spans in order, with those that touch or overlap joined into one."""
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
        return F.when(last["end"] >= span["start"], joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), none, add)


def _kept_columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
    """Sizes and digest of every text without its repeated spans."""
    removed, runs, digests = [], [], []
    spans, copied = rows.column("spans").to_pylist(), rows.column("copied").to_pylist()
    view = memoryview(block.data)
    for row, (start, end) in enumerate(zip(block.starts.tolist(), block.ends.tolist())):
        size, digest, done, gone, count = end - start, hashlib.sha256(), 0, 0, 0
        found = [(0, size)] if copied[row] and size >= PASSAGE else sorted((s["start"], s["end"]) for s in spans[row] or ())
        for a, b in found:
            if a > done or not count:
                digest.update(view[start + done : start + a])
                count += 1
                done = a
            gone += max(0, b - done)
            done = max(done, b)
        digest.update(view[start + done : end])
        removed.append(gone)
        runs.append(count)
        digests.append(digest.hexdigest())
    return {"doc_id": rows.column("doc_id"), "n_bytes": block.ends - block.starts, "n_removed": removed, "n_spans": runs, "kept_sha256": digests}


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """What is left of every document without the passages that also stand elsewhere.

    A byte goes if any string of ``PASSAGE`` bytes around it also starts at another
    place, in the same text or another. ``n_spans`` counts the unbroken stretches that
    go; ``kept_sha256`` is the digest of the remaining bytes. A null text counts as an
    empty one. Copies of one text of at least a passage lose everything. A very long text
    is searched in overlapping pieces, with the same result.
    """
    named = documents.select("doc_id", "text", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_id"))
    copies = stored(named.groupBy("text_id").agg(F.count("text_id").alias("n"), F.min("doc_id").alias("first_id")).where("n > 1"))
    extra = named.select("doc_id", "text_id").join(copies, "text_id").where("doc_id > first_id").select("doc_id", "text_id").distinct()
    distinct = lookup_join(named.where(F.octet_length("text") >= PASSAGE), stored(extra), ["doc_id", "text_id"], "left_anti", limit=LOOKUP_ROWS)
    found = repeated_spans(distinct.select("text_id", "text")).join(copies.select("text_id"), "text_id", "left_anti")
    spans = found.groupBy("text_id").agg(_merged(F.collect_set(F.struct("start", "end"))).alias("spans"), F.lit(False).alias("copied"))
    marks = stored(spans.unionByName(copies.select("text_id", F.lit(True).alias("copied")), allowMissingColumns=True))
    marked = lookup_join(named, marks, "text_id").withColumn("copied", F.coalesce("copied", F.lit(False)))
    return map_texts(marked, _kept_columns, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents."""
    return remove_repeated_passages(read_corpus(spark, tables_dir, "documents"))
