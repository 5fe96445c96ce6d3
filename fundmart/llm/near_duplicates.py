"""Near-duplicate groups: an LSH forest proposes neighbours, full shingle sets decide.

1. Every document becomes a set of word shingles with a MinHash signature. Documents
   with equal sets are represented by the one with the smallest id.
2. The forest sorts the signatures in several orders, one per tree. Documents that share
   the shortest prefix of an order form a region.
3. Candidates are neighbours in a sorted region, which have the longest prefixes in common:
   in a small region everyone, in a crowded one only those that agree to a greater depth,
   and the region's smallest member. Candidates whose signatures agree well enough are
   linked. The links' connected components are neighbourhoods.
4. The full sets of a neighbourhood's members are compared, each link is confirmed
   exactly, and the components of confirmed links are the groups.

Sorted orders are spread over all tasks, however large a region is, and cost grows with its
size alone. A large neighbourhood is cut into blocks and every pair of blocks compared in
a task of its own, so no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.llm.corpus import map_texts, read_corpus, stored
from fundmart.llm.textblocks import TextBlock, mixed, shingle_sets
from fundmart.operators.components import connected_components

SIGNATURE = 128
PREFIX = 4
"""Signature values in the shortest prefix; 16 bits each, so a prefix is one 64-bit number."""
PREFIXES = SIGNATURE // PREFIX
TREES = 24
"""A pair at a similarity of 0.8 shares no prefix in any tree with a probability of 3 in a million."""
NEIGHBOURS = 2_000
"""How many members in a row of a sorted region are compared with each other."""
OVERLAP = 64
"""Members that one such run shares with the next, so that runs of the same region meet."""
MIN_ESTIMATE = 0.66
"""Four standard errors of the estimate below a similarity of 0.8."""
PERCENT = 80
BLOCK_SHINGLES = 2_000_000
LOOKUP_ROWS = 1_000_000
LEAD_ROWS = 50_000
"""Signatures of 256 bytes that may be sent to every executor."""

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 16-bit MinHash values per set; empty sets have zeros."""
    out = np.zeros((len(bounds) - 1, SIGNATURE), np.uint16)
    filled = np.diff(bounds) > 0
    if filled.any():
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(ids * factor, bounds[:-1][filled])
            out[filled, k] = (least >> np.uint64(20)).astype(np.uint16)
    return out


def document_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set and the ``signature`` of every document."""

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        ids, bounds = shingle_sets(block, shingle_words)
        running = np.concatenate((np.zeros((1, 2), np.uint64), np.cumsum(np.column_stack((mixed(ids), mixed(~ids))), axis=0, dtype=np.uint64)))
        digest = (running[bounds[1:]] - running[bounds[:-1]]).view(np.int64)
        values = pa.array(signatures(ids, bounds).view(np.int64).ravel())
        return {
            "doc_id": rows.column("doc_id"), "n_shingles": np.diff(bounds), "digest_a": digest[:, 0], "digest_b": digest[:, 1],
            "signature": pa.ListArray.from_arrays(np.arange(0, PREFIXES * block.rows + 1, PREFIXES, dtype=np.int32), values),
        }

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, signature array<long>"
    return map_texts(documents.select("doc_id", "text"), columns, schema)


def _linked(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``similar`` connects, found breadth first.

    ``similar(i, others)`` tells which of ``others`` are similar to ``i``. Each member is
    compared only with those that nothing has reached yet.
    """
    links, waiting, rest = [], [], np.arange(count)
    while len(rest):
        if waiting:
            member = waiting.pop()
        else:
            member, rest = int(rest[0]), rest[1:]
        if len(rest):
            found = similar(member, rest)
            reached = rest[found].tolist()
            links += [(member, other) for other in reached]
            waiting += reached
            rest = rest[~found]
    return links


def _links_of_groups(groups: DataFrame, value: str, linker: Callable[[pa.Array], list[tuple[int, int]]]) -> DataFrame:
    """``a`` and ``b`` for the links that ``linker`` finds in each row's list of ``members``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            flat, sizes = members.flatten(), members.value_lengths().to_numpy()
            ids, values = flat.field("rep").to_numpy(), flat.field(value)
            a, b, start = [], [], 0
            for size in sizes.tolist():
                for i, j in linker(values[start : start + size]):
                    a.append(ids[start + i])
                    b.append(ids[start + j])
                start += size
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.select("members").mapInArrow(run, "a long, b long")


def _agreeing(lists: pa.ListArray) -> list[tuple[int, int]]:
    """Links between signatures that agree in at least ``MIN_ESTIMATE`` of their values."""
    values = lists.flatten().to_numpy().view(np.uint16).reshape(len(lists), SIGNATURE)
    least = int(np.ceil(MIN_ESTIMATE * SIGNATURE))
    if len(lists) == 2:
        return [(0, 1)] if np.count_nonzero(values[0] == values[1]) >= least else []
    return _linked(len(lists), lambda i, others: np.count_nonzero(values[others] == values[i], axis=1) >= least)


def _overlapping(lists: pa.ListArray) -> list[tuple[int, int]]:
    """Links between sets whose intersection is at least ``PERCENT`` of their union."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    names, ids = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(len(names), bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        own = ids[starts[i] : starts[i] + sizes[i]]
        near = (100 * np.minimum(sizes[others], sizes[i])) >= PERCENT * np.maximum(sizes[others], sizes[i])
        found = np.zeros(len(others), bool)
        if near.any():
            marked[own] = True
            chosen = others[near]
            ends = np.cumsum(sizes[chosen])
            at = np.arange(ends[-1]) + np.repeat(starts[chosen] - ends + sizes[chosen], sizes[chosen])
            shared = np.add.reduceat(marked[ids[at]], ends - sizes[chosen], dtype=np.int64)
            found[near] = 100 * shared >= PERCENT * (sizes[chosen] + sizes[i] - shared)
            marked[own] = False
        return found

    return _linked(len(lists), similar)


def _pairs_of_blocks(block: str, blocks: str) -> Column:
    """One row for each pair of blocks that ``block`` belongs to, itself included."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), lambda other: F.struct(F.least(block, other), F.greatest(block, other))))


def _runs(regions: np.ndarray, last: bool, size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Runs of up to ``size`` rows with the same region.

    Unless these rows are the ``last``, their last region may go on; an empty run then
    tells from where on its rows are still needed.
    """
    changes = np.flatnonzero((regions[1:] != regions[:-1]).any(axis=1)) + 1
    bounds = [0, *changes.tolist(), len(regions)]
    for start, end in zip(bounds, bounds[1:]):
        while end - start > size:
            yield start, start + size
            start += size - overlap
        yield start, start if end == len(regions) and not last else end


def _neighbour_links(size: int, overlap: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours in rows that are sorted by tree and signature.

    Rows pass through as they come; only a run of neighbours is held at a time. Rows on
    both sides of a partition's border don't meet here, but in the orders of other trees.
    """
    regions, reps, lists = np.empty((0, 2), np.int64), np.empty(0, np.int64), pa.array([], pa.list_(pa.int64()))
    ended = pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3 + [lists], ["tree", "region", "rep", "signature"])
    for batch in chain(batches, [ended]):
        new = np.column_stack([batch.column(c).to_numpy() for c in ("tree", "region")])
        regions, reps = np.concatenate((regions, new)), np.concatenate((reps, batch.column("rep").to_numpy()))
        lists = pa.concat_arrays([lists, batch.column("signature").cast(lists.type)])
        a, b, rest = [], [], 0
        for start, end in _runs(regions, batch is ended, size, overlap) if len(regions) else ():
            links = _agreeing(lists[start:end]) if end - start > 1 else []
            a += [reps[start + i] for i, _ in links]
            b += [reps[start + j] for _, j in links]
            rest = start if start == end else end
        regions, reps, lists = regions[rest:], reps[rest:], lists[rest:]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _lead_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members and the smallest member of their region."""
    for batch in batches:
        own, lead = (batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, SIGNATURE) for c in ("signature", "lead_signature"))
        agree = pa.array(np.count_nonzero(own == lead, axis=1) >= MIN_ESTIMATE * SIGNATURE)
        yield pa.RecordBatch.from_arrays([batch.column("rep").filter(agree), batch.column("lead").filter(agree)], ["a", "b"])


def forest_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect representatives with similar signatures.

    ``sets`` has ``rep`` and ``signature``. Tree ``t`` orders signatures from their 64-bit
    prefix number ``t`` on, going round. Only members of regions with company are sorted.
    """
    trees = F.posexplode(F.slice("signature", 1, TREES)).alias("tree", "region")
    keyed = sets.select("rep", trees)
    regions = keyed.groupBy("tree", "region").agg(F.count("rep").alias("n"), F.min("rep").alias("lead")).where("n > 1")
    members = stored(keyed.join(regions, ["tree", "region"]).join(sets.select("rep", "signature"), "rep"))
    order = [F.col("tree"), F.concat(F.slice("signature", F.col("tree") + 1, F.lit(PREFIXES)), F.slice("signature", F.lit(1), F.col("tree")))]
    ordered = members.repartitionByRange(*order).sortWithinPartitions(*order)
    links = ordered.select(F.col("tree").cast("long"), "region", "rep", "signature").mapInArrow(
        partial(_neighbour_links, NEIGHBOURS, OVERLAP), "a long, b long")

    crowded = members.where((F.col("n") > NEIGHBOURS) & (F.col("rep") != F.col("lead")))
    leads = crowded.select("lead").distinct().join(sets.select(F.col("rep").alias("lead"), F.col("signature").alias("lead_signature")), "lead")
    pairs = lookup_join(crowded.select("rep", "lead", "signature"), leads, "lead", "inner", limit=LEAD_ROWS)
    return links.unionByName(pairs.mapInArrow(_lead_links, "a long, b long")).distinct()


def confirmed_links(documents: DataFrame, neighbourhoods: DataFrame, shingle_words: int) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly what similar full sets connect.

    ``neighbourhoods`` has ``rep``, ``component`` and ``n_shingles``.
    """
    blocks = neighbourhoods.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = neighbourhoods.join(blocks, "component").select(
        F.col("rep").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("block")
    )
    texts = lookup_join(documents.select("doc_id", "text"), placed, "doc_id", "inner", limit=LOOKUP_ROWS)

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        ids, bounds = shingle_sets(block, shingle_words)
        lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.view(np.int64)))
        return {"rep": rows.column("doc_id"), "shingles": lists, **{c: rows.column(c) for c in ("component", "blocks", "block")}}

    sets = map_texts(texts, columns, "rep long, shingles array<long>, component long, blocks int, block int")
    groups = sets.select("component", _pairs_of_blocks("block", "blocks").alias("pair"), F.struct("rep", "shingles").alias("member"))
    groups = groups.groupBy("component", "pair").agg(F.collect_list("member").alias("members"))
    return _links_of_groups(groups, "shingles", _overlapping)


def group_near_duplicates(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents whose sets of lower-cased word shingles overlap by 80% or more of their
    union are linked. ``component_id`` is the smallest id that links lead to, and that
    document alone is kept. A shorter text is one shingle of all its words; a null text
    or one without words is linked with nothing.
    """
    documents = documents.select("doc_id", "text")
    sets = stored(document_sets(documents, shingle_words))
    digest = ["n_shingles", "digest_a", "digest_b"]
    reps = stored(sets.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")))
    near = connected_components(forest_links(reps)).withColumnRenamed("node", "rep")
    links = confirmed_links(documents, stored(near.join(reps.select("rep", "n_shingles"), "rep")), shingle_words)
    groups = connected_components(links).withColumnRenamed("node", "rep")
    of_set = reps.select(*digest, "rep").join(groups, "rep", "left").select(*digest, F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sets.select("doc_id", *digest).join(of_set, digest, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int) -> DataFrame:
    """The documents without those that have a near-duplicate of smaller id."""
    groups = group_near_duplicates(documents, shingle_words)
    repeated = stored(groups.where(~F.col("kept")).select("doc_id").distinct())
    return lookup_join(documents, repeated, "doc_id", "left_anti", limit=LOOKUP_ROWS)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by shingles of four words."""
    return group_near_duplicates(read_corpus(spark, tables_dir, "documents"), 4)
