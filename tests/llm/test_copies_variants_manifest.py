"""Exact duplicates, spelling variants and the manifest against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fundmart.llm import dataset_manifest, exact_duplicates, spelling_variants
from fundmart.llm.corpus import read_corpus

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BLANKS = re.compile("[\x20\x09-\x0d]")


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _small(texts, lang="en"):
    return [(n, t, lang, "web", None if t is None else len(t)) for n, t in enumerate(texts)]


def _expected_duplicates(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[BLANKS.sub("", r[1] or "")].append(r)
    out = {}
    for text, members in groups.items():
        keep = min(members, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        for r in members:
            out[r[0]] = (keep, len(members), r[0] == keep, hashlib.sha256(text.encode()).hexdigest())
    return out


ODD = ["a b", "ab", "a\tb\n", None, "", " \r\x0b", "é b", "éb", "a b", "Ab", "😀", "😀 ", "x" * 3_000_000, "x" * 3_000_000 + " "]


def test_copies_but_for_blanks(spark, small_dir):
    found = exact_duplicates.exact_duplicate_groups(_docs(spark, _small(ODD)).withColumn("key", F.lit(1)).withColumn("content", F.lit("c")))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _expected_duplicates(_small(ODD))
    rows = [tuple(r) for r in read_corpus(spark, small_dir, "documents").collect()]
    found = exact_duplicates.exact_duplicates(spark, small_dir)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _expected_duplicates(rows)


def test_texts_that_share_a_hash_are_told_apart(spark):
    rows = _small(["apple", "a pple", "avocado", "avocado", "banana", None, "cherry", "ch erry", "cherry "])
    found = exact_duplicates.exact_duplicate_groups(_docs(spark, rows), lambda text: F.substring(text, 1, 1).cast("binary"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _expected_duplicates(rows)


def _expected_counts(rows, min_letters, min_count):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    return {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}


def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _expected_variants(counts):
    by_part = defaultdict(set)  # two words one edit apart share a word with one letter left out, or one is such a word
    for w in counts:
        for key in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}:
            by_part[key].add(w)
    near = defaultdict(set)
    for words in by_part.values():
        for a in words:
            near[a] |= {b for b in words if _near(a, b)}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda b: (-counts[b], b), default=None)
        forms[w] = best if best is not None and counts[best] >= 5 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        out[w] = (forms[w], root, n, len(near[w]), counts[forms[w]] if forms[w] else None)
    return out


def test_variants_of_made_up_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))): rng.choice([5, 6, 30, 200, 1500]) for _ in range(500)}
    long = "ab" * 60
    words |= {long: 900, long[:-1]: 5, "b" + long[1:]: 6, long[:50] + "z" + long[50:]: 7, long[:64]: 50, long[:65]: 5, "q" + long[:63]: 9, long[:30] + long[31:65]: 5}
    words |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500}
    found = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n bigint"))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == _expected_variants(words)
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_variants_of_the_words_in_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in read_corpus(spark, small_dir, "documents").collect()]
    found = spelling_variants.spelling_variants(spark, small_dir)
    assert {r.word: tuple(r)[1:] for r in found.collect()} == _expected_variants(_expected_counts(rows, 6, 5))
    odd = [(1, "Éclair éclair ECLAIR", None, None, None), (1, None, None, None, None), (2, "", None, None, None), (None, "x1y×z", None, None, None)]
    counted = spelling_variants.damaged_words(_docs(spark, odd)).groupBy("word").count()
    assert {tuple(r) for r in counted.collect()} == {("Éclair", 1), ("éclair", 1), ("eclair", 1), ("x", 1), ("y×z", 1)}


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], text)]
    return _h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _up(nodes):
    """Levels of a tree from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_h(*below[i:i + 8]) for i in range(0, len(below), 8)])
    return levels


def _expected_manifest(rows):
    by_lang = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        by_lang[r[2]].append(r)
    langs = sorted(by_lang, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: _up([_leaf(r, r[1]) for r in by_lang[v]]) for v in langs}
    top = _up([trees[v][-1][0] for v in langs])
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    out = {}
    for position, lang in enumerate(langs):
        for i, r in enumerate(by_lang[lang]):
            tampered = r[1].translate(lower) if r[1] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 else r[1]
            node, proof = _leaf(r, tampered), []
            for levels, index in ((trees[lang], i), (top, position)):
                for level in levels[:-1]:
                    first = index // 8 * 8
                    left, right = level[first:index], level[index + 1:first + 8]
                    proof += left + right
                    node, index = _h(*left, node, *right), index // 8
            root = top[-1][0]
            out[r[0]] = (trees[lang][0][i], trees[lang][-1][0], root, _h(*proof), node, node == root)
    return out


@pytest.mark.parametrize("levels", range(5))
def test_addresses_fill_the_array_and_keep_subtrees_together(levels):
    places = [dataset_manifest.address(levels, level, i) for level in range(levels + 1) for i in range(8 ** (levels - level))]
    assert sorted(places) == list(range(dataset_manifest.size(levels)))
    if levels == 4:  # a subtree of the lower half lies in one piece
        piece = [dataset_manifest.address(4, 2, 5)] + [dataset_manifest.address(4, 1, 40 + i) for i in range(8)] + [dataset_manifest.address(4, 0, 320 + i) for i in range(64)]
        assert max(piece) - min(piece) == len(piece) - 1


def _manifest(spark, rows, new_dir):
    path = new_dir("corpus")
    _docs(spark, rows).write.parquet(f"{path}/documents.parquet")
    return {r.doc_id: tuple(r)[1:] for r in dataset_manifest.dataset_manifest(spark, path).collect()}


def test_manifest_of_odd_and_large_trees(spark, new_dir, monkeypatch):
    rng = random.Random(1)
    langs = [None, "", "de", "en", "É", "zz", *[f"l{n}" for n in range(9)]]
    rows = [(n * 7 - 50, rng.choice(["Some Text", "x", "", None, "ÉA"]), rng.choice(langs), rng.choice(["web", None]), rng.choice([3, None])) for n in range(700)]
    rows += [(99_999, "Alone", "only", None, 5)]
    assert _manifest(spark, rows, new_dir) == _expected_manifest(rows)
    assert _manifest(spark, rows[:1], new_dir) == _expected_manifest(rows[:1])
    assert _manifest(spark, [], new_dir) == {}


def test_manifest_over_several_passes(spark, new_dir):
    rows = [(n, f"Text {n}", "en" if n % 50 else "fr", "web", n) for n in range(9000)]
    assert _manifest(spark, rows, new_dir) == _expected_manifest(rows)
