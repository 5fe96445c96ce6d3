"""Texts beyond the size of one block give what a plain reading of the whole text gives."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fundmart.llm.near_duplicates import group_near_duplicates
from fundmart.llm.quality_rules import apply_quality_rules
from fundmart.llm.repeated_passages import remove_repeated_passages
from fundmart.llm.textblocks import LONG_BYTES, ByteBlock, TextBlock


@pytest.fixture(scope="module")
def long_text():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzÉ", k=draw.randint(2, 11))) for _ in range(400_000)]
    return " ".join(w + "\n" * (i % 17 == 0) for i, w in enumerate(words))


def test_hashes_of_a_long_text_equal_those_of_short_ones(long_text):
    block = TextBlock(pa.array([long_text]))
    assert len(block.data) > LONG_BYTES
    starts, ends = block.words()
    for lower in (False, True):
        assert np.array_equal(block.hashes(starts, ends, lower), ByteBlock.hashes(block, starts, ends, lower))
    word = TextBlock(pa.array([long_text.split()[-1]]))
    assert block.hashes(starts, ends)[-1] == word.hashes(*word.words())[0]
    whole = np.array([0]), np.array([len(block.data) - 1])
    assert block.hashes(*whole) == ByteBlock.hashes(block, *whole)


def test_passages_across_the_pieces_of_a_long_text(spark, long_text):
    raw = long_text.encode().replace("É".encode(), b"e")
    copied = raw[(1 << 20) - 3000 : (1 << 20) + 2000]
    texts = [(1, raw.decode()), (2, "#" + copied.decode() + "#"), (3, "short")]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [(found[i].n_removed, found[i].n_spans) for i in (1, 2, 3)] == [(5000, 1), (5000, 1), (0, 0)]
    assert found[1].kept_sha256 == hashlib.sha256(raw[: (1 << 20) - 3000] + raw[(1 << 20) + 2000 :]).hexdigest()


def test_counts_and_groups_of_long_texts(spark, long_text):
    documents = spark.createDataFrame([(1, long_text), (2, long_text.upper().replace("É", "é")), (3, long_text + " one more")], "doc_id long, text string")
    words = re.findall(r"[^\x20\x09-\x0D]+", long_text)
    groups = {r.doc_id: r for r in group_near_duplicates(documents, 4).collect()}
    assert groups[3].component_id == 1
    assert groups[1].n_shingles == len({tuple(words[i : i + 4]) for i in range(len(words) - 3)})
    rules = {r.doc_id: r for r in apply_quality_rules(documents, documents.select("doc_id").limit(1)).collect()}
    assert (rules[1].n_words, rules[3].n_words, rules[1].word_chars) == (len(words), len(words) + 2, sum(map(len, words)))
