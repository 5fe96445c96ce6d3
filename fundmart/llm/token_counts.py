"""Token counts of whole texts without producing token ids for them.

A tokenizer that never merges across white space gives a text as many tokens as its
white-space separated pieces have together. Each task therefore keeps a table from the
hash of a piece to its token count, tokenizes only pieces that it has not met before,
and joins the table to the piece frequencies of its documents.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from fundmart.llm.corpus import map_texts, read_corpus
from fundmart.llm.textblocks import TextBlock

TOKEN_LIMIT = 2048
TABLE_PIECES = 4_000_000
"""A task starts its table afresh beyond this many pieces, which bounds it to 64 MB."""


class PieceTable:
    """Token counts of pieces by hash, in ascending order of the hashes."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.hashes, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = self.tokenizer.encode_batch(pieces, add_special_tokens=False)
        counted = np.fromiter(map(len, encoded), np.int64, len(pieces))
        if len(self.hashes) > TABLE_PIECES:
            self.hashes, self.tokens = self.hashes[:0], self.tokens[:0]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.tokens = np.insert(self.hashes, at, hashes), np.insert(self.tokens, at, counted)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes

    def count(self, block: TextBlock) -> np.ndarray:
        """Tokens of each text in the block."""
        starts, ends = block.words()
        distinct, first, piece = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        new = ~self.known(distinct)
        if new.any():
            raw = block.data.tobytes()
            begin, end = starts[first[new]].tolist(), ends[first[new]].tolist()
            tokens_before = len(self.hashes)
            self.add(distinct[new], [raw[b:e].decode("utf-8", "replace") for b, e in zip(begin, end)])
            if len(self.hashes) < tokens_before + len(begin):
                return self.count(block)
        tokens = self.tokens[np.searchsorted(self.hashes, distinct)] if len(distinct) else self.tokens[:0]
        return np.bincount(block.row_of(starts), weights=tokens[piece], minlength=block.rows).astype(np.int64)


@lru_cache(maxsize=1)
def piece_table(tokenizer_json: str) -> PieceTable:
    """The table that a Python worker keeps while it handles batches with one tokenizer."""
    return PieceTable(tokenizer_json)


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer_json`` is the tokenizer's definition, whose pre-tokenizer must split at
    white space and drop it. Special strings inside a text count as the tokenizer's
    default has it. A null text counts as an empty one, with no bytes and no tokens.
    """

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        tokens = piece_table(tokenizer_json).count(block)
        return {"doc_id": rows.column("doc_id"), "n_bytes": block.ends - block.starts, "n_tokens": tokens, "over_limit": tokens > limit}

    return map_texts(documents.select("doc_id", "text"), columns, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of all documents with the lower-casing 49,408-entry vocabulary.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return count_tokens(read_corpus(spark, tables_dir, "documents"), definition)
