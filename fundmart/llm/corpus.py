"""Reading the corpus tables and running block functions over their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundmart.llm.textblocks import TextBlock, text_blocks
from fundmart.session import shared_dir

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table with its own columns only, so added columns never clash."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*COLUMNS[name])


def map_texts(df: DataFrame, block_columns: Callable[[TextBlock, pa.RecordBatch], dict], schema: str, text: str = "text", overlap: int | None = None) -> DataFrame:
    """Apply a function to the texts of ``df``, block by block, inside the tasks.

    ``block_columns`` gets a block and the other columns of the same rows. It
    returns the columns named in ``schema`` as arrays of any common length. With an
    ``overlap`` a very long text comes in pieces that share so many bytes; each is a
    block with an ``offset``.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column(text)):
                for piece in (block,) if overlap is None else block.pieces(overlap):
                    columns = block_columns(piece, batch.slice(rows.start, rows.stop - rows.start))
                    yield pa.RecordBatch.from_arrays([pa.array(columns[n]) for n in names], names=names)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder; later steps read the files."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
