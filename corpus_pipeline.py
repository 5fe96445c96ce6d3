"""From raw documents to a mixed training corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it
keeps; the last one reports how much of each remaining document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmart.llm.corpus import read_corpus
from fundmart.llm.decontamination import without_benchmark_items
from fundmart.llm.near_duplicates import without_near_duplicates
from fundmart.llm.quality_classifier import keep_good, label_grades, train_classifier
from fundmart.llm.secret_scan import redact_secrets
from fundmart.llm.source_mixing import mix_sources
from fundmart.session import materialize, run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model fitted on the labelled ones grades as good."""
    return keep_good(docs, train_classifier(docs, label_grades(read_corpus(spark, sf_dir, "labels"))))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs, 5)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no item of the benchmark."""
    return without_benchmark_items(docs, read_corpus(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with the secrets in its text masked."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secrets),
    ("source mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
