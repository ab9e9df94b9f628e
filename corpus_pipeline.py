"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes (spark, documents, tables folder) and works on everything that
the stage before it kept.  ``run`` stores each stage's result and starts the
next one from the stored files, so a failure costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftcheck.llm.corpus_jobs import token_index
from driftcheck.llm.decontamination import without_benchmark
from driftcheck.llm.jaccard_join import first_of_each_class
from driftcheck.llm.mixing import mix_documents
from driftcheck.llm.quality_rules import good_documents
from driftcheck.sources.staging import stored
from driftcheck.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: the one with the smallest doc_id."""
    return first_of_each_class(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_documents(docs)


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files and return the place of each document in them."""
    return token_index(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("source mixing", mixing_stage),
    ("token files", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
