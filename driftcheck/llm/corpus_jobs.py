"""Training-data jobs over a folder of stored tables.

Every job takes a Spark session and the folder that holds the tables as
``<name>.parquet``, works on whole tables and whole texts, and returns a
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.llm.decontamination import contaminated_documents
from driftcheck.llm.html_extraction import extract_main_text
from driftcheck.llm.jaccard_join import near_duplicate_classes
from driftcheck.llm.language_id import identify_languages
from driftcheck.llm.mixing import mix_plan
from driftcheck.llm.quality_rules import judge_documents
from driftcheck.llm.repeated_passages import remove_repeated_passages
from driftcheck.llm.sharding import shard_documents
from driftcheck.llm.token_alignment import align_tokens
from driftcheck.llm.token_files import read_token_files, write_token_files
from driftcheck.llm.toxicity import held_out, score_toxicity
from driftcheck.sources.tables import new_run_dir, read_table


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its number of edits."""
    return contaminated_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def mix_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1."""
    return mix_plan(read_table(spark, tables_dir, "documents"))


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    return judge_documents(read_table(spark, tables_dir, "documents"))


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 shards."""
    return shard_documents(read_table(spark, tables_dir, "documents"))


def token_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold of each."""
    return token_index(read_table(spark, tables_dir, "documents"))


def token_index(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token files of ``documents`` in a new folder of the shared storage, read back.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "token_files")
    write_token_files(
        documents, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return read_token_files(spark, path)


def near_duplicate_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of two tokenizers over all documents, with a digest of each document's groups.

    The tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        read_table(spark, tables_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
        render=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)),
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    kept_out = held_out(F.col("doc_id"))
    found = identify_languages(documents, documents.where(~kept_out))
    return found.select("doc_id", kept_out.alias("held_out"), "lang_pred", "score", "is_foreign")
