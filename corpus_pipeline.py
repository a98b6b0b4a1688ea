"""A corpus pipeline: from raw documents to token ids in five stages.

Each stage takes the documents that the one before kept.  Its result is written as Parquet
to the session's shared checkpoint folder and read again, so a stage never repeats the work
of an earlier one, also after executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.byte_bpe import encode_and_decode
from snapwire.llm.decontaminate import benchmark_leaks, question_and_answer
from snapwire.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from snapwire.llm.near_dedup import near_duplicates
from snapwire.llm.personal_data import mask_personal_data
from snapwire.llm.storage import materialize, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without text or without any letter."""
    named = identify_languages(docs, train_language_model(docs))
    return named.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates (80 % of five-word shingles), keep the document with the smallest id."""
    removed = materialize(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "removed")
    return docs.join(removed, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    leaks = benchmark_leaks(docs, question_and_answer(read_table(spark, sf_dir, "benchmark")))
    return docs.join(materialize(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return masked.select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    return encode_and_decode(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data removal", hide_personal_data),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
