"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns of the ``documents`` table; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gmvkit.llm.decontaminate import benchmark_passages
from gmvkit.llm.language import UNKNOWN, has_letters, identify, learn_profiles
from gmvkit.llm.lookups import rows_without
from gmvkit.llm.near_duplicates import near_duplicate_groups
from gmvkit.llm.packing import TOKENIZER, packed_sequences
from gmvkit.llm.personal_data import mask_personal_data
from gmvkit.llm.tables import read_table, settled, staged
from gmvkit.llm.tokenize import tokenizer_definition


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognizable language: null texts and those without letters."""
    profiles = learn_profiles(docs)
    if not profiles:  # no labels to learn from
        return docs.where(has_letters(F.col("text")))
    judged = identify(docs, profiles)
    return judged.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts; one without id only if none has one."""
    # ids may be missing or repeated; stored, so every reader sees the same numbers
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    groups = settled(lambda: near_duplicate_groups(texts).select(F.col("doc_id").alias("_row"), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    copies = staged(groups.join(first, "_row", "left_anti").select("_row"), "copies")
    return rows_without(rows, copies, "_row").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    # equal texts hold the same passages, so a text's hash names it where ids are missing or repeated
    rows = docs.withColumn("_text", F.xxhash64("text"))
    found = benchmark_passages(rows.select(F.col("_text").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaks = staged(found.select(F.col("doc_id").alias("_text")).distinct(), "leaks")
    return rows_without(rows, leaks, "_text").select(*docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and offset."""
    return packed_sequences(docs, tokenizer_definition(TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; each result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
