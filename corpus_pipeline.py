"""Clean a corpus and pack it for training: language, boilerplate, near duplicates, sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.jaccard_join import link_documents
from riskframe.llm.language import identify_language, train_language_model
from riskframe.llm.line_templates import drop_recurring_lines
from riskframe.llm.packing import pack_documents
from riskframe.llm.row_marks import keep_marked
from riskframe.session import checkpoint_root, materialize, temporary_tables


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is recognised; texts without letters and doubtful ones go."""
    judged = identify_language(docs, train_language_model(docs))
    return judged.where("lang_accepted").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that recur across documents; every document stays, with its new length."""
    cleaned = drop_recurring_lines(docs)
    length = "CAST(char_length(text) AS BIGINT) AS n_chars"
    return cleaned.selectExpr(*[length if c == "n_chars" else f"`{c}`" for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group that shares 80% of its five-word shingles.

    Only texts decide what is a duplicate: different texts with the same id all stay, and so
    do documents without an id. In a group, a document with an id goes before one without.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = link_documents(rows, doc_id="_row", width=5, percent=80).withColumnRenamed("doc_id", "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    return keep_marked(rows, kept, F.col("_row")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the places of all pieces of the documents kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
