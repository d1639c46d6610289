"""Training-corpus pipeline: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``. ``run`` writes every stage's result and feeds it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicohort.config import new_run_dir
from clinicohort.llm import exact_dedup, quality, secret_scan, simhash
from clinicohort.llm.common import documents, kept, small, whole
from clinicohort.llm.jobs import pack_documents


def carried(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row in ``document``, so that no column clashes with an operator's own."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.score_quality(carried(docs)).where("kept").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(carried(docs)).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate component, null ids last.

    Ids can be null or repeat, so a row is told by its id and text, which no two rows share after exact dedup.
    """
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(whole("text")).alias("text"))
    keyed = docs.select(own.alias("row_key"), F.struct("*").alias("document"), "text")
    removed = simhash.near_duplicates(keyed, key="row_key").where("row_key <> component_id").select("row_key")
    return keyed.join(small(kept(removed)), "row_key", "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date."""
    masked = secret_scan.mask_secrets(carried(docs))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in fixed-length sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
