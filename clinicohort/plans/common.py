"""Writing job outputs and reports.

Each job run writes into its own run folder (see ``config.new_run_dir``) and reads its result back
from the written table: a committed table survives a lost executor and cuts the lineage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicohort.config import new_run_dir, output_root


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def fixed_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> str:
    """``out_dir``, or a folder that is the same for every run of ``job`` on ``data_dir``: a rerun overwrites it."""
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return out_dir.rstrip("/") if out_dir else f"{output_root(spark)}/{job}/{digest}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier write of the same run) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(spark: SparkSession, path: str, values: dict[str, float | int | None]) -> DataFrame:
    """Store named numbers as a (name, value) table."""
    rows = [(k, None if v is None else float(v)) for k, v in values.items()]
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
    return write_table(spark.createDataFrame(rows, schema), path)


def write_stats_row(df: DataFrame, path: str) -> dict:
    """Write a one-row statistics table and return it as a dict."""
    written = write_table(df, path)
    row = written.first()
    return row.asDict() if row else {}


def select_as(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``(name, type)`` columns in order, casting each to its declared type."""
    return df.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in columns])
