"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicohort.config import checkpoint_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def numbered_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns named ``c0``, ``c1`` and so on, which no working column clashes with, and the new name of each."""
    name = {c: f"c{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*name.values()), name


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder: computed once, safe from lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, marked for broadcast only if it has at most ``rows`` rows; counts it, so pass a kept table."""
    return F.broadcast(df) if df.count() <= rows else df


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sampled(df: DataFrame, rows: int, seed: int = 1) -> DataFrame:
    """About ``rows`` random rows of ``df`` for fitting a model, or all if it has no more; kept."""
    total = df.count()
    return kept(df.sample(rows / total, seed) if total > rows else df)


class Memo(dict):
    """``key -> make(key)``, remembered; emptied when it holds ``limit`` entries, so memory is bounded."""

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
