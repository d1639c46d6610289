"""Seeded, partition-independent randomness.

``draw(seed, salt, keys)`` is the MD5 hex digest of ``"<seed>:<salt>:<key1>:<key2>..."``. Sorting by it
gives a random order that depends only on the seed and the row's key, never on how the data is
partitioned or how often a task is retried. Different salts give independent orders, so
successive splits of the same rows are not correlated. DuckDB's ``md5`` gives the same digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicohort.functions.values import col


def draw(seed: int, salt: str, keys: Sequence[str | Column]) -> Column:
    """Hex digest used as a random sort key for the row identified by ``keys``."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def uniform(seed: int, salt: str, keys: Sequence[str | Column]) -> Column:
    """A number in [0, 1) from the first eight hex digits of ``draw``."""
    digest = draw(seed, salt, keys)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
