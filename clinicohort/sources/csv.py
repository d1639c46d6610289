"""CSV folders with a header that read back exactly what was written.

Writing quotes fields holding the delimiter, quotes or line breaks and doubles inner quotes;
white space is kept; nulls are written as \\N and empty texts as "", so the two stay distinct;
timestamps keep microseconds. Reading uses the declared schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    # Nulls are written as \N so that an empty text ("") stays distinct from a missing value.
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing an earlier write.

    A file with line breaks inside quotes is read by one task, so no file gets more than ``rows_per_file`` rows."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` (or any header CSV) with ``schema``.

    Columns are taken in the order of ``schema``; timestamps may lack the fraction of a second."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_positional(spark: SparkSession, path: str, fields: dict[int, tuple[str, str]]) -> DataFrame:
    """Columns of a CSV folder taken by position, whatever its header names are.

    ``fields`` maps positions, counted from 0, to a name and a type. Empty fields and ``\\N`` give null, and so does NaN in
    a number; a text that is no number stops the job."""
    plain = {"quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true"}
    width = len(spark.read.options(**plain, header="true", inferSchema="false").csv(path).columns)
    schema = ", ".join(f"f{i} string" for i in range(width))
    rows = spark.read.schema(schema).options(**plain, header="true", enforceSchema="true").csv(path)

    def value(at: int, kind: str):
        text = F.when(~F.col(f"f{at}").isin("", "\\N"), F.col(f"f{at}"))
        number = text.cast(kind)
        return F.nanvl(number, F.lit(None).cast(kind)) if kind in ("double", "float") else number

    return rows.select(*[value(at, kind).alias(name) for at, (name, kind) in fields.items()])
