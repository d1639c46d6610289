"""Column expressions for cleaning and converting clinical cell values.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicohort import presets


def col(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; every other value (null included) is unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def null_placeholders(c: str | Column, tokens: Iterable[str] = presets.NULL_TOKENS) -> Column:
    """Whole-cell placeholder texts become NULL ('-5' is not '-' and stays)."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def trim_or_null(c: str | Column, tokens: Iterable[str] = ()) -> Column:
    """Trim surrounding white space; an empty result or a placeholder becomes NULL."""
    t = strip_space(c)
    bad = [""] + list(tokens)
    return F.when(~t.isin(bad), t)


#: A decimal number, with an optional sign, fraction and exponent.
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def parse_number(c: str | Column) -> Column:
    """Text read as a decimal number after removing surrounding white space; NULL when it is not one.

    Unlike a plain cast this rejects ``98.6F``, ``870d``, ``NaN`` and ``inf``.
    """
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def decode_censored(c: str | Column, token: str = presets.CENSORED_TOKEN, replacement: str = "0") -> Column:
    """The exact censored text (default '<0.1') becomes ``replacement``; anything else unchanged."""
    c = col(c)
    return F.when(c == F.lit(token), F.lit(replacement)).otherwise(c)


def parse_reading(c: str | Column) -> Column:
    """Lab text to number: placeholders and empty give NULL, '<0.1' gives 0, else the decimal value."""
    t = strip_space(c)
    return (
        F.when(t.isNull() | t.isin("", *presets.NULL_TOKENS), F.lit(None).cast("double"))
        .when(t == F.lit(presets.CENSORED_TOKEN), F.lit(0.0))
        .otherwise(parse_number(t))
    )


def fahrenheit_to_celsius(f: str | Column) -> Column:
    """Subtract 32, multiply by 5, divide by 9, in that order."""
    return (col(f) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def convert_columns(df: DataFrame, conversions: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """``df`` with each named column replaced by its conversion; names that ``df`` lacks are skipped.

    A plain Python function on cells becomes a conversion with ``F.udf(function, type, useArrow=True)``."""
    return df.withColumns({c: convert(col(c)) for c, convert in conversions.items() if c in df.columns})


def text_matches(c: str | Column, pattern: str) -> Column:
    """Case-insensitive (Unicode) regular-expression search; NULL text gives false."""
    return F.coalesce(col(c).rlike("(?iu)" + pattern), F.lit(False))


def prediction_text(prediction: str | Column) -> Column:
    """Class 0 reads as healthy, anything else as sick."""
    return F.when(col(prediction) == 0, F.lit(presets.HEALTHY_TEXT)).otherwise(F.lit(presets.SICK_TEXT))


def hour_feature_name(hour: int, variable: str, prefix: str = "patient_h") -> str:
    """Column name for a variable at one hour, dots replaced by underscores."""
    return f"{prefix}{hour}_{variable}".replace(".", "_")


def code_number(c: str | Column) -> Column:
    """A billing code read as a number after trimming ('0870' and '870.0' give 870)."""
    return parse_number(c)
