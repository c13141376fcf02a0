"""Byte and text helpers built from Spark's own functions.

Only Unicode normalization has no Spark built-in; it runs as an Arrow-batched
pandas UDF, and callers apply it to distinct values after pre-aggregation so
the Python side sees few rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_utf8(value: Column) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD; null
    stays null."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8; null for null."""
    return F.is_valid_utf8(value)


def byte_length(value: Column) -> Column:
    """Length in bytes of a binary value (null for null)."""
    return F.octet_length(value)


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def _nfc(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFC", s)


def _title_key(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string."""
    return s.map(_nfc)


@F.pandas_udf(T.StringType())
def tidy_text(s: pd.Series) -> pd.Series:
    """``title_key`` without the change of case."""
    return s.map(lambda x: None if x is None else " ".join(unicodedata.normalize("NFC", x).split()))


@F.pandas_udf(T.StringType())
def title_key(s: pd.Series) -> pd.Series:
    """Comparison key of a title: NFC, outer white space removed, inner runs
    of white space made one space, then lower-cased."""
    return s.map(_title_key)


def movie_key(s: Column) -> Column:
    """``title_key`` for columns that are mostly ASCII: Python sees only the rest."""
    plain = F.lower(F.btrim(F.regexp_replace(s, r"[\t-\r\x1c-\x20]+", " ")))
    return F.when(non_ascii(s), title_key(F.when(non_ascii(s), s))).otherwise(plain)


def has_outer_space(s: Column) -> Column:
    """True when a string starts or ends with (Unicode) white space."""
    return s.rlike(r"(?U)^\s|\s$")


def is_blank(s: Column) -> Column:
    """True for null, empty or white-space-only strings."""
    return s.isNull() | s.rlike(r"(?U)^\s*$")


def non_ascii(s: Column) -> Column:
    """True when a string holds any character outside ASCII (ASCII text is
    always in NFC, so only these need the normalization UDF)."""
    return s.rlike(r"[^\x00-\x7F]")


UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
               "day": 86_400_000_000}


def utc_floor(ts: Column, unit: str) -> Column:
    """A timestamp rounded down to a whole UTC second, minute, hour or day,
    whatever the session time zone."""
    step = UNIT_MICROS[unit]
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(UNIT_MICROS["day"]))
    return F.date_from_unix_date(days.cast("int"))
