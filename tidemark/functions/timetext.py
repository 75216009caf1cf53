"""Parsing of ISO 8601 request times into UTC instants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted time text: a date, optionally a time (T or one space), optionally
# an offset (Z or +HH:MM / -HH:MM) after the time.  Seconds may carry 1 to 6
# fraction digits.  Field ranges are part of the shape; the calendar date is
# checked separately.
ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)


def parse_instant(text: Column | str) -> Column:
    """The UTC instant named by ``text``, or null when it is not valid.

    Text without an offset is read as UTC.  Once the shape is checked with a
    single pattern match, every field sits at a known position, so the rest
    is plain substring arithmetic.  That keeps the expression cheap even when
    the optimizer copies it into several filters.
    """
    t = F.col(text) if isinstance(text, str) else text
    n = F.length(t)
    has_time = n > 10
    date = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hh = F.substring(t, 12, 2).cast("int")
    mi = F.substring(t, 15, 2).cast("int")
    has_sec = F.substring(t, 17, 1) == ":"
    ss = F.when(has_sec, F.substring(t, 18, 2).cast("int")).otherwise(F.lit(0))
    frac = F.regexp_extract(t, r"\.(\d{1,6})", 1)
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").cast("int"))
    sign_ch = F.substring(t, -6, 1)
    has_off = has_time & sign_ch.isin("+", "-")
    off_s = F.when(has_off, (F.substring(t, -5, 2).cast("int") * 3600 + F.substring(t, -2, 2).cast("int") * 60)
                   * F.when(sign_ch == "-", F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    secs = F.when(has_time, hh * 3600 + mi * 60 + ss).otherwise(F.lit(0)) - off_s
    epoch_us = (F.unix_date(date).cast("long") * 86_400_000_000
                + secs.cast("long") * 1_000_000 + micros.cast("long"))
    return F.when(t.rlike(ISO_TIME_PATTERN) & date.isNotNull(), F.timestamp_micros(epoch_us))


def with_instants(df: DataFrame, specs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add parsed UTC instants: ``specs`` lists ``(out, text_column)``."""
    return df.withColumns({out: parse_instant(src) for out, src in specs})


def instant_range(rows: DataFrame, first: str, last: str) -> tuple[Column, Column] | None:
    """The least ``first`` and greatest ``last`` as constant instants, or None
    without rows.  They travel as microseconds: a local date and time would be
    ambiguous in the hour that daylight saving repeats."""
    low, high = rows.agg(F.min(F.unix_micros(first)), F.max(F.unix_micros(last))).first()
    return None if low is None else (F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high)))
