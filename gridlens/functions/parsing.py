"""Column expressions that turn source text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of the hourly price timestamp, tried in this order.
PRICE_TIME_FORMATS = ("dd/MM/yyyy HH:mm", "dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss")

# Accepted layouts of a settlement date, tried in this order.
SETTLEMENT_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MMM-yyyy")

WHITE_SPACE = " \t\n\v\f\r"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_timestamp(col: Column | str, formats=PRICE_TIME_FORMATS) -> Column:
    """First format that parses the whole text wins; NULL when none does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])


def parse_date(col: Column | str, formats=SETTLEMENT_DATE_FORMATS) -> Column:
    """Parse a date given in one of several layouts; month names in any case."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    # Month names ("OCT", "Oct", "oct") parse in any case.
    attempts = [F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in formats]
    return F.coalesce(*attempts)


def plain_number(col: Column | str) -> Column:
    """Trimmed text read as a plain decimal; anything else becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.btrim(c, F.lit(WHITE_SPACE))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def settlement_time(date_col: Column, period_col: Column) -> Column:
    """Start of a half-hour settlement period: date 00:00 + (period - 1) x 30 min."""
    return F.timestamp_add("MINUTE", (period_col - 1) * 30, date_col.cast("timestamp"))


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def epoch_seconds_to_timestamp(col: Column) -> Column:
    """Epoch seconds (fractional) as a UTC timestamp with microsecond precision."""
    return F.timestamp_micros(F.round(col * F.lit(1_000_000)).cast("long"))
