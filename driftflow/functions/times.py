"""Month-first sequence timestamps, ``MM-dd-yyyy HH:mm:ss`` without a zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text format of operation dates written by the customer producers.
SEQUENCE_FORMAT = "MM-dd-yyyy HH:mm:ss"

_PATTERN = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):([0-5]\d)\z"


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``MM-dd-yyyy HH:mm:ss`` into TIMESTAMP_NTZ; NULL when the
    text does not match exactly or is not a real date. Independent of the
    session time zone."""
    part = [F.regexp_extract(text, _PATTERN, i).try_cast("int") for i in range(1, 7)]
    month, day, year, hour, minute, second = part
    return F.when(
        text.rlike(_PATTERN),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def format_timestamp(ts: Column) -> Column:
    """Render a timestamp as ``MM-dd-yyyy HH:mm:ss`` with zero padding."""
    return F.date_format(ts, SEQUENCE_FORMAT)


def parse_sequence(text: Column, fmt: str | None) -> Column:
    """Parse a sequence column: with a text format as a timestamp, without one
    as a whole number (JSON integers or digit strings)."""
    if fmt is None:
        return text.try_cast("bigint")
    if fmt == SEQUENCE_FORMAT:
        return parse_timestamp(text)
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
