"""Operations on ``timestamp_ntz`` that are independent of the session time zone.

``date_format``, ``date_trunc`` and ``unix_micros`` use the session time zone and shift timestamps that
fall in a daylight-saving gap, so they are avoided here.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def moment(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.expr(f"timestamp_ntz'{value.isoformat(' ')}'")


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.unix_date(time.cast("date")).cast(
        "bigint"
    ) * MICROS_PER_DAY + _micros_of_day(time)


def truncate_to_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return time - F.expr("interval '0.000001' second") * (
        _micros_of_day(time) % 1_000_000
    )


def _micros_of_day(time: Column) -> Column:
    # Casting an interval yields whole seconds, so multiply by 1,000,000 first to preserve microseconds.
    return ((time - time.cast("date").cast("timestamp_ntz")) * 1_000_000).cast("bigint")


def format_month(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(time.cast("string"), "-", 2)


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.translate(F.substring_index(time.cast("string"), ".", 1), " ", "T")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a timestamp in exactly the format ``yyyy-MM-ddTHH:mm:ss``; return null if invalid."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
