"""ISO-8601 text to UTC timestamps.

Accepted: a date, optionally followed by ``T`` or a space and ``HH:MM`` with optional seconds
and fraction, optionally followed by ``Z`` or a ``+HH:MM`` offset. No offset means UTC (the
session time zone is UTC). Anything else is null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$"


def iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text into a timestamp; null when absent or unparsable."""
    return F.when(text.rlike(ISO_PATTERN), F.try_to_timestamp(text))


def iso_utc_text(ts: Column) -> Column:
    """Render a timestamp as ISO-8601 UTC text with a ``+00:00`` offset; the fraction is
    written only when it is not zero (the session time zone is UTC)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(), F.concat(whole, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("+00:00")))


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
