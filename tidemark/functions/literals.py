"""Zone-free timestamp literals and parsing.

Timestamps in these tables carry no zone (TIMESTAMP_NTZ).  A Python
``datetime`` literal or a parse through the session-zoned TIMESTAMP type
would shift by the session's offset (and skip daylight-saving gaps), so
literals are built from text and text is parsed straight to TIMESTAMP_NTZ.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: _dt.datetime | _dt.date | str | None) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_ntz(text: Column | str, pattern: str) -> Column:
    """Parse text with ``pattern`` to TIMESTAMP_NTZ; NULL when empty or malformed."""
    c = F.col(text) if isinstance(text, str) else text
    fmt = F.lit(pattern)
    return F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))
