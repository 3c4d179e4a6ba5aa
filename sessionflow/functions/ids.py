"""Deterministic identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_text(*parts: Column) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex) from the MD5 of the parts.

    The same parts always give the same id, so a replayed backfill writes the
    same session ids.
    """
    h = F.md5(F.concat_ws("/", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
