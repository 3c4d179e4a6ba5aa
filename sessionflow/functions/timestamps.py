"""Parsing of payload timestamps.

Accepted text: a 4-digit year, 1-2 digit month, day, hour, minute and second
written `Y-M-D`, `T` or `t`, `h:m:s`, an optional fraction of 1 to 6 digits,
then `Z` or a signed offset `hh[:]mm[[:]ss]` of less than 24 hours. The text
must name a real date and time. Anything else, including surrounding white
space, gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time import MICROS_PER_SECOND

# Groups: 1 date, 2 time of day, 3 offset sign, 4 hours, 5 minutes, 6 seconds.
TIMESTAMP_PATTERN = (
    r"^((?!0000)\d{4}-\d{1,2}-\d{1,2})[Tt](\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,6})?)"
    r"(?:Z|([+-])(\d\d):?([0-5]\d)(?::?([0-5]\d))?)\z"
)


def _by_parts(s: Column) -> Column:
    """Wall clock read as UTC, minus the offset: handles every offset below 24 h."""

    def group(i: int) -> Column:
        return F.regexp_extract(s, TIMESTAMP_PATTERN, i)

    wall = F.concat(group(1), F.lit("T"), group(2), F.lit("Z")).try_cast("timestamp")
    sign = F.when(group(3) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(group(3) == "", F.lit(0)).otherwise(
        sign
        * (
            group(4).try_cast("int") * 3600
            + group(5).try_cast("int") * 60
            + F.coalesce(F.nullif(group(6), F.lit("")).try_cast("int"), F.lit(0))
        )
    )
    instant = F.timestamp_micros(
        F.unix_micros(wall) - offset_seconds.cast("long") * F.lit(MICROS_PER_SECOND)
    )
    return F.when(F.abs(offset_seconds) < 86400, instant)


def parse_event_time(text) -> Column:
    """UTC instant named by an offset timestamp text, or null.

    Text matching the grammar goes through Spark's own timestamp cast, which
    applies the offset and rejects impossible dates. Only when the cast gives
    null (offsets beyond 18 hours, which Spark does not accept) is the text
    taken apart and the offset applied by arithmetic.
    """
    s = F.col(text) if isinstance(text, str) else text
    return F.when(
        s.rlike(TIMESTAMP_PATTERN),
        F.coalesce(F.upper(s).try_cast("timestamp"), _by_parts(s)),
    )
