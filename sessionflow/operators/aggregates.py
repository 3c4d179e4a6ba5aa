"""Small aggregation helpers shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of percentile_approx is at most n / accuracy; 100,000 keeps it far
# below a thousandth of the rows while the sketch stays a few hundred KB.
QUANTILE_ACCURACY = 100_000


def approx_quantiles(col: str | Column, qs: list[float], names: list[str]) -> list[Column]:
    """One column per quantile: each is a value of the input (not interpolated)."""
    c = F.col(col) if isinstance(col, str) else col
    arr = F.percentile_approx(c, qs, QUANTILE_ACCURACY)
    return [arr.getItem(i).alias(n) for i, n in enumerate(names)]


def with_grand_total(df: DataFrame, value_col: str, total_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over all rows as ``total_col``.

    The total is a one-row aggregate joined back by broadcast: its size is
    fixed at one row, and no single task has to see all the rows.
    """
    total = df.agg(F.sum(value_col).alias(total_col)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def speed(meter: Column, seconds: Column) -> Column:
    """Meter reading per second of journey; null for a zero length or null reading."""
    return F.when(seconds != 0, F.try_divide(meter, seconds))


def speed_stats(speed_col: Column) -> list[Column]:
    """Count, sum, min, max and mean of the non-null speeds."""
    return [
        F.count(speed_col).alias("speed_count"),
        F.sum(speed_col).alias("speed_sum"),
        F.min(speed_col).alias("speed_min"),
        F.max(speed_col).alias("speed_max"),
        F.try_divide(F.sum(speed_col), F.count(speed_col).cast("double")).alias("speed_mean"),
    ]
