"""Attach small per-group statistics to a large table without a skewed shuffle.

Group statistics (medians per category and severity, mean and deviation per
category) have few rows, but their keys are few too: a shuffle join on them
would send every fact row to one of a handful of reducers.  When the
statistics table is proven small (it is counted first, up to a bound), it is
broadcast; beyond the bound the join falls back to an ordinary shuffle join
that adaptive execution may still split for skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statistics tables up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 20_000


def bounded_broadcast(stats: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``stats`` materialised as a broadcast side if it has at most ``limit`` rows.

    The statistics are computed once (one small job); when they fit, they are
    rebuilt from the collected rows so the later join re-runs nothing.
    """
    rows = stats.limit(limit + 1).collect()
    if len(rows) <= limit:
        small = stats.sparkSession.createDataFrame(rows, stats.schema)
        return F.broadcast(small)
    return stats


def attach_stats(df: DataFrame, stats: DataFrame, keys: list[str], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join per-group ``stats`` to ``df`` on ``keys``; null keys never match."""
    side = bounded_broadcast(stats, limit)
    return df.join(side, on=keys, how="left")
