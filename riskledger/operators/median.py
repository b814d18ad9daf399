"""Exact per-group medians without holding a whole group in one task.

Spark's ``median`` keeps a value-to-count map per group and merges the maps
of every partition in one task per group; with few groups (category by
severity) and many distinct amounts, that task holds a group's whole value
set.  Here the median is found by selection instead:

1. A mergeable quantile sketch per group gives two values bracketing the
   middle ranks, with a margin wider than the sketch's rank error.
2. A second pass counts, per group, the values below the bracket and the
   (value, count) pairs inside it.  The bracket holds a tiny share of the
   group's distinct values, and repeated amounts arrive as one pair.
3. A running count over those few pairs finds the exact middle value(s); an
   even count takes the mean of the two middles, ``(a + b) / 2``, which is
   also what Spark's ``median`` computes.

A group whose bracket misses the middle ranks (not expected from the sketch
bound) is recomputed with ``median`` over that group alone, so the result is
always exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.operators.lookup import bounded_broadcast

# Sketch accuracy; the bracket spans ranks 0.5 +- MARGIN / ACCURACY of each group.
ACCURACY = 10_000
MARGIN = 4.0


def group_medians(df: DataFrame, value: str, keys: list[str], accuracy: int = ACCURACY, margin: float = MARGIN) -> DataFrame:
    """(keys..., n, median) over the non-null ``value`` of each group with all keys non-null."""
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = df.where(cond).select(*keys, F.col(value).cast("double").alias("_x"))
    half = margin / accuracy
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - half), min(1.0, 0.5 + half)], accuracy).alias("_b"),
    ).select(
        *keys,
        "n",
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
        # 1-based ranks of the lower and upper middle values.
        F.floor((F.col("n") + 1) / 2).cast("long").alias("_r1"),
        F.floor(F.col("n") / 2 + 1).cast("long").alias("_r2"),
    )
    bounds = bounded_broadcast(bounds)
    # One pass: values below the bracket collapse into a single null-valued
    # pair per group; values inside it become (value, count) pairs.
    pairs = (
        rows.join(bounds, keys)
        .where(F.col("_x") <= F.col("_hi"))
        .groupBy(*keys, F.when(F.col("_x") >= F.col("_lo"), F.col("_x")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    by_key = Window.partitionBy(*keys)
    ranked = (
        pairs.withColumn("_below", F.coalesce(F.max(F.when(F.col("_v").isNull(), F.col("_c"))).over(by_key), F.lit(0)))
        .where(F.col("_v").isNotNull())
        .join(bounds.select(*keys, "n", "_r1", "_r2"), keys)
        .withColumn("_cum", F.col("_below") + F.sum("_c").over(by_key.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_start", F.col("_cum") - F.col("_c") + 1)
    )
    picked = ranked.groupBy(*keys, "n").agg(
        F.min(F.when((F.col("_start") <= F.col("_r1")) & (F.col("_cum") >= F.col("_r1")), F.col("_v"))).alias("_v1"),
        F.min(F.when((F.col("_start") <= F.col("_r2")) & (F.col("_cum") >= F.col("_r2")), F.col("_v"))).alias("_v2"),
    )
    found = picked.where(F.col("_v1").isNotNull() & F.col("_v2").isNotNull()).select(
        *keys, "n", ((F.col("_v1") + F.col("_v2")) / F.lit(2.0)).alias("median")
    )
    resolved = bounded_broadcast(found)
    missed = bounds.select(*keys).join(resolved.select(*keys), keys, "left_anti")
    if missed.isEmpty():
        return resolved
    fallback = rows.join(bounded_broadcast(missed), keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.median("_x").alias("median"))
    return resolved.unionByName(fallback)
