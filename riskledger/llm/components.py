"""Connected components of a graph given as links, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.storage import SharedTables


def connected_components(links: DataFrame, tables: SharedTables) -> DataFrame:
    """The component of every linked node: (node, component), the least node reachable.

    ``links`` has (node, other) with comparable values.  Each round points the
    larger neighbours of a node at its least neighbour, then the smaller ones,
    which halves the depth of what is left; rounds stop once nothing moves.
    Links stay distributed and every round is saved, so a lost executor costs
    at most one round.
    """
    current = tables.write("links-0", links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    state, turn = None, 0
    while True:
        signature = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if signature == state:
            stars = current.select("node", F.col("other").alias("component"))
            return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
        state, turn = signature, turn + 1
        both = current.union(current.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        wide = larger.where("node <> other").distinct()
        least = wide.groupBy("node").agg(F.min("other").alias("least"))
        smaller = wide.join(least, "node")
        narrow = smaller.select(F.col("other").alias("node"), F.col("least").alias("other")).union(smaller.select("node", F.col("least").alias("other")))
        following = tables.write(f"links-{turn}", narrow.where("node <> other").distinct())
        tables.drop(f"links-{turn - 1}")
        current = following
