"""SimHash fingerprints of whole documents, with search by Hamming radius.

Every word of a text votes with the signed bits of its hash, weighted so that
long, telling words count for more than short, common ones.  A bit of the
fingerprint is the sign of its total, which has a 64-bit number of its own, so
that any number of copies of a text can be added up.

Neighbours are found in permuted block tables: the 64 bits are cut into six
blocks, and each table keys fingerprints by another choice of three.  Two
fingerprints at most three bits apart differ in at most three blocks, so some
table has them under one key.
"""

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.storage import SharedTables

BITS = 64
BLOCKS = [11, 11, 11, 11, 10, 10]
MAX_RADIUS = 3

#: Longer words weigh no more than words of this length.
LONGEST_WEIGHED = 16


def text_key(text: Column) -> Column:
    """96 bits that stand for a text while its words are counted."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def fingerprints(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The fingerprint of each distinct text: (key, fingerprint), ``key`` from :func:`text_key`.

    Copies of a text only multiply its votes and leave their signs alone.  Null
    and empty texts, and texts without letters or digits, have the
    fingerprint zero.
    """
    text = F.coalesce(text_col, F.lit(""))
    # The key is worked out before the words are listed; otherwise every word would carry the text along.
    words = texts.select(text_key(text).alias("key"), F.split(F.lower(text), r"[^\p{L}\p{N}]+").alias("words"))
    words = words.select("key", F.explode("words").alias("word"))
    length = F.least(F.length("word"), F.lit(LONGEST_WEIGHED)).cast("long")
    votes = words.select("key.a", "key.b", F.xxhash64("word").alias("hash"), (length * length).alias("weight"))
    # A word votes on a quarter of the bits at a time, which keeps the generated loop small enough to be compiled.
    quarter = BITS // 4
    votes = votes.select("a", "b", "hash", "weight", F.explode(F.array(*[F.lit(i) for i in range(0, BITS, quarter)])).alias("shift"))
    votes = votes.withColumn("hash", F.call_function("shiftrightunsigned", F.col("hash"), F.col("shift")))
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(1)) * F.col("weight")).alias(f"v{i}") for i in range(quarter)]
    totals = votes.groupBy("a", "b", "shift").agg(F.sum("weight").alias("all"), *sums)
    signs = [F.when(F.col(f"v{i}") * 2 > F.col("all"), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i in range(quarter)]
    bits = F.call_function("shiftleft", reduce(lambda x, y: x.bitwiseOR(y), signs), F.col("shift"))
    return totals.groupBy("a", "b").agg(F.bit_or(bits).alias("fingerprint")).select(F.struct("a", "b").alias("key"), "fingerprint")


def likeness(one: Column, other: Column) -> Column:
    """The cosine similarity that the differing bits suggest: 1 for equal fingerprints, 0 for unrelated texts."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(one.bitwiseXOR(other)) * F.lit(math.pi / BITS)))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _table_masks() -> list[int]:
    starts = [sum(BLOCKS[:i]) for i in range(len(BLOCKS))]
    blocks = [((1 << size) - 1) << start for size, start in zip(BLOCKS, starts, strict=True)]
    masks = [sum(chosen) for chosen in combinations(blocks, len(BLOCKS) - MAX_RADIUS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def find_within(queries: DataFrame, known: DataFrame, radius: int = MAX_RADIUS) -> DataFrame:
    """Every known fingerprint at most ``radius`` (3 or fewer) bits from a query: (query, found, distance).

    Both inputs need a ``fingerprint`` column and are searched by distinct
    value; a pair that meets in several tables is reported from the first.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the block tables are built for up to {MAX_RADIUS} differing bits")
    masks = _table_masks()
    tables = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "blocks")
    asked, stored = (side.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), tables) for side, name in ((queries, "query"), (known, "found")))
    differing = F.col("query").bitwiseXOR(F.col("found"))
    first = reduce(lambda later, m: F.when(differing.bitwiseAND(F.lit(masks[m])) == 0, F.lit(m)).otherwise(later), reversed(range(len(masks))), F.lit(-1))
    met = asked.alias("q").join(stored.alias("k"), (F.col("q.table") == F.col("k.table")) & (F.col("q.blocks") == F.col("k.blocks")) & (F.bit_count(differing) <= radius) & (F.col("q.table") == first))
    return met.select("query", "found", F.bit_count(differing).alias("distance"))


def compare_fingerprints(edited: DataFrame, originals: DataFrame, tables: SharedTables) -> DataFrame:
    """How far fingerprints follow an edit and tell neighbours apart.

    ``edited`` has doc_id, n_chars, the edited ``text`` and the keys ``own`` and
    ``next`` of the original and of the neighbouring text, whose texts are
    rows of ``originals``.  Besides the likenesses, ``n_within`` counts the
    distinct other fingerprints of originals at most ``MAX_RADIUS`` bits away,
    for every hundredth document (null for the others).
    """
    known = tables.write("originals", fingerprints(originals))
    changed = tables.write("changed", fingerprints(edited))
    digests = edited.select("doc_id", "n_chars", "own", "next", text_key(F.col("text")).alias("new"), F.sha2("text", 256).alias("edited_sha256"))
    rows = digests.join(known.select(F.col("key").alias("own"), "fingerprint"), "own")
    rows = rows.join(known.select(F.col("key").alias("next"), F.col("fingerprint").alias("_next")), "next")
    rows = rows.join(changed.select(F.col("key").alias("new"), F.col("fingerprint").alias("_edited")), "new")
    asked = rows.where("doc_id % 100 = 0").select("fingerprint")
    near = find_within(asked, known).where("distance > 0").groupBy("query").agg(F.count("*").alias("_near"))
    rows = rows.join(near.withColumnRenamed("query", "fingerprint"), "fingerprint", "left")
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex(F.col("fingerprint")).alias("fingerprint"),
        as_hex(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.coalesce("_near", F.lit(0))).alias("n_within"),
    )
