"""Exact de-duplication by recipes of content-defined chunks.

Texts are cut at places their own content decides (the end of a sentence
after a minimum length), so copies are cut alike wherever they stand.  Each
distinct chunk gets a short identifier, verified by its SHA-256 digest; a
document is then its ordered list of identifiers, its recipe, and equal
recipes mean equal texts.  Long texts are read once and never shuffled: only
digests and identifiers move.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.storage import SharedTables

#: A chunk has 1,000 characters or more, ends with a sentence, and is cut at 16,000 at the latest.
CHUNK_PATTERN = r"(?s).{1000,16000}?(?:[.!?] |\z)|.{1,16000}"

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(r"[\x09-\x0D]|  "), F.regexp_replace(text, WHITE_SPACE, " ")).otherwise(text)


def chunk_digests(text: Column) -> Column:
    """The SHA-256 digests of the content-defined chunks of ``text``, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0)), lambda c: F.unhex(F.sha2(c, 256)))


def group_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose normalised texts are equal: (id, keep_id, group_size, kept, text_sha256).

    ``keep_id`` is the smallest id of the group, and exactly one row of each
    group is kept.  Null texts equal empty ones.  Of repeated rows with equal
    ids one is kept; null ids sort last.
    """
    tables = SharedTables(docs.sparkSession, "exact-copies")
    texts = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("_text"))
    read = texts.select(F.monotonically_increasing_id().alias("row"), "id", F.sha2("_text", 256).alias("text_sha256"), chunk_digests(F.col("_text")).alias("chunks"))
    rows = tables.write("rows", read)

    # Most texts are a chunk or a few; the digests of each distinct chunk meet once to get its identifier.
    used = rows.select("row", F.posexplode("chunks").alias("at", "digest"))
    catalogue = tables.write("chunks", used.select("digest").distinct().withColumn("chunk", F.monotonically_increasing_id()))
    listed = used.join(catalogue, "digest").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "chunk"))).alias("_listed"))
    recipes = rows.select("row", "id", "text_sha256").join(listed.select("row", F.col("_listed.chunk").alias("recipe")), "row", "left")
    recipes = tables.write("recipes", recipes.withColumn("recipe", F.coalesce("recipe", F.array().cast("array<bigint>"))))

    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    groups = recipes.groupBy("recipe").agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
    grouped = recipes.join(groups, "recipe")
    return grouped.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies: of equal texts the row with the smallest id stays."""
    kept = group_exact_copies(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_sha"))
    same = F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.sha2(normalized(F.col(text_col)), 256) == F.col("_kept_sha"))
    first = Window.partitionBy("_kept_id", "_kept_sha").orderBy(F.lit(1))  # of repeated rows
    return docs.join(kept, same).withColumn("_nth", F.row_number().over(first)).where("_nth = 1").select(docs.columns)
