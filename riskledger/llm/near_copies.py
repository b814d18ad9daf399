"""Near-duplicate documents by SimHash over word shingles.

Fingerprints are compared through an inverted index on byte positions.  Two
64-bit fingerprints that differ in at most ``d`` bits share at least ``8 - d``
of their eight bytes in place.  An index entry is a set of three positions
with the bytes there; the sets are chosen so that any pair sharing five bytes
meets in at least one of them.  For each pair that meets, the shared bytes are
tallied, pairs below the guaranteed minimum are dropped, and the rest are
verified bit by bit.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.components import connected_components
from riskledger.llm.storage import SharedTables

TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Of any five byte positions, three lie in one half of the eight: the triples within the halves meet every pair.
POSITION_SETS = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]

#: Shingles hashed at once, which bounds the memory of a very long text.
BLOCK_SHINGLES = 1 << 18


def simhash(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if set in over half of the shingle hashes.

    Words are split at ASCII white space after lower-casing A-Z; repeated
    shingles vote each time.  A text of fewer words has one shingle, a text
    without words the fingerprint zero.
    """
    words = text.encode().translate(TO_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK_SHINGLES):
        block = words[start : min(start + BLOCK_SHINGLES, n) + shingle_words - 1]
        shingles = zip(*(block[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [block]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def add_simhash(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every whole text as a signed 64-bit number: (id, fingerprint); null counts as empty."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t or "", shingle_words) for t in batch["text"].to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(hash_texts, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long").withColumnRenamed("id", id_col)


def _zero_bytes(bits: Column) -> Column:
    """How many of the eight bytes are zero."""
    filled = bits
    for shift in (4, 2, 1):  # gathers each byte's bits in its lowest one
        filled = filled.bitwiseOR(F.shiftrightunsigned(filled, shift))
    return F.lit(8) - F.bit_count(filled.bitwiseAND(F.lit(0x0101010101010101)))


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >= 1 << 63 else value


def near_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints at most ``max_bits`` (3 or fewer) apart, once each: (node, other).

    A pair that meets in several index entries is taken from the first.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees to find pairs of at most 3 differing bits")
    masks = [_mask(p) for p in POSITION_SETS]
    entries = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("entry", "bytes")
    index = fingerprints.select("fingerprint").distinct().select("fingerprint", entries)
    left, right = index.withColumnRenamed("fingerprint", "node"), index.withColumnRenamed("fingerprint", "other")
    differing = F.col("node").bitwiseXOR(F.col("other"))
    first = F.lit(None).cast("int")
    for entry, mask in reversed(list(enumerate(masks))):
        first = F.when(differing.bitwiseAND(F.lit(mask)) == 0, F.lit(entry)).otherwise(first)
    enough_bytes = _zero_bytes(differing) >= 8 - max_bits
    return (
        left.alias("a").join(right.alias("b"), (F.col("a.entry") == F.col("b.entry")) & (F.col("a.bytes") == F.col("b.bytes")) & (F.col("node") < F.col("other")) & enough_bytes & (F.bit_count(differing) <= max_bits) & (F.col("a.entry") == first))
        .select("node", "other")
    )


def group_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every row: (id, fingerprint, component_id).

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_bits`` apart; copies share their fingerprint
    and are never paired up.  Texts without words have the fingerprint zero
    and are linked like any other.  Repeated rows and null ids give a row each.
    """
    tables = SharedTables(docs.sparkSession, "near-copies")
    prints = tables.write("fingerprints", add_simhash(docs, shingle_words, id_col, text_col))
    distinct = tables.write("distinct", prints.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")))
    components = connected_components(near_pairs(distinct, max_bits), tables)
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, that with the smallest id; null ids sort last.

    Rows are saved with a number of their own, which tells them apart where
    ids are missing or repeated.
    """
    rows = SharedTables(docs.sparkSession, "near-copy-rows").write("rows", docs.withColumn("_row", F.monotonically_increasing_id()))
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    groups = group_near_copies(rows.select(order.alias("_order"), text_col), shingle_words, max_bits, "_order", text_col)
    kept = groups.where("_order.row = component_id.row").select(F.col("_order.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)
