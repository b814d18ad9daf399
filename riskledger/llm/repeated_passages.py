"""Removing long passages that occur more than once, by distributed prefix doubling.

A byte goes when some ``length``-byte string over it also starts anywhere else.
Suffixes are ranked as prefix doubling ranks them: Spark groups and sorts
pairs (rank of one part, rank of the part that goes on from it) at growing
lengths, strings whose pair is unique leave, and ranking ends at ``length``.

Ranking every byte position from the start would shuffle many times the
input, so positions join by need:

1. The windows (``length``-byte strings) that share an anchor stand for each
   other.  A window's anchor is the place of the smallest hash in its middle,
   so equal windows have their anchors alike.  About one position in a hundred
   is an anchor.  The bytes that all windows of an anchor share are the first
   part, the bytes that any of them covers the second.
2. If the first part is unique, so is every window there.  If the pair repeats,
   so does every window.  Where the first part goes on in different ways, the
   windows are split into groups of 16 and ranked again, one copy for each way.
3. What is still undecided are windows at the edges of repeats.  They are
   ranked one by one, by the pair of their halves.

Ranks are 64-bit hashes, 128 bits to a pair.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.key_filter import keep_possible_rows
from riskledger.llm.storage import SharedTables

GRAM = 16  # bytes hashed to choose anchors
GROUP = 16  # windows ranked together in the second step
ITEMS = "doc long, anchor int, low int, high int, part long, whole long"
SPANS = "array<struct<start:int,stop:int>>"
OPEN = "array<struct<anchor:int,low:int,high:int>>"


def rank(text: bytes, seed: int = 0) -> int:
    """The rank of a string: a signed 64-bit hash."""
    value = xxhash.xxh3_64_intdigest(text, seed)
    return value - (1 << 64) if value >> 63 else value


def gram_hashes(text: bytes) -> np.ndarray:
    """A mixed hash of the ``GRAM`` bytes at each position."""
    data = np.frombuffer(text, np.uint8)
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
    mixed = (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def window_anchors(text: bytes, length: int) -> np.ndarray:
    """For each window, the leftmost place of the smallest hash in its middle half."""
    margin = length // 4
    choices = length - 2 * margin - GRAM + 1
    hashes = gram_hashes(text)
    best, span = np.arange(len(hashes)), 1
    while True:  # the smallest of 1, 2, 4, ... hashes from each place on
        step = min(span, choices - span)
        if step <= 0:
            break
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        span += step
    return best[margin : margin + len(text) - length + 1]


def first_items(doc: int, text: bytes, length: int) -> Iterator[tuple]:
    """One item for each run of windows with the same anchor."""
    if len(text) < length:
        return
    anchors = window_anchors(text, length)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    stops = np.append(starts[1:], len(anchors))
    low, high = length // 4, length - length // 4 - GRAM + 1  # offsets that an anchor can have in its window
    for anchor, start, stop in zip(anchors[starts].tolist(), starts.tolist(), stops.tolist(), strict=True):
        part = text[anchor - low : anchor - high + 1 + length]
        yield doc, anchor, anchor - stop + 1, anchor - start + 1, rank(part), rank(text[start : stop - 1 + length], anchor - start)


def group_items(doc: int, text: bytes, length: int, undecided: Iterable[dict]) -> Iterator[tuple]:
    """The undecided runs, split where the offset of the anchor in the window passes a multiple of ``GROUP``."""
    for run in undecided:
        anchor = run["anchor"]
        for block in range(run["low"] // GROUP, (run["high"] - 1) // GROUP + 1):
            low, high = max(run["low"], block * GROUP), min(run["high"], (block + 1) * GROUP)
            part = text[anchor - block * GROUP : anchor - (block + 1) * GROUP + 1 + length]
            yield doc, anchor, low, high, rank(part, block), rank(text[anchor - high + 1 : anchor - low + length], high)


def window_items(doc: int, text: bytes, length: int, undecided: Iterable[dict]) -> Iterator[tuple]:
    """Each undecided window by itself, as the pair of its halves."""
    for run in undecided:
        for offset in range(run["low"], run["high"]):
            start = run["anchor"] - offset
            yield doc, run["anchor"], offset, offset + 1, rank(text[start : start + length // 2]), rank(text[start + length // 2 : start + length])


def _items(texts: DataFrame, make, length: int) -> DataFrame:
    """Items of every text, made by one of the functions above."""

    def make_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            undecided = batch["undecided"] if "undecided" in batch.schema.names else None
            for i, (doc, text) in enumerate(zip(batch["doc"].to_pylist(), batch["text"], strict=True)):
                found = list(make(doc, text.as_buffer().to_pybytes(), length, *([undecided[i].as_py()] if undecided is not None else [])))
                if found:
                    columns = np.array(found, np.int64).T
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if 0 < k < 4 else pa.int64()) for k, c in enumerate(columns)], names=["doc", "anchor", "low", "high", "part", "whole"])

    return texts.mapInArrow(make_items, ITEMS)


def _decide(items: DataFrame) -> DataFrame:
    """Items whose first part repeats, with ``repeats`` (the pair does) and ``open`` (it must be split).

    Equal pairs are counted before they meet, so a passage that very many
    documents share costs one row from each task.
    """
    place = F.struct("doc", "anchor", "low")
    repeated = items.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part")
    items = keep_possible_rows(items, "part", repeated)
    pairs = items.groupBy("part", "whole").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    parts = pairs.groupBy("part").agg(F.sum("n").alias("in_part"), F.count("*").alias("ways")).where("in_part > 1")
    live = pairs.join(parts, "part").select("part", "whole", (F.col("n") > 1).alias("repeats"), F.when(F.col("ways") > 1, F.col("first")).alias("first"))
    marked = items.join(live, ["part", "whole"])
    return marked.select("doc", "anchor", "low", "high", "repeats", F.coalesce(place == F.col("first"), F.lit(False)).alias("open")).where("repeats OR open")


def _by_doc(marked: DataFrame, length: int) -> DataFrame:
    """Per document: the spans known to repeat and the runs still undecided."""
    span = F.struct((F.col("anchor") - F.col("high") + 1).alias("start"), (F.col("anchor") - F.col("low") + length).alias("stop"))
    run = F.struct("anchor", "low", "high")
    return marked.groupBy("doc").agg(F.collect_list(F.when(F.col("repeats"), span)).alias("spans"), F.collect_list(F.when(F.col("open"), run)).alias("undecided"))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], True)].tolist(), strict=True))


def _cut(found: DataFrame) -> DataFrame:
    """Remove the spans of each text: (doc, removed spans, digest and bytes of the rest)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                text, spans = batch["text"][i].as_buffer().to_pybytes(), [batch[c][i].values for c in ("spans", "edges")]
                bounds = [np.concatenate([s.flatten()[k].to_numpy() for s in spans if s is not None] or [np.empty(0, int)]) for k in (0, 1)]
                removed = merge_spans(*bounds)
                kept = b"".join(text[a:b] for a, b in zip([0, *(s for _, s in removed)], [*(s for s, _ in removed), len(text)], strict=True))
                rows.append({"doc": batch["doc"][i].as_py(), "removed": [{"start": a, "stop": b} for a, b in removed], "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            kind = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc", pa.int64()), ("removed", pa.list_(kind)), ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    return found.mapInArrow(cut, f"doc long, removed {SPANS}, kept_sha256 string, kept binary")


def _doc_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def cut_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with something to remove: (doc, removed, kept_sha256, kept).

    ``doc`` is the hash of a row's id and text, ``removed`` lists the maximal
    removed byte spans and ``kept`` the remaining bytes.  Strings are compared
    within and across documents, never over the border of two; repeated rows
    are repeats of each other.  Texts shorter than ``length`` are left alone.
    """
    if length < 4 * GRAM:
        raise ValueError(f"passages need {4 * GRAM} bytes or more")
    tables = SharedTables(docs.sparkSession, "passages")
    texts = docs.where(F.octet_length(text_col) >= length).select(_doc_key(id_col, text_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    items = tables.write("runs", _items(texts, first_items, length))
    decided = tables.write("decided", _by_doc(_decide(items), length))
    tables.drop("runs")
    held = keep_possible_rows(texts, "doc", decided.select("doc")).join(decided, "doc").dropDuplicates(["doc"])
    held = tables.write("texts", held)
    tables.drop("decided")

    groups = tables.write("groups", _items(held.where("size(undecided) > 0").select("doc", "text", "undecided"), group_items, length))
    grouped = tables.write("grouped", _by_doc(_decide(groups), length))
    tables.drop("groups")
    edges = held.select("doc", "text").join(grouped.where("size(undecided) > 0").select("doc", "undecided"), "doc")
    windows = tables.write("windows", _items(edges, window_items, length))
    single = _by_doc(_decide(windows).where("repeats"), length)
    more = grouped.select("doc", "spans").union(single.select("doc", "spans")).groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("edges"))
    cut = tables.write("cut", _cut(held.select("doc", "text", "spans").join(more, "doc", "left")).where("size(removed) > 0"))
    tables.drop("texts", "grouped", "windows")
    return cut


def _kept_texts(cut: DataFrame) -> DataFrame:
    """``cut`` with ``kept`` as text; characters cut in half go too."""
    kept = [f for f in cut.schema.fields if f.name != "kept"]

    def as_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b.decode("utf-8", errors="ignore") for b in batch["kept"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(texts, pa.string())], names=[*(f.name for f in kept), "kept"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return cut.select(*[f.name for f in kept], "kept").mapInArrow(as_text, f"{schema}, kept string")


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What removing repeated passages leaves of every row: (id, n_bytes, n_removed, n_spans, kept_sha256, text).

    The digest is that of the remaining bytes; ``text`` leaves out characters
    that were cut in half.  A null text counts as empty; null ids and repeated
    rows give a row each.
    """
    cut = cut_passages(docs, length, id_col, text_col)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    found = _kept_texts(cut.select("doc", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256", "kept"))
    text = F.coalesce(text_col, F.lit(""))
    whole = docs.select(F.col(id_col), _doc_key(id_col, text_col).alias("doc"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_sha"), text.alias("_text"))
    joined = whole.join(found, "doc", "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_removed", "n_spans")]
    return joined.select(id_col, "n_bytes", *counts, F.coalesce("kept_sha256", "_sha").alias("kept_sha256"), F.coalesce("kept", "_text").alias("text"))


def without_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; characters cut in half go too."""
    cut = _kept_texts(cut_passages(docs, length, id_col, text_col).select("doc", "kept")).select(F.col("doc").alias("_doc"), F.col("kept").alias("_kept"))
    joined = docs.withColumn("_doc", _doc_key(id_col, text_col)).join(cut, "_doc", "left")
    return joined.withColumn(text_col, F.coalesce("_kept", text_col)).select(docs.columns)
