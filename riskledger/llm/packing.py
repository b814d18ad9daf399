"""Packing tokenized documents into training sequences, shortest pack first.

A document's token ids, followed by an end id, are cut into pieces of at most
one sequence.  The histogram of piece lengths (at most ``max_tokens`` bins) is
all the packing plan needs: lengths are placed longest first, each into the
open packs with the fewest tokens so far, and packs of equal make-up are
counted, not listed.  Pieces then find their place by rank among the pieces
of equal length.
"""

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.storage import SharedTables
from riskledger.llm.vocabulary import Encoder

#: Groups that share the ranking of one length, so that a very common length isn't one task's work.
RANK_GROUPS = 256


@dataclass(frozen=True)
class Pattern:
    """``copies`` packs of equal make-up; ``slots`` holds (length, offset, rank in the first copy) of each piece."""

    copies: int
    total: int = 0
    slots: tuple[tuple[int, int, int], ...] = ()

    def add(self, length: int, rank: int, times: int = 1) -> "Pattern":
        """Every copy takes ``times`` more pieces; ranks run through the copies, then on to the next slot."""
        new = tuple((length, self.total + i * length, rank + i * self.copies) for i in range(times))
        return replace(self, total=self.total + times * length, slots=self.slots + new)

    def split(self, copies: int) -> tuple["Pattern", "Pattern"]:
        """The first ``copies`` packs, and the others."""
        rest = tuple((length, offset, rank + copies) for length, offset, rank in self.slots)
        return replace(self, copies=copies), Pattern(self.copies - copies, self.total, rest)


def shortest_pack_first(histogram: dict[int, int], max_tokens: int) -> list[Pattern]:
    """Plan packs for ``histogram[length]`` pieces of each length, using every piece exactly once.

    Work and memory follow the number of distinct lengths, not of pieces: a
    step fills all copies of a pattern at once or splits one pattern.
    """
    packs: list[tuple[int, int, Pattern]] = []  # a heap by tokens so far
    made = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= max_tokens:
                pattern = heapq.heappop(packs)[2]
                if pattern.copies > left:
                    pattern, rest = pattern.split(left)
                    made += 1
                    heapq.heappush(packs, (rest.total, made, rest))
                times = 1
            else:  # open new packs; pieces of this length share a pack as long as they fit
                times = min(max_tokens // length, left)
                pattern = Pattern(left // times)
            pattern = pattern.add(length, rank, times)
            rank, left = rank + times * pattern.copies, left - times * pattern.copies
            made += 1
            heapq.heappush(packs, (pattern.total, made, pattern))
    return [pattern for _, _, pattern in sorted(packs)]


class Places:
    """Where the piece with a given length and rank goes."""

    RANK_BITS = 48

    def __init__(self, patterns: list[Pattern]):
        firsts = np.cumsum([0, *(p.copies for p in patterns)]).tolist()
        slots = sorted(((length << self.RANK_BITS) + rank, first, offset) for p, first in zip(patterns, firsts, strict=False) for length, offset, rank in p.slots)
        self.keys, self.sequences, self.offsets = np.array(slots, np.int64).reshape(-1, 3).T

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence id and offset of each piece."""
        keys = (lengths << self.RANK_BITS) + ranks
        slot = np.searchsorted(self.keys, keys, side="right") - 1
        return self.sequences[slot] + keys - self.keys[slot], self.offsets[slot]


def cut_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int = 1024, end_id: int = 0, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and cut their ids, ended by ``end_id``, into pieces of at most ``max_tokens``.

    Returns (id, start, length, ids_crc32, doc_tokens) and, with
    ``keep_ids``, the ids themselves.  A null text counts as empty and gives
    one piece that holds the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            pieces: list[np.ndarray] = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start : start + max_tokens]
                    rows.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    pieces += [piece] if keep_ids else []
            table = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch["id"].take(pa.array(table[0])), *(pa.array(c) for c in table[1:])]
            if keep_ids:
                values = pa.array(np.concatenate([*pieces, np.empty(0, "<u4")]).astype(np.int32))
                columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *table[2]]), pa.int32()), values))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(columns)])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; sequences are gapless from 0 and never overfull.

    ``pieces`` needs the id, ``start``, ``length`` and ``ids_crc32`` columns and
    is read twice, so it should be a saved table.  Only the counts of lengths
    (at most ``max_tokens`` x ``RANK_GROUPS`` numbers) reach the driver.
    Repeated rows are packed once each; no rows give no sequences.
    """
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int"))
    counts = np.zeros((max_tokens + 1, RANK_GROUPS), np.int64)
    for length, group, n in grouped.groupBy("length", "_group").count().toLocalIterator():
        counts[length, group] = n
    totals = counts.sum(axis=1)
    plan = shortest_pack_first({length: n for length, n in enumerate(totals.tolist()) if n}, max_tokens)
    shared = pieces.sparkSession.sparkContext.broadcast((Places(plan), counts.cumsum(axis=1) - counts))

    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, before = shared.value
        for batch in batches:
            lengths = batch["length"].to_numpy()
            ranks = before[lengths, batch["_group"].to_numpy()] + batch["_nth"].to_numpy() - 1
            sequences, offsets = places.find(lengths, ranks)
            kept = {n: batch[n] for n in columns}
            yield pa.RecordBatch.from_pydict(kept | {"sequence_id": pa.array(sequences), "offset": pa.array(offsets)})

    in_group = Window.partitionBy("length", "_group").orderBy(id_col, "start", "ids_crc32")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return grouped.withColumn("_nth", F.row_number().over(in_group)).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, max_tokens: int = 1024, end_id: int = 0, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all whole texts into sequences: one row per piece with its place.

    Texts are tokenized once; the pieces are saved in the shared folder and
    planned and placed from there.
    """
    pieces = SharedTables(docs.sparkSession, "packing").write("pieces", cut_pieces(docs, tokenizer_json, max_tokens, end_id, keep_ids, id_col, text_col))
    return pack_pieces(pieces, max_tokens, id_col)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with ``keep_ids``: (sequence_id, ids)."""
    pieces = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    return pieces.select("sequence_id", F.flatten("pieces.ids").alias("ids"))
