"""Byte-level BPE encoding and decoding with a two-tier lookup.

Tier one: a minimal perfect hash over the vocabulary resolves every pre-token
that is itself an entry, without merging.  Tier two: the remaining pre-tokens
are merged by rank over a doubly linked list of their bytes, with a heap of
the possible merges.  Each distinct pre-token is resolved once and
remembered; ids of a document are the joined ids of its pre-tokens.
"""

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.pretokens import split_pretokens, text_blocks

#: Memory in bytes that a worker gives to resolved pre-tokens before it forgets them all.
REMEMBERED_BYTES = 96 << 20
#: Rows encoded before they are passed on.
ROWS_AT_ONCE = 500
#: What an entry takes beside its text and ids.
ENTRY_BYTES = 160


def read_ranks(rank_file: str) -> list[bytes]:
    """Token bytes in rank order from the text of a rank file (base64 token, space, rank per line)."""
    pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """A minimal perfect hash from token bytes to rank: one slot per token, one probe per lookup.

    Tokens fall into small buckets by one part of their hash.  Buckets of
    several tokens, largest first, get the smallest displacement that sends
    their tokens to free slots; a token alone in its bucket gets a free slot
    directly, kept as a negative displacement.  A probe then compares the
    stored token, so strings outside the vocabulary are recognised.
    """

    BUCKET = 4
    TRIES = np.arange(64, dtype=np.uint64)[:, None]

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.size = tokens, len(tokens)
        self.buckets = max(1, self.size // self.BUCKET)
        hashes = self._hashes(tokens)
        bucket = self._buckets_of(hashes)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        sizes = np.diff(bounds)
        self.displacement = np.zeros(self.buckets, np.int64)
        self.rank_at = np.full(self.size, -1, np.int64)
        for b in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            members, first = order[bounds[b] : bounds[b + 1]], 0
            while True:
                slots = self._slots(hashes[members], self.TRIES + np.uint64(first))
                fits = (self.rank_at[slots] < 0).all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                first += len(self.TRIES)
            self.displacement[b] = first + fits.argmax()
            self.rank_at[slots[fits.argmax()]] = members
        alone, free = np.flatnonzero(sizes == 1), np.flatnonzero(self.rank_at < 0)
        self.displacement[alone] = -1 - free
        self.rank_at[free] = order[bounds[alone]]

    @staticmethod
    def _hashes(strings: list[bytes]) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(s) for s in strings), np.uint64, len(strings))

    def _buckets_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(40)) % np.uint64(self.buckets)).astype(np.int64)

    def _slots(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (displacement * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def find(self, strings: list[bytes]) -> list[int]:
        """The rank of each string, or -1 where it is no token."""
        if not self.size or not strings:
            return [-1] * len(strings)
        hashes = self._hashes(strings)
        moved = self.displacement[self._buckets_of(hashes)]
        slots = np.where(moved < 0, -1 - moved, self._slots(hashes, moved.astype(np.uint64)))
        ranks = self.rank_at[slots].tolist()
        return [r if self.tokens[r] == s else -1 for r, s in zip(ranks, strings, strict=True)]


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of ``word``, lowest rank first and leftmost among equals, into token ids."""
    n, rank_of = len(word), ranks.get
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        right = end[left]
        if not right or right >= n or end[right] != stop:
            continue  # one of its parts has changed since
        end[left], end[right] = stop, 0
        if stop < n:
            before[stop] = left
            if (rank := rank_of(word[left : end[stop]])) is not None:
                heapq.heappush(heap, (rank, left, end[stop]))
        if (first := before[left]) >= 0 and (rank := rank_of(word[first:stop])) is not None:
            heapq.heappush(heap, (rank, first, stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class ByteBpe:
    """Encodes whole texts to token ids."""

    def __init__(self, tokens: list[bytes], whole: PerfectHash):
        self.whole = whole
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _resolve(self, pretokens: list[str]) -> None:
        new = set(pretokens).difference(self.known)
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes, new = 0, set(pretokens)
        new = list(new)
        encoded = [s.encode() for s in new]
        for string, word, rank in zip(new, encoded, self.whole.find(encoded), strict=True):
            ids = [rank] if rank >= 0 else merge_bytes(word, self.ranks)
            self.known[string] = array("i", ids).tobytes()
            self.known_bytes += ENTRY_BYTES + len(word) + 4 * len(ids)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as consecutive 32-bit integers."""
        parts = []
        for block in text_blocks(text):
            pretokens = split_pretokens(block)
            self._resolve(pretokens)
            parts.append(b"".join(map(self.known.__getitem__, pretokens)))
        return b"".join(parts)


_ENCODERS: dict[str, ByteBpe] = {}


def worker_encoder(name: str, shared: Broadcast) -> ByteBpe:
    """The encoder of this worker process, which later tasks find with the pre-tokens it has resolved."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = ByteBpe(*shared.value)
    return _ENCODERS[name]


def _decoded(ids: pa.ListArray, tokens: np.ndarray) -> pa.Array:
    """The bytes that each row's ids stand for; null for null."""
    values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    rows = zip(offsets[:-1], offsets[1:], ids.is_valid().to_pylist(), strict=True)
    return pa.array([b"".join(tokens[values[a:b]].tolist()) if ok else None for a, b, ok in rows], pa.binary())


def _token_array(tokens: list[bytes]) -> np.ndarray:
    return np.array([*tokens, b""], object)[:-1]


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every whole text: (id, ids array<int>), with ``decode`` also the bytes they decode to.

    ``rank_file`` is the content of a rank file.  Special tokens are not
    known here: their strings are ordinary text.  A null or empty text has no
    ids; repeated rows and null ids give a row each.
    """
    tokens, name = read_ranks(rank_file), hashlib.sha256(rank_file.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast((tokens, PerfectHash(tokens)))  # bounded by the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_encoder(name, shared)
        table = _token_array(bpe.whole.tokens) if decode else None
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                encoded = [bpe.encode(t.as_py()) if t.is_valid else b"" for t in batch["text"]]
                offsets = np.cumsum([0, *map(len, encoded)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                columns = {"id": batch["id"], "ids": ids} | ({"decoded": _decoded(ids, table)} if decode else {})
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>" + (", decoded binary" if decode else "")).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_file: str, ids_col: str = "ids", output_col: str = "decoded") -> DataFrame:
    """Add the decoded bytes of each row's token ids; null ids decode to null."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_array(shared.value)
        for batch in batches:
            columns = {n: batch[n] for n in batch.schema.names if n != output_col} | {output_col: _decoded(batch[ids_col], tokens)}
            yield pa.RecordBatch.from_pydict(columns)

    kept = [f for f in encoded.schema.fields if f.name != output_col]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return encoded.select(*[f"`{f.name}`" for f in kept]).mapInArrow(decode, f"{schema}, `{output_col}` binary")
