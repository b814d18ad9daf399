"""Hard negatives for contrastive training, from exact integer scores.

Anchors are scored against all vectors by multiplying tiles of integers with
Strassen's recursion.  Each tile gives every anchor its best few rows; such
short lists merge by keeping the best again, first inside a task and then over
all.  One pass finds the positives of each anchor, a second one the rows of
other labels whose score lies in the window below a positive's.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.storage import SharedTables

#: Rows in a tile: anchors on one side, candidates on the other.
TILE_ANCHORS, TILE_ROWS = 512, 1024

#: Matrices with a side of at most this are multiplied directly.
SMALLEST = 32

#: Stands for "no score"; lower than any that counts.
NONE = np.iinfo(np.int64).min

TILE = "ids binary, labels binary, vectors binary, positives binary, positive_scores binary"


def multiply_directly(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices, in doubles where these hold every partial sum exactly."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * a.shape[1] < 2.0**53:
        return (x @ y).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices from seven products of their quarters.

    Odd sides are padded with zeros.  Sums wrap around as 64-bit integers do,
    so every result that fits in 64 bits is right whatever comes in between.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= SMALLEST:
        return multiply_directly(a, b)
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return strassen(a, b)[:rows, :columns]
    r, i, c = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6, p7 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def best_columns(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` highest entries of each row as (rows, columns), the leftmost first among equals; spoils ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        columns = scores[rows].argmax(axis=1)
        found = scores[rows, columns] != NONE
        rows, columns = rows[found], columns[found]
        if not len(rows):
            return
        yield rows, columns
        scores[rows, columns] = NONE


def usable_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with integer components; rows that lack something take no part, rows that share an id count once."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & whole)
    numbers = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), numbers.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def _matrix(lists: pa.Array, width: int | None = None, fill: int = 0) -> np.ndarray:
    """Lists of integers as the rows of a matrix, filled up to ``width`` or the longest."""
    lengths = lists.value_lengths().to_numpy()
    width = width if width is not None else int(lengths.max(initial=0))
    matrix = np.full((len(lists), width), fill, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into tiles of at most ``size``, in the order of their ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                columns = [part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"]), _matrix(part["positives"]), _matrix(part["positive_scores"], fill=NONE)]
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in columns], names=[f.split()[0] for f in TILE.split(", ")])

    wanted = [c if c in rows.columns else F.array().cast("array<bigint>").alias(c) for c in ("positives", "positive_scores")]
    return rows.select("id", "label", "vector", *wanted).mapInArrow(pack, TILE)


class _Tile:
    """The arrays of one side of a pair of tiles."""

    def __init__(self, batch: pa.RecordBatch, row: int, prefix: str):
        read = {f.split()[0]: np.frombuffer(batch[prefix + f.split()[0]][row].as_buffer(), np.int64) for f in TILE.split(", ")}
        self.ids, self.labels = read["ids"], read["labels"]
        self.vectors, self.positives, self.positive_scores = (read[c].reshape(len(self.ids), -1) for c in ("vectors", "positives", "positive_scores"))


def tile_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors and rows; shorter vectors count as padded with zeros."""
    width = max(anchors.shape[1], rows.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, rows))
    return strassen(a, b.T)


def _positive_lists(anchors: _Tile, rows: _Tile, k: int, least_percent: int) -> Iterator[tuple]:
    allowed = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
    scores = tile_scores(anchors.vectors, rows.vectors)
    left = np.where(allowed, scores, NONE)
    for a, r in best_columns(left, k):
        yield anchors.ids[a], rows.ids[r], scores[a, r], rows.ids[r], scores[a, r]


def _window_lists(anchors: _Tile, rows: _Tile, k: int, least_percent: int) -> Iterator[tuple]:
    scores = tile_scores(anchors.vectors, rows.vectors)
    others = np.where(anchors.labels[:, None] != rows.labels, scores, NONE)
    for positives, highest in zip(anchors.positives.T, anchors.positive_scores.T, strict=True):
        lowest = -((-highest * least_percent) // 100)  # rounded up
        fits = (others <= highest[:, None]) & (others >= lowest[:, None]) & (highest != NONE)[:, None]
        some = np.flatnonzero(fits.any(axis=1))
        for a, r in best_columns(np.where(fits[some], others[some], NONE), k):
            a = some[a]
            yield anchors.ids[a], positives[a], highest[a], rows.ids[r], scores[a, r]


def _best(anchors: DataFrame, tiles: DataFrame, lists, k: int, least_percent: int = 0) -> DataFrame:
    """The best ``k`` rows of every list that ``lists`` makes of pairs of tiles."""
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for columns in lists(_Tile(batch, i, "a_"), _Tile(batch, i, ""), k, least_percent):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    # The anchors are a stated query set: each block of them meets each tile of all rows once.
    spread = tiles.repartition(int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = spread.crossJoin(anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns]))
    found = pairs.mapInArrow(score, ", ".join(f"{n} long" for n in names))
    owner = ["anchor_id"] if lists is _positive_lists else ["anchor_id", "positive_id"]
    order = Window.partitionBy(*owner).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, k: int = 5, least_percent: int = 80, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``k`` best positives, the ``k`` hardest negatives.

    Components become ``floor(scale * x)``; a score is the integer inner
    product.  Positives are other rows of the anchor's label, negatives rows of
    other labels that score at most as high as the positive and at least
    ``least_percent`` of it.  Higher scores come first, ties by smaller id.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score); fewer rows where fewer fit.

    ``is_anchor`` is a condition on the column ``id``.  Rows with a null id,
    label or vector, or a null or non-finite component, take no part.  Rows
    that share an id count as one, the lowest by label and components.  Shorter
    vectors count as padded with zeros.  Scores must fit in 64 bits.
    """
    tables = SharedTables(vectors.sparkSession, "hard-negatives")
    rows = tables.write("rows", usable_vectors(vectors, scale, id_col, vector_col, label_col))
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // TILE_ANCHORS))
    tiles = tables.write("tiles", _tiles(rows, TILE_ROWS))
    anchor_tiles = tables.write("anchors", _tiles(anchors.repartition(blocks), TILE_ANCHORS))
    positives = tables.write("positives", _best(anchor_tiles, tiles, _positive_lists, k))

    listed = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))  # k at most
    listed = listed.select(F.col("anchor_id").alias("id"), F.col("found.id").alias("positives"), F.col("found.score").alias("positive_scores"))
    with_positives = tables.write("windows", _tiles(anchors.join(listed, "id").repartition(blocks), TILE_ANCHORS))
    found = tables.write("negatives", _best(with_positives, tiles, _window_lists, k, least_percent))
    tables.drop("rows", "tiles", "anchors", "positives", "windows")
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
