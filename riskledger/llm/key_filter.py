"""A filter of fixed size that spares a large table's other rows a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter is a bitmap of 8 MB whatever the number of keys; once it fills up it merely passes more rows.
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15  # of each row that bitmap_construct_agg makes


def keep_possible_rows(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` is no key; every row with a key stays.

    ``column`` and the only column of ``keys`` hold 64-bit hashes.  A join that
    follows decides exactly.
    """
    slot = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS)) + 1  # Spark numbers bits and bitmaps from 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for bucket, bits in parts.toLocalIterator():
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch[column].to_numpy() % FILTER_BITS
            yield batch.filter(pa.array((shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))

    return rows.mapInArrow(keep, rows.schema)
