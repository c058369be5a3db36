"""A filter of fixed size over any number of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_filter(hashes: DataFrame, bits: int) -> bytes:
    """A bitmap of ``2**bits`` places with the top bits of every value in the only column of ``hashes`` set.

    Its size does not depend on the data, so it may be broadcast. It can let
    other values through, more of them the more hashes there are, and never
    holds one of ``hashes`` back.
    """

    def mark(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(1 << bits, bool)
        for part in parts:
            marked[part[0].to_numpy().view(np.uint64) >> np.uint64(64 - bits)] = True
        packed = np.packbits(marked)
        places = np.flatnonzero(packed)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(packed[places].astype(np.int32))], ["place", "mask"])

    rows = hashes.mapInArrow(mark, "place long, mask int").groupBy("place").agg(F.bit_or("mask").alias("mask")).toArrow()
    out = np.zeros(1 << (bits - 3), np.uint8)
    out[rows["place"].to_numpy()] = rows["mask"].to_numpy()
    return out.tobytes()


def holds(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``hashes`` a bitmap of ``hash_filter`` lets through."""
    places = hashes >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    marks = np.frombuffer(bitmap, np.uint8)[places >> np.uint64(3)]
    return (marks << (places & np.uint64(7)).astype(np.uint8)) & np.uint8(128) > 0


def in_filter(hashes: DataFrame, bits: int) -> Callable[[str], Column]:
    """A test for columns of 64-bit hashes: false only for values that ``hashes`` does not hold."""
    bitmap = hashes.sparkSession.sparkContext.broadcast(hash_filter(hashes, bits))

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        return pa.array(holds(bitmap.value, values.to_numpy().view(np.uint64)))

    return test
