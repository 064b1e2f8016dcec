"""Helpers for packing vectors into tiles for per-task matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import Batches, unpack_lists


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN component."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def pack_tiles(df: DataFrame, row_id_col: str, tile_rows: int) -> tuple[DataFrame, int]:
    """Return one row per ``tile``, with about ``tile_rows`` ``members`` each, and the tile count.

    ``df`` should be materialized. Rows are assigned to tiles by hashing the unique ``row_id_col``.
    """
    n_tiles = df.count() // tile_rows + 1
    tiles = df.groupBy(F.pmod(F.xxhash64(row_id_col), F.lit(n_tiles)).alias("tile"))
    return tiles.agg(F.collect_list(F.struct(*df.columns)).alias("members")), n_tiles


def unpack_tiles(batches: Batches, *columns: str) -> Iterator[tuple]:
    """Yield the values of ``columns`` for each row, converting struct lists to record batches."""
    for batch in batches:
        for values in zip(*(batch[column] for column in columns)):
            yield tuple(
                (
                    pa.RecordBatch.from_struct_array(value.values)
                    if pa.types.is_list(value.type)
                    else value.as_py()
                )
                for value in values
            )


def as_matrices(*columns: pa.Array) -> list[np.ndarray]:
    """Convert list columns to matrices of equal width, zero-padding shorter vectors."""
    unpacked = [
        (values, np.diff(offsets)) for values, offsets in map(unpack_lists, columns)
    ]
    width = max(lengths.max(initial=1) for _, lengths in unpacked)
    matrices = [
        np.zeros((len(lengths), width), values.dtype) for values, lengths in unpacked
    ]
    for matrix, (values, lengths) in zip(matrices, unpacked):
        matrix[np.arange(width) < lengths[:, None]] = values
    return matrices
