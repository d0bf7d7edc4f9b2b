"""Vectors of a table as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the larger one on a tie; 0 without vectors."""
    lengths = vectors.groupBy(F.size(column).alias("width")).count().where("width > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    return most["width"] if most else 0


def finite_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors of ``width`` finite numbers, and these vectors as doubles."""
    places = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), width), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(places)).flatten().cast(pa.float64())
    matrix = values.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(len(places), width)
    finite = np.isfinite(matrix).all(axis=1)
    return places[finite], matrix[finite]
