"""Intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglake.operators.store import delete_tree
from loglake.session import scratch_dir

#: For each open ``temporary_tables``, the folders of the tables saved in it.
_open: list[list[str]] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """df as a table in the session's checkpoint folder: computed once, and still there when an executor is lost."""
    path = scratch_dir(df.sparkSession, name)
    for folders in _open[-1:]:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are saved in here at its end. What is still needed must be written elsewhere by then."""
    _open.append([])
    try:
        yield
    finally:
        for path in _open.pop():
            delete_tree(spark, path)


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as a column of lists, one for each row."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).reshape(-1)))


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers as Spark's bigint holds them."""
    return np.ascontiguousarray(values).view(np.int64)


def blobs(values: Iterable[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())
