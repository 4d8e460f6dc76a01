"""Helpers to compute one column from others in Python, batch by batch, inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

ROWS_AT_ONCE = 512
#: Size of a bitmap of keys; its table has at most a 64th as many rows.
FILTER_BITS = 2**26
#: For functions that keep to Arrow, which need far less memory a row.
ROWS_AS_ARRAY = 1024


class Remembered(dict):
    """Answers of a function by its argument, computed when first asked for.

    At most ``limit`` answers are kept. When half of them are new, the older half
    is given up except for what is asked for again, so frequent arguments stay and
    rare ones don't fill a worker's memory.
    """

    def __init__(self, function: Callable, limit: int, longest: int | None = None):
        self._function, self._half, self._longest, self._older = function, max(1, limit // 2), longest, {}

    def __missing__(self, key):
        answer = self._older.pop(key, None)
        if answer is None:
            answer = self._function(key)
        if self._longest is None or len(key) <= self._longest:
            if len(self) >= self._half:
                self._older = dict(self)
                self.clear()
            self[key] = answer
        return answer


def workers_import_library(df: DataFrame) -> DataFrame:
    """``df``; Python workers that see the driver's files will find this library where the driver does.

    Elsewhere it must be installed or sent with ``--py-files``.
    """
    root, environment = str(Path(__file__).resolve().parents[2]), df.sparkSession.sparkContext.environment
    if root not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [environment.get("PYTHONPATH"), root]))
    return df


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def passed_through(df: DataFrame, schema: T.StructType, run: Callable) -> DataFrame:
    """What ``run`` makes of the record batches of ``df``.

    If ``df`` itself is such a result, the same worker does both steps, one small
    batch after the other. Otherwise each step would hold a worker and a copy of the rows.
    """
    source, before = vars(df).get("passed_through_", (df, None))
    both = run if before is None else lambda batches: run(before(batches))
    result = workers_import_library(source).mapInArrow(both, schema)
    result.passed_through_ = source, both
    return result


def with_computed(df: DataFrame, name: str, kind: T.DataType, inputs: list[str], compute: Callable) -> DataFrame:
    """``df`` with the column ``name`` appended.

    ``compute`` gets a list of values for each column in ``inputs`` and returns
    as many values of type ``kind`` (a list or an Arrow array). It sees at most
    ``ROWS_AT_ONCE`` rows per call and keeps nothing between them, so a task's
    memory follows its longest rows and a lost task can simply run again.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])
    at, names, arrow_kind = [df.columns.index(c) for c in inputs], schema.names, to_arrow_type(kind)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = compute(*(part.column(i).to_pylist() for i in at))
                if not isinstance(values, pa.Array):
                    values = pa.array(values, arrow_kind)
                yield pa.RecordBatch.from_arrays([*part.columns, values], names)

    return passed_through(df, schema, run)


def joined_bytes(parts: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """For each list of ids, the entries of ``parts`` at these places in one piece; null lists give no bytes."""
    rows = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    taken = parts.take(ids.flatten())
    if not len(taken):
        return pa.array([b""] * len(ids), pa.binary())
    places = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset :][rows]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places), taken.buffers()[2]])


def share_of(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of ``key``.

    The choice needs no shuffle and is the same on every run.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * rows / total))


def likely_among(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``rows`` whose ``columns`` are in ``keys`` and some others, found without a shuffle of ``rows``.

    The keys' hashes set bits of a bitmap of ``FILTER_BITS``, which bounds what is broadcast.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6).alias("word_"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit_")
    marks = keys.select(word, bit).groupBy("word_").agg(F.expr("bit_or(shiftleft(1L, bit_))").alias("marks_"))
    return rows.select("*", word, bit).join(F.broadcast(marks), "word_").filter(F.getbit("marks_", F.col("bit_")) == 1).select(rows.columns)


def key_remainder(key: str | Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of a key written as text: splits rows into folds that never change."""
    return F.pmod(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")), F.lit(divisor))


def with_array(df: DataFrame, name: str, kind: T.DataType, source: str, compute: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """As ``with_computed``, for functions that take one column as an Arrow array and return another."""
    schema, at = T.StructType([*df.schema.fields, T.StructField(name, kind)]), df.columns.index(source)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AS_ARRAY):
                part = batch.slice(start, ROWS_AS_ARRAY)
                yield pa.RecordBatch.from_arrays([*part.columns, compute(part.column(at))], schema.names)

    return passed_through(df, schema, run)
