"""Idempotent sinks for micro-batches on plain Parquet.

Without a table format that supports ``MERGE``, a keyed table is kept as a
log of batches: every micro-batch writes its rows into its own
``_batch=<id>`` folder (inside the date partition), replacing that folder if
the batch is retried. Readers merge the batches per key with the table's
rule (latest batch, or smallest or largest ordering). A retry or a restart
from the checkpoint therefore never adds a row twice, and a date filter on
the read still prunes folders.

Compaction writes the current rows of a table as a new generation of few, larger
files. Until that generation is complete, readers keep to the one before. Later
batches go to a folder of their own, so a reader lists only what came since.

Where a table format with ``MERGE INTO`` is available, ``upsert`` and ``compact``
are the methods to replace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


def _written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``; ``None`` before its first row. Any other failure to read it is raised."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as failure:
        if failure.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _both(one: DataFrame | None, other: DataFrame | None) -> DataFrame | None:
    """The rows of two tables with the same columns, of which either may not exist yet."""
    if one is None or other is None:
        return other if one is None else one
    return one.unionByName(other)


class KeyedTable:
    """A table keyed by ``keys``, optionally partitioned by one date column.

    ``order`` names the columns that pick the surviving row of a key; the
    batch id is appended as the last tie-breaker. ``keep="max"`` keeps the
    largest ordering, ``"min"`` the smallest. With no ``order`` the latest
    batch wins. ``live`` is a condition on a key's surviving row: compaction
    drops the key if it is false.

    Folders below ``path``: ``changes/G`` holds what batches wrote since
    generation G, ``current/G-B`` the current rows up to batch B.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 partition_by: str | None = None, order: Sequence[Column | str] = (),
                 keep: str = "max", live: str | None = None):
        if keep not in ("max", "min"):
            raise ValueError("keep must be 'max' or 'min'")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = partition_by
        self.order = [F.col(o) if isinstance(o, str) else o for o in order]
        self.keep = keep
        self.live = live

    def _generation(self) -> tuple[int, int]:
        """The newest complete generation and the last batch in it; (0, -1) before the first compaction."""
        marks = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/current/*/_SUCCESS")
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
        names = [status.getPath().getParent().getName().split("-") for status in found]
        return max(((int(g), int(b)) for g, b in names), default=(0, -1))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows; rerunning the same batch replaces them."""
        parts = ([self.partition_by] if self.partition_by else []) + [BATCH_COLUMN]
        (rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(f"{self.path}/changes/{self._generation()[0]}"))

    def _current(self) -> DataFrame | None:
        generation, through = self._generation()
        return _written(self.spark, f"{self.path}/current/{generation}-{through}") if generation else None

    def changes(self) -> DataFrame | None:
        """What batches wrote since the last compaction, unmerged; ``None`` if nothing."""
        generation, through = self._generation()
        since = _written(self.spark, f"{self.path}/changes/{generation}")
        # A job that was writing during the compaction still used the folder before.
        before = _written(self.spark, f"{self.path}/changes/{generation - 1}") if generation else None
        if before is not None:
            before = before.where(F.col(BATCH_COLUMN) > through)
        return _both(since, before)

    def raw(self) -> DataFrame | None:
        """All stored rows, unmerged; ``None`` before the first write."""
        return _both(self._current(), self.changes())

    def merge(self, stored: DataFrame, with_batch: bool = False) -> DataFrame:
        """One row per key by the table's rule, on request with the batch that wrote it."""
        fields = [c for c in stored.columns if c not in self.keys and (with_batch or c != BATCH_COLUMN)]
        batch = F.col(BATCH_COLUMN) if self.keep == "max" else -F.col(BATCH_COLUMN)
        packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(self.order)],
                          batch.alias("_ob"), *[F.col(f).alias(f) for f in fields])
        agg = F.max(packed) if self.keep == "max" else F.min(packed)
        best = stored.groupBy(*self.keys).agg(agg.alias("_best"))
        return best.select(*self.keys, *[F.col(f"_best.{f}").alias(f) for f in fields])

    def read(self) -> DataFrame | None:
        stored = self.raw()
        return None if stored is None else self.merge(stored)

    def read_dates(self, *dates: str) -> DataFrame | None:
        """The rows of some dates, reading only their folders of the compacted table.

        A key may have moved to another date since. So, unless the date is part of
        the key, all changes since the last compaction are looked at too, and the
        compacted rows of keys that have a change on these dates.
        """
        wanted = F.col(self.partition_by).isin(*[F.lit(d).cast("date") for d in dates])
        if self.partition_by in self.keys:
            stored = self.raw()
            return None if stored is None else self.merge(stored.where(wanted))
        current, changes = self._current(), self.changes()
        if current is not None and changes is not None:
            moved = current.where(~wanted).join(changes.where(wanted).select(*self.keys), self.keys, "left_semi")
            current = _both(current.where(wanted), moved)
        elif current is not None:
            current = current.where(wanted)
        stored = _both(current, changes)
        return None if stored is None else self.merge(stored).where(wanted)

    def compact(self) -> None:
        """Store the current rows as few files, without replaced and withdrawn ones.

        An interrupted run leaves an incomplete generation, which readers ignore and
        the next run writes again. Without changes since the last run, nothing is
        written. Folders of older generations are no longer read; the library
        leaves them to the storage's own clean-up.
        """
        changes = self.changes()
        last = None if changes is None else changes.agg(F.max(BATCH_COLUMN)).first()[0]
        if last is None:
            return
        generation, through = self._generation()
        rows = self.merge(self.raw().where(F.col(BATCH_COLUMN) <= max(last, through)), with_batch=True)
        if self.live:
            rows = rows.where(self.live)
        if self.partition_by:
            # Few files for each date; adaptive execution gives a large date several.
            writer = rows.hint("rebalance", F.col(self.partition_by)).write.partitionBy(self.partition_by)
        else:
            writer = rows.hint("rebalance").write
        writer.mode("overwrite").parquet(f"{self.path}/current/{generation + 1}-{max(last, through)}")

    def snapshot(self, target: str, dates: Sequence[str] = ()) -> DataFrame | None:
        """Write the merged rows to ``target`` as a plain date-partitioned table.

        Readers of the snapshot pay no merge. Only the given dates (or all
        dates) are rewritten, with dynamic partition overwrite, so a nightly
        snapshot of yesterday leaves older dates alone. Nothing in the batch
        log is removed.
        """
        merged = self.read()
        if merged is None:
            return None
        if dates and self.partition_by:
            merged = merged.where(F.col(self.partition_by).isin(*[F.lit(d).cast("date") for d in dates]))
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target).select(*merged.columns)


class BatchLog:
    """An append-only table of micro-batch outputs (rejects, metrics, feeds).

    Each batch owns its ``_batch`` folder, so a retried batch replaces its
    own rows instead of adding them again.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.fmt = fmt

    def append(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, BATCH_COLUMN).format(self.fmt).save(self.path))

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows of all earlier batches; ``None`` before the first write."""
        stored = _written(self.spark, self.path, self.fmt)
        return None if stored is None else stored.where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)

    def batch(self, batch_id: int) -> DataFrame | None:
        """Rows of one batch; ``None`` before the first write."""
        stored = _written(self.spark, self.path, self.fmt)
        return None if stored is None else stored.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def read(self) -> DataFrame | None:
        stored = _written(self.spark, self.path, self.fmt)
        return None if stored is None else stored.drop(BATCH_COLUMN)
