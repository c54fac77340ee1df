"""Stored tables that every batch of a stream adds to.

A batch writes what it adds to a folder of its own, so writes grow with the
changes and not with the table. Every few batches all folders so far are merged
into one, which bounds what a reader has to merge. A batch that runs again after
a stop replaces its own folders with the same rows, so the table comes out the
same wherever a run was stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kestrel.streaming.jobs import hadoop_path, start

#: Batches between two merges of all folders.
MERGE_EVERY = 16


class MergedTable:
    """A table under ``path`` whose rows of one key are merged, whatever batch or run they come from.

    ``rows`` is the schema of a batch. ``merge`` turns its rows into one for each
    key, and also merges such rows again: sums of sums, or the greatest of the greatest.
    """

    def __init__(self, spark: SparkSession, path: str, rows: StructType, merge: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.path, self.merge = spark, path, merge
        self.schema = merge(spark.createDataFrame([], rows)).schema
        self.written: list[tuple[int, str]] = []

    def _folders(self, last: int | None) -> tuple[int, list[str]]:
        """The newest merged folder before batch ``last`` (its number, or -1), and all folders that make up the table."""
        folder, fs = hadoop_path(self.spark, self.path)
        found: dict[str, list[int]] = {"merged": [], "batch": []}
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            kind, _, number = status.getPath().getName().partition("=")
            if kind in found and fs.exists(hadoop_path(self.spark, f"{self.path}/{kind}={number}/_SUCCESS")[0]):
                found[kind].append(int(number))
        merged = max((n for n in found["merged"] if last is None or n < last), default=-1)
        later = [f"batch={n}" for n in sorted(found["batch"]) if n > merged and (last is None or n <= last)]
        return merged, [os.path.join(self.path, name) for name in ([f"merged={merged}"] if merged >= 0 else []) + later]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*folders))

    def rows(self) -> DataFrame:
        """The table as of the last finished batch."""
        return self._read(self._folders(None)[1])

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the rows of one batch into the table."""
        self._write(self.merge(batch), batch_id, "batch")
        if (batch_id + 1) % MERGE_EVERY == 0:
            before, folders = self._folders(batch_id)
            self._write(self._read(folders), batch_id, "merged")
            # What this run wrote up to the merge before is read by nobody any more.
            for number, path in [w for w in self.written if w[0] <= before and w[1] != f"{self.path}/merged={before}"]:
                old, fs = hadoop_path(self.spark, path)
                fs.delete(old, True)
                self.written.remove((number, path))

    def _write(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        path = f"{self.path}/{kind}={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        self.written.append((batch_id, path))


def run_merges(stream: DataFrame, table: MergedTable, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Merge a stream into a stored table, batch by batch."""
    return start(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.add), every)
