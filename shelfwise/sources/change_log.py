"""A stored table kept as a log of changed rows.

Each write appends only the rows that changed, as a commit of its own; readers resolve the log to the newest
row per key. ``compact`` stores the resolved rows, so that readers skip the changes before them. It can run
at any time beside the one writer, and rows written twice change nothing.

    <folder>/changes/commit-N    rows of one write
    <folder>/whole/<N>/commit-*  all rows as they were after write N
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.changes import newest_per_key
from . import store

VERSION = "version"


@dataclass(frozen=True)
class ChangeLog:
    """``order`` lists the columns that tell which row of a key is newest; the later write decides between equals."""

    spark: SparkSession
    folder: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()

    def _versions(self) -> list[int]:
        return store.finished_commits(self.spark, f"{self.folder}/changes")

    def _whole(self) -> tuple[int, str | None]:
        """Newest finished whole copy and the last write it holds. A table once stored whole is one, too."""
        for name in reversed(store.list_dirs(self.spark, f"{self.folder}/whole")):
            path = store.latest_commit(self.spark, f"{self.folder}/whole/{name}")
            if path:
                return int(name), path
        return 0, store.latest_commit(self.spark, self.folder)

    def append(self, changed: DataFrame) -> int:
        """Store changed rows, at most one per key, and return the number of this write."""
        version = store.next_commit(self.spark, f"{self.folder}/changes")
        rows = changed.select(*self.schema.fieldNames(), F.lit(version).cast("long").alias(VERSION))
        store.commit(rows, f"{self.folder}/changes")
        return version

    def rows(self, after: int | None = None) -> DataFrame:
        """Unresolved rows with their ``version``: those of all writes, or only of the writes after one."""
        upto, whole = self._whole() if after is None else (after, None)
        paths = [f"{self.folder}/changes/commit-{n:012d}" for n in self._versions() if n > upto]
        schema = T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])
        if whole:
            paths.append(whole)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _resolved(self) -> DataFrame:
        payload = [c for c in [*self.schema.fieldNames(), VERSION] if c not in self.keys]
        return newest_per_key(self.rows(), self.keys, [*self.order, VERSION], payload)

    def read(self) -> DataFrame:
        """The newest row per key."""
        return self._resolved().select(*self.schema.fieldNames())

    def latest(self) -> int:
        """Number of the newest write."""
        return max([0, *self._versions()])

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` (one per key) the whole table, whatever was written before."""
        upto = self.latest()
        if VERSION not in rows.columns:
            rows = rows.withColumn(VERSION, F.lit(upto).cast("long"))
        store.commit_keyed(rows.select(*self.schema.fieldNames(), VERSION), f"{self.folder}/whole", f"{upto:012d}")

    def compact(self) -> None:
        """Store the resolved rows, which bounds what a reader has to merge."""
        self.replace(self._resolved())
