"""A table kept as a log of per-batch aggregates, for streams whose batches touch keys all over it.

Every batch writes only its own partial aggregates; readers combine all of them. A batch that is repeated after a failure writes another
copy of the same partials, of which one counts, so nothing is lost or counted twice. When many batches have gathered, they are merged
into one. Only folders that were written completely count, so readers never see half a batch or half a merge, and
nothing has to be switched or deleted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.session import unique_suffix

FOLDER = re.compile(r"(batch|merged)-(\d+)-\w+")


class BatchLog:
    """The log in ``folder``: rows of ``keys`` and aggregated columns, with the function that combines each column."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], combine: dict[str, Callable[[str], Column]], merge_after: int = 50):
        self.spark, self.folder, self.keys, self.combine, self.merge_after = spark, folder, keys, combine, merge_after

    def _written(self) -> tuple[int, list[str]]:
        """The last merged batch, and the folders to read: the latest merge and one copy of each batch after it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        system = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[tuple[str, int], str] = {}
        for status in system.listStatus(path) if system.exists(path) else []:
            name = status.getPath().getName()
            if (match := FOLDER.fullmatch(name)) and system.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found[match[1], int(match[2])] = os.path.join(self.folder, name)
        merged = max((n for kind, n in found if kind == "merged"), default=-1)
        return merged, [p for (kind, n), p in sorted(found.items()) if (n == merged if kind == "merged" else n > merged)]

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how(c).alias(c) for c, how in self.combine.items()])

    def append(self, partials: DataFrame, batch: int) -> None:
        """Add the aggregates of one batch. Earlier batches may be merged first; this one may still be repeated, so it stays apart."""
        merged, paths = self._written()
        if len(paths) > self.merge_after and f"batch-{batch}-" not in "".join(paths):
            self._combined(self.spark.read.parquet(*paths)).write.parquet(os.path.join(self.folder, f"merged-{batch - 1}-{unique_suffix()}"))
        partials.write.parquet(os.path.join(self.folder, f"batch-{batch}-{unique_suffix()}"))

    def read(self) -> DataFrame | None:
        """The combined table, or None before the first batch."""
        _, paths = self._written()
        return self._combined(self.spark.read.parquet(*paths)) if paths else None
