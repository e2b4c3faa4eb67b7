"""Lines that recur across documents, found through levelled sorted runs of line hashes.

Documents come in batches. A batch's line hashes are merge-joined with all earlier runs: what no run holds is new and
becomes the batch's own run, and what a run holds is a repeat. Runs are bucketed and sorted by hash, so only the new
batch is shuffled. When a level has more than ``width`` runs they are merged into one of the next level, which keeps the runs few.
A hash is new in one run only, whose ``keeper`` is the document in which its lines stay.

Hashes have 128 bits, so that different lines of even a very large corpus don't meet.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.session import Scratch, unique_suffix

WHITE = " \t\n\x0b\x0c\r"
HASH = ["hash", "check"]
RUN = "hash long, check long, documents long, keeper long, fresh boolean"
BEFORE_ALL = -(1 << 63)  # stands for a missing document id


def line_key(line: Column) -> Column:
    """What is compared of a line: no white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """Runs of line hashes by level, each a table bucketed and sorted by hash in the shared checkpoint folder.

    Rows with ``fresh`` are the run itself; the others count repeats of hashes that an earlier run holds.
    """

    def __init__(self, spark: SparkSession, width: int = 2):
        self.spark, self.width = spark, width
        self.scratch = Scratch(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]

    def _store(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{unique_suffix()}"
        path = os.path.join(self.scratch.base, name)
        rows.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", path).saveAsTable(name)
        self.scratch.paths.append(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((name, path))

    def _forget(self, runs: list[tuple[str, str]]) -> None:
        for name, path in runs:
            self.spark.sql(f"DROP TABLE {name}")
            self.scratch.release(path)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``hash``, ``check``, ``doc`` rows. Hashes no run holds are kept in their largest ``doc``."""
        rows, known = lines.groupBy(*HASH).agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("keeper")), F.lit(False)
        for i, (name, _) in enumerate(run for level in self.levels for run in level):
            run = self.spark.table(name).filter("fresh").select(*HASH, F.lit(1).alias(f"in_{i}"))
            rows, known = rows.join(run.hint("merge"), HASH, "left"), known | F.col(f"in_{i}").isNotNull()
        self._store(rows.select(*HASH, "documents", "keeper", (~known).alias("fresh")), 0)
        level = 0
        while len(self.levels[level]) > self.width:
            merged, self.levels[level] = self.levels[level], []
            self._store(self._rows(merged).repartition(self.buckets, *HASH), level + 1)
            self._forget(merged)
            level += 1

    def _rows(self, runs: list[tuple[str, str]]) -> DataFrame:
        """The rows of some runs, read as plain files: Spark may take a union of bucketed tables for bucketed when it isn't."""
        return self.spark.read.schema(RUN).parquet(*[path for _, path in runs])

    def close(self, min_documents: int) -> DataFrame:
        """Hashes found in at least ``min_documents`` documents, with their keeper. The runs are removed."""
        runs = [run for level in self.levels for run in level]
        found = self._rows(runs).groupBy(*HASH).agg(F.sum("documents").alias("documents"), F.max(F.when(F.col("fresh"), F.col("keeper"))).alias("keeper"))
        found = self.scratch.keep(found.filter(F.col("documents") >= min_documents).select(*HASH, "keeper"))
        self._forget(runs)
        return found


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 6) -> DataFrame:
    """Take lines that recur across documents out of ``text``, except in the largest ``doc_id`` that holds them.

    Lines are compared without white space at their ends and without the case of A-Z. Those of at least ``min_chars``
    characters that occur in at least ``min_documents`` documents go; all others stay as they are, joined by line feeds.
    Documents enter in ``batches`` of falling ids, so the first document that brings a line is the one to keep it.

    Adds ``n_lines`` (before) and ``n_dropped``, replacing columns of these names. A null text is an empty one, with one empty
    line. Rows without ``doc_id`` count as one document that comes before all others, and so do rows of one id.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "lines")
    doc, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(BEFORE_ALL)), F.coalesce("text", F.lit(""))
    cuts = docs.agg(F.percentile_approx(doc, [i / batches for i in range(1, batches)]).alias("cuts")).first().cuts or []
    batch = sum((F.when(F.col("doc") <= cut, 1).otherwise(0) for cut in set(cuts)), F.lit(0))
    rows = docs.select(doc.alias("doc"), F.xxhash64(text).alias("look"), F.posexplode(F.split(text, "\n")).alias("place", "line")) \
        .withColumn("key", line_key(F.col("line"))).filter(F.length("key") >= min_chars) \
        .select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc", "look", "place", batch.alias("batch"))
    path = os.path.join(scratch.base, "lines")
    rows.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(rows.schema).parquet(path)
    runs = LineRuns(spark)
    for i in range(len(set(cuts)) + 1):
        runs.add(lines.filter(F.col("batch") == i))
    repeated = runs.close(min_documents)
    dropped = lines.join(repeated, HASH).filter("doc < keeper").groupBy("doc", "look").agg(F.collect_list(F.col("place") + 1).alias("places"))
    # the places of a document's dropped lines meet its text once
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc.alias("doc"), F.xxhash64(text).alias("look"))
    found = whole.join(dropped, ["doc", "look"], "left")

    def clean(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), F.coalesce("places", F.array().cast("array<int>")))
        return F.struct(F.array_join(F.transform(kept, lambda i: F.element_at(lines, i)), "\n").alias("text"),
                        F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(kept)).cast("long").alias("n_dropped"))

    split = F.transform(F.array(F.split(F.coalesce("row.text", F.lit("")), "\n")), clean)[0]  # splits each text once
    cleaned = found.select("row", split.alias("cleaned"))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*[F.col("cleaned.text" if c == "text" else f"row.`{c}`").alias(c) for c in others], "cleaned.n_lines", "cleaned.n_dropped")
