"""Streaming jobs: served flags, rolling vaccinations and curated epidemic revisions.

Every job consumes what has arrived, saves its progress and returns the current table. The next call on the same
input goes on from there. A batch costs what it holds, not what is stored.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.relational import running_sum
from civicspark.plans.coverage import CLASSES, SPEED_UNTESTED_TIER, TIERS, flag_columns, in_class, meets
from civicspark.plans.epidemic import SERIES_KEYS, upsert_latest
from civicspark.session import checkpoint_dir
from civicspark.sources.batch_log import BatchLog
from civicspark.sources.sinks import warehouse_root
from civicspark.sources.tables import SCHEMAS, read_table


def source_glob(root: str, name: str) -> str:
    """A glob naming exactly one table under ``root``; file streams need a folder or a glob."""
    return os.path.join(root, "{" + f"{name}.parquet" + "}")


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw table as an append-only stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_glob(root, name))


def progress_folder(spark: SparkSession, label: str, root: str) -> str:
    """The folder of a job's progress and state for one input folder, the same on every call.

    A catalog held in memory loses its tables with the application, so there the progress is the application's own too.
    """
    lasting = spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory"
    owner = "" if lasting else spark.sparkContext.applicationId
    return os.path.join(checkpoint_dir(spark), f"{label}-{zlib.crc32((root + owner).encode()):08x}")


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    """Feed all available input to ``sink``, batch by batch."""
    stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def served_flag_state(offers: DataFrame, tiers=TIERS, classes=CLASSES) -> DataFrame:
    """Flags per location of some offers; with more offers a flag only ever turns from NULL to 'Yes'."""
    aggs = []
    for tier, down, up in tiers:
        speed_ok = F.lit(True) if tier == SPEED_UNTESTED_TIER else meets(down, up)
        for cls, techs in classes:
            aggs.append(F.when(F.max(in_class(techs) & speed_ok), F.lit("Yes")).alias(f"Served{cls}{tier}"))
    return offers.groupBy("bsl_id").agg(*aggs)


def stream_served_flags(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None, merge_after: int = 50) -> DataFrame:
    """Consume newly arrived offers and return the flags of every known location (NULL where no offer has arrived).

    Offers arrive for locations all over the table. Each batch adds the flags of its own offers to a log in the folder
    ``state``, next to the stream's progress; a location's flags are the log's combined.
    """
    state = state or progress_folder(spark, "served-flags", root)
    log = BatchLog(spark, os.path.join(state, "log"), ["bsl_id"], dict.fromkeys(flag_columns(), F.max), merge_after)
    _run(read_stream(spark, root, "bsl_offers", files_per_batch), lambda offers, batch: log.append(served_flag_state(offers), batch), os.path.join(state, "progress"))
    locations, flags = read_table(spark, root, "bsl_locations").select("bsl_id"), log.read()
    if flags is None:
        return locations.select("bsl_id", *[F.lit(None).cast("string").alias(c) for c in flag_columns()])
    return locations.join(flags, "bsl_id", "left").select("bsl_id", *flag_columns())


def stream_rolling_vaccinations(spark: SparkSession, root: str, state: str | None = None, files_per_batch: int | None = None, merge_after: int = 50) -> DataFrame:
    """Consume newly arrived vaccination rows and return daily and running totals per location.

    Each batch adds its daily sums to a log in the folder ``state``. Running totals are taken over the combined days, so a late row
    for an early date shows in every later total without anything being rewritten.
    """
    state = state or progress_folder(spark, "rolling-vaccinations", root)
    log = BatchLog(spark, os.path.join(state, "log"), ["location", "date"], {"daily_vaccinations": F.sum}, merge_after)

    def add(rows: DataFrame, batch: int) -> None:
        log.append(rows.groupBy("location", "date").agg(F.sum("new_vaccinations").alias("daily_vaccinations")), batch)

    _run(read_stream(spark, root, "epi_vaccinations", files_per_batch), add, os.path.join(state, "progress"))
    daily = log.read()
    if daily is None:
        return spark.createDataFrame([], "location string, date date, daily_vaccinations bigint, running_vaccinations bigint")
    return daily.withColumn("running_vaccinations", running_sum("daily_vaccinations", ["location"], "date"))


def stream_epidemic_revisions(spark: SparkSession, root: str, table: str = "epidemic_series_current",
                              checkpoint: str | None = None, table_root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Apply daily rows and late revisions as a stream; the curated table holds, per (location,
    date), the row with the greatest ``updated_at``. Older revisions never replace newer ones.

    The state store keeps the latest row per key; each batch emits only the keys it changed, which
    are upserted into the month-partitioned curated table (only touched months are rewritten).
    """
    raw = read_stream(spark, root, "epi_deaths", files_per_batch)
    cols = raw.columns
    others = [c for c in cols if c not in SERIES_KEYS and c != "updated_at"]
    latest = raw.groupBy(*SERIES_KEYS).agg(F.max(F.struct("updated_at", *others)).alias("_m"))
    out_root = table_root or warehouse_root(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SERIES_KEYS, "_m.updated_at", *[F.col(f"_m.{c}").alias(c) for c in others]).select(*cols)
        upsert_latest(rows, table, out_root)

    _run(latest, publish, checkpoint or progress_folder(spark, "epidemic-revisions", root), "update")
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], raw.schema)
    spark.catalog.refreshTable(table)  # batches run in a session of their own
    return spark.table(table).select(*cols)


def run_stream_served_flags(spark: SparkSession, root: str) -> DataFrame:
    return stream_served_flags(spark, root)


def run_stream_rolling_vaccinations(spark: SparkSession, root: str) -> DataFrame:
    return stream_rolling_vaccinations(spark, root)


def run_stream_epidemic_revisions(spark: SparkSession, root: str) -> DataFrame:
    return stream_epidemic_revisions(spark, root, table=f"streamed_epidemic_series_{zlib.crc32(root.encode()):08x}")
