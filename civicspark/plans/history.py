"""History of the offers filed per census block, kept one filing date at a time.

Each date adds one part to a stored table: the periods that ended on it, and the offers in force since some
earlier or the same date. A view shows all ended periods and the offers in force of the newest part. Moving the view to a new part
is the only visible step, so readers see a date completely or not at all, and a stopped run can just be repeated.
Ended periods are never read or written again.
"""

from __future__ import annotations

import datetime
import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.relational import lexicographic_max
from civicspark.plans.filings import classify_tech
from civicspark.sources.sinks import make_folder, run_folder, warehouse_root
from civicspark.sources.tables import read_table

OFFER = ["TECH", "DBAName", "GEOID10"]
PERIOD = "TECH string, DBAName string, GEOID10 string, best_down double, best_up double, valid_from date, valid_to date"


def best_offers(filings: DataFrame) -> DataFrame:
    """Per technology, trade name and block: the highest download, and the highest upload filed with it.

    Filings without a trade name or of other technologies don't count; offers without any download have NULL speeds.
    """
    best = classify_tech(filings).filter(F.col("DBAName").isNotNull()).groupBy(*OFFER) \
        .agg(lexicographic_max(F.col("MaxAdDown"), F.col("MaxAdUp")).alias("_best"))
    return best.select(*OFFER, F.col("_best.major").alias("best_down"), F.col("_best.minor").alias("best_up"))


def next_periods(in_force: DataFrame, offers: DataFrame, date: datetime.date) -> DataFrame:
    """Carry the periods in force on to ``date``: unchanged offers go on, others end, and new ones begin."""
    speeds = ["best_down", "best_up"]
    both = in_force.withColumnsRenamed({c: f"_{c}" for c in speeds}).join(offers.withColumn("_filed", F.lit(True)), OFFER, "full")
    same = F.col("_filed") & F.col("valid_from").isNotNull() & F.col("_best_down").eqNullSafe(F.col("best_down")) & F.col("_best_up").eqNullSafe(F.col("best_up"))
    period = lambda down, up, start, end: F.struct(F.col(down).alias("best_down"), F.col(up).alias("best_up"), start.alias("valid_from"), end.alias("valid_to"))
    today, none = F.lit(date), F.lit(None).cast("date")
    ended = F.when(F.col("valid_from").isNotNull() & ~F.coalesce(same, F.lit(False)), period("_best_down", "_best_up", F.col("valid_from"), today))
    current = F.when(F.col("_filed"), period("best_down", "best_up", F.when(same, F.col("valid_from")).otherwise(today), none))
    return both.select(*OFFER, F.explode(F.array_compact(F.array(ended, current))).alias("_p")).select(*OFFER, "_p.*")


def filing_dates(spark: SparkSession, name: str) -> list[datetime.date]:
    """The dates that the history ``name`` holds, in order."""
    if not spark.catalog.tableExists(f"{name}_parts"):
        return []
    parts = {re.match(r"filed=([0-9-]+)/", row[0])[1] for row in spark.sql(f"SHOW PARTITIONS {name}_parts").collect()}
    return [datetime.date.fromisoformat(day) for day in sorted(parts)]


def add_filing_date(filings: DataFrame, date: datetime.date, name: str, root: str | None = None) -> DataFrame:
    """Add all filings of one date to the history ``name`` and return the history.

    A date that is there already changes nothing. Dates must come in order, as later periods build on earlier ones.
    """
    spark = filings.sparkSession
    known = filing_dates(spark, name)
    if date not in known:
        if known and date < known[-1]:
            raise ValueError(f"{name} already holds {known[-1]}; {date} can't be added before it")
        folder = run_folder(root or warehouse_root(spark), name)
        if not known:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_parts ({PERIOD}, filed date, ended boolean) USING parquet "
                      f"PARTITIONED BY (filed, ended) LOCATION '{make_folder(spark, f'{folder}-parts')}'")
        last = F.col("filed") == F.lit(known[-1] if known else None)
        in_force = spark.table(f"{name}_parts").filter(last & ~F.col("ended")).drop("filed", "ended", "valid_to")
        periods = next_periods(in_force, best_offers(filings), date)
        periods.withColumn("ended", F.col("valid_to").isNotNull()).write.partitionBy("ended").parquet(folder)
        parts = [f"PARTITION (filed = '{date}', ended = {e}) LOCATION '{make_folder(spark, f'{folder}/ended={e}')}'" for e in ("true", "false")]
        spark.sql(f"ALTER TABLE {name}_parts ADD {' '.join(parts)}")
    newest = max([date, *known])
    columns = ", ".join(column.split()[0] for column in PERIOD.split(", "))
    spark.sql(f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS "
              f"SELECT {columns} FROM {name}_parts WHERE filed = DATE '{newest}' OR ended AND filed < DATE '{newest}'")
    return spark.table(name)


def run_filing_history(spark: SparkSession, root: str, name: str | None = None, table_root: str | None = None) -> DataFrame:
    """Bring the history, by default one per input folder, up to the latest filing date, and return it."""
    name = name or f"filing_history_{zlib.crc32(root.encode()):08x}"
    snapshots = read_table(spark, root, "filing_snapshots")
    for row in snapshots.select("FilingDate").distinct().orderBy("FilingDate").collect():
        history = add_filing_date(snapshots.filter(F.col("FilingDate") == F.lit(row.FilingDate)), row.FilingDate, name, table_root)
    return history
