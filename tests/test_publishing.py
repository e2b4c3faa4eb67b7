"""Publishing states into shared datasets, and switching stored tables while they are read."""

import threading

from pyspark.sql import functions as F

from civicspark.plans import filings
from civicspark.sources.sinks import replace_table


def test_readers_find_a_partitioned_table_at_all_times(spark, scratch):
    version = lambda k: spark.range(40).select(F.lit(k).alias("version"), (F.col("id") % 3).cast("string").alias("part"))
    replace_table(version(0), "always_there", scratch, partition_by=["part"])
    seen, failures, done = [], [], threading.Event()

    def read():
        own = spark.newSession()
        while not done.is_set():
            try:
                seen.append({(r.version, r.n) for r in own.table("always_there").groupBy("version").agg(F.count(F.lit(1)).alias("n")).collect()})
            except Exception as error:  # any failure at all is what this test looks for
                failures.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for k in range(1, 6):
        replace_table(version(k), "always_there", scratch, partition_by=["part"])
    done.set()
    reader.join()
    assert not failures and all(len(s) == 1 and next(iter(s))[1] == 40 for s in seen) and len(seen) > 1
