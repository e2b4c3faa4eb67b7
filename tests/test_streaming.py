import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicspark.plans import coverage, epidemic
from civicspark.sources.batch_log import BatchLog
from civicspark.sources.tables import read_table
from civicspark.streaming import jobs


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _halves(spark, root, name, scratch):
    """The table in two loads: the first lies ready, the second arrives when the returned function is called."""
    target = os.path.join(scratch, f"{name}.parquet")
    first, second = read_table(spark, root, name).randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(target)
    return lambda: second.repartition(3).write.mode("append").parquet(target)


def _sizes(state):
    """Bytes of every batch and merge in a log."""
    log = os.path.join(state, "log")
    return {d: sum(os.path.getsize(os.path.join(log, d, f)) for f in os.listdir(os.path.join(log, d))) for d in os.listdir(log)}


def test_served_flags_resume_and_match_the_batch_result(spark, root, scratch):
    os.symlink(os.path.join(root, "bsl_locations.parquet"), os.path.join(scratch, "bsl_locations.parquet"))
    arrive, state = _halves(spark, root, "bsl_offers", scratch), scratch + "/state"
    run = lambda: _sorted(jobs.stream_served_flags(spark, scratch, state, files_per_batch=1, merge_after=2))
    run()
    arrive()
    expected = _sorted(coverage.run_served_flags(spark, root))
    assert run() == expected
    before = _sizes(state)
    assert any(d.startswith("merged") for d in before)
    assert run() == expected and _sizes(state) == before  # nothing new, nothing written


def test_rolling_vaccinations_resume_and_take_late_rows(spark, root, scratch):
    arrive = _halves(spark, root, "epi_vaccinations", scratch)
    first = jobs.run_stream_rolling_vaccinations(spark, scratch).count()
    arrive()
    daily = read_table(spark, root, "epi_vaccinations").groupBy("location", "date").agg(F.sum("new_vaccinations").alias("daily_vaccinations"))
    expected = daily.withColumn("running_vaccinations", F.sum("daily_vaccinations").over(Window.partitionBy("location").orderBy("date")))
    got = _sorted(jobs.run_stream_rolling_vaccinations(spark, scratch))
    assert first < len(got) and got == _sorted(expected)


def test_a_repeated_batch_changes_nothing(spark, scratch):
    log = BatchLog(spark, scratch + "/log", ["k"], {"n": F.sum}, merge_after=2)
    assert log.read() is None
    rows = lambda *pairs: spark.createDataFrame(pairs, "k long, n long")
    for batch in range(7):
        for _ in range(1 + batch % 2):  # odd batches are stopped before their progress is saved, and repeated
            log.append(rows((batch % 3, batch), (9, 1)), batch)
        totals = {k: sum(b for b in range(batch + 1) if b % 3 == k) for k in range(min(batch + 1, 3))} | {9: batch + 1}
        assert {r.k: r.n for r in log.read().collect()} == totals
    os.makedirs(scratch + "/log/batch-7-unfinished")
    assert {r.k: r.n for r in log.read().collect()} == totals


def test_epidemic_revisions_stream_matches_batch_and_resumes(spark, root, scratch):
    source = os.path.join(scratch, "src")
    deaths = read_table(spark, root, "epi_deaths")
    first, second = deaths.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(source, "epi_deaths.parquet"))
    ck = scratch + "/ck3"
    jobs.stream_epidemic_revisions(spark, source, table="er_stream_test", checkpoint=ck, table_root=scratch + "/tables")
    # a restart on the same checkpoint picks up only the new file
    second.write.mode("append").parquet(os.path.join(source, "epi_deaths.parquet"))
    out = jobs.stream_epidemic_revisions(spark, source, table="er_stream_test", checkpoint=ck, table_root=scratch + "/tables")
    assert _sorted(out) == _sorted(epidemic.latest_revisions(deaths))
    again = jobs.stream_epidemic_revisions(spark, source, table="er_stream_test", checkpoint=ck, table_root=scratch + "/tables")
    assert _sorted(again) == _sorted(out)
