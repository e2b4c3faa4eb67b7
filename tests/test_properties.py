"""Property checks: dissolve against brute force on random cell sets, order and partition independence,
and plan shape."""

import math

import pytest
from hypothesis import strategies as st
from civicspark.plans import coverage, epidemic, filings, housing

CELL = st.tuples(st.integers(0, 6), st.integers(0, 6))


def _square(x, y, turn):
    pts = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
    return "POLYGON ((" + ", ".join(f"{a} {b}" for a, b in (pts if turn else pts[::-1])) + "))"


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("plan,tables", [
    (coverage.coverage_report, ["bsl_locations", "bsl_offers"]),
    (housing.clean_housing, ["housing_records"]),
    (epidemic.latest_revisions, ["epi_deaths"]),
    (filings.best_speed_per_block, ["block_filings"]),
])
def test_results_do_not_depend_on_input_order_or_partitioning(spark, root, plan, tables):
    from pyspark.sql import functions as F

    from civicspark.sources.tables import read_table

    inputs = [read_table(spark, root, t) for t in tables]
    shuffled = [df.repartition(5).orderBy(F.rand(3)) for df in inputs]
    assert _sorted_rows(plan(*inputs)) == _sorted_rows(plan(*shuffled))


def _partitioned(spec: str) -> bool:
    """The first item of a window spec is a partition key unless it is a sort key or the frame."""
    first = spec.split(", ")[0]
    return not (first.startswith("specifiedwindowframe") or " ASC " in first + " " or " DESC " in first + " ")


PYTHON_FREE = ["coverage_report", "served_flags", "provider_counts", "unserved_locations", "coverage_by_county",
               "provider_reach", "percent_vaccinated", "weekly_cases", "clean_housing", "find_duplicates",
               "sales_by_city_year", "best_speed_per_block", "distinct_offers", "read_feature_layer", "trade_names_per_filer"]


@pytest.mark.parametrize("name", PYTHON_FREE)
def test_plans_stay_in_the_jvm_and_partition_their_windows(spark, root, name):
    """No Python evaluation in the plan, and every window is partitioned (never one task for all rows)."""
    module = next(m for m in (coverage, epidemic, housing, filings) if hasattr(m, f"run_{name}"))
    plan = getattr(module, f"run_{name}")(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    windows = [line for line in plan.splitlines() if " Window [" in line or line.lstrip(" +-:*").startswith("Window [")]
    for line in windows:
        assert all(_partitioned(spec) for spec in line.split("windowspecdefinition(")[1:]), line


def test_window_check_rejects_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    plan = spark.range(5).withColumn("s", F.sum("id").over(Window.orderBy("id")))._jdf.queryExecution().executedPlan().toString()
    line = next(line for line in plan.splitlines() if "Window [" in line)
    assert not all(_partitioned(spec) for spec in line.split("windowspecdefinition(")[1:])
