"""Relational building blocks shared by the analyses.

Each operator is declarative so Catalyst can prune columns and push filters through it, and
each per-key pick is an aggregate (partial aggregation before the shuffle) rather than a sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def large(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that grows with the input: the join sorts and merges, and never collects it on the driver.

    Spark would judge it by the size of its files, where ids and repeated values take a small part of the memory that they need.
    """
    return df.hint("merge")


def crowded_join(many: DataFrame, few: DataFrame, keys: Sequence[str], at_once: int = 1000) -> DataFrame:
    """Inner join on ``keys`` for a ``many`` side in which single keys may hold a large share of the rows.

    Rows of such a key are split into parts of about ``at_once``, and the key's rows in ``few`` are repeated for every part,
    so no task has to make all pairs of a key. ``many`` is read twice. Only the crowded keys are sent to all tasks.
    """
    crowds = many.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias("_parts")).filter("_parts > 1")
    parts = F.coalesce("_parts", F.lit(1))
    split = many.join(F.broadcast(crowds), list(keys), "left").withColumn("_part", F.pmod(F.xxhash64(*many.columns), parts).cast("int")).drop("_parts")
    repeated = few.join(F.broadcast(crowds), list(keys), "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return split.join(large(repeated), [*keys, "_part"]).drop("_part")


def lexicographic_max(major: Column, minor: Column, where: Column | None = None) -> Column:
    """Aggregate: the (major, minor) pair with the highest major, then the highest minor among
    rows with that major. Rows with a NULL major never win; a NULL minor ranks lowest."""
    cond = major.isNotNull() if where is None else (where & major.isNotNull())
    return F.max(F.when(cond, F.struct(major.alias("major"), minor.alias("minor"))))


def distinct_count_with_null(value: Column, where: Column | Sequence[Column], which: int = 0) -> Column:
    """Aggregate: number of distinct ``value`` among rows meeting ``where``, NULL being one value.

    Counts under several conditions share one set if each of them gets all the conditions and the place of its own,
    ``which``. The set holds every value once with the conditions that it meets, instead of once per condition.

    Wrapping the value in a struct keeps NULL as a member of the set. Suitable where a key has
    few distinct values (providers per location), because the set travels in the aggregate buffer.
    """
    if isinstance(where, Column):
        return F.size(F.collect_set(F.when(where, F.struct(value.alias("v")))))
    met = F.struct(value.alias("v"), *[c.alias(f"c{i}") for i, c in enumerate(where)])
    found = F.collect_set(F.when(reduce(or_, where), met))
    return F.size(F.array_distinct(F.transform(F.filter(found, lambda m: m[f"c{which}"]), lambda m: m["v"])))


def frequent_values(df: DataFrame, column: str, most: int = 100) -> list:
    """Up to ``most`` values of ``column``, among them every one that a large share of the rows has. Reads the column once."""
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {most}, {10 * most})").alias("top")).first().top
    return [row["item"] for row in found or []]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; exact repeats collapse.

    Implemented as ``max(struct(order_col, other columns...))`` per key, a hash aggregate with
    map-side combining, so late revisions of a hot key never pile up in one sort buffer. When
    rows tie on ``order_col`` the remaining columns, in order, break the tie: the greatest value
    wins and NULL ranks lowest, so the result never depends on input order or partitioning.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c).alias(c) for c in others])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return picked.select(*[F.col(c) for c in keys], *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]]) \
        .select(*df.columns)


def running_sum(value: str, keys: Sequence[str], order: str) -> Column:
    """Window: cumulative sum ordered by ``order`` on the default RANGE frame, so rows sharing an
    order value share a total; NULL until the first non-NULL value."""
    return F.sum(value).over(Window.partitionBy(*keys).orderBy(order))


def group_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group, as ``median``; NULL keys form a group.

    Sketched quantiles first enclose the middle of each group. Values outside are then moved to the nearer bound, which
    leaves the median as it is, so the exact step holds only the few distinct values near the middle, however large the group.
    """
    bounds = df.groupBy(*keys).agg(F.percentile_approx(value, [0.499, 0.501], 10_000).alias("_b")) \
        .select(*[F.col(k).alias(f"_{k}") for k in keys], "_b")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    middle = F.greatest(F.col("_b")[0], F.least(F.col("_b")[1], F.col(value)))
    return df.join(bounds, same).groupBy(*keys).agg(F.median(middle).alias("median"))
