"""Connected components of any graph by alternating star contractions.

Links are rewritten until every component is a star around its smallest vertex. One step links each
vertex's larger neighbours to the smallest vertex it knows, the next links its smaller neighbours to it.
Both keep components as they are, and the rounds grow with the logarithm of the component size. Every
step is an aggregate and a join on the vertex, so no neighbourhood is gathered in one place; adaptive
execution splits the join of a vertex with very many links. Each round is written to the shared
checkpoint folder, which keeps lineage short and lets a lost executor repeat one round only.

Before the first round every task replaces the links it happens to hold, a bounded number at a time, by stars
with the same components. Links that lie close together in the input are thereby settled at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.operators.relational import large
from civicspark.session import Scratch

# Functions of this module run on Python workers; ship them by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_AT_ONCE = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every linked value to the smallest value it is connected with: the same components, fewer links."""
    values, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = codes[: len(a)], codes[len(a):]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            break
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, waiting = [], 0

    def star() -> pa.RecordBatch:
        a, b = forest(*(np.concatenate(x) for x in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        waiting += batch.num_rows
        if waiting > LINKS_AT_ONCE:
            yield star()
            held, waiting = [], 0
    if waiting:
        yield star()


def _link_larger(links: DataFrame) -> DataFrame:
    """``links`` has each link once, as (a, b) with a > b; so has the result."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(large(smallest), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(large(smallest), "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smallest.select("a", F.col("low").alias("b")).unionByName(moved).distinct()


def connected_components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label the vertices of undirected ``links`` (a, b) with the smallest vertex they are connected to.

    Vertices are bigints. Returns (vertex, component) for vertices linked to another one;
    self-links and links with a null end are ignored.
    """
    scratch = Scratch(links.sparkSession, "components")
    checksum = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")]
    links = scratch.keep(links.select("a", "b").filter("a != b").mapInArrow(_thin, "a long, b long").distinct())
    before = links.agg(*checksum).first()
    for _ in range(max_rounds):
        previous = scratch.paths[-1]
        links = scratch.keep(_link_smaller(_link_larger(links)))
        scratch.release(previous)
        after = links.agg(*checksum).first()
        if after == before:
            lows = links.select(F.col("b").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(lows)
        before = after
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
