"""Near-duplicate groups by SimHash, with fingerprints searched through a vantage-point tree.

Fingerprints are 64-bit SimHashes of word shingles. Two texts are linked when their fingerprints differ
in at most ``max_bits`` bits, and groups are the connected components of these links.

The tree partitions distinct fingerprints by their Hamming distance from a vantage point. Each level
measures the distance on its own slice of the bits, so a leaf is the list of slice distances. The
triangle inequality bounds every level: texts at distance r lie in shells at most r apart. As the slices
share no bits, the bounds add up: shell differences over *all* levels sum to at most r. Every other
branch is pruned, and a fingerprint visits only the leaves its own shells overlap by that bound. Of each
pair of leaves only one side visits the other. Inside a leaf the pairs are compared exactly, so nothing
is missed, and a leaf passes on a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.text import text_bytes
from civicspark.operators.graph import connected_components, forest
from civicspark.session import Scratch, unique_suffix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The point from which every level measures; any fixed value gives the same links.
VANTAGE = 0x9E3779B97F4A7C15
# Distances are stored in 5 bits each, shifted so that visits below zero never reach a real leaf.
DIGIT_BITS = 5
# Rows compared at once, and links gathered before they are reduced to a forest.
ROWS_AT_ONCE = 200_000
LINKS_AT_ONCE = 1_000_000
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text; 0 for a text without words."""
    words = text.lower().split()  # for bytes, lower() changes A-Z only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(size))))
    total, ones = 0, np.zeros(64, np.int64)
    while True:
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in itertools.islice(shingles, SHINGLES_AT_ONCE)), "<u8")
        if not len(hashes):
            break
        total += len(hashes)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row of ``docs``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of(text_bytes()).alias("fingerprint"))


def tree_levels(fingerprints: int) -> int:
    """Levels of the tree: 6, and more as the logarithm of the corpus grows, so that leaves stay small."""
    levels = 6
    while levels < 12 and fingerprints * (math.pi * 64 / levels) ** (-levels / 2) > 1000:
        levels += 1
    return levels


def visits(levels: int, reach: int) -> list[int]:
    """Steps from a leaf to every leaf whose shells differ by at most ``reach`` in sum, one of each pair of opposites."""
    steps = [0]
    for moved in range(1, min(reach, levels) + 1):
        for at in itertools.combinations(range(levels), moved):
            for by in itertools.product(range(-reach, reach + 1), repeat=moved):
                if 0 not in by and by[0] > 0 and sum(map(abs, by)) <= reach:
                    steps.append(sum(b << (DIGIT_BITS * a) for a, b in zip(at, by)))
    return steps


def leaf(fingerprint: F.Column, levels: int, reach: int) -> F.Column:
    """The leaf a fingerprint lives in: its distances from the vantage point, one digit for each slice."""
    bounds = [round(64 * i / levels) for i in range(levels + 1)]
    place = F.lit(0).cast("long")
    for level, (low, high) in enumerate(itertools.pairwise(bounds)):
        mask = ((1 << high) - 1) ^ ((1 << low) - 1)
        slice_bits = fingerprint.bitwiseXOR(F.lit(_signed(VANTAGE))).bitwiseAND(F.lit(_signed(mask)))
        place = place + F.shiftleft((F.bit_count(slice_bits) + reach).cast("long"), DIGIT_BITS * level)
    return place


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def compare_leaves(leaves: np.ndarray, visiting: np.ndarray, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within rows sorted by (leaf, visiting): each resident against the rows after it in its leaf."""
    starts = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1]])
    sizes = np.diff(np.r_[starts, len(leaves)])
    residents = np.add.reduceat(~visiting, starts, dtype=np.int64)
    start, rank = np.repeat(starts, sizes), np.arange(len(leaves)) - np.repeat(starts, sizes)
    against = np.minimum(np.repeat(residents, sizes), rank)  # how many residents each row meets
    rows = np.flatnonzero(against > 0)
    a, b, gathered, k = [], [], 0, 0
    while len(rows):
        other = start[rows] + k
        near = np.bitwise_count((prints[rows] ^ prints[other]).view(np.uint64)) <= reach
        a.append(prints[rows[near]])
        b.append(prints[other[near]])
        gathered += len(a[-1])
        if gathered > LINKS_AT_ONCE:
            x, y = forest(np.concatenate(a), np.concatenate(b))
            a, b, gathered = [x], [y], 0
        k += 1
        rows = rows[against[rows] > k]
    return forest(np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def _link_sorted(reach: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        waiting = 0

        def solve(last: bool):
            nonlocal held, waiting
            leaves, visiting, prints = (np.concatenate(x) for x in zip(*held))
            a, b = compare_leaves(leaves, visiting, prints, reach)
            # the residents of the last leaf stay to meet the visitors that the next rows may bring
            stay = (leaves == leaves[-1]) & ~visiting
            held, waiting = [] if last else [(leaves[stay], visiting[stay], prints[stay])], 0
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            held.append(tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)))
            waiting += batch.num_rows
            if waiting >= ROWS_AT_ONCE:
                yield solve(False)
        if waiting:
            yield solve(True)

    return link


def near_links(fingerprints: DataFrame, max_bits: int = 2, levels: int = 6) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Every such pair is connected through the links, though not every pair has a link of its own.
    """
    home = leaf(F.col("fingerprint"), levels, max_bits)
    steps = F.array(*[F.lit(s).cast("long") for s in visits(levels, max_bits)])
    rows = fingerprints.select("fingerprint", home.alias("_home")) \
        .select("fingerprint", "_home", F.explode(steps).alias("_step")) \
        .select((F.col("_home") + F.col("_step")).alias("leaf"), (F.col("_step") != 0).alias("visiting"), "fingerprint")
    return rows.repartition("leaf").sortWithinPartitions("leaf", "visiting") \
        .mapInArrow(_link_sorted(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest ``doc_id`` of the group. Missing and empty texts have fingerprint 0 and are linked like any
    other. A row without ``doc_id`` takes part but never names its group; a group without any id has a
    null ``component_id``. Repeated rows are all returned. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.keep(fingerprint_documents(docs, shingle_words))
    classes = scratch.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = near_links(classes, max_bits, tree_levels(classes.count()))
    linked = scratch.keep(connected_components(links))
    grouped = classes.join(linked, classes.fingerprint == linked.vertex, "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Columns stay as they are. Rows without ``doc_id`` stay, except repeats of one text.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    later = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    look = f"look_{unique_suffix()}"  # a name that no column has
    return docs.join(later, "doc_id", "left_anti").withColumn(look, F.xxhash64("text")).dropDuplicates(["doc_id", look]).select(*docs.columns)
