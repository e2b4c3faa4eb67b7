"""Word pairs and triples that occur together more often than their words suggest.

Counts come from suffix trees cut off at three words. Word prefixes are grouped by a memory budget, and every group's
subtrees are built by themselves:

1. Prefixes are dealt over slots, and one pass adds up the slots. A slot beyond the budget is split by the prefix's next word.
   Slots are packed into groups of about the budget, one Spark partition each. A phrase that is very common stays small, as
   equal suffixes are added up where they are read.
2. Suffixes go to their group, are sorted there and passed once: a leaf's total is the count of its suffix, an inner
   node's that of all leaves under it. Nodes above a split prefix lie in several groups and are added up afterwards.

Words separate at spaces and tabs, pieces at punctuation and line breaks; A-Z are lowered.
"""

from __future__ import annotations

import re
import string
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicspark.llm.text import text_bytes
from civicspark.session import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOTS = 1 << 14
WORD_BITS = 21
SUFFIXES_AT_ONCE = 1 << 22
BYTES_AT_ONCE = 1 << 21
ROWS_OUT = 1 << 16
BREAK = b"\xff"  # never part of UTF-8 text
PIECES = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\n\x0b\x0c\r", string.ascii_lowercase.encode() + b" " + BREAK * 10)
BETWEEN = re.compile(b"[ \xff]")
NODE = "lang string, w1 string, w2 string, w3 string, total long"


class Suffixes:
    """Three-word suffixes of one language's texts, as numbers of words known to the task."""

    def __init__(self):
        self.words: dict[bytes, int] = defaultdict()
        self.words.default_factory = self.words.__len__
        self.words[BREAK]
        self.held: list[np.ndarray] = []
        self.waiting = 0

    def add(self, tokens: list[bytes]) -> None:
        """Add the suffixes that start at all tokens but the last two."""
        ids = np.fromiter(map(self.words.__getitem__, tokens), np.int64, len(tokens))
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        codes = (first << 2 * WORD_BITS | second << WORD_BITS | np.where(second == 0, 0, third))[first != 0]
        self.held.append(codes)
        self.waiting += len(codes)

    def full(self) -> bool:
        return self.waiting >= SUFFIXES_AT_ONCE or len(self.words) >= 1 << WORD_BITS - 1

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of the distinct suffixes (0: none), how often each occurs, and the words' hashes."""
        codes, times = np.unique(np.concatenate(self.held), return_counts=True) if self.held else (np.zeros(0, np.int64),) * 2
        mask = (1 << WORD_BITS) - 1
        hashes = np.fromiter(map(zlib.crc32, self.words), np.uint64, len(self.words))
        return np.stack([codes >> 2 * WORD_BITS, codes >> WORD_BITS & mask, codes & mask]), times, hashes


def prefix_slots(words: np.ndarray, hashes: np.ndarray, lang: str) -> np.ndarray:
    """Slots of each suffix's one-word, two-word and three-word prefix."""
    state, slots = np.full(words.shape[1], zlib.crc32(lang.encode()), np.uint64), []
    for depth, column in enumerate(words):
        state = (state ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
        slots.append((state % np.uint64(SLOTS)).astype(np.int64) + depth * SLOTS)
    return np.stack(slots)


def tokens_of(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Words of texts, with a break between pieces and after every text; long texts in several parts."""
    joined, low = BREAK.join([*texts, b""]).translate(PIECES), 0
    while low < len(joined):
        gap = BETWEEN.search(joined, low + BYTES_AT_ONCE)
        high = gap.end() if gap else len(joined)
        yield joined[low:high].replace(BREAK, b" \xff ").split()
        low = high


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Suffixes]]:
    """Suffixes by language, a bounded number at a time."""
    languages: dict[str, Suffixes] = defaultdict(Suffixes)
    tails: dict[str, list[bytes]] = defaultdict(list)  # words whose suffixes go on in the next part
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts[lang].append(text.as_py())
        for lang, own in texts.items():
            for tokens in tokens_of(own):
                tokens = tails[lang] + tokens
                if len(tokens) > 2:
                    languages[lang].add(tokens)
                tails[lang] = tokens[-2:]
                if languages[lang].full():
                    yield lang, languages.pop(lang)
            if sum(s.waiting for s in languages.values()) >= SUFFIXES_AT_ONCE:
                yield from languages.items()
                languages.clear()
    for lang, tail in tails.items():
        languages[lang].add([*tail, BREAK, BREAK])
    yield from languages.items()


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(3 * SLOTS, np.int64)
    for lang, suffixes in _read(batches):
        words, _, hashes = suffixes.take()
        total += np.bincount(prefix_slots(words, hashes, lang).ravel(), minlength=3 * SLOTS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "suffixes"])


def plan_groups(sizes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Group of every slot, whether its prefixes are split by their next word, and the number of groups."""
    split = (sizes > budget) & (np.arange(3 * SLOTS) < 2 * SLOTS)
    groups, group, filled = np.zeros(3 * SLOTS, np.int64), 0, 0
    for slot in np.flatnonzero((sizes > 0) & ~split).tolist():
        if slot // SLOTS and not split[(slot // SLOTS - 1) * SLOTS:slot // SLOTS * SLOTS].any():
            break  # no shorter prefix was split
        if filled and filled + sizes[slot] > budget:
            group, filled = group + 1, 0
        groups[slot], filled = group, filled + sizes[slot]
    return groups, split, group + 1


def _leaves(groups: np.ndarray, split: np.ndarray):
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in _read(batches):
            words, times, hashes = suffixes.take()
            one, two, three = prefix_slots(words, hashes, lang)
            whole = np.where(split[one], np.where(split[two], 3, 2), 1)
            group = groups[np.choose(whole - 1, [one, two, three])]
            texts = pa.array([b"", *list(suffixes.words)[1:]], pa.binary()).cast(pa.string())
            for low in range(0, len(times), ROWS_OUT):
                part = slice(low, low + ROWS_OUT)
                columns = [texts.take(pa.array(w[part])) for w in words]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[part], pa.int32()), pa.array(whole[part], pa.int32()), pa.array([lang] * len(columns[0])), *columns, pa.array(times[part], pa.int64())],
                    names=["group", "whole", "lang", "w1", "w2", "w3", "times"])

    return leaves


def _subtrees(least: int):
    """Nodes of the subtrees whose leaves arrive in order. A node that other groups have a part of is always returned."""

    def changes(column: pa.Array, before) -> np.ndarray:
        first = before is None or column[0].as_py() != before
        return np.r_[first, pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)]

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list = [None] * 4
        open_nodes: list[tuple[list[str], int, int] | None] = [None] * 4  # by depth: words, total, whole
        for batch in batches:
            if not batch.num_rows:
                continue
            names = [batch.column(c) for c in ("lang", "w1", "w2", "w3")]
            times, whole = batch.column("times").to_numpy(), batch.column("whole").to_numpy()
            starts_node, out = np.zeros(batch.num_rows, bool), []
            for depth, column in enumerate(names):
                starts_node = starts_node | changes(column, last[depth])
                starts = np.flatnonzero(starts_node)
                before = int(times[:starts[0] if len(starts) else None].sum())
                if open_nodes[depth]:
                    words, total, needed = open_nodes[depth]
                    open_nodes[depth] = (words, total + before, needed)
                if not len(starts):
                    continue
                totals, needed = np.add.reduceat(times, starts), whole[starts]
                if open_nodes[depth]:
                    out.append((depth, *([x] for x in open_nodes[depth])))
                tail = int(starts[-1])
                open_nodes[depth] = ([c[tail].as_py() for c in names[:depth + 1]], int(totals[-1]), int(needed[-1]))
                keep = np.flatnonzero((totals[:-1] >= least) | (needed[:-1] > depth))
                if len(keep):
                    at = pa.array(starts[:-1][keep])
                    out.append((depth, [c.take(at) for c in names[:depth + 1]], totals[:-1][keep], needed[:-1][keep]))
            last = [c[-1].as_py() for c in names]
            yield from (node_rows(*o) for o in out)
        yield from (node_rows(depth, *([x] for x in node)) for depth, node in enumerate(open_nodes) if node)

    def node_rows(depth: int, words: list, totals, whole) -> pa.RecordBatch:
        if isinstance(words[0], list):  # one node that was open between batches
            words = [pa.array([w], pa.string()) for w in words[0]]
        none = pa.nulls(len(totals), pa.string())
        columns = [*words, *[none] * (3 - depth)]
        rows = pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(np.asarray(whole) > depth)], names=["lang", "w1", "w2", "w3", "total", "shared"])
        # a suffix that ends early has no node at the depths it lacks
        return rows.filter(pc.not_equal(columns[depth], "")) if depth else rows

    return subtrees


def count_phrases(docs: DataFrame, least: int, budget: int = 1 << 22) -> DataFrame:
    """Per language, how often words, pairs and triples occur, where at least ``least`` times; null words mark the
    number of all words. ``budget`` is the number of suffixes a group may hold."""
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_bytes().alias("text"))
    sizes = np.zeros(3 * SLOTS, np.int64)
    for row in texts.mapInArrow(_sizes, "slot long, suffixes long").groupBy("slot").agg(F.sum("suffixes").alias("suffixes")).collect():
        sizes[row.slot] = row.suffixes
    spread = -(-int(sizes[:SLOTS].sum()) // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups, split, n = plan_groups(sizes, max(1, min(budget, spread)))
    leaves = texts.mapInArrow(_leaves(groups, split), "group int, whole int, lang string, w1 string, w2 string, w3 string, times long")
    nodes = scratch.keep(leaves.repartitionById(n, F.col("group")).sortWithinPartitions("lang", "w1", "w2", "w3").select("whole", "lang", "w1", "w2", "w3", "times")
                         .mapInArrow(_subtrees(least), f"{NODE}, shared boolean"))
    keys = ["lang", "w1", "w2", "w3"]
    shared = nodes.filter("shared").groupBy(*keys).agg(F.sum("total").alias("total"))
    return nodes.filter("not shared").drop("shared").unionByName(shared).filter((F.col("total") >= least) | F.col("w1").isNull())


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, cover_percent: int = 50) -> DataFrame:
    """The ``top`` word pairs and triples of every language by how much more often they occur than their parts suggest.

    A phrase that occurs ``a`` times is cut into a first part that occurs ``l`` and a rest that occurs ``r`` times; its
    ``score`` is a million times a * a / (l * r), rounded down, at the cut where that is lowest. Pairs inside a triple that has at
    least ``cover_percent`` of their occurrences are left out, as are phrases found fewer than ``least`` times.
    Returns ``lang``, ``rank`` (from 1; ties by ``a``, then the phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``. A null ``lang`` is ``und``; null and empty texts have no words; repeated rows count each time.
    """
    counts = Scratch(docs.sparkSession, "collocations").keep(count_phrases(docs, least))
    words, pairs = counts.filter("w1 is not null and w2 is null"), counts.filter("w2 is not null and w3 is null")
    triples = counts.filter("w3 is not null")

    def part(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.select("lang", *[F.col(f"w{i}").alias(c) for i, c in enumerate(columns, 1)], F.col("total").alias(name))

    exact = lambda c: f"cast({c} as decimal(38, 0))"
    score = lambda l, r: F.expr(f"({exact(1000000)} * {exact('total')} * {exact('total')}) div ({exact(l)} * {exact(r)})")
    cut = lambda l, r: F.struct(score(l, r).alias("score"), F.col(l).alias("l"), F.col(r).alias("r"))
    longest = triples.select("lang", "total", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p")) \
        .groupBy("lang", "p.w1", "p.w2").agg(F.max("total").alias("covered"))
    two = pairs.join(longest, ["lang", "w1", "w2"], "left").filter(100 * F.coalesce("covered", F.lit(0)) < cover_percent * F.col("total")) \
        .join(part(words, "l1", "w1"), ["lang", "w1"]).join(part(words, "r1", "w2"), ["lang", "w2"]).withColumn("cut", cut("l1", "r1"))
    three = triples.join(part(pairs, "l2", "w1", "w2"), ["lang", "w1", "w2"]).join(part(pairs, "r1", "w2", "w3"), ["lang", "w2", "w3"]) \
        .join(part(words, "l1", "w1"), ["lang", "w1"]).join(part(words, "r2", "w3"), ["lang", "w3"]) \
        .withColumn("cut", F.when(score("l2", "r2") < score("l1", "r1"), cut("l2", "r2")).otherwise(cut("l1", "r1")))
    found = [rows.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("total").alias("a"), "cut.*") for rows in (two, three)]
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each part of a language hold the best of the language, so no task sorts all its phrases
    dealt = found[0].unionByName(found[1]).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for keys in (["lang", "part"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return dealt.join(part(counts.filter("w1 is null"), "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
