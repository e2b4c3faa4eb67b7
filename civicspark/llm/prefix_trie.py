"""The trie of conversations' first turns: which prefixes conversations share, and what storing them once saves.

A node is a distinct sequence of first turns. Its path is a 128-bit hash of them: every turn's hash, which includes its place,
joined by exclusive or, so that a running window yields it and no conversation is gathered.

Totals over subtrees are found by time-forward processing. Nodes are sorted by falling depth, so children come before
their parents, and each sends its totals ahead to its parent through a priority queue that spills to shared storage. Subtrees
are dealt over shards: nodes with at least a thousandth of all turns below them form the crown, and every subtree that hangs on it
lies in one shard. The shards' roots then pass their totals on, and the crown is processed in the same way.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicspark.llm.files import open_file, storage, write_file
from civicspark.session import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH = ["path", "path2"]
PARENT = ["parent", "parent2"]
TOTALS = ["n_children", "n_leaves", "saved"]
CROWN_SHARE = 1000
HELD_MESSAGES = 1 << 21
IDS_AT_ONCE = 10_000


class SpillingQueue:
    """Totals sent to nodes that come later, taken in the nodes' order.

    Messages wait in sorted runs. Beyond ``limit`` messages in memory, a run is written to the shared folder and read back piece
    by piece; the file goes when its run is used up.
    """

    def __init__(self, folder: str, limit: int):
        self.folder, self.limit = folder, limit
        self.fresh: list[tuple[np.ndarray, np.ndarray]] = []
        self.runs: list[Iterator[tuple[np.ndarray, np.ndarray]]] = []
        self.heads: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.fresh.append((keys, values))
        self.waiting += len(keys)
        if self.waiting > self.limit:
            self._settle(spill=True)

    def _settle(self, spill: bool) -> None:
        if not self.fresh:
            return
        keys, values = (np.concatenate(c) for c in zip(*self.fresh))
        order = np.argsort(keys, kind="stable")
        run = keys[order], values[order]
        self.fresh, self.waiting = [], 0
        rest = self._spilled(*run) if spill else iter([run])
        self.runs.append(rest)
        self.heads.append(next(rest))

    def _spilled(self, keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        name, size = f"messages-{uuid.uuid4().hex}", max(1, self.limit // 64)
        parts = [slice(low, low + size) for low in range(0, len(keys), size)]
        write_file(self.folder, name, (column[p].tobytes() for p in parts for column in (keys, values)))
        lengths, kinds, shape = [len(keys[p]) for p in parts], (keys.dtype, values.dtype), values.shape[1:]
        del keys, values

        def read():
            with open_file(self.folder, name) as file:
                for n in lengths:
                    own = np.frombuffer(file.read(n * kinds[0].itemsize), kinds[0])
                    yield own, np.frombuffer(file.read(n * kinds[1].itemsize * int(np.prod(shape))), kinds[1]).reshape(n, *shape)
            system, path = storage(self.folder)
            system.delete_file(f"{path}/{name}")

        return read()

    def take_through(self, last) -> tuple[np.ndarray, np.ndarray]:
        """Remove and return, in any order, all messages for keys up to ``last``."""
        self._settle(spill=False)
        keys, values, alive = [], [], []
        for i, (own, totals) in enumerate(self.heads):
            while True:
                cut = int(np.searchsorted(own, last, "right"))
                keys.append(own[:cut])
                values.append(totals[:cut])
                own, totals = own[cut:], totals[cut:]
                if len(own) or (more := next(self.runs[i], None)) is None:
                    break
                own, totals = more
            self.heads[i] = own, totals
            if len(own):
                alive.append(i)
        self.heads, self.runs = [self.heads[i] for i in alive], [self.runs[i] for i in alive]
        return (np.concatenate(keys), np.concatenate(values)) if keys else (np.zeros(0, "S20"), np.zeros((0, len(TOTALS)), np.int64))


def node_keys(depth: np.ndarray, path: np.ndarray, path2: np.ndarray) -> np.ndarray:
    """Keys whose order is that of falling depth, then of the path."""
    keys = np.zeros(len(depth), [("depth", ">u4"), ("path", ">u8"), ("path2", ">u8")])
    keys["depth"] = np.uint32(0xFFFFFFFF) - depth.astype(np.uint32)
    for name, column in (("path", path), ("path2", path2)):
        keys[name] = column.view(np.uint64) ^ np.uint64(1 << 63)
    return keys.view("S20")


def _time_forward(folder: str, limit: int):
    """Add up subtree totals of nodes that arrive by falling depth, then path."""

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder, limit)
        for batch in batches:
            column = {name: batch.column(name).to_numpy() for name in ("depth", *PATH, *PARENT, *TOTALS)}
            depths = column["depth"]
            cuts = np.r_[0, np.flatnonzero(np.diff(depths)) + 1, len(depths)]
            sums = np.stack([column[t] for t in TOTALS], axis=1)
            for low, high in zip(cuts[:-1], cuts[1:]):  # children of a level's nodes lie before it
                if low == high:
                    continue
                level = slice(low, high)
                keys = node_keys(depths[level], *(column[p][level] for p in PATH))
                sent_to, sent = queue.take_through(keys[-1])
                np.add.at(sums[level], np.searchsorted(keys, sent_to), sent)
                sums[level, 1] = np.where(sums[level, 0] == 0, 1, sums[level, 1])
                up = sums[level].copy()
                up[:, 0] = 1  # one child
                inside = ~batch.column("top").to_numpy(zero_copy_only=False)[level]
                queue.push(node_keys(depths[level] - 1, *(column[p][level] for p in PARENT))[inside], up[inside])
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in NODE_NAMES), *(pa.array(sums[:, i]) for i in range(len(TOTALS)))], names=[*NODE_NAMES, *TOTALS])

    return forward


NODE_NAMES = ["depth", *PATH, *PARENT, "conv_id", "n_convs", "top"]
NODE = "depth int, path long, path2 long, parent long, parent2 long, conv_id long, n_convs long, top boolean, n_children long, n_leaves long, saved long"


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0: the node's path and its parent's, and whether the conversation ends there."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = said.withColumn("depth", F.row_number().over(ordered)) \
        .withColumns({"own": F.xxhash64("depth", "role", "text"), "own2": F.xxhash64(F.lit(1), "depth", "role", "text")}) \
        .select("conv_id", "depth", *[F.bit_xor(o).over(so_far).alias(p) for p, o in zip(PATH, ("own", "own2"))], "own", "own2",
                F.length("text").alias("chars"), F.lead("depth").over(ordered).isNull().alias("last")) \
        .select("conv_id", "depth", *PATH, *[F.col(p).bitwiseXOR(F.col(o)).alias(q) for p, o, q in zip(PATH, ("own", "own2"), PARENT)], "chars", "last")
    zero = F.lit(0).cast("long")
    roots = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("silent")) \
        .unionByName(turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("silent"))) \
        .groupBy("conv_id").agg(F.min("silent").alias("last")) \
        .select("conv_id", F.lit(0).alias("depth"), *[zero.alias(p) for p in (*PATH, *PARENT)], F.lit(0).alias("chars"), "last")
    return said.unionByName(roots)


def _sorted_totals(nodes: DataFrame, folder: str, limit: int) -> DataFrame:
    ordered = nodes.sortWithinPartitions(F.desc("depth"), *PATH).select(*NODE_NAMES, *TOTALS)
    return ordered.mapInArrow(_time_forward(folder, limit), NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, crown_share: int = CROWN_SHARE, held_messages: int = HELD_MESSAGES) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations' first turns, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names further ones without a turn by ``conv_id``. Turns are
    equal when role and text are; null ones count as empty. A null ``turn`` comes first, ties go by role and text, and a
    repeated row is a turn of its own. Rows without ``conv_id`` form one conversation that has no number. Without conversations
    there are no nodes.

    Nodes: ``path`` and ``path2`` (together the key), ``depth`` (0: the root), ``conv_id`` (smallest conversation through it),
    ``parent_conv_id`` (its parent's), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved`` (characters that storing each shared turn
    of the subtree once saves). Ends: ``path``, ``path2`` and ``conv_id``.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    rows = scratch.keep(_paths(turns, turns.select("conv_id").limit(0) if conversations is None else conversations))
    everyone = rows.filter("depth = 0").count()
    crown = scratch.keep(rows.groupBy(*PATH).count().filter(F.col("count") * crown_share >= everyone).select(*PATH, F.lit(True).alias("in_crown")))
    # all members of a node below the crown leave the crown at the same place, which names its shard
    placed = rows.join(crown, PATH, "left").withColumn("in_crown", F.coalesce("in_crown", F.lit(False)))
    leaves_at = F.min(F.when(~F.col("in_crown"), F.struct("depth", *PATH))).over(Window.partitionBy("conv_id"))
    placed = placed.withColumn("shard", F.when(~F.col("in_crown"), F.struct(leaves_at["path"].alias("path"), leaves_at["path2"].alias("path2"))))
    nodes = placed.groupBy("depth", *PATH).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in (*PARENT, "chars", "in_crown", "shard")]) \
        .withColumns({"saved": (F.col("n_convs") - 1) * F.col("chars"), "n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")})
    nodes = scratch.keep(nodes.withColumn("top", F.coalesce((F.col("shard.path") == F.col("path")) & (F.col("shard.path2") == F.col("path2")), F.col("depth") == 0)))
    below = scratch.keep(_sorted_totals(nodes.filter("not in_crown").repartition("shard"), scratch.base, held_messages))
    passed = below.filter("top").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("passed")) \
        .withColumnsRenamed(dict(zip(PARENT, PATH)))
    above = nodes.filter("in_crown").drop("n_children", "n_leaves").join(passed, PATH, "left") \
        .withColumn("saved", F.col("saved") + F.coalesce("passed", F.lit(0))).fillna(0, ["n_children", "n_leaves"])
    above = scratch.keep(_sorted_totals(above.coalesce(1), scratch.base, held_messages))  # at most crown_share nodes a level

    def with_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
        named = parents.select(*[F.col(p).alias(q) for p, q in zip(PATH, PARENT)], (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
        return children.join(named, ["depth", *PARENT], "left")

    found = with_parents(below.filter("not top"), below).unionByName(with_parents(below.filter("top").unionByName(above), above))
    return found.select(*PATH, "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"), rows.filter("last").select(*PATH, "conv_id")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], names=[*PATH, "digest"])

    for batch in batches:
        done = []
        for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*PATH, "ids"))):
            if own != key:
                if key:
                    done.append(row())
                key, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if key:
        yield row()


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the rising, comma-joined numbers of the conversations that end at a node, for nodes where any does.

    Numbers are joined in pieces first, so the task that digests a very common end reads few rows, one after the other.
    """
    pieces = ends.groupBy(*PATH, F.floor(F.col("conv_id") / F.lit(float(IDS_AT_ONCE))).alias("piece")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition(*PATH).sortWithinPartitions(*PATH, "piece").select(*PATH, "ids").mapInArrow(_digests, "path long, path2 long, digest string")
