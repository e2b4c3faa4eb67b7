"""Packing of tokenized documents into fixed-length training sequences, best fit decreasing.

Best fit takes pieces from long to short and puts each into the open sequence with the least room that
still fits it. Pieces of one length are interchangeable, so the plan follows from the number of pieces of
each length alone. It is made for the whole corpus at once: a segment tree over remaining capacities finds
the tightest open sequence in logarithmic time, and alike sequences are filled together. Counts, plan and
tree are bounded by the sequence length, not by the corpus. Spark counts the lengths, numbers the pieces
of each length, and looks every piece up in the plan.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.ranks import number_within
from civicspark.llm.tokens import word_encoder
from civicspark.session import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_OUT = 10_000


class CapacityTree:
    """Open sequences by remaining capacity, in a segment tree that counts the groups of alike sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]  # (first sequence, sequences)

    def _add(self, capacity: int, by: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, capacity: int, first: int, sequences: int) -> None:
        if capacity and sequences:
            self.groups[capacity].append((first, sequences))
            self._add(capacity, 1)

    def take_tightest(self, need: int) -> tuple[int, int, int] | None:
        """Remove and return (capacity, first, sequences) with the smallest capacity of at least ``need``."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._add(capacity, -1)
        return capacity, *self.groups[capacity].pop()


def plan_best_fit(pieces: dict[int, int], capacity: int) -> np.ndarray:
    """Runs of placed pieces: rows (length, first rank, first sequence, pieces in each sequence, offset).

    ``pieces`` has the number of pieces of each length. The piece of a length with rank r belongs to the
    last run whose first rank is at most r. Runs are sorted by length and first rank.
    """
    tree, sequences, runs = CapacityTree(capacity), 0, []
    for length in sorted(pieces, reverse=True):
        rank, left = 0, pieces[length]
        while left:
            found = tree.take_tightest(length)
            if found is None:
                found = capacity, sequences, -(-left // (capacity // length))
                sequences += found[2]
            room, first, alike = found
            fit = room // length
            full = min(alike, left // fit)
            each, used = (fit, full) if full else (left, 1)  # alike sequences are filled one after the other
            runs.append((length, rank, first, each, capacity - room))
            tree.put(room - each * length, first, used)
            rank, left, first, alike = rank + each * used, left - each * used, first + used, alike - used
            tree.put(room, first, alike)
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _cut(path: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows = word_encoder(path), []
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

        def out():
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py() or "").astype("<u4"), np.uint32(end_id))
                first = len(ids) % capacity or capacity  # the piece that isn't full comes first
                for piece, start in enumerate(range(first - capacity, len(ids), capacity)):
                    part = ids[max(start, 0):start + capacity]
                    rows.append((doc_id, piece, max(start, 0), len(part), zlib.crc32(part.tobytes())))
            if len(rows) >= ROWS_OUT:
                yield out()
                rows = []
        if rows:
            yield out()

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` token ids.

    A document is the ids of its whole text and ``end_id``. Pieces are numbered from 0; ``start`` counts the
    document's ids before the piece, and ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit numbers.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_cut(tokenizer, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``capacity`` tokens as best fit decreasing finds.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.
    Every sequence is filled from offset 0 without gaps. Only documents longer than ``capacity`` are cut. A null
    or empty text is a document of one token. Rows without ``doc_id`` and repeated rows are packed like any
    other. An empty table gives an empty result.
    """
    pieces = Scratch(docs.sparkSession, "token-pieces").keep(token_pieces(docs, tokenizer, capacity, end_id))
    counts = {r.length: r.pieces for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("pieces")).collect()}
    lengths, ranks, firsts, each, offsets = plan_best_fit(counts, capacity).T if counts else np.zeros((5, 0), np.int64)
    lengths_in_order = np.unique(lengths)
    bounds = np.searchsorted(lengths, lengths_in_order, "right")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        run = np.zeros(len(length), np.int64)
        for size in np.unique(length):
            at = np.searchsorted(lengths_in_order, size)
            low, rows = bounds[at - 1] if at else 0, length == size
            run[rows] = low + np.searchsorted(ranks[low:bounds[at]], rank[rows], "right") - 1
        after = rank - ranks[run]
        return pd.DataFrame({"sequence_id": firsts[run] + after // each[run], "offset": offsets[run] + after % each[run] * length})

    placed = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank").withColumn("place", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
