"""Benchmark passages inside documents, also edited and shortened ones, found through shared character q-grams.

A stretch of STRETCH characters copied with at most k edits still shares at least ``STRETCH - q + 1 - k * q`` q-grams with the item, all
on diagonals (place in the text minus place in the item) at most k apart. So shared q-grams are counted in overlapping
diagonal bands, and bands that reach the bound for one edit are kept. There a banded alignment decides whether the text holds the
whole item within its edit budget. So an edited copy is found if one stretch of it has at most one edit. Long items are
also found by their pieces. The benchmark is searched for in blocks of bounded size, and every document is read once for
each block, where it lies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.text import text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Q = 8
STRETCH = 28
BAND = 8
PIECE_BYTES = 256
FULL_BUDGET_BYTES = 80
FILTER_BITS = 22
BYTES_AT_ONCE = 1 << 21
BLOCK_BYTES = 8 << 20
# ASCII letters in lower case and every white-space character as a blank
FOLD = bytes(32 if b in b"\t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fold(text: bytes) -> bytes:
    """Lower case, with blanks for all white space. Places stay the same: a letter whose lower case takes more or fewer bytes is kept."""
    if not text.isascii():
        characters = text.decode(errors="surrogateescape")
        lower = {ord(c): c.lower() for c in set(characters) if c != c.lower() and len(c.encode()) == len(c.lower().encode())}
        text = characters.translate(lower).encode(errors="surrogateescape")
    return text.translate(FOLD)


def grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of q-grams and a 64-bit code of each. Of a repeated character or pair of characters only the first places count."""
    if len(data) < Q:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint16) | data[1:].astype(np.uint16) << np.uint16(8)
    four = two[:-2].astype(np.uint32) | two[2:].astype(np.uint32) << np.uint32(16)
    codes = (four[:-4].astype(np.uint64) | four[4:].astype(np.uint64) << np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    fresh = np.ones(len(codes), bool)
    fresh[1:] &= codes[1:] != codes[:-1]
    fresh[2:] &= codes[2:] != codes[:-2]
    places = np.flatnonzero(fresh)
    return places, codes[places]


@dataclass
class Items:
    """One block of benchmark items, indexed by their q-grams."""

    ids: list[int]
    texts: list[bytes]
    edit_share: float

    def __post_init__(self):
        found = [grams(np.frombuffer(t, np.uint8)) for t in self.texts]
        self.lengths = np.array([len(t) for t in self.texts])
        # short texts are alike by chance, so they may differ less
        self.budget = (self.lengths * self.edit_share * np.minimum(1, self.lengths / FULL_BUDGET_BYTES)).astype(int)
        self.least = np.maximum(np.minimum(STRETCH, self.lengths) - Q + 1 - Q * np.minimum(self.budget, 1), 1)
        every = np.concatenate([codes for _, codes in found])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(found)), [len(c) for c, _ in found])[order]
        self.place = np.concatenate([places for places, _ in found])[order]
        self.codes, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.codes >> np.uint64(64 - FILTER_BITS)] = True

    def regions(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first diagonal, last diagonal) of all bands with enough shared q-grams."""
        at, codes = grams(data)
        likely = self.filter[codes >> np.uint64(64 - FILTER_BITS)]
        at, codes = at[likely], codes[likely]
        found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        same = self.codes[found] == codes
        at, found = at[same], found[same]
        if not len(at):
            return []
        times = self.times[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        # two neighbouring bands always hold all diagonals of one stretch; places start after the longest item
        band = (np.repeat(at, times) - self.place[entry] + self.lengths.max()) // BAND
        keys, counts = np.unique(item.astype(np.int64) << 40 | band, return_counts=True)
        after = np.r_[np.where(np.diff(keys) == 1, counts[1:], 0), 0]
        item, band = keys >> 40, keys & (1 << 40) - 1
        runs: list[tuple[int, int, int]] = []
        for i in np.flatnonzero(counts + after >= self.least[item]):
            k, low = int(item[i]), int(band[i]) * BAND - int(self.lengths.max())
            if runs and runs[-1][0] == k and runs[-1][2] + self.budget[k] >= low:  # stretches of one copy, shifted by edits between them
                runs[-1] = (k, runs[-1][1], low + 2 * BAND - 1)
            else:
                runs.append((k, low, low + 2 * BAND - 1))
        return runs


def align(item: bytes, text: bytes, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``item`` into some part of ``text``, and that part's end; None above the budget.

    Only diagonals on which the item can lie inside the text within its budget are computed.
    """
    wanted, given = np.frombuffer(item, np.uint8), np.frombuffer(text, np.uint8)
    diagonals = np.arange(-budget, len(given) - len(wanted) + budget + 1)
    if not len(diagonals):
        return None
    padded = np.concatenate([np.zeros(budget, np.uint8), given, np.zeros(2 * budget + len(wanted), np.uint8)])
    steps = np.arange(len(diagonals))
    far = len(wanted) + len(given)
    row = np.where(diagonals < 0, far, 0)
    for i, character in enumerate(wanted):
        kept = row + (padded[i:i + len(diagonals)] != character)
        column = i + diagonals  # place in the text of this row's character
        kept[(column < 0) | (column >= len(given))] = far
        dropped = np.r_[row[1:], far] + 1
        row = np.minimum(kept, dropped)
        row[column + 1 < 0] = far
        row = np.minimum.accumulate(row - steps) + steps
        row[column + 1 > len(given)] = far
        if row.min() > budget:
            return None
    best = int(np.argmin(row))
    return int(row[best]), int(diagonals[best]) + len(wanted)


def find_items(items: Items, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of every copy in some texts, places in bytes."""
    gap = b"\0" * Q  # no item continues over the end of a text
    folded = [fold(t) for t in texts]
    joined = gap.join(folded) + gap
    starts = np.cumsum([0, *(len(t) + Q for t in folded[:-1])])
    found = []
    for item, low, high in items.regions(np.frombuffer(joined, np.uint8)):
        wanted, budget = items.texts[item], int(items.budget[item])
        text = int(np.searchsorted(starts, max(low + budget, 0) + len(wanted) // 2, "right")) - 1
        for k in {max(text - 1, 0), text, min(text + 1, len(texts) - 1)}:
            begin, end = max(low - budget - starts[k], 0), min(high + len(wanted) + budget - starts[k], len(folded[k]))
            if end - begin < len(wanted) - budget:
                continue
            part = folded[k][begin:end]
            exact = part.find(wanted)
            while exact >= 0:
                found.append((k, item, int(begin) + exact, int(begin) + exact + len(wanted), 0))
                exact = part.find(wanted, exact + len(wanted))
            if not found or found[-1][:2] != (k, item) or found[-1][3] <= begin:
                if near := align(wanted, part, budget):
                    edits, stop = near
                    back = align(wanted[::-1], part[:stop][::-1], budget)
                    found.append((k, item, int(begin) + stop - (back[1] if back else stop), int(begin) + stop, edits))
    return sorted(set(found))


def _search(items: Items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(ids, texts):
            rows = []
            for text, item, start, end, edits in find_items(items, texts):
                before = len(texts[text][:start].decode(errors="ignore"))
                rows.append((ids[text], items.ids[item], before, before + len(texts[text][start:end].decode(errors="ignore")), edits))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names=["doc_id", "item_id", "start", "end", "edits"])

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > BYTES_AT_ONCE:
                    yield found(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield found(ids, texts)

    return search


def pieces_of(item: bytes) -> list[bytes]:
    """A long item's overlapping pieces; a short one as it is. Pieces don't end within a character."""
    if len(item) <= 2 * PIECE_BYTES:
        return [item]
    cuts = [next(i for i in range(low, -1, -1) if item[i] & 0xC0 != 0x80) for low in range(0, len(item) - PIECE_BYTES // 2, PIECE_BYTES // 2)] + [len(item)]
    return [item[low:high] for low, high in zip(cuts, [*cuts[2:], len(item)])][:len(cuts) - 2]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.25) -> DataFrame:
    """Every copy of a benchmark item in a document, with edits to at most ``edit_share`` of the item's bytes (fewer for items under 80).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the document's text) and ``edits``. Case and kinds of white
    space don't count as edits. An item of over 512 bytes is found by its pieces of about 256, one row each. Items
    of fewer than eight bytes, null ones among them, are in texts of every kind and are not looked for. Null and empty texts hold no item.
    Repeated rows are each searched, and rows without ``doc_id`` are reported with a null one.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_bytes().alias("text")).filter(F.octet_length("text") >= Q)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first().bytes
    blocks = -(-size // BLOCK_BYTES)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, end long, edits long")
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if own:
            parts = [(r.item_id, piece) for r in own for piece in pieces_of(fold(bytes(r.text)))]
            known = Items([k for k, _ in parts], [piece for _, piece in parts], edit_share)
            found = found.unionByName(rows.mapInArrow(_search(known), found.schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with their columns as they are. Rows without ``doc_id`` stay."""
    leaks = benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
