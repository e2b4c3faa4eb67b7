"""Language-model scores of texts by an interpolated modified Kneser-Ney bigram model.

The model is counted over the whole training part of the corpus and kept on disk as sorted arrays, which workers
map into memory instead of loading:

* words: sorted 64-bit hashes, so that a word's number is its place, with running token counts;
* pairs: sorted numbers of (word before, word), with their counts where they exceed one;
* for every word, the weight it leaves to the lower order when it comes before, and in how many ways it follows.

Counting works on arrays as well. A task sends each part of the model one sorted block of distinct words or pairs,
and the task that owns the part merges the blocks. Pairs are dealt out by the running count of the word before,
so a frequent word's pairs spread over as many parts as its share of the corpus.
"""

from __future__ import annotations

import os
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm import files
from civicspark.llm.text import id_remainder, text_bytes
from civicspark.session import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = b" "  # the token after each text, and before the first word; no word can equal it
BYTES_AT_ONCE = 1 << 22
ENTRIES_HELD = 4_000_000
BLOCK = "part long, keys binary, counts binary"


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, an end after each text, and the number of tokens of each text."""
    words: list[bytes] = []
    sizes = []
    for text in texts:
        before = len(words)
        words += text.lower().split()  # for bytes, lower() changes A-Z only
        words.append(END)
        sizes.append(len(words) - before)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.array(sizes)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of Arrow batches (doc_id, text), a few megabytes at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > BYTES_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def blocks(found: Iterator[tuple[np.ndarray, np.ndarray]], part_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Merge (keys, counts) of a task and cut them into one block for each part of the model.

    Keys are stored as differences, which compress well.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def cut():
        keys, counts = summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
        parts = part_of(keys)
        order = np.argsort(parts, kind="stable")
        keys, counts, parts = keys[order], counts[order], parts[order]
        edges = np.r_[np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]), len(parts)]
        for low, high in zip(edges[:-1], edges[1:]):
            yield pa.RecordBatch.from_arrays([pa.array([int(parts[low])]), pa.array([np.diff(keys[low:high], prepend=np.uint64(0)).tobytes()], pa.binary()),
                                              pa.array([counts[low:high].astype("<u8").tobytes()], pa.binary())], names=["part", "keys", "counts"])

    for keys, counts in found:
        held.append((keys, counts))
        if sum(len(k) for k, _ in held) > ENTRIES_HELD:
            held = [summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))]
            if len(held[0][0]) > ENTRIES_HELD // 2:
                yield from cut()
                held = []
    if held:
        yield from cut()


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each part that a task owns, with its distinct keys and their counts."""
    got = defaultdict(list)
    for batch in batches:
        for part, keys, counts in zip(*(batch.column(i) for i in range(3))):
            got[part.as_py()].append((np.cumsum(np.frombuffer(keys.as_py(), np.uint64)), np.frombuffer(counts.as_py(), np.uint64)))
    for part in sorted(got):
        held = got.pop(part)
        yield part, *summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))


@dataclass
class Model:
    """Where the arrays lie and the few numbers that hold for all of them."""

    folder: str
    parts: int  # a power of two
    words: np.ndarray | None = None  # words before each part, and in all
    tokens: np.ndarray | None = None  # tokens before each part, and in all
    discounts: np.ndarray | None = None  # for pairs seen once, twice and more often; at 0 for unseen ones
    follow_discounts: np.ndarray | None = None
    follows: int = 0  # distinct pairs
    follow_rest: float = 0.0  # share that words leave to unseen ones

    def array(self, name: str, part: int, kind: str) -> np.ndarray:
        path = os.path.join(self.folder, f"{name}-{part:05d}")
        return np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.zeros(0, kind)

    def open(self) -> Model:
        every = range(self.parts)
        self.hashes, self.running = [self.array("words", p, "<u8") for p in every], [self.array("running", p, "<u8") for p in every]
        self.singles, self.pairs, self.counts = ([self.array(n, p, k) for p in every] for n, k in (("singles", "<u8"), ("pairs", "<u8"), ("counts", "<u4")))
        self.rest, self.ways = [self.array("rest", p, "<f4") for p in every], [self.array("ways", p, "<u4") for p in every]
        return self

    def part_of_hash(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - self.parts.bit_length())).astype(np.int64) if self.parts > 1 else np.zeros(len(hashes), np.int64)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers (-1: unknown), token counts, and tokens before the word, for distinct hashes."""
        order = np.argsort(hashes)
        ids, count, before = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        edges = np.searchsorted(self.part_of_hash(hashes[order]), np.arange(self.parts + 1))
        for part, own in enumerate(self.hashes):
            rows = order[edges[part]:edges[part + 1]]
            if len(rows) and len(own):
                at = np.minimum(np.searchsorted(own, hashes[rows]), len(own) - 1)
                hit = own[at] == hashes[rows]
                rows, at = rows[hit], at[hit]
                ids[rows] = self.words[part] + at
                before[rows] = self.running[part][at]
                count[rows] = self.running[part][at + 1] - self.running[part][at]
                before[rows] += self.tokens[part]
        return ids, count, before

    def encode(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, distinct = pd.factorize(hashes)
        return tuple(x[codes] for x in self.number(distinct))

    def part_of_pair(self, after: np.ndarray, before: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The part of a pair: where the word before starts among all tokens, and a hash of the word after within its share."""
        mixed = (after.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
        return np.minimum(((before + mixed / float(1 << 53) * count) * (self.parts / self.tokens[-1])).astype(np.int64), self.parts - 1)

    def pair_counts(self, keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
        order = np.argsort(parts.astype(np.uint16), kind="stable")
        found, edges = np.zeros(len(keys), np.int64), np.searchsorted(parts[order], np.arange(self.parts + 1))
        for part in range(self.parts):
            rows = order[edges[part]:edges[part + 1]]
            for own, counts in ((self.singles[part], None), (self.pairs[part], self.counts[part])):
                if len(rows) and len(own):
                    wanted = keys[rows]
                    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    hit = own[at] == wanted
                    found[rows[hit]] = 1 if counts is None else counts[at[hit]]
        return found

    def by_word(self, arrays: list[np.ndarray], ids: np.ndarray) -> np.ndarray:
        """Values of known words; numbers need not be distinct."""
        codes, distinct = pd.factorize(ids, sort=True)
        edges, out = np.searchsorted(distinct, self.words), np.zeros(len(distinct))
        for part, own in enumerate(arrays):
            out[edges[part]:edges[part + 1]] = own[distinct[edges[part]:edges[part + 1]] - self.words[part]]
        return out[codes]

    def probabilities(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token after the one before it, and the tokens' training counts."""
        ids, count, before = self.encode(np.r_[np.uint64(xxhash.xxh64_intdigest(END)), hashes])
        context, word = ids[:-1], ids[1:]
        known = word >= 0
        ways = np.zeros(len(word))
        ways[known] = self.by_word(self.ways, word[known])
        unseen = 1 / (self.words[-1] + 1)
        single = (ways - self.follow_discounts[np.minimum(ways, 3).astype(int)]) / max(self.follows, 1) + self.follow_rest * unseen
        result, after_known = single.copy(), np.flatnonzero(context >= 0)
        if len(after_known):
            total = count[:-1][after_known]
            result[after_known] *= self.by_word(self.rest, context[after_known])
            both = after_known[known[after_known]]
            pairs = np.zeros(len(word))
            pairs[both] = self.pair_counts((context[both].astype(np.uint64) << np.uint64(32)) | word[both].astype(np.uint64), self.part_of_pair(word[both], before[:-1][both], count[:-1][both]))
            seen = pairs[after_known]
            result[after_known] += (seen - self.discounts[np.minimum(seen, 3).astype(int)]) / total
        return result, count[1:]


def discounts(times: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and above, from how many keys occur once to four times."""
    n = np.maximum(times.astype(float), 1)
    base = n[0] / (n[0] + 2 * n[1])
    return np.r_[0.0, [min(max(k - (k + 1) * base * n[k] / n[k - 1], 0.1 * k), 0.95 * k) for k in (1, 2, 3)]]


def _times(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def _row(values: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int64()) for v in values.values()], names=list(values))


def _count_words(model: Model):
    def count(batches):
        def found():
            for _, texts in chunks(batches):
                codes, distinct = pd.factorize(tokens_of(texts)[0])
                yield distinct, np.bincount(codes).astype(np.uint64)
        yield from blocks(found(), model.part_of_hash)

    def write(batches):
        for part, keys, counts in merged(batches):
            files.write_file(model.folder, f"words-{part:05d}", [keys.tobytes()])
            files.write_file(model.folder, f"running-{part:05d}", [np.r_[np.uint64(0), np.cumsum(counts)].astype("<u8").tobytes()])
            yield _row({"part": part, "words": len(keys), "tokens": int(counts.sum())})

    return count, write


def _count_pairs(model: Model):
    def count(batches):
        model.open()

        def found():
            start = np.uint64(xxhash.xxh64_intdigest(END))
            for _, texts in chunks(batches):
                ids, _, _ = model.encode(np.r_[start, tokens_of(texts)[0]])
                codes, distinct = pd.factorize((ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:].astype(np.uint64))
                yield distinct, np.bincount(codes).astype(np.uint64)

        def part_of(keys):  # keys are sorted, so the words before are as well
            first = (keys >> np.uint64(32)).astype(np.int64)
            before, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
            edges = np.searchsorted(first, model.words)
            for part in range(model.parts):
                rows = slice(edges[part], edges[part + 1])
                at = first[rows] - model.words[part]
                if len(at):
                    running = model.running[part]
                    before[rows], count[rows] = running[at] + np.uint64(model.tokens[part]), running[at + 1] - running[at]
            return model.part_of_pair((keys & np.uint64(0xFFFFFFFF)).astype(np.int64), before, count)

        yield from blocks(found(), part_of)

    def write(batches):
        for part, keys, counts in merged(batches):
            single = counts == 1
            files.write_file(model.folder, f"singles-{part:05d}", [keys[single].tobytes()])
            files.write_file(model.folder, f"pairs-{part:05d}", [keys[~single].tobytes()])
            files.write_file(model.folder, f"counts-{part:05d}", [np.minimum(counts[~single], 0xFFFFFFFF).astype("<u4").tobytes()])
            yield _row(dict(zip(("part", "n1", "n2", "n3", "n4"), (-1, *_times(counts)))) | {"ids": b"", "before": b"", "after": b""})
            # what this part knows of each word: how often it comes before, by count, and in how many ways it follows
            first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
            ids, codes = np.unique(np.concatenate([first, second]), return_inverse=True)
            before = np.bincount(codes[: len(keys)] * 3 + np.minimum(counts, 3).astype(int) - 1, minlength=3 * len(ids))
            after = np.bincount(codes[len(keys):], minlength=len(ids))
            edges = np.searchsorted(ids, model.words)
            for owner in range(model.parts):
                low, high = edges[owner], edges[owner + 1]
                if low < high:
                    yield _row({"part": owner, "n1": 0, "n2": 0, "n3": 0, "n4": 0, "ids": (ids[low:high] - model.words[owner]).astype("<u4").tobytes(),
                                "before": before[3 * low:3 * high].astype("<u4").tobytes(), "after": after[low:high].astype("<u4").tobytes()})

    return count, write


def _sum_words(model: Model):
    def write(batches):
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                size = int(model.words[part + 1] - model.words[part])
                before, after = sums.setdefault(part, (np.zeros((size, 3), np.int64), np.zeros(size, np.int64)))
                ids = np.frombuffer(row["ids"], "<u4")  # distinct within a row
                before[ids] += np.frombuffer(row["before"], "<u4").reshape(-1, 3)
                after[ids] += np.frombuffer(row["after"], "<u4")
        for part, (before, after) in sums.items():
            total = np.diff(np.asarray(model.array("running", part, "<u8")).astype(np.int64))
            files.write_file(model.folder, f"rest-{part:05d}", [((before @ model.discounts[1:]) / total).astype("<f4").tobytes()])
            files.write_file(model.folder, f"ways-{part:05d}", [np.minimum(after, 0xFFFFFFFF).astype("<u4").tobytes()])
            yield _row(dict(zip(("n1", "n2", "n3", "n4"), _times(after))) | {"words": len(after), "ways": int(after.sum())})

    return write


def train(texts: DataFrame, folder: str | None = None) -> Model:
    """Count the model over all rows of ``texts`` (doc_id, text as binary) and write it to a shared folder.

    The folder must be mounted on every machine; it defaults to a new one in the shared checkpoint folder. The number of
    parts follows ``spark.sql.shuffle.partitions``, which bounds what one task merges.
    """
    spark = texts.sparkSession
    scratch = Scratch(spark, "language-model")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = Model(files.local_path(folder or scratch.base), 1 << min(max(width - 1, 0).bit_length(), 15))

    def owned(task, schema):
        return texts.mapInArrow(task, BLOCK).repartition(model.parts, "part"), schema

    count, write = _count_words(model)
    sizes, schema = owned(count, "part long, words long, tokens long")
    words, tokens = np.zeros(model.parts + 1, np.int64), np.zeros(model.parts + 1, np.int64)
    for r in sizes.mapInArrow(write, schema).collect():
        words[r.part + 1], tokens[r.part + 1] = r.words, r.tokens
    model.words, model.tokens = np.cumsum(words), np.cumsum(tokens)
    if model.words[-1] >= 1 << 32:
        raise ValueError("more than four billion distinct words")
    count, write = _count_pairs(model)
    pairs, schema = owned(count, "part long, n1 long, n2 long, n3 long, n4 long, ids binary, before binary, after binary")
    partial = scratch.keep(pairs.mapInArrow(write, schema))
    times = partial.filter("part < 0").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n1", "n2", "n3", "n4")]).first()
    model.discounts = discounts(np.array(times))
    sums = partial.filter("part >= 0").select("part", "ids", "before", "after").repartition(model.parts, "part") \
        .mapInArrow(_sum_words(model), "n1 long, n2 long, n3 long, n4 long, words long, ways long").collect()
    follow = np.array([list(r) for r in sums] or [[0] * 6]).sum(axis=0)
    model.follow_discounts, model.follows = discounts(follow[:4]), int(follow[5])
    left = follow[0], follow[1], follow[4] - follow[0] - follow[1]
    model.follow_rest = float(np.dot(model.follow_discounts[1:], left) / follow[5]) if follow[5] else 1.0
    return model


def _score(model: Model):
    def score(batches):
        model.open()
        tokens, words = int(model.tokens[-1]), int(model.words[-1])
        for ids, texts in chunks(batches):
            hashes, sizes = tokens_of(texts)
            probability, count = model.probabilities(hashes)
            first = np.cumsum(sizes) - sizes
            base = np.log10((count + 1) / (tokens + words + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(np.add.reduceat(count > 0, first, dtype=np.int64)), pa.array(np.full(len(ids), tokens)),
                 pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(np.log10(probability), first))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2, folder: str | None = None) -> DataFrame:
    """Learn from most documents and score all of them.

    Documents whose crc32 of the id leaves ``held_out`` modulo ``folds`` are not learned from, nor are rows without
    ``doc_id``. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram) and ``score``, the model's log10 probability of the text; ``-score / n_tokens`` is the logarithm of its
    perplexity. A null text counts as an empty one, whose only token is the end. Repeated rows count and are scored each. With
    nothing to learn from, every token has probability 1 over the empty vocabulary's single unseen word.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    out = F.coalesce(id_remainder("doc_id", folds) == held_out, F.lit(True))
    model = train(rows.filter(~out), folder)
    scored = rows.mapInArrow(_score(model), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
