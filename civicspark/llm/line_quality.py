"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. The field scores a line by its own features and those of the lines before
and after it, and scores each pair of neighbouring labels. Forward-backward gives each line's probability of being
good, and a document's score is their mean weighted by line length, put on the scale of document labels. Lines learn
from documents: a line of a labelled document carries its document's label.

Features are counted for whole batches of texts at once, on their bytes. Training runs on the driver over a
bounded sample of labelled documents' features; scoring reads each text once, wherever it lies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.text import id_remainder, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["symbols", "exclamations", "capitals", "digits", "doubled_words", "same_lines", "length", "word_length", "symbols_at_all", "capitals_at_all"]
BYTES_AT_ONCE = 1 << 21
# An odd base of the rolling hash by which equal words and lines are recognised.
BASE = np.uint64(0x9E3779B97F4A7C15)


def _table(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


SPACE = _table(b" \t\n\x0b\x0c\r")
SYMBOL = _table(b"#$%&*+/<=>@[\\]^_`{|}~")
CAPITAL = _table(bytes(range(65, 91)))
LETTER = _table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
DIGIT = _table(b"0123456789")
EXCLAMATION = _table(b"!")


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of some texts, the line's length in bytes, and the number of lines of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    breaks = data == 10
    ends = np.flatnonzero(breaks)
    starts = np.r_[0, ends[:-1] + 1]
    lengths = ends - starts
    lines_of = np.array([t.count(b"\n") + 1 for t in texts])
    text_of = np.repeat(np.arange(len(texts)), lines_of)
    count = lambda table: np.add.reduceat(table[data], starts, dtype=np.int32).astype(np.float64)

    # prefix sums of byte * BASE^place; dividing by BASE^start makes equal stretches equal wherever they lie
    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    inverse = np.cumprod(np.full(len(data), np.uint64(pow(int(BASE), -1, 1 << 64)), np.uint64))
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)]
    stretch = lambda low, high: (sums[high] - sums[low]) * inverse[low]

    space = SPACE[data]
    begins = ~space & np.r_[True, space[:-1]]
    word_starts = np.flatnonzero(begins)
    word_ends = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    words = np.add.reduceat(begins, starts, dtype=np.int32).astype(np.float64)
    hashes, line_of_word = stretch(word_starts, word_ends), np.searchsorted(ends, word_starts)
    doubled = np.zeros(len(ends))
    if len(hashes) > 1:
        same = (hashes[1:] == hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
        doubled = np.bincount(line_of_word[1:][same], minlength=len(ends)).astype(np.float64)

    order = np.lexsort((np.arange(len(ends)), stretch(starts, ends), text_of))
    line_hash = stretch(starts, ends)[order]
    again = np.zeros(len(ends))
    again[order[1:]] = (line_hash[1:] == line_hash[:-1]) & (text_of[order][1:] == text_of[order][:-1]) & (lengths[order][1:] > 0)

    symbols, capitals = count(SYMBOL) / (lengths + 1), count(CAPITAL) / (count(LETTER) + 1)
    found = np.column_stack([
        np.sqrt(symbols), np.sqrt(count(EXCLAMATION) / (lengths + 1)), capitals, count(DIGIT) / (lengths + 1), doubled / (words + 1), again,
        np.log1p(lengths) / 5, (lengths + 6) / (words + 1) / 10, symbols > 0.02, capitals > 0.5])
    return found, lengths, lines_of


def with_neighbours(features: np.ndarray, lines_of: np.ndarray) -> np.ndarray:
    """Each line's features, a constant, and the features of the lines before and after it in its text."""
    last = np.cumsum(lines_of) - 1
    first = last - lines_of + 1
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.hstack([np.ones((len(features), 1)), features, before, after])


@dataclass
class Chain:
    """Weights of a line's features for being good, and the scores of neighbouring label pairs."""

    weights: np.ndarray
    pairs: np.ndarray  # [label before, label]
    scale: tuple[float, float] = (1.0, 0.0)  # from the log odds of a text's mean to those of its score

    def marginals(self, inputs: np.ndarray, lines_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability that each line is good, summed probabilities of label pairs, and each text's log normaliser.

        Texts advance together, line by line, the longest first.
        """
        scores = inputs @ self.weights
        order = np.argsort(-lines_of, kind="stable")
        first, count = (np.cumsum(lines_of) - lines_of)[order], lines_of[order]
        forward, backward = np.zeros((len(scores), 2)), np.zeros((len(scores), 2))
        emission = np.column_stack([np.zeros(len(scores)), scores])
        forward[first] = emission[first]
        going = [first]
        for step in range(1, int(count[0]) if len(count) else 0):
            at = first[: np.searchsorted(-count, -step, "left")] + step
            came = forward[at - 1][:, :, None] + self.pairs
            forward[at] = np.logaddexp(came[:, 0], came[:, 1]) + emission[at]
            going.append(at)
        pair_sums = np.zeros((2, 2))
        ends = first + count - 1
        total = np.zeros(len(scores))
        normaliser = np.logaddexp(forward[ends, 0], forward[ends, 1])
        for at in going[:0:-1]:
            to = emission[at] + backward[at]
            went = self.pairs + to[:, None, :]
            backward[at - 1] = np.logaddexp(went[:, :, 0], went[:, :, 1])
            pair_sums += np.exp(forward[at - 1][:, :, None] + went - normaliser[: len(at), None, None]).sum(axis=0)
        text_total = np.zeros(len(lines_of))
        text_total[order] = normaliser
        total = np.repeat(text_total, lines_of)
        return np.exp(forward[:, 1] + backward[:, 1] - total), pair_sums, text_total

    def log_odds(self, inputs: np.ndarray, lengths: np.ndarray, lines_of: np.ndarray) -> np.ndarray:
        """Log odds of each text's length-weighted mean probability of a good line."""
        good, _, _ = self.marginals(inputs, lines_of)
        first = np.cumsum(lines_of) - lines_of
        weight = lengths + 1e-6
        mean = np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 1e-9, 1 - 1e-9)
        return np.log(mean / (1 - mean))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        features, lengths, lines_of = line_features(texts)
        return _probability(self.scale[0] * self.log_odds(with_neighbours(features, lines_of), lengths, lines_of) + self.scale[1])


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def fit_scale(log_odds: np.ndarray, labels: np.ndarray, steps: int = 500) -> tuple[float, float]:
    """Slope and shift that turn the log odds of texts into those of their labels: a logistic fit with a light penalty.

    Lines of bad texts may look ordinary one by one, which leaves the means of such texts too high.
    """
    inputs, state = np.column_stack([log_odds, np.ones(len(labels))]), np.array([1.0, 0.0])
    loss = lambda w: np.logaddexp(0, np.where(labels == 1, -1, 1) * (inputs @ w)).sum() + 0.05 * ((w - (1, 0)) ** 2).sum()
    for _ in range(steps):
        p = _probability(inputs @ state)
        slope = inputs.T @ (labels - p) - 0.1 * (state - (1, 0))
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2), slope)
        while loss(state + step) > loss(state) and np.abs(step).max() > 1e-9:
            step = step / 2
        if np.abs(step).max() < 1e-6:
            break
        state = state + step
    # a higher mean never lowers the score
    return max(float(state[0]), 1e-3), float(state[1])


def fit_chain(features: np.ndarray, lines_of: np.ndarray, labels: np.ndarray, rounds: int = 250, penalty: float = 2e-5) -> Chain:
    """Maximise the penalised likelihood of the labels, one per text, by gradient steps of adaptive size."""
    inputs = with_neighbours(features, lines_of)
    line_labels = np.repeat(labels, lines_of)
    links = np.zeros((2, 2))
    for label in (0, 1):
        links[label, label] = (lines_of[labels == label] - 1).sum()
    observed = inputs.T @ line_labels
    size = inputs.shape[1]
    state, speed, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, rounds + 1):
        chain = Chain(state[:size], state[size:].reshape(2, 2))
        good, pairs, _ = chain.marginals(inputs, lines_of)
        slope = np.r_[observed - inputs.T @ good, (links - pairs).ravel()] / len(line_labels) - penalty * state
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state + 0.1 * speed / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Chain(state[:size], state[size:].reshape(2, 2))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("quality").to_pylist()):
            features, _, _ = line_features([text.as_py()])
            yield pa.RecordBatch.from_arrays([pa.array([label], pa.int64()), pa.array([len(features)]), pa.array([features.astype("<f4").tobytes()], pa.binary())],
                                             names=["quality", "lines", "features"])


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, most_documents: int = 6000) -> Chain | None:
    """Learn from at most ``most_documents`` labelled documents, as many good as bad ones where there are enough.

    Documents whose crc32 of the id leaves 0 modulo ``folds`` are held out. The sample is fixed by a hash of the id. None if
    no document of either kind is left to learn from.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & (id_remainder("doc_id", folds) != 0)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    half = most_documents // 2
    sample = [usable.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for q in (0, 1)]
    chosen = sample[0].unionByName(sample[1]).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "quality")  # bounded by most_documents
    rows = texts.mapInArrow(_features_of, "quality long, lines long, features binary").collect()
    if len({r.quality for r in rows}) < 2:
        return None
    rows.sort(key=lambda r: (r.quality, bytes(r.features)))
    features = np.frombuffer(b"".join(r.features for r in rows), "<f4").astype(np.float64).reshape(-1, len(FEATURES))
    lines_of, quality = np.array([r.lines for r in rows]), np.array([r.quality for r in rows])
    chain = fit_chain(features, lines_of, quality)
    lengths = np.expm1(features[:, FEATURES.index("length")] * 5)
    return replace(chain, scale=fit_scale(chain.log_odds(with_neighbours(features, lines_of), lengths, lines_of), quality))


def _score(chain: Chain | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, scores = [], 0, []
            for text in batch.column("text"):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > BYTES_AT_ONCE:
                    scores.append(chain.score(texts) if chain else np.ones(len(texts)))
                    texts, size = [], 0
            if texts:
                scores.append(chain.score(texts) if chain else np.ones(len(texts)))
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    return score


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Score every document's quality from 0 to 1 and predict 1 from ``threshold`` on.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``. Only texts enter a score. A null text counts as an empty one, which
    is a single line without characters. Repeated rows score alike; rows without ``doc_id`` are scored and count as not
    held out. Without labels of both kinds there is nothing to tell them apart, and every score is 1.
    """
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(_score(train(docs, labels, folds)), "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", folds) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted good, with their columns as they are. Rows without ``doc_id`` stay."""
    bad = score_documents(docs, labels).filter("predicted = 0").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)
