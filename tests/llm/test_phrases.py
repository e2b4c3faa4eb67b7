import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from civicspark.llm import phrases
from tests.llm.corpus import documents


def plain_counts(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(counts, least, top):
    for lang, f in counts.items():
        n, found = sum(v for p, v in f.items() if len(p) == 1), []
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in common.items():
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in common.items() if len(q) == 3)
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


def prose(rng, n):
    vocabulary = ["the", "of", "état", "New", "york", "City", "x\x01", "x", "ß", "a\x85b", *(f"w{i}" for i in range(40))]
    return "".join(rng.choice(vocabulary[:rng.choice([6, 50])]) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\x0b"]) for _ in range(n))


@pytest.mark.parametrize("small_parts", [False, True])
def test_equals_plain_counting(spark, monkeypatch, small_parts):
    if small_parts:  # texts, batches and groups all end in the middle of phrases

        monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 30)
        monkeypatch.setattr(phrases, "SUFFIXES_AT_ONCE", 50)
        monkeypatch.setattr(phrases, "ROWS_OUT", 7)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    rng = random.Random(4)
    rows = [(prose(rng, rng.randint(0, 90)), rng.choice(["en", "fr", None])) for _ in range(120)] + [(None, "en"), ("", None), ("New York City " * 300, "en"), ("one", "xx")]
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, total int")
    counts = plain_counts(rows)
    try:
        got = {(r.lang, tuple(w for w in (r.w1, r.w2, r.w3) if w is not None)): r.total for r in phrases.count_phrases(docs, 3, budget=100).collect()}
        found = sorted(tuple(r) for r in phrases.collocations(docs, least=3, top=40).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {(lang, p): a for lang, f in counts.items() for p, a in f.items() if a >= 3}
    expected |= {(lang, ()): sum(a for p, a in f.items() if len(p) == 1) for lang, f in counts.items() if f}
    assert got == expected
    assert found == sorted(plain_collocations(counts, 3, 40))


def test_groups_keep_to_the_budget():
    sizes = np.zeros(3 * phrases.SLOTS, np.int64)
    sizes[[1, 2, 3, 4]] = [5, 5, 200, 1]
    sizes[phrases.SLOTS:phrases.SLOTS + 40] = 5
    groups, split, n = phrases.plan_groups(sizes, 10)
    assert split.nonzero()[0].tolist() == [3] and n == 2 + 20
    filled = np.bincount(groups[(sizes > 0) & ~split], weights=sizes[(sizes > 0) & ~split])
    assert filled.max() <= 10


def test_empty_table(spark):
    assert phrases.collocations(documents(spark, []).limit(0)).count() == 0
