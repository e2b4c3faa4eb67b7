import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from civicspark.llm import kneser_ney
from tests.llm.corpus import documents


def plain_scores(rows):
    """The same model with dictionaries."""
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [" "]
    learned = [words(t) for i, t in rows if i is not None and zlib.crc32(str(i).encode()) % 7 != 2]
    single = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([" ", *t], t))
    ways = Counter(w for _, w in pairs)
    d = kneser_ney.discounts(kneser_ney.np.array([sum(c == k for c in pairs.values()) for k in (1, 2, 3, 4)]))
    e = kneser_ney.discounts(kneser_ney.np.array([sum(c == k for c in ways.values()) for k in (1, 2, 3, 4)]))
    left = defaultdict(float)
    for (u, _), c in pairs.items():
        left[u] += d[min(c, 3)]
    follows, rest = len(pairs), sum(e[min(c, 3)] for c in ways.values()) / len(pairs)
    lower = lambda w: (ways[w] - e[min(ways[w], 3)]) / follows + rest / (len(single) + 1)

    def probability(u, w):
        if u not in single:
            return lower(w)
        return (pairs[u, w] - d[min(pairs[u, w], 3)]) / single[u] + left[u] / single[u] * lower(w)

    total = sum(single.values())
    for u in [" ", *list(single)[:5], "never seen"]:  # the probabilities of all words and one unseen word sum to 1
        assert sum(probability(u, w) for w in [*single, "never seen"]) == pytest.approx(1)
    out = []
    for i, t in rows:
        t = words(t)
        out.append((i, len(t), sum(single[w] > 0 for w in t), total, sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in t),
                    sum(math.log10(probability(u, w)) for u, w in zip([" ", *t], t))))
    return out


def test_scores_match_a_dictionary_model_and_beat_the_base_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "ENTRIES_HELD", 500)
    monkeypatch.setattr(kneser_ney, "BYTES_AT_ONCE", 2000)
    rng = random.Random(8)
    follow = {w: rng.sample(range(300), 6) for w in range(300)}

    def text():
        w, out = rng.randrange(300), []
        for _ in range(rng.randrange(60)):
            out.append(f"{'W' if rng.random() < .3 else 'w'}{w}é")
            w = rng.choice(follow[w]) if rng.random() < .9 else rng.randrange(400) % 300
        return rng.choice([" ", "\n", " \t"]).join(out)

    rows = [(i, text()) for i in range(400)] + [(None, "w1é only here"), (401, None), (402, ""), (403, "w5é w5é"), (403, "w5é w5é")]
    got = kneser_ney.score_documents(documents(spark, rows).repartition(5)).collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    result = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got), key=key)
    for mine, plain in zip(result, sorted(plain_scores(rows), key=key), strict=True):
        assert mine[:4] == plain[:4]
        assert mine[4:] == pytest.approx(plain[4:], rel=1e-5)
    held = [r for r in got if r.held_out and r.doc_id is not None]
    assert {r.doc_id for r in held} == {i for i, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 7 == 2}
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_tables_and_nothing_to_learn_from(spark):
    assert kneser_ney.score_documents(documents(spark, [])).count() == 0
    lonely = kneser_ney.score_documents(documents(spark, [(None, "a b")])).first()
    assert (lonely.n_tokens, lonely.n_known, lonely.train_tokens, lonely.score) == (3, 0, 0, 0)
