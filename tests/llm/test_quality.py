import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from civicspark.llm import line_quality, text_outliers
from tests.llm.corpus import documents


def prose(rng, words):
    return " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8))) for _ in range(words))


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_counting(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "x " * 12, "é\n é\né\n\n#|<\r\n|", "a b c d e f a b c d e f g a b c d e"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 90))) + rng.choice(["", "\n", "\x0b"]) for _ in range(60)]
    rows = {r.doc_id: r for r in text_outliers.judge_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        n, chars, symbols, same, repeated = plain_statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, same, repeated), text
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and not (r.base_failed and r.kept)


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(15, 300)) for _ in range(400)] + [" ".join(w + "%%|" for w in prose(rng, 60).split()) for _ in range(40)]
    odd = spark.createDataFrame([(900, None, None, None, None), (None, prose(rng, 50), None, "src0", 3)], documents(spark, ["x"]).schema)
    docs = documents(spark, texts).union(odd)
    kept = {r.doc_id for r in text_outliers.drop_outliers(docs).collect()}
    assert not kept & {*range(400, 440), 900}
    assert None in kept and len(kept & set(range(400))) >= 396
    assert text_outliers.judge_documents(docs.limit(0)).count() == 0


def test_junk_is_found_where_it_makes_up_much_of_a_source(spark):
    rng = random.Random(8)
    junk = lambda: " ".join(w + "%%|" * (rng.random() < 0.7) for w in prose(rng, rng.randint(40, 200)).split())
    docs = documents(spark, [prose(rng, rng.randint(40, 300)) for _ in range(240)] + [junk() for _ in range(160)])
    kept = {r.doc_id for r in text_outliers.drop_outliers(docs).collect()}
    assert not kept & set(range(240, 400)) and len(kept) >= 236


def test_quality_is_learned_and_holds_for_documents_not_learned_from(spark):
    rng = random.Random(9)
    good = lambda: "\n".join(prose(rng, rng.randint(3, 20)).capitalize() + "." for _ in range(rng.randint(1, 8)))
    bad = lambda: good().split("\n")[0] + "\n" + "\n".join(prose(rng, 12).upper().replace(" ", "!! ") for _ in range(rng.randint(2, 6)))
    quality = [int(rng.random() < 0.7) for _ in range(400)]
    docs = documents(spark, [*(good() if q else bad() for q in quality), None, "", "\n\n", (None, "no id")])
    labels = spark.createDataFrame([(i, q, 0) for i, q in enumerate(quality)] + [(1, None, 0)], "doc_id long, quality int, toxic int")
    rows = line_quality.score_documents(docs, labels).collect()
    assert len(rows) == 404 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(held) > 50 and sum(r.predicted == quality[r.doc_id] for r in held) >= 0.97 * len(held)
    assert {r.score for r in line_quality.score_documents(docs, labels.limit(0)).collect()} == {1.0}
    assert line_quality.score_documents(docs.limit(0), labels).count() == 0
    assert line_quality.drop_bad(docs.withColumn("score", F.lit(1)), labels).columns == [*docs.columns, "score"]


def test_marginals_equal_summing_over_all_labellings():
    rng = np.random.default_rng(1)
    chain, inputs, lines_of = line_quality.Chain(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(size=(9, 3)), np.array([4, 1, 4])
    got, _, _ = chain.marginals(inputs, lines_of)
    first = 0
    for n in lines_of:
        weights = {}
        for code in range(1 << n):
            y = [code >> k & 1 for k in range(n)]
            weights[tuple(y)] = np.exp(sum(y[k] * (inputs[first + k] @ chain.weights) for k in range(n)) + sum(chain.pairs[a, b] for a, b in zip(y, y[1:])))
        total = sum(weights.values())
        for k in range(n):
            assert np.isclose(got[first + k], sum(w for y, w in weights.items() if y[k]) / total)
        first += n
