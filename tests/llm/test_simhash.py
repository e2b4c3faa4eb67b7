import random
import re

import numpy as np
import xxhash

from civicspark.llm import simhash
from tests.llm.corpus import documents


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in ["", "One", "one TWO", "É a\tb\x0bc d É a b", "x y z " * 40, "word " * 3 + "\x85 \xa0 end"]:
        assert simhash.simhash(text.encode(), 3) % 2**64 == plain_fingerprint(text)


def test_tree_finds_exactly_the_components_of_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = {int(c) for c in centres} | {0, 2**64 - 1}
    for c in list(prints):
        for _ in range(12):  # chains of copies that drift one to three bits at a time
            for b in rng.choice(64, rng.integers(1, 4), replace=False):
                c ^= 1 << int(b)
            prints.add(c)
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    rows = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    for levels in (3, 6, 9):
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(rows, 2, levels).collect()]
        again = {p: p for p in prints}

        def seek(x):
            while again[x] != x:
                x = again[x]
            return x

        for a, b in links:
            assert find(a) == find(b)
            again[seek(a)] = seek(b)
        assert len({find(p) for p in prints}) == len({seek(p) for p in prints})


def test_leaves_that_span_batches_keep_their_links(monkeypatch):
    monkeypatch.setattr(simhash, "ROWS_AT_ONCE", 4)
    import pyarrow as pa
    n = 30
    prints = np.array([1 << i for i in range(n)], np.int64)  # all two bits apart
    batches = [pa.RecordBatch.from_arrays([pa.array(np.zeros(3, np.int64)), pa.array([i >= 20, i + 1 >= 20, i + 2 >= 20]), pa.array(prints[i:i + 3])], names=list("abc"))
               for i in range(0, n, 3)]
    links = [(a, b) for x in simhash._link_sorted(2)(iter(batches)) for a, b in zip(x.column(0).to_pylist(), x.column(1).to_pylist())]
    a, _ = simhash.forest(*(np.array(x) for x in zip(*links)))
    assert len(a) == n - 1 and len(links) < 3 * n


def test_groups_with_missing_texts_ids_and_repeats(spark):
    rng = random.Random(1)
    words = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(999)) for _ in range(400)) for _ in range(3)]
    docs = documents(spark, [(1, words[0]), (5, words[0].upper()), (5, words[0].upper()), (None, words[1]), (7, words[1]), (None, words[2]),
                             (9, None), (4, ""), (8, " \n")]).withColumnRenamed("lang", "fingerprint")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1), (5, 1), (5, 1), (None, 7), (7, 7), (None, None), (9, 4), (4, 4), (8, 4)], key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "7", "4", "None", "None"])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
