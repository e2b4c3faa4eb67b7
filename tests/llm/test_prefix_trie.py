import hashlib
import random
from collections import defaultdict

import numpy as np

from civicspark.llm import prefix_trie as module
from civicspark.llm.prefix_trie import SpillingQueue, end_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, silent=()):
    said = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, _ in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()}
    members = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(said[c]) == len(node))))
        yield (len(node), min(convs), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *totals(node),
               hashlib.sha256(ends.encode()).hexdigest() if ends else None)


def found_trie(spark, rows, silent=(), **options):
    nodes, ends = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in silent], "conv_id long"), **options)
    found = nodes.join(end_digests(ends), ["path", "path2"], "left").collect()
    return [(r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, r.digest) for r in found]


def by_text(rows):
    return sorted(rows, key=str)


def test_equals_plain_trie(spark, monkeypatch):
    # made-up chat turns: a common opening, one conversation held by a third, and free endings
    monkeypatch.setattr(module, "IDS_AT_ONCE", 7)
    rng = random.Random(8)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", None, "hi", "été", "what now?"]))
    common = [say() for _ in range(6)]
    rows = []
    for c in range(150):
        turns = common if c % 3 == 0 else common[:rng.randint(0, 3)] + [say() for _ in range(rng.randint(0, 5))]
        rows += [(c * 3, t if t else None, *turn, "x") for t, turn in enumerate(turns)]
    rows += [(900, 1, "user", "a", ""), (900, 1, "user", "a", ""), (900, 1, "system", None, "")]
    silent = [3, 1000, 1001]
    expected = by_text(plain_trie(rows, silent))
    for share in (4, 1000):
        assert by_text(found_trie(spark, rows, silent, crown_share=share, held_messages=9)) == expected


def test_no_conversations(spark):
    assert found_trie(spark, []) == []


def test_queue_returns_every_message_in_order(tmp_path):
    rng = np.random.default_rng(2)
    queue, sent, got = SpillingQueue(str(tmp_path), 50), [], []
    for step in range(40):
        keys = np.sort(rng.integers(step * 100, 5000, 17)).astype("S8")
        keys = np.array([k.rjust(8, b"0") for k in keys])
        values = rng.integers(0, 9, (17, 3))
        queue.push(keys, values)
        sent += list(zip(keys, map(tuple, values)))
        last = str(step * 100).rjust(8, "0").encode()
        taken = queue.take_through(last)
        assert all(k <= last for k in taken[0])
        got += list(zip(taken[0], map(tuple, taken[1])))
    got += list(zip(*(map(tuple, c) if c.ndim > 1 else c for c in queue.take_through(b"99999999"))))
    assert sorted(got) == sorted(sent) and not list(tmp_path.iterdir())
