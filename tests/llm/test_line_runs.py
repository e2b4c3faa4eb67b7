import random
from collections import defaultdict

from pyspark.sql import functions as F

from civicspark.llm.line_runs import drop_repeated_lines
from tests.llm.corpus import documents

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plainly_cleaned(rows, min_chars, min_documents):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    for doc, text in rows:
        lines, own = (text or "").split("\n"), -1 if doc is None else doc
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or max(holders[key(x)]) == own]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


def order(rows):
    return sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], *r[1:]))


def test_equals_plain_search(spark):
    rng = random.Random(5)
    pool = [f"line {i} " + "é" * rng.randint(0, 12) for i in range(60)]
    shape = lambda x: rng.choice(["", " ", "\t\r"]) + rng.choice([x, x.upper().replace("É", "é"), x]) + rng.choice(["", "\x0b", "\x85"])
    rows = [(i, "\n".join(shape(rng.choice(pool)) for _ in range(rng.randint(0, 9)))) for i in range(200)]
    rows += [(7, rows[7][1]), (7, rows[9][1]), (None, pool[3] + "\n" + pool[3]), (None, None), (500, ""), (501, "\n\n"), (502, "\n".join(pool) * 30)]
    docs = documents(spark, rows).withColumnRenamed("source", "doc").withColumnRenamed("n_chars", "n_lines")
    found = drop_repeated_lines(docs, min_chars=12, min_documents=4)
    assert found.columns == ["doc_id", "text", "lang", "doc", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()]
    assert order(got) == order(plainly_cleaned(rows, 12, 4)) and sum(r[3] for r in got) > 100


def test_empty_table_and_few_documents(spark):
    docs = documents(spark, ["a line of some length", "A LINE of some length "])
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    found = drop_repeated_lines(docs.withColumn("row", F.lit(1)), min_chars=5, min_documents=2).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["", "A LINE of some length "]
