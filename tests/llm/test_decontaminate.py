import random

from civicspark.llm import decontaminate
from tests.llm.corpus import documents


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def changed(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1:]
    return text


def test_banded_alignment_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        item = "".join(rng.choice("ab ") for _ in range(rng.randint(3, 20)))
        text = "".join(rng.choice("ab ") for _ in range(rng.randint(0, 6))) + changed(rng, item, rng.randint(0, 5)) + "".join(rng.choice("ab ") for _ in range(rng.randint(0, 6)))
        full, budget = edit_distance_inside(item, text), rng.randint(0, 4)
        got = decontaminate.align(item.encode(), text.encode(), budget)
        assert (got[0] if got else None) == (full if full <= budget else None)


def test_folding_lowers_all_letters_and_keeps_places():
    assert decontaminate.fold("ÉA\tΣ Ж".encode()) == "éa σ ж".encode()
    for text in ("İK ẞ Ⱥx\n".encode(), b"\xff\xc3A \xe9"):
        assert len(decontaminate.fold(text)) == len(text)
    item = "la éai éonleeau pour an éonqueê aivi ai, éoiré ñanvitre èenreré"
    found = decontaminate.find_items(decontaminate.Items([7], [item.encode()], 0.0), [f"İ!! {item.upper()}!! X".encode()])
    assert found == [(0, 0, 5, 5 + len(item.encode()), 0)]


def runs(text, size):
    return {text[i:i + size] for i in range(len(text) - size + 1)}


def test_finds_edited_copies_and_nothing_else(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdeéoth") for _ in range(rng.randint(2, 8))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [prose(rng.randint(12, 40)) for _ in range(12)] + ["tiny"]
    texts = []
    for i in range(150):
        parts = [prose(rng.randint(0, 80))]
        if i % 2:
            copy = items[rng.randrange(12)]
            parts += [changed(rng, copy, rng.choice([0, 0, int(len(copy) * 0.05), int(len(copy) * 0.3)])), prose(rng.randint(0, 30))]
        texts.append("\n".join(parts).title() if i % 5 == 0 else " ".join(parts))
    fold = lambda t: decontaminate.fold(t.encode())
    allowed, certain = set(), set()
    for i, text in enumerate(texts):
        for k, item in enumerate(items[:12]):
            size = len(item.encode())
            if edit_distance_inside(fold(item), fold(text)) <= int(size * 0.25 * min(1, size / 80)):
                allowed.add((i, k))
                if runs(fold(item), 28) & runs(fold(text), 28):
                    certain.add((i, k))
    bench = spark.createDataFrame([*enumerate(items), (50, None)], "item_id long, text string")
    docs = documents(spark, [*texts, None, "", items[0]]).withColumnRenamed("lang", "item_id")
    rows = decontaminate.benchmark_passages(docs, bench).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert certain | {(152, 0)} <= found <= allowed | {(152, 0)} and len(certain) > 50
    for r in rows:
        if r.edits == 0:
            assert fold(([*texts, None, "", items[0]])[r.doc_id][r.start:r.end]) == fold(items[r.item_id])
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(153)) - {i for i, _ in found}
    assert decontaminate.benchmark_passages(docs, bench.limit(0)).count() == 0
    assert decontaminate.benchmark_passages(docs.limit(0), bench).count() == 0


def test_copies_with_other_words_or_without_their_end():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeéoth") for _ in range(rng.randint(2, 9)))
    items = [" ".join(word() for _ in range(rng.randint(14, 60))) for _ in range(60)] + [" ".join(word() for _ in range(400))]
    parts = [(k, p) for k, item in enumerate(items) for p in decontaminate.pieces_of(item.encode())]
    known = decontaminate.Items([k for k, _ in parts], [p for _, p in parts], 0.25)
    found = lambda text, k: any(known.ids[i] == k for _, i, *_ in decontaminate.find_items(known, [b"before " + text.encode() + b" after"]))
    replaced = short = half = 0
    for k, item in enumerate(items):
        words = item.split()
        short += found(" ".join(words[:-len(words) // 10]), k)
        for i in rng.sample(range(len(words)), 3):
            words[i] = word()
        replaced += found(" ".join(words), k)
    assert replaced >= 55 and short == len(items)
    assert found(" ".join(items[-1].split()[100:250]), 60)  # a long item is found by a part of it
    assert not found(" ".join(word() for _ in range(500)), 60)


def test_blanks_of_repeated_characters_take_little_memory():
    import tracemalloc

    items = decontaminate.Items(list(range(20)), [f"name of thing {i}: {'_' * 40} and {'. ' * 30}".encode() for i in range(20)], 0.25)
    tracemalloc.start()
    decontaminate.find_items(items, [b"_" * 20000 + b". " * 10000])
    assert tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()
