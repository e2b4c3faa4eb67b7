import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicspark.llm import files, packing, records
from civicspark.llm.tokens import WordEncoder, vocabulary_path
from tests.llm.corpus import documents

TEXTS = ["", " ", "\n", "Hello  world\n\n next", "élan naïve ŒUVRÉ ß µ", "a\xa0b c", "<|endoftext|> <|startoftext|> x", "end<|EndOfText|>", "don't I'LL 12 345 ~~ ab12cd", "tab\t tab  ",
         "İstanbul ΑΣ word gap", "x" * 5000, "日本語 テキスト and more", "é äb", None, "same same", "same same"]


def whole(name, text):
    t = Tokenizer.from_file(vocabulary_path(name))
    return t.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_encoding_the_whole_text(name, monkeypatch):
    monkeypatch.setattr("civicspark.llm.tokens.WORDS_HELD", 8)
    encoder = WordEncoder(vocabulary_path(name))
    rng = random.Random(2)
    mixed = ["".join(rng.choice(["a", "B", "é", " ", "  ", "\n", ".", "'s", "7", "\t", "ing"]) for _ in range(60)) for _ in range(50)]
    for text in [t or "" for t in TEXTS] + mixed:
        assert encoder.encode(text).tolist() == whole(name, text), text


def plain_best_fit(lengths, capacity):
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - length)
        else:
            room.append(capacity - length)
    return sorted(room)


def test_plan_equals_best_fit_piece_by_piece():
    rng = random.Random(4)
    for capacity in (1, 7, 30, 64):
        for _ in range(60):
            lengths = [rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(0, 80))]
            counts = {n: lengths.count(n) for n in lengths}
            runs = packing.plan_best_fit(counts, capacity).tolist()
            filled = defaultdict(list)
            for length, count in counts.items():
                own = [r for r in runs if r[0] == length]
                for rank in range(count):
                    _, first_rank, first, each, offset = [r for r in own if r[1] <= rank][-1]
                    after = rank - first_rank
                    filled[first + after // each].append((offset + after % each * length, length))
            for places in filled.values():
                end = 0
                for offset, length in sorted(places):
                    assert offset == end
                    end += length
            assert sorted(capacity - sum(n for _, n in p) for p in filled.values()) == plain_best_fit(lengths, capacity)


def test_packed_pieces_restore_every_document(spark):
    name = "byte_bpe_50k.json"
    docs = documents(spark, TEXTS + [(None, "no id")]).withColumnRenamed("lang", "offset")
    rows = packing.pack_documents(docs, vocabulary_path(name), capacity=16).collect()
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    assert len(by_doc) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        ids = np.array([*whole(name, text), 0], "<u4")
        at = 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert r.length == 16 or k == 0
            at += r.length
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 16
    assert packing.pack_documents(docs.limit(0), vocabulary_path(name)).count() == 0


def test_records_hold_all_ids_in_order_and_notice_damage(spark, scratch):
    name = "word_bpe_49k.json"
    docs = documents(spark, list(enumerate(TEXTS))[::-1] + [(None, "no id"), (3, "again")])
    index = records.write_records(docs, scratch, vocabulary_path(name), 2)
    rows = records.read_records(index, scratch).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    start = 0
    for r in rows:
        assert r.start == start
        start += r.n_tokens
        if r.doc_id not in (None, 3):
            ids = np.array([*whole(name, TEXTS[r.doc_id]), 2], "<u4")
            assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
    part = max(index.collect(), key=lambda f: f.records)
    picked = records.read_at(scratch, part.part, [part.records - 1, 0])
    assert len(picked) == 2 and picked[0] != picked[1]
    with files.open_file(scratch, f"{part.part}.ids") as f:
        data = bytearray(f.read())
    data[14] ^= 1
    with open(os.path.join(scratch, "damaged.ids"), "wb") as f:
        f.write(data)
    with pytest.raises(records.DamagedRecord), files.open_file(scratch, "damaged.ids") as f:
        records.read_record(f)
    assert struct.unpack("<Q", records.frame(b"abc")[:8]) == (3,)
    assert records.encode_to_records(docs.limit(0), vocabulary_path(name), 2).count() == 0
