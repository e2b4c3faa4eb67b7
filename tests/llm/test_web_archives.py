import gzip
import io
import os

import pytest

from civicspark.llm import web_archives

# Both archives are made up for the tests, in the two versions of the format.
FIRST = "1 0 crawler\nURL IP-address Archive-date Content-type Archive-length\n"
SECOND = "2 0 crawler\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def page(number, body):
    return f"HTTP/1.0 200 OK\r\nServer: x\r\nX-Record-Number: {number}\r\n\r\n".encode() + body


def archives(folder):
    os.makedirs(folder)
    rows = [("http://a.example/one two", page(1, b"same")), ("dns:a.example", b"a.example 192.0.2.7"), ("dns:again", b"a.example 192.0.2.7"), ("http://a.example/2", page(2, "é\r\n\r\nz\n".encode()))]
    data = f"filedesc://a.arc 0.0.0.0 19990102 text/plain {len(FIRST)}\n{FIRST}\n".encode()
    for url, content in rows:
        data += f"{url} 192.0.2.1 19990102030405 text/html {len(content)}\n".encode() + content + b"\n"
    with open(f"{folder}/a.arc", "wb") as f:
        f.write(data)
    with open(f"{folder}/b.arc.gz", "wb") as f:
        f.write(gzip.compress(f"filedesc://b.arc 0.0.0.0 20050102030405 text/plain 200 - - 0 b.arc {len(SECOND)}\n{SECOND}\n".encode()))
        for number, body in ((9, b"same"), (4, b"same"), (5, b""), (6, b"")):
            content = page(number, body)
            f.write(gzip.compress(f"http://b.example/{number} 192.0.2.2 200501020304 text/html 200 - - 77 b.arc {len(content)}\n".encode() + content + b"\n"))
    return data


def test_records_keep_their_payloads_and_repeats_become_revisits(spark, scratch):
    archives(f"{scratch}/arc")
    rows = {(r.number, r.url): r for r in web_archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc").collect()}
    kinds = {k[0] if k[0] is not None else k[1]: (r.record_type, r.payload_bytes, r.refers_to) for k, r in rows.items()}
    assert kinds == {1: ("revisit", 4, 9), 4: ("revisit", 4, 9), 9: ("response", 4, None), 5: ("revisit", 0, 6), 6: ("response", 0, None),
                     2: ("response", 8, None), "dns:a.example": ("revisit", 19, None), "dns:again": ("resource", 19, None)}
    assert (1, "http://a.example/one two") in rows
    assert rows[9, "http://b.example/9"].payload_digest == web_archives.digest(b"same")
    found = {}
    for name in os.listdir(f"{scratch}/warc"):
        with open(f"{scratch}/warc/{name}", "rb") as f:
            found |= {fields["WARC-Target-URI"]: (fields, block) for fields, block in web_archives.warc_records(f)}
    response, revisit = found["http://b.example/9"], found["http://b.example/4"]
    assert revisit[0]["WARC-Refers-To"] == response[0]["WARC-Record-ID"]
    assert response[1] == page(9, b"same") and revisit[1] == page(4, b"")
    assert response[0]["WARC-Date"] == "2005-01-02T03:04:00Z"
    large = web_archives.convert_archives(spark, f"{scratch}/arc", least_bytes=1).filter("payload_bytes = 0")
    assert {r.record_type for r in large.collect()} == {"response"}


def test_damaged_archives_are_named(scratch):
    data = archives(f"{scratch}/arc")
    assert len(list(web_archives.records_of("a", io.BytesIO(data)))) == 4
    for bad in (data[:-30], data.replace(b"text/html 19\n", b"text/html 17\n"), data[90:], b"WARC/1.0\n"):
        with pytest.raises(web_archives.DamagedArchive, match="some.arc"):
            list(web_archives.records_of("some.arc", io.BytesIO(bad)))


def test_control_characters_in_addresses_stay_within_their_header(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    content = page(1, b"x")
    with open(f"{scratch}/arc/a.arc", "wb") as f:
        f.write(f"filedesc://a.arc 0.0.0.0 19990102 text/plain {len(FIRST)}\n{FIRST}\n".encode())
        f.write(f"http://a.example/\r\tb\x00 192.0.2.1 19990102030405 text/html {len(content)}\n".encode() + content + b"\n")
    found = web_archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc").collect()
    assert [(r.number, r.url) for r in found] == [(1, "http://a.example/%0D%09b%00")]


def test_responses_and_revisits_equal_plain_search(spark):
    import random

    rng = random.Random(2)
    rows = [(f"a{rng.randrange(3)}", i, rng.choice([None, *range(20)]), str(rng.randrange(12)), rng.randrange(3)) for i in range(150)]
    rows = [(a, p, n, f"{d}-{size}", size) for a, p, n, d, size in rows]  # equal payloads have equal sizes
    records = spark.createDataFrame(rows, "archive string, position long, number long, payload_digest string, payload_bytes long")
    for least in (0, 1, 3):
        wanted = {}
        for a, p, n, d, size in rows:
            best = max(((-1 if m is None else m), b, q) for b, q, m, e, _ in rows if e == d)[1:]
            wanted[a, p] = None if size < least or best == (a, p) else best
        found = {(r.archive, r.position): r.of and (r.of.archive, r.of.position) for r in web_archives.choose_responses(records, least).collect()}
        assert found == wanted
