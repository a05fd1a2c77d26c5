"""Token files and WARC files written and read back."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from precinct.llm.token_files import count_tokens
from precinct.llm.warc import derive, derive_records, plain_text, read_records, write_records


@pytest.mark.parametrize("kind, separator", [("<u2", 9), (">u2", 50256), ("<u4", 100257), ("<u2", 0)])
def test_counts_of_documents_over_blocks_and_ranges(spark, scratch, kind, separator):
    rng = random.Random(3)
    # Ids whose bytes, read one byte later, look like separators; and one that begins
    # with the bytes of a byte order mark.
    near = np.frombuffer(np.array([separator] * 3, kind).tobytes()[1:-np.dtype(kind).itemsize + 1], kind)
    some = [t for t in {*near.tolist(), 1, 77, 256, 2313} if t != separator]
    mark = np.frombuffer(b"\xef\xbb\xbf\x01", kind).tolist()
    want = {}
    for name in range(4):
        sizes = [rng.choice([0, 1, 5, 40, 200, 2000]) for _ in range(60)]
        tail = [0, 7, 0, 130][name]
        ids = [t for n in sizes for t in [*(rng.choice(some) for _ in range(n)), separator]] + [1] * tail
        if name > 1:
            ids, sizes = [*mark, separator, *ids], [len(mark), *sizes]
        np.array(ids, kind).tofile(f"{scratch}/{name}.bin")
        want[name] = [(n, True) for n in sizes] + [(tail, False)] * (tail > 0)
    open(f"{scratch}/4.bin", "wb").close()
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block, most in ((1000, split), (10**6, "7777b")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", most)
            rows = count_tokens(spark, scratch, separator, kind, block).collect()
            got = {}
            for r in sorted(rows, key=lambda r: (r.path, r.document)):
                mine = got.setdefault(int(r.path[-5]), [])
                assert r.document == len(mine) and r.first_token == sum(n + 1 for n, _ in mine)
                mine.append((r.n_tokens, r.ended))
            assert got == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


# A page that is made up for the test.
PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no -->"
        "<p>One <b>two</b></p><script>var t='</p>';</script><a href='/x?a=1&amp;b=2'>three</a></body>")


def response(page, extra=""):
    content = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n{page}"
    return (f"WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/b\r\n"
            f"WARC-Payload-Digest: sha1:X\r\nContent-Length: {len(content.encode())}{extra}\r\n\r\n{content}")


def test_derived_records_refer_to_the_response():
    about, text = derive(response(PAGE).encode())
    assert json.loads(about["block"])["links"] == ["http://a.example/x?a=1&b=2"]
    assert json.loads(about["block"])["title"] == "A & B"
    assert text["block"] == "A & B\nOne two\nthree"
    for record in (about, text):
        assert record["refers_to"] == "<urn:uuid:1>" and record["source_digest"] == "sha1:X"
    assert derive(b"WARC-Type: request\r\n\r\nx") == derive(b"") == derive(b"\xff\r\n\r\n") == []
    assert plain_text("") == "" and plain_text("a < b <") == "a < b <"


def test_open_tags_and_hidden_elements():
    page = "a<script>b</SCRIPT >c<!-- d --><style>e<p>f<!-- g<a\nclass=x href=u>h</a><a href='v>w'>i"
    assert plain_text(page) == "a c e\nfhw'>i"
    about = json.loads(derive(response(page).encode())[0]["block"])
    assert about["links"] == ["http://a.example/u", "http://a.example/v>w"] and about["title"] == ""
    for opened in ("<script ", "<!--", "<a ", "<title>", "<a href=z "):     # half a million signs each
        derive(response(opened * (500_000 // len(opened))).encode())


def test_wrong_lengths_join_no_records(spark, scratch):
    with open(f"{scratch}/in.warc", "wb") as file:
        for page in ("one", "two", "three"):
            record = response(page).replace("Content-Length: ", "Content-Length: 1" * (page == "one")
                                            or "Content-Length: ")
            file.write(f"WARC/1.0\r\n{record}\r\n\r\n".encode())
    derived = derive_records(read_records(spark, f"{scratch}/in.warc"))
    assert [r.block for r in derived.filter("record_type = 'conversion'").collect()] \
        == ["one", "two", "three"]


def test_files_are_read_and_written(spark, scratch):
    # The third page shows a record of its own.
    pages = [PAGE, "", f"é\r\n\r\nWARC/1.0\r\n{response('inner')}\r\n\r\nWARC/1.0\r\nx", "é\r\n\r\nx"]
    with open(f"{scratch}/in.warc", "wb") as file:
        for page in pages:
            file.write(f"WARC/1.0\r\n{response(page)}\r\n\r\n".encode())
    derived = derive_records(read_records(spark, f"{scratch}/in.warc"))
    assert sorted(r.block for r in derived.filter("record_type = 'conversion'").collect()) \
        == sorted(plain_text(page) for page in pages)
    write_records(derived, f"{scratch}/out")
    again = read_records(spark, f"{scratch}/out").collect()
    assert len(again) == 8 and all(b"WARC-Refers-To: <urn:uuid:1>" in r.record for r in again)
