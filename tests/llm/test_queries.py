"""Whole corpus jobs over a small folder, digests included, against plain rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile

import pytest
import test_contamination
import test_near_duplicates
import test_periodic
import test_personal_data
import test_repeats
import test_shared_bytes
from tokenizers import Tokenizer

from precinct.llm import queries


def sha(value) -> str:
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    docs, _ = test_contamination.make_case()
    # Addresses and numbers are made up.
    some = [*docs[:40], "write to a.b@mail.example.com or 10.0.0.1", "😀 +1 (443) 555-5793",
            "card 4539 1488 0343 6467.", "one two three " * 9, "a b " * 20 + "c"]
    return some + rng.sample(some, 15)


@pytest.fixture(scope="module")
def folder(spark, docs_of, texts):
    path = tempfile.mkdtemp(prefix="precinct-corpus-")
    docs_of(texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(test_contamination.make_case()[1], "item_id bigint, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(rows):
    return {r.doc_id: tuple(r)[1:] for r in rows.collect()}


def test_benchmark_contamination(spark, folder, texts):
    items, want = test_contamination.make_case()[1], {}
    for i, text in enumerate(texts):
        n, hit, found = test_contamination.expected(text, items)
        want[i] = (n, hit, len(found), sha(",".join(found)), hit > 0 and 20 * hit >= n)
    assert by_id(queries.benchmark_contamination(spark, folder)) == want


def test_token_round_trip(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i] = (len(ids), sha(" ".join(map(str, ids))),
                   sha(library.decode(ids, skip_special_tokens=False)))
    assert by_id(queries.token_round_trip(spark, folder)) == want


def test_near_duplicate_documents(spark, folder, texts):
    prints = [test_near_duplicates.plain_fingerprint(t) for t in texts]
    groups = test_near_duplicates.plain_groups(
        range(len(texts)), [(i, j) for i in range(len(texts)) for j in range(i)
                            if (prints[i] ^ prints[j]).bit_count() <= 2])
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} \
        == {i: (f"{p:016x}", groups[i]) for i, p in enumerate(prints)}


def test_personal_data_spans(spark, folder, texts):
    kinds = list(test_personal_data.RULES)
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = test_personal_data.expected(texts[row.doc_id] or "")
        listed = [f"{kinds[k]}:{start}:{end}" for start, k, end in spans]
        assert tuple(row)[1:5] == tuple(sum(k == i for _, k, _ in spans) for i in range(4))
        assert row.base_sha256 == sha(",".join(listed))
        assert set(listed) <= set(row.spans.split(","))


def test_repeated_passages(spark, folder, texts):
    want = {i: (n, gone, sha(kept))
            for i, n, gone, kept in test_repeats.expected(list(enumerate(texts)))}
    assert by_id(queries.repeated_passages(spark, folder)) == want


def test_shared_byte_passages(spark, folder, texts):
    want = {i: (*counts, sha(kept)) for i, (*counts, kept)
            in enumerate(test_shared_bytes.directly(texts))}
    assert by_id(queries.shared_byte_passages(spark, folder)) == want


def test_edited_fingerprints(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.edited_fingerprints(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""        # after the smallest id, the largest
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        row = rows[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert row.near_next == 1 or row.fingerprint != rows[(i - 1) % len(texts)].fingerprint
        assert edited != text or row.fingerprint == row.edited_fingerprint


def test_looped_passages(docs_of, texts):
    texts = [" ".join(words_of(t)[:300]) for t in texts]        # the plain search is slow
    rows = {r.doc_id: r for r in queries.looped_passages(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        runs = test_periodic.runs_directly(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(rows[i])[1:5] == (len(runs), *longest)
        assert rows[i].exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert rows[i].runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert rows[i].collapsed_sha256 == sha(" ".join(w for k, w in enumerate(words) if k not in gone))


def test_empty_documents(spark, folder, docs_of):
    path = tempfile.mkdtemp(prefix="precinct-corpus-")
    docs_of(["a"]).limit(0).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    for job in (queries.document_quality, queries.document_toxicity, queries.personal_data_spans):
        assert job(spark, path).collect() == []
