import random
import re

import pytest

from precinct.llm.periodic import collapse_runs, periodic_runs


def runs_directly(words, shortest=12):
    """All runs by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)     # the smallest period
            start = max(start + 1, end - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_equal_direct_search(letters):
    rng = random.Random(letters)
    for size in [0, 1, 11, 12, 13, 24, 60] + [rng.randrange(20, 150) for _ in range(60)]:
        words = [rng.randrange(letters) for _ in range(size)]
        if rng.random() < 0.5 and size > 20:
            part = words[:rng.randrange(1, 20)]
            words = (words[:10] + part * (size // len(part)))[:size]
        assert periodic_runs(words) == runs_directly(words), words


def test_time_grows_with_length_for_one_repeated_word():
    assert periodic_runs(["a"] * 100_000) == [(0, 100_000, 1)]


def test_texts_without_their_repetitions(spark, docs_of):
    rng = random.Random(7)
    texts = [None, "", " \n ", "one", "a " * 50, "é\t" * 12 + "x", "b " * 11]
    for _ in range(60):
        part = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(1, 30))]
        lead = [rng.choice("abcdefgh") for _ in range(rng.randrange(0, 40))]
        whole = lead + (part * 5)[:rng.randrange(1, 5 * len(part) + 1)] + lead
        texts.append(rng.choice([" ", "\r\n"]).join(whole))
    rows = collapse_runs(docs_of(texts).withColumnRenamed("lang", "runs").repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        expected = runs_directly(words)
        assert [tuple(run) for run in row.runs] == expected and row.n_words == len(words)
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_empty_table(docs_of):
    assert collapse_runs(docs_of([])).count() == 0
