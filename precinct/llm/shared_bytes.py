"""Remove byte strings that an earlier document already has, by prefix-free parsing.

Hashes of eight bytes cut every text into phrases: each string of 50 bytes
belongs to the smallest hash near its beginning, its trigger, so equal strings
have equal triggers wherever they lie, and neighbours that share one form a
phrase.  Phrases whose trigger context occurs in one document alone are left
out.  The others make up a dictionary of distinct phrases with the first
document of each, so that copies cost one row per phrase and not one per byte.

Where a whole phrase occurred before, all of it repeats.  Only first
occurrences whose context has others in a different document, mostly at the
edges of copied passages, are looked at byte by byte: phrases with a common
trigger context come together, and the order of all their suffixes puts equal
strings next to each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.arrays import gather
from precinct.llm.words import mix, pieces
from precinct.session import discard, materialize

SHARED_BYTES = 50
_GRAM = 8
_REACH = 34                                     # triggers begin in so many first bytes
_CONTEXT = SHARED_BYTES - _REACH + 1            # bytes from a trigger on that each string has
CROWDED = 20_000                                # phrases with one trigger context
_ODD = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
_LOW = np.uint64(2 ** 32 - 1)


class _Texts:
    """The bytes of several texts, one after the other."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        self.ends = ends - ends[0]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        self.data = np.append(data, np.zeros(2 * SHARED_BYTES, np.uint8))

    def grams(self) -> np.ndarray:
        """Eight bytes from each position on, as one number in the order of the bytes."""
        view = np.lib.stride_tricks.sliding_window_view(self.data, _GRAM)
        return np.ascontiguousarray(view).view(">u8").ravel().astype(np.uint64)


def _phrases(texts: _Texts, grams: np.ndarray):
    """For each phrase: its text, its first string's position, how many strings
    it has, and a hash of the bytes from its trigger on."""
    n = int(texts.ends[-1])
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64)
    least = (grams[:n] * _ODD[0] & ~_LOW) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < _REACH:       # the smallest of so many hashes, the leftmost if equal
        step = min(width, _REACH - width)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        width += step
    at = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, texts.ends[:-1])
    at = at[at < n]
    text = np.searchsorted(texts.ends, at, "right") - 1
    count = np.minimum(np.append(at[1:], n), texts.ends[text + 1] - SHARED_BYTES + 1) - at
    text, at, count = text[count > 0], at[count > 0], count[count > 0]
    t = (least[at] & _LOW).astype(np.int64)
    context = mix(mix(mix(grams[t]) ^ grams[t + _GRAM]) ^ texts.data[t + _CONTEXT - 1])
    return text, at, count, context


def _names(grams: np.ndarray, start: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Two hashes of the bytes of each phrase, as one name of 128 bits."""
    names = [mix(size.astype(np.uint64) * odd) for odd in _ODD]
    for offset in range(0, int(size.max(initial=0)), _GRAM):
        left = np.clip(size - offset, 0, _GRAM)
        drop = ((_GRAM - left) * 8).astype(np.uint64)
        word = np.where(left > 0, grams[np.minimum(start + offset, len(grams) - 1)] >> (drop % 64), 0)
        names = [mix((name ^ word) * odd) for name, odd in zip(names, _ODD)]
    return [name.view(np.int64) for name in names]


def _contexts(docs: DataFrame) -> DataFrame:
    def run(batches):
        for piece in pieces(batches, "text"):
            texts = _Texts(piece.column("text"))
            text, _, _, context = _phrases(texts, texts.grams())
            yield pa.RecordBatch.from_arrays(
                [pa.array(context.view(np.int64)), piece.column("id").take(pa.array(text))],
                names=["context", "id"])
    return docs.mapInArrow(run, "context bigint, id bigint")


def _lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each entry of a column of lists, and the entries."""
    return np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0)), column.flatten()


def _dictionary_rows(docs: DataFrame) -> DataFrame:
    """Phrases of the documents whose context is in their list ``shared``."""
    def run(batches):
        for piece in pieces(batches, "text"):
            texts = _Texts(piece.column("text"))
            grams = texts.grams()
            text, at, count, context = _phrases(texts, grams)
            row, listed = _lists(piece.column("shared"))
            tagged = lambda c, t: mix(c ^ mix(t.astype(np.uint64)))
            kept = np.isin(tagged(context, text),
                           tagged(np.asarray(listed).view(np.uint64), row))
            text, at, count, context = text[kept], at[kept], count[kept], context[kept]
            a, b = _names(grams, at, count + SHARED_BYTES - 1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(text)), pa.array(at - texts.ends[text]),
                 pa.array(count), pa.array(context.view(np.int64)), pa.array(a), pa.array(b)],
                names=["id", "start", "count", "context", "a", "b"])
    return docs.mapInArrow(run, "id bigint, start bigint, count bigint, context bigint, "
                                "a bigint, b bigint")


def _with_bytes(docs: DataFrame) -> DataFrame:
    """The bytes of each phrase in the documents' lists ``first``."""
    def run(batches):
        for piece in pieces(batches, "text"):
            texts = _Texts(piece.column("text"))
            row, listed = _lists(piece.column("first"))
            start, count, context = (listed.field(c) for c in ("start", "count", "context"))
            size = np.asarray(count) + SHARED_BYTES - 1
            flat = gather(texts.data, texts.ends[row] + np.asarray(start), size)
            ends = np.append(0, np.cumsum(size)).astype(np.int32)
            phrase = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends),
                                                                   pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(row)), start, context, phrase],
                names=["id", "start", "context", "phrase"])
    return docs.mapInArrow(run, "id bigint, start bigint, context bigint, phrase binary")


def _strings(phrases: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Document, position and bytes, as numbers, of every string of 50 bytes."""
    texts = _Texts(phrases.column("phrase").combine_chunks())
    size = np.diff(texts.ends) - SHARED_BYTES + 1
    row = np.repeat(np.arange(len(size)), size)
    at = gather(np.arange(texts.ends[-1]), texts.ends[:-1], size)
    grams = texts.grams()
    words = [grams[at + i] for i in range(0, SHARED_BYTES - _GRAM, _GRAM)]
    words.append(grams[at + SHARED_BYTES - _GRAM])
    ids = phrases.column("id").to_numpy()[row]
    return ids, phrases.column("start").to_numpy()[row] + at - texts.ends[row], words


def _later_strings(phrases: pa.Table) -> pa.RecordBatch:
    """Runs of strings that a document with a smaller id has too."""
    ids, start, words = _strings(phrases)
    name = np.zeros(len(ids), np.uint64)
    for word in words:
        name = (name ^ word) * _ODD[0]
        name ^= name >> np.uint64(32)
    rising = np.argsort(name)
    same = name[rising[1:]] == name[rising[:-1]]
    several = rising[np.append(same, False) | np.append(False, same)]   # others occur once
    ids, start, words = ids[several], start[several], [word[several] for word in words]
    order = np.lexsort([ids, *reversed(words)])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for word in words:
        new[1:] |= word[order[1:]] != word[order[:-1]]
    first = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = order[ids[order] > first]
    later = later[np.lexsort([start[later], ids[later]])]
    ids, start = ids[later], start[later]
    begins = np.ones(len(later), bool)
    begins[1:] = (ids[1:] != ids[:-1]) | (start[1:] > start[:-1] + 1)
    ends = np.append(begins[1:], True)[:len(later)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[begins]), pa.array(start[begins]), pa.array(start[ends] - start[begins] + 1)],
        names=["id", "start", "count"])


def _compare(phrases: DataFrame) -> DataFrame:
    """Suffix order of the phrases of each context; those of one context lie
    together in one task, in a row."""
    def run(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            context = table.column("context").to_numpy()
            cut = int(np.searchsorted(context, context[-1])) if len(context) else 0
            if cut:
                yield _later_strings(table.slice(0, cut))
            waiting = table.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield _later_strings(waiting)
    return (phrases.repartition("context").sortWithinPartitions("context")
            .mapInArrow(run, "id bigint, start bigint, count bigint"))


def _compare_crowded(phrases: DataFrame) -> DataFrame:
    """The same, where one context has too many phrases for a task: strings
    spread over the tasks by all their bytes."""
    def run(batches):
        for batch in batches:
            ids, start, words = _strings(pa.Table.from_batches([batch]))
            flat = np.stack(words, axis=1).astype(">u8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start),
                 pa.array([row.tobytes() for row in flat], pa.binary())], names=["id", "start", "string"])
    strings = phrases.mapInArrow(run, "id bigint, start bigint, string binary")
    first = strings.groupBy("string").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .filter("low < high").drop("high")
    return strings.join(first, "string").filter("low < id") \
        .select("id", "start", F.lit(1).cast("bigint").alias("count"))


def _remove(docs: DataFrame) -> DataFrame:
    def run(batches):
        for piece in pieces(batches, "text"):
            texts = _Texts(piece.column("text"))
            n = int(texts.ends[-1])
            row, listed = _lists(piece.column("gone"))
            start = np.asarray(listed.field("start")) + texts.ends[row]
            edges = np.bincount(start, minlength=n + 1)[:n + 1] - np.bincount(
                start + np.asarray(listed.field("count")) + SHARED_BYTES - 1, minlength=n + 1)[:n + 1]
            gone = np.cumsum(edges)[:n] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            ends = texts.ends[:-1][np.diff(texts.ends) > 0]
            begins[ends] = gone[ends]       # a span ends with its text
            total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[texts.ends])
            kept, left = texts.data[:n][~gone], np.append(0, np.cumsum(~gone))[texts.ends]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(texts.ends)), pa.array(total(gone)),
                 pa.array(total(begins)),
                 pa.array([kept[a:b].tobytes() for a, b in zip(left, left[1:])], pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return docs.mapInArrow(run, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                "kept binary")


def remove_shared_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes
    that stay, for each row of ``docs``.

    A byte of the UTF-8 text goes if it lies in 50 bytes that also start in a
    document with a smaller id; ``n_spans`` counts the removed stretches.  The
    cut may fall inside a character, so ``kept`` is binary.  Null and empty
    texts have no bytes.  Rows of one id do not count as repeats of each other;
    rows without an id come last of all.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(last)).alias("id"),
                       F.col(text_col).alias("text"))
    contexts = materialize(_contexts(docs), "contexts")
    common = contexts.groupBy("context").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .filter("low < high").select("context").hint("shuffle_hash")
    shared = materialize(contexts.join(common, "context").groupBy("id")
                         .agg(F.collect_set("context").alias("shared")), "shared")
    discard(contexts)
    phrases = materialize(_dictionary_rows(docs.join(shared, "id")), "phrases")
    discard(shared)
    copied = phrases.groupBy("a", "b").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .filter("low < high").select("a", "b", "low").hint("shuffle_hash")
    known = materialize(phrases.join(copied, ["a", "b"], "left").select(
        "id", "start", "count", F.expr("if(low < id, null, context)").alias("context")), "known")
    discard(phrases)
    new = known.filter("context is not null")
    several = new.groupBy("context").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .filter("low < high").select("context").hint("shuffle_hash")
    first = new.join(several, "context").groupBy("id").agg(
        F.collect_list(F.struct("start", "count", "context")).alias("first"))
    edges = materialize(_with_bytes(docs.join(first, "id")), "edges")
    crowded = edges.groupBy("context").count().filter(F.col("count") > CROWDED).select("context")
    crowded = materialize(crowded, "crowded")
    later = materialize(_compare(edges.join(crowded, "context", "left_anti")).unionByName(
        _compare_crowded(edges.join(crowded, "context", "left_semi"))), "later")
    discard(edges)
    discard(crowded)
    gone = later.unionByName(known.filter("context is null").drop("context")).groupBy("id").agg(
        F.collect_list(F.struct("start", "count")).alias("gone"))
    return _remove(docs.join(gone, "id", "left")) \
        .withColumn("id", F.expr(f"nullif(id, {last})")).withColumnRenamed("id", id_col)
