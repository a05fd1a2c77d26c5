"""Find and mask personal data with DataFrame functions and boosted trees.

Strict patterns and checks find e-mail, IP, card and phone numbers; these spans
always count.  Loose patterns propose more: anything with an at sign, and any
long group of digits.  Proposals that the strict checks confirm, and those that
they do not, train boosted trees on the format of a span and what stands around
it; a proposal is added where its rating reaches a threshold at which, on
documents kept from training, nearly all spans of its kind were confirmed ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.session import discard, materialize

KINDS = ("email", "ip", "card", "phone")
#: A match may begin in the middle of a run of its characters only where the
#: match before it ended; this keeps long runs from being searched again and
#: again, as do quantifiers that give nothing back.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![^\s@])[^\s@]++@[^\s@]++",
    "number": r"(?:(?<![0-9])|\G)[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
CONTEXT_CHARS = 12
MIN_EXAMPLES = 50
PRECISION = 0.98
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, likely: Column) -> Column:
    """``start``, ``end`` (code points) and ``value`` of each match of a pattern."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["out"])
                        .otherwise(F.concat(done["out"], F.array(span))).alias("out"))

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    return F.when(likely & F.regexp_like(text, F.lit(pattern)),
                  F.aggregate(parts, start, step, lambda done: done["out"])).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {"email": F.lit(True),
            "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
            "card": size.between(14, 19) & F.call_function("luhn_check", _digits(value)),
            "phone": size.between(10, 15)}[kind]


def strict_spans(text: Column) -> Column:
    """Spans (``start``, ``kind``: a position in ``KINDS``, ``end``) that pass the
    checks, by start and then kind."""
    likely = {"email": text.contains("@"), "phone": text.contains("+")}

    def of_kind(i: int, kind: str) -> Column:
        found = _matches(text, PATTERNS[kind], likely.get(kind, F.lit(True)))
        return F.transform(F.filter(found, lambda m: _valid(kind, m["value"])),
                           lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"),
                                              m["end"].alias("end")))
    return F.array_sort(F.concat(*[of_kind(i, k) for i, k in enumerate(KINDS)]).cast(_SPAN))


def _features(kind: Column, value: Column, before: Column, after: Column) -> Column:
    size = F.length(value)
    count = lambda chars: size - F.length(F.regexp_replace(value, f"[{chars}]", ""))
    has = lambda text, pattern: text.rlike(pattern).cast("double")
    return F.array(*[c.cast("double") for c in (
        kind, size, count("0-9"), count("A-Za-z"), count("."), count(" "), count("()-"), count("@"),
        F.length(F.regexp_replace(value, "[0-9]+", "")),
        has(value, "[0-9]{7}"), has(value, r"@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+$"),
        has(before, r"\+[0-9 ]*\(?$"), has(before, "[A-Za-z0-9]$"), has(before, r"[\s(]$|^$"),
        has(after, "^[A-Za-z0-9]"), has(after, r"^[\s.,;)]|^$"),
        has(before, "(?i)(?:mail|tel|phone|call|card|ip)[: ]*$"), has(before, '[="]'))])


def loose_spans(text: Column) -> Column:
    """Proposed spans with the features that the trees use."""
    proposals = F.concat(_matches(text, LOOSE["email"], text.contains("@")),
                         _matches(text, LOOSE["number"], F.lit(True)))

    def described(m: Column) -> Column:
        value = m["value"]
        kind = F.when(value.contains("@"), 0).when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), 1) \
            .when(F.length(_digits(value)) >= 14, 2).otherwise(3)
        begin = F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, begin + 1, m["start"] - begin)
        after = F.substring(text, m["end"] + 1, F.lit(CONTEXT_CHARS))
        return F.struct(m["start"].alias("start"), kind.alias("kind"), m["end"].alias("end"),
                        _features(kind, value, before, after).alias("features"))
    return F.transform(proposals, described)


def _meets(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested (feature, threshold, low, high) tuples with leaves
    of numbers, their weights, and for each of ``KINDS`` the rating from which a
    span is added."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]

    def accepts(self, kind: Column, features: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, cut, low, high = node
            return F.when(F.get(features, F.lit(feature)) <= cut, value(low)).otherwise(value(high))
        if not self.trees:
            return F.lit(False)
        least = F.get(F.array(*map(F.lit, self.thresholds)), kind)
        return sum((value(t) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0)) >= least


def lowest_rating(rated: list[tuple]) -> float:
    """The lowest rating from which on enough of the (rating, confirmed) pairs are
    confirmed; infinite if there is none.  Equal ratings count together.  A third
    value says how many proposals a pair stands for."""
    threshold, good, total = float("inf"), 0.0, 0
    rated = sorted(rated, reverse=True)
    for i, (rating, confirmed, *number) in enumerate(rated, 1):
        good += confirmed
        total += number[0] if number else 1
        if good >= PRECISION * total and (i == len(rated) or rated[i][0] < rating):
            threshold = rating
    return threshold


def _nested(node):
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (split.featureIndex(), float(split.threshold()),
            _nested(node.leftChild()), _nested(node.rightChild()))


def span_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every proposal in all texts, equal ones counted together in ``n``: its
    ``kind``, its features (``values``), whether the strict checks confirm it
    (``label``), and whether its text is ``kept`` from training."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    proposals = docs.select((F.pmod(F.xxhash64(text), F.lit(4)) == 0).alias("kept"),
                            strict_spans(text).alias("strict"), F.explode(loose_spans(text)).alias("p"))
    same = ["kept", "kind", "values", "label"]
    return (proposals.select("kept", "p.kind", F.col("p.features").alias("values"),
                             _meets(F.col("strict"), F.col("p")).cast("double").alias("label"))
            .groupBy(*same).agg(F.count("*").cast("double").alias("n")).sortWithinPartitions(*same))


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Train on the proposals in all texts.  With few of them, or where all or
    none are confirmed, no span is ever added."""
    examples = materialize(span_examples(docs, text_col), "proposals")
    rows = examples.withColumn("features", array_to_vector("values"))
    totals = [F.coalesce(F.sum(c), F.lit(0.0)) for c in (F.col("n"), F.col("n") * F.col("label"))]
    n, positive = rows.filter("not kept").agg(*totals).first()
    if n < MIN_EXAMPLES or not 0 < positive < n:
        discard(examples)
        return SpanModel((), (), ())
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=5, weightCol="n").fit(rows.filter("not kept"))
    # A few small trees give few different ratings.
    rated = (model.transform(rows.filter("kept"))
             .groupBy("kind", vector_to_array("rawPrediction")[1].alias("rating"))
             .agg(F.sum(F.col("n") * F.col("label")).alias("confirmed"), F.sum("n").alias("n")).collect())
    discard(examples)
    return SpanModel(tuple(_nested(t._java_obj.rootNode()) for t in model.trees),
                     tuple(model.treeWeights),
                     tuple(lowest_rating([(r.rating, r.confirmed, r.n) for r in rated if r.kind == i])
                           for i in range(len(KINDS))))


def add_spans(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Append ``strict`` and ``spans``: the checked spans, and those together with
    the added ones.  Null texts have none; input columns of these names are
    replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.withColumn("strict", strict_spans(text))
    added = F.filter(loose_spans(text), lambda p: ~_meets(F.col("strict"), p)
                     & model.accepts(p["kind"], p["features"]))
    added = F.transform(added, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"),
                                                  p["end"].alias("end"))).cast(_SPAN)
    return docs.withColumn("spans", F.array_sort(F.concat("strict", added)))


def kind_name(kind: Column) -> Column:
    return F.get(F.array(*map(F.lit, KINDS)), kind)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span, or group of overlapping ones, replaced by its
    kind in brackets, such as [EMAIL]."""
    def step(done: Column, s: Column) -> Column:
        mark = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                        F.lit("["), F.upper(kind_name(s["kind"])), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["out"], mark))
                        .otherwise(done["out"]).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
