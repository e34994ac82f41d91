"""Secrets in texts, by known forms and by randomness.

Known forms are assignments to names like "password", access key ids and long hexadecimal
strings. A battery of randomness tests adds strings of no known form. For each long run of
letters, digits and ``+/_-``, padding included, the encoding is inferred (hexadecimal, base 32 or base 64),
and these statistics say how far its characters are from independent uniform draws:

- chi-squared over the encoding's alphabet, for single characters and for capitals, small letters and the rest,
- the number of runs in the lower and upper half of the alphabet,
- the correlation of each character with the next.

Their moments are exact for every length, so short strings aren't judged by long ones'
rules. A string is ordinary if randomness is rejected for it; the Benjamini-Hochberg
procedure, run apart for each encoding and length class over the whole table, bounds the
share of truly random strings among those rejected. Strings that pass for random in less than
one case in 200 are always ordinary, also in a class with few of them. What remains is reported.
So words, names and paths are left alone, and a key of letters alone is found if it has both cases.

All of it is column expressions: no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import cut

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: ``=`` belongs to a run only as padding at its end, so that the value after ``NAME=`` is a run of its own.
CODED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]++(?:=++(?![A-Za-z0-9+/_-]))?"

#: Encodings, the narrowest first: what its strings look like, its alphabet in order, and how many characters of each class that has.
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", (10, 6)),
    "base32": (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (26, 6)),
    "base64": (r"^[A-Za-z0-9+/_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", (26, 26, 12)),
}
#: The expected share of random strings among those rejected as ordinary.
FALSE_DISCOVERIES = 0.01
#: Strings with this p-value or less are ordinary, whatever others of their class are like.
SURELY_ORDINARY = 0.005
#: p-values are kept as -10 log10 p, in whole steps up to this one.
STEPS = 300


def placed(text: Column, found: Column, pattern: str, keep: Column | None = None) -> Column:
    """(start, end, string) in code points of the ``found`` matches of ``pattern`` in ``text``.

    Splitting the text at the matches gives the gaps between them, whose lengths add up to the positions."""
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,string:string>>")
    zero = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("string")))).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, zero, step, lambda s: s["spans"])).otherwise(none)


def as_kind(kind: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))


def count_of(found: Column, kind: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def normal_tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, by a logistic curve (within 0.0002, and never 0)."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def class_tail(values: Column, classes: tuple[int, ...]) -> Column:
    """The chance of more uneven numbers of characters in two or three classes of an alphabet, by chi-squared."""
    size, low, uneven = F.size(values), 0, F.lit(0.0)
    for width in classes:
        expected = size * (width / sum(classes))
        found = F.size(F.filter(values, lambda v: (v >= low) & (v < low + width)))
        uneven, low = uneven + (found - expected) * (found - expected) / expected, low + width
    return 2 * normal_tail(F.sqrt(uneven)) if len(classes) == 2 else F.exp(-uneven / 2)


def randomness(string: Column, alphabet: str, classes: tuple[int, ...]) -> Column:
    """The p-value of independent uniform characters, four times the smallest of the four tests' values."""
    letters = F.lower(string) if len(alphabet) == 16 else F.translate(string, "-_=", "+/")
    values = F.transform(F.regexp_extract_all(letters, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1)
    size, half = F.size(values).cast("double"), (len(alphabet) - 1) / 2
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
    categories = float(len(alphabet))
    squares = total(F.transform(F.sequence(F.lit(0), F.lit(len(alphabet) - 1)), lambda k: F.pow(F.size(F.filter(values, lambda v: v == k)).cast("double"), F.lit(2.0))))
    uneven = (categories / size * squares - size - (categories - 1)) / F.sqrt(2 * (categories - 1) * (size - 1) / size)
    pairs = F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values) - 1).alias("b"))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > half) != (p["b"] > half))).cast("double")
    runs = F.abs(changes - (size - 1) / 2) / F.sqrt((size - 1) / 4)
    spread = (categories * categories - 1) / 12
    serial = F.abs(total(F.transform(pairs, lambda p: (p["a"] - half) * (p["b"] - half)))) / (spread * F.sqrt(size - 1))
    return F.least(F.lit(1.0), 4 * F.least(normal_tail(uneven), class_tail(values, classes), 2 * normal_tail(runs), 2 * normal_tail(serial)))


def judged(span: Column) -> Column:
    """A candidate's span with its class (encoding and length class) and the step of its p-value."""
    string = span["string"]
    encoding = p = F.lit(None)
    for name, (form, alphabet, classes) in reversed(ENCODINGS.items()):
        encoding = F.when(string.rlike(form), name).otherwise(encoding)
        p = F.when(string.rlike(form), randomness(string, alphabet, classes)).otherwise(p)
    group = F.concat_ws(":", encoding, F.floor(F.log2(F.length(string))).cast("string"))
    step = F.least(F.lit(STEPS), F.floor(-10 * F.log10(p))).cast("int")
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), group.alias("group"), step.alias("step"))


def ordinary_from(candidates: DataFrame, share: float) -> dict[str, int]:
    """Per class, the step from which strings are ordinary. There are at most three encodings times 31 lengths."""
    steps = candidates.groupBy("group", "step").count()
    at_least = F.sum("count").over(Window.partitionBy("group").orderBy(F.desc("step")))
    every = F.sum("count").over(Window.partitionBy("group"))
    rejected = steps.withColumn("rank", at_least).withColumn("all", every).where(F.pow(F.lit(10.0), -F.col("step") / 10) <= share * F.col("rank") / F.col("all"))
    return dict(rejected.groupBy("group").agg(F.min("step")).collect())


def secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: float = FALSE_DISCOVERIES) -> DataFrame:
    """Per row of ``docs``, its id and ``found``: an array of (start, kind as its place in ``KINDS``, end), sorted.

    Positions count code points, the end exclusive. Within a kind, spans don't overlap: the leftmost
    stands, and a match that is too short uses up its text. A null or empty text has none."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    matches = docs.select(
        F.col(doc_id).alias("doc_id"), whole.alias("text"),
        F.regexp_extract_all(whole, F.lit(ASSIGN), F.lit(0)).alias("assign"),
        F.regexp_extract_all(whole, F.lit(ACCESS), F.lit(0)).alias("access"),
        F.regexp_extract_all(whole, F.lit(HEX), F.lit(0)).alias("hex"),
        F.regexp_extract_all(whole, F.lit(CODED), F.lit(0)).alias("random"),
    )
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, CODED), strict=True))
    spans = matches.select("doc_id", *[placed(F.col("text"), F.col(k), patterns[k]).alias(k) for k in KINDS])
    long_value = lambda s: F.length(F.regexp_extract(s["string"], ASSIGN, 2)) >= 12
    coded = lambda s: (F.length(s["string"]) >= 20) & s["string"].rlike(ENCODINGS["base64"][0])
    known = F.concat(*[F.transform(F.filter(k, long_value) if k == "assign" else F.col(k), as_kind(n)) for n, k in enumerate(KINDS[:3])])
    kept = cut(spans.select("doc_id", known.alias("known"), F.transform(F.filter("random", coded), judged).alias("candidates")))

    limits = ordinary_from(kept.select(F.inline("candidates")), share)
    limit = F.coalesce(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.create_map().cast("map<string,int>")) if limits else F.create_map().cast("map<string,int>")
    surely = F.lit(math.ceil(-10 * math.log10(SURELY_ORDINARY)))
    random = F.filter("candidates", lambda c: c["step"] < F.least(F.element_at(limit, c["group"]), surely))
    added = F.transform(random, as_kind(len(KINDS) - 1))
    return kept.select("doc_id", F.array_sort(F.concat("known", added)).alias("found"))


def joined(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
