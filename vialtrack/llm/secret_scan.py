"""Finding secrets in texts: known patterns, and strings that look random.

Long tokens of letters and digits are judged by a battery of tests for random
symbols of their encoding: are the symbols even, do high and low ones alternate,
does a symbol depend on the one before.  Most such tokens are ordinary names and
fail.  How small a p-value dismisses a token is settled for each encoding and
length over the whole corpus, so that few of the dismissed are random and few of
the reported are ordinary: short tokens give weak evidence and are not judged by
the crowd of long ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialtrack.llm.quality_rules import bind
from vialtrack.llm.staging import staged

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Runs of at least 20 encoding symbols with a letter and a digit.
ENCODED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+"

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encoding -> the tokens it fits, and its symbols in order; the first that fits counts.
ENCODINGS: dict[str, tuple[str, str]] = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + _LOWER[:6]),
    "base36": ("^([0-9a-z]+|[0-9A-Z]+)$", _DIGITS + _LOWER),
    "base62": ("^[0-9A-Za-z]+$", _DIGITS + _LOWER + _LOWER.upper()),
    "base64": ("", _LOWER.upper() + _LOWER + _DIGITS + "+/"),
}
#: Share of random strings among dismissed tokens that is accepted.
FALSE_DISMISSALS = 0.01
#: Share of ordinary names among reported random tokens that is accepted.
FALSE_REPORTS = 0.2
#: Values summed up in one go; longer arrays go through in parts.
PART = 128


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All values up to each one, combined; for sums, minima and maxima of long arrays.

    Appending copies an array, so parts of it are done first, and then the parts' totals.
    """

    def whole(array: Column) -> Column:
        def step(done: Column, value: Column) -> Column:
            return F.concat(done, F.array(F.when(F.size(done) == 0, value).otherwise(combine(F.element_at(done, -1), value))))

        return F.aggregate(array, F.expr("cast(array() as array<int>)"), step)

    def in_parts(array: Column) -> Column:
        last = F.size(array) - 1
        first = F.sequence(F.lit(0), last, F.lit(PART))
        parts = F.transform(first, lambda a: whole(F.transform(F.sequence(a, F.least(last, a + PART - 1)), lambda i: F.get(array, i))))

        def joined(parts: Column) -> Column:
            totals = whole(F.transform(parts, lambda p: F.element_at(p, -1)))
            return bind(totals, lambda t: F.flatten(F.transform(
                parts, lambda p, k: F.when(k == 0, p).otherwise(F.transform(p, lambda v: combine(F.get(t, k - 1), v))))))

        return bind(parts, joined)

    return bind(values, lambda array: F.when(F.size(array) <= PART, whole(array)).otherwise(in_parts(array)))


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs of ``found``, ``start`` and ``end``, in code points."""

    def located(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda f, gap: F.length(gap) + F.length(f))
        return F.zip_with(found, running(pairs, lambda a, b: a + b), lambda f, end: F.struct(
            f.alias("found"), (end - F.length(f)).alias("start"), end.alias("end")))

    nothing = F.expr("cast(array() as array<struct<found:string,start:int,end:int>>)")
    return F.when(text.rlike(pattern), bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)).otherwise(nothing)


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    # Coefficients of the usual polynomial for the normal tail (error below 1e-7).
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _p_value(token: Column, symbols: str) -> Column:
    """Chance that random ``symbols`` deviate from randomness at least as much as ``token`` does."""
    size = float(len(symbols))

    def tests(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        before, after = F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1)

        # Chi-squared of the symbol counts, with a gamma tail for few symbols.
        squares = _sum(F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0))))
        chi = size * squares / n - n
        shape = (size - 1) * n / (2 * (n - 1))
        uneven = 3 * F.sqrt(shape) * (F.cbrt(F.greatest(chi, F.lit(0.0)) / (size - 1)) - 1 + 1 / (9 * shape))

        # Chi-squared of the two halves of the alphabet; names are mostly of one case.
        high = F.size(F.filter(codes, lambda c: c >= size / 2)).cast("double")
        halves = F.abs(2 * high - n) / F.sqrt(n)

        # Runs of symbols from one half.
        runs = 1 + _sum(F.zip_with(before, after, lambda a, b: ((a >= size / 2) != (b >= size / 2)).cast("double")))
        expected = 1 + 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))

        # Correlation of each symbol with the next.
        middle = (size - 1) / 2
        together = _sum(F.zip_with(before, after, lambda a, b: (a - middle) * (b - middle)))
        serial = together / ((size * size - 1) / 12) / F.sqrt(n - 1)

        two_sided = (2 * _upper_tail(z) for z in (halves, F.abs(runs - expected) / spread, F.abs(serial)))
        return F.least(F.lit(1.0), 4 * F.least(_upper_tail(uneven), *two_sided))

    codes = F.transform(F.split(token, ""), lambda c: (F.call_function("instr", F.lit(symbols), c) - 1).cast("double"))
    return bind(codes, tests)


def random_tokens(text: Column) -> Column:
    """Tokens that may be random, with their ``group`` (encoding and length) and ``p`` of the test battery."""

    def judged(span: Column) -> Column:
        token = span["found"]
        group, p = F.lit(None), F.lit(None)
        for name, (fits, symbols) in reversed(ENCODINGS.items()):
            plain = F.lower(token) if name in ("hex", "base36") else F.translate(token, "-_", "+/")
            here = token.rlike(fits) if fits else F.lit(True)
            group, p = F.when(here, F.lit(name)).otherwise(group), F.when(here, _p_value(plain, symbols)).otherwise(p)
        # Lengths in steps of a quarter octave; beyond 256 symbols the tests are as sharp as they need be.
        band = F.floor(4 * F.log2(F.least(F.length(token), F.lit(256)).cast("double"))).cast("string")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.concat_ws(":", group, band).alias("group"), p.alias("p"))

    return F.transform(matches(text, ENCODED), judged)


def dismissal_limits(tokens: DataFrame, dismissals: float = FALSE_DISMISSALS, reports: float = FALSE_REPORTS) -> dict[str, float]:
    """For each ``group`` of ``tokens``, the p-value up to which a token counts as ordinary.

    At least the highest at which a share of ``dismissals`` or less of the
    dismissed tokens is expected to be random (Benjamini and Hochberg).  It is
    higher where more than ``reports`` of the others would be ordinary: p-values
    of random tokens are even from 0 to 1, so those above one half tell how many
    of them there are (Storey).  P-values are counted on a logarithmic grid, so
    only a bounded table of counts is gathered.
    """
    step = F.least(F.lit(400), F.floor(-20 * F.log10(F.greatest(F.col("p"), F.lit(1e-20)))))
    counts = tokens.groupBy("group", step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    limit = F.pow(F.lit(10.0), -F.col("step") / 20)
    below = F.sum("n").over(group.orderBy(F.desc("step")))
    upper = F.sum(F.when(F.col("step") < 6, F.col("n")).otherwise(0)).over(group)
    ranked = counts.select("group", limit.alias("limit"), below.alias("below"), F.sum("n").over(group).alias("all"), upper.alias("upper"))
    # One more than counted, so that a few tokens alone are no evidence against one another.
    random = (F.col("upper") + 1) / (1 - 10 ** (-6 / 20))
    reported = F.col("all") - F.col("below")
    found = ranked.groupBy("group").agg(
        F.max(F.when(F.col("limit") * F.col("all") <= dismissals * F.col("below"), F.col("limit")).otherwise(-1.0)).alias("dismissed"),
        F.min(F.when((1 - reports) * reported <= random * (1 - F.col("limit")), F.col("limit")).otherwise(1.0)).alias("mixed"),
        F.bool_or((1 - reports) * F.col("all") <= random).alias("clean"),
    )
    return {r["group"]: r["dismissed"] if r["clean"] else max(r["dismissed"], r["mixed"]) for r in found.collect()}


def _apart(tokens: Column, known: Column) -> Column:
    """The ``tokens`` that overlap none of the ``known`` spans, found in one pass over both in order."""

    def place(token: int, m: Column) -> Column:
        return F.struct(m["start"].alias("start"), F.lit(token).alias("token"), m["end"].alias("end"))

    def compared(spans: Column) -> Column:
        # The last end of a known span so far, and the first start of one from here on.
        before = running(F.transform(spans, lambda m: F.when(m["token"] == 0, m["end"]).otherwise(0)), F.greatest)
        starts = F.transform(F.reverse(spans), lambda m: F.when(m["token"] == 0, m["start"]).otherwise(2**31 - 1))
        after = F.reverse(running(starts, F.least))
        rows = F.arrays_zip(spans.alias("span"), before.alias("before"), after.alias("after"))
        free = F.filter(rows, lambda r: (r["span"]["token"] == 1) & (r["before"] <= r["span"]["start"]) & (r["after"] >= r["span"]["end"]))
        return F.transform(free, lambda r: F.struct(r["span"]["start"].alias("start"), r["span"]["end"].alias("end")))

    return bind(F.sort_array(F.concat(F.transform(known, partial(place, 0)), F.transform(tokens, partial(place, 1)))), compared)


def find_secrets(docs: DataFrame, dismissals: float = FALSE_DISMISSALS, reports: float = FALSE_REPORTS) -> DataFrame:
    """``doc_id`` and ``secrets`` of every text, an array of ``start``, ``place``, ``kind`` and ``end``.

    Kinds are ``assign`` (a value of six or more characters given to a password,
    token or key), ``access`` (cloud access keys), ``hex`` (24 or more digits)
    and ``random``, tokens without any of these that pass for random.  Secrets
    stand in order of ``start`` and then kind.  A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 1)) >= 6)
    scanned = staged(
        docs.select(
            "doc_id", assigned.alias("assign"), matches(text, ACCESS).alias("access"),
            matches(text, HEX).alias("hex"), random_tokens(text).alias("random"),
        ),
        "secret-scan",
    )
    limits = dismissal_limits(scanned.select(F.explode("random").alias("t")).select("t.*"), dismissals, reports)

    def spans(kind: str, place: int) -> Column:
        return F.transform(kind, lambda m: F.struct(
            m["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    known = F.concat(spans("assign", 0), spans("access", 1), spans("hex", 2))
    pairs = [F.lit(x) for pair in limits.items() for x in pair]

    passed = F.filter("random", lambda m: m["p"] > F.coalesce(F.create_map(*pairs)[m["group"]], F.lit(-1.0)) if pairs else F.lit(True))
    scanned = scanned.withColumn("random", passed)
    added = F.when((F.size("random") > 0) & (F.size(known) > 0), _apart(F.col("random"), known)).otherwise(
        F.transform("random", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    return scanned.withColumn("random", added).select("doc_id", F.sort_array(F.concat(known, spans("random", 3))).alias("secrets"))


def _joined(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{source}/documents.parquet"))
    count: Callable[[str], Column] = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )
