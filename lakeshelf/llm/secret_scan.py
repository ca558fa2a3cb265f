"""Find credentials in texts with column expressions only.

Known shapes (assignments to password-like names, access keys, long hexadecimal
strings) are matched by pattern.  Other long strings are candidates if their
letters fit an encoding.  A battery of tests asks whether such a string could
be random in that encoding: equal symbols (a chi-squared test of uniformity),
runs above and below the middle of the alphabet, and correlation of neighbours.
Ordinary names fail; keys and tokens pass.  Among strings of similar length the
share of random ones that are wrongly dismissed is held by false-discovery
control over the whole corpus, as short strings fail by chance more often.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.llm.common import stored

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
HEX, BASE32, BASE36, BASE64 = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                               "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
#: Share of dismissed strings that may have been random after all.
FALSE_DISCOVERY = 0.05
_STRETCH = 256
_BINS = 200


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _running_totals(lengths: Column) -> Column:
    """Sums up to each element, by stretches so that long arrays stay cheap."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def within(ahead: Column) -> Column:
        return F.transform(lengths, lambda _, i: F.get(ahead, F.floor(i / _STRETCH).cast("int")) + total(
            F.slice(lengths, F.floor(i / _STRETCH).cast("int") * _STRETCH + 1, i % _STRETCH + 1)))
    starts = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _STRETCH).cast("int"))
    return _let(F.transform(starts, lambda c: total(F.slice(lengths, F.lit(1), c * _STRETCH))), within)


def _found(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches as array of (start, end, value): code points, end exclusive, value of ``group``.

    There is no function that gives all positions, but the text between the
    matches and the matches themselves add up to them.
    """
    type_ = "array<struct<start:int,end:int,value:string>>"

    def placed(matches: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        lengths = F.zip_with(between, matches, lambda b, m: F.length(b) + F.length(m))
        ends = _let(lengths, _running_totals)
        spans = F.zip_with(ends, matches, lambda e, m: F.struct((e - F.length(m)).alias("start"), e.alias("end")))
        full = F.zip_with(spans, values, lambda s, v: F.struct(s.start.alias("start"), s.end.alias("end"), v.alias("value")))
        return F.when(F.size(matches) > 0, full).otherwise(F.array().cast(type_)).cast(type_)
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to seven digits."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    factors = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]
    series = reduce(lambda total, b: (total + b) * t, reversed(factors), F.lit(0.0))
    upper = F.exp(-z * z / 2) * 0.3989422804 * series
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _randomness(value: Column) -> Column:
    """Probability of symbols as uneven as these if ``value`` were random; NULL without an encoding."""
    letters = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(HEX)).when(
        value.rlike("^([A-Z2-7]+|[a-z2-7]+)$"), F.lit(BASE32)).when(
        value.rlike("^([A-Z0-9]+|[a-z0-9]+)$"), F.lit(BASE36)).when(value.rlike("[a-z]") & value.rlike("[A-Z]"), F.lit(BASE64))
    letters = F.when(value.rlike("[0-9]") & value.rlike("[A-Za-z]"), letters)
    spelled = F.when(letters == HEX, F.lower(value)).when(
        letters.isin(BASE32, BASE36), F.upper(value)).otherwise(F.translate(value, "-_", "+/"))

    def battery(places: Column, k: Column) -> Column:
        n = F.size(places).cast("double")
        pairs = F.aggregate(F.sequence(F.lit(1), k), F.lit(0.0), lambda total, symbol: _let(
            F.size(F.filter(places, lambda p: p == symbol)).cast("double"), lambda c: total + c * (c - 1) / 2))
        expected = n * (n - 1) / 2 / k
        even = _tail((pairs - expected) / F.sqrt(expected * (1 - 1 / k)))
        steps = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(steps, lambda s: (s.a > k / 2) != (s.b > k / 2)))
        runs = 2 * _tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        middle = (k + 1) / 2
        product = F.aggregate(steps, F.lit(0.0), lambda total, s: total + (s.a - middle) * (s.b - middle))
        serial = 2 * _tail(F.abs(product) / ((k * k - 1) / 12) / F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(even, runs, serial))

    places = F.transform(F.sequence(F.lit(1), F.length(spelled)),
                         lambda i: F.position(F.substring(spelled, i, F.lit(1)), letters))
    return F.when(letters.isNotNull(), _let(places, lambda p: battery(p, F.length(letters))))


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m.start.alias("start"), F.lit(kind).alias("kind"), m.end.alias("end")))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def _length_class(span: Column) -> Column:
    return F.least(F.floor(F.log2(span.end - span.start)).cast("int"), F.lit(16))


def _dismissal_levels(rows: DataFrame) -> dict[int, float]:
    """For each class of lengths the p-value up to which strings count as not random.

    The step-up rule: the greatest level that is at most ``FALSE_DISCOVERY``
    times the share of strings at or below it.  P-values are counted in bins,
    so what reaches the driver is bounded however many strings there are.
    """
    tested = rows.select(F.explode("candidates").alias("c")).select(
        _length_class(F.col("c")).alias("class"), F.ceil(F.col("c.p") * _BINS * 10).alias("bin"))
    counts = tested.groupBy("class", "bin").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("class").orderBy("bin")
    level = F.col("bin") / F.lit(_BINS * 10.0)
    share = F.sum("n").over(up_to) / F.sum("n").over(Window.partitionBy("class"))
    passed = counts.select("class", level.alias("level"), share.alias("share")).where(
        F.col("level") <= FALSE_DISCOVERY * F.col("share"))
    return {r["class"]: r.level for r in passed.groupBy("class").agg(F.max("level").alias("level")).collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials in each text: the id, ``base`` and ``spans``.

    ``spans`` lists (start, kind, end) in order; kind is a place in ``KINDS``,
    positions count code points and ends are exclusive.  ``base`` holds those
    found by pattern alone.  Matches of one kind don't overlap; a string that
    overlaps one found by pattern is not tested.  A NULL text counts as empty.
    One row is returned per input row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(_found(text, ASSIGNMENT, 2), lambda m: F.length(m.value) >= 6)
    base = F.array_sort(F.concat(_spans(assigned, 0), _spans(_found(text, ACCESS_KEY), 1), _spans(_found(text, HEX_STRING), 2)))
    tested = F.transform(_found(text, CANDIDATE), lambda m: F.struct(
        m.start.alias("start"), F.lit(3).alias("kind"), m.end.alias("end"), _randomness(m.value).alias("p")))
    rows = docs.select(F.col(id_col).alias("id"), base.alias("base"), F.filter(tested, lambda m: m.p.isNotNull()).alias("tested"))
    free = F.filter("tested", lambda m: ~F.exists("base", lambda b: (b.start < m.end) & (b.end > m.start)))
    rows = stored(rows.select("id", "base", free.alias("candidates")), "secret-candidates")
    levels = _dismissal_levels(rows)
    level = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]) if levels else None
    random = F.filter("candidates", lambda m: m.p > F.coalesce(
        F.try_element_at(level, _length_class(m)) if levels else F.lit(0.0), F.lit(0.0)))
    return rows.select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", _spans(random, 3))).alias("spans"))


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by kind, a digest of the base spans and all spans as text (kind:start:end)."""
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}")
              for i, k in enumerate(KINDS[:3])]
    return found.select(id_col, *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
