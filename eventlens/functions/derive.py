"""Computed properties: derived values usable as filters, breakdowns or measures.

These are the formula functions of a product-analytics tool (IF, LEFT,
PARSE_URL, REGEX_EXTRACT, DATEDIF, ...) written as Spark built-in
expressions, so a computed property runs inside whole-stage code
generation like any other column. Text comparisons in ``ci_*`` helpers and
regular expressions ignore case by default, as formula users expect;
division by zero gives NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.calendar import as_datetime
from eventlens.functions.props import PROPS, as_number, as_text, is_missing, prop

URL_PARTS = {"domain": "HOST", "host": "HOST", "path": "PATH", "query": "QUERY", "protocol": "PROTOCOL",
             "fragment": "REF", "file": "FILE", "authority": "AUTHORITY", "userinfo": "USERINFO"}
DATEDIF_UNITS = ("D", "M", "Y", "MD", "YM", "YD")


# Conditionals
def ifs(*pairs: tuple[Column, Column | object], default=None) -> Column:
    """The value of the first true condition, else ``default`` (IF / IFS)."""
    if not pairs:
        raise ValueError("ifs needs at least one (condition, value) pair")
    out = None
    for cond, value in pairs:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def tiers(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Label a number by ascending edges: below ``edges[0]`` is ``labels[0]``, and so on."""
    if len(labels) != len(edges) + 1 or sorted(edges) != list(edges):
        raise ValueError("tiers need ascending edges and one more label than edges")
    return ifs(*[(value < F.lit(float(e)), lab) for e, lab in zip(edges, labels)],
               default=F.when(value.isNotNull(), F.lit(labels[-1])))


def first_present(*cols: Column) -> Column:
    """The first non-NULL value: a fallback chain."""
    return F.coalesce(*cols)


# Text
def left(s: Column, n: int) -> Column:
    return F.substring(s, 1, n)


def right(s: Column, n: int) -> Column:
    return F.when(F.length(s) <= n, s).otherwise(F.substring(s, -n, n))


def mid(s: Column, start: int, n: int) -> Column:
    """``n`` characters from the 1-based position ``start``."""
    return F.substring(s, start, n)


def split_part(s: Column, sep: str, n: int) -> Column:
    """The n-th (1-based) piece of ``s`` split by the literal ``sep``; empty when absent."""
    return F.split_part(s, F.lit(sep), F.lit(n))


def has_prefix(s: Column, prefix: str, ignore_case: bool = True) -> Column:
    return (F.lower(s).startswith(prefix.lower())) if ignore_case else s.startswith(prefix)


def has_suffix(s: Column, suffix: str, ignore_case: bool = True) -> Column:
    return (F.lower(s).endswith(suffix.lower())) if ignore_case else s.endswith(suffix)


def clean_text(s: Column) -> Column:
    """Trimmed, lower-cased text with inner runs of spaces made single."""
    return F.lower(F.regexp_replace(F.trim(s), r"\s+", " "))


# URLs
def url_part(url: Column, part: str = "domain") -> Column:
    """A part of a URL (domain, path, query, protocol, ...); NULL when the text is no URL."""
    key = URL_PARTS.get(part.lower())
    if key is None:
        raise ValueError(f"unknown URL part {part!r}")
    return F.try_parse_url(url, F.lit(key))


# Regular expressions (case-insensitive unless told otherwise)
def _pattern(pattern: str, ignore_case: bool) -> Column:
    return F.lit(("(?i)" if ignore_case else "") + pattern)


def regex_match(s: Column, pattern: str, ignore_case: bool = True) -> Column:
    return F.regexp_like(s, _pattern(pattern, ignore_case))


def regex_extract(s: Column, pattern: str, group: int = 0, ignore_case: bool = True) -> Column:
    """The matched text (or a capture group); NULL when nothing matches."""
    hit = F.regexp_extract(s, ("(?i)" if ignore_case else "") + pattern, group)
    return F.when(regex_match(s, pattern, ignore_case), hit)


def regex_replace(s: Column, pattern: str, replacement: str, ignore_case: bool = True) -> Column:
    """Replace every match; ``$1`` in ``replacement`` refers to a capture group."""
    return F.regexp_replace(s, _pattern(pattern, ignore_case), F.lit(replacement))


# Types and presence
def to_text(p: str, bag: str | Column = PROPS) -> Column:
    return as_text(prop(p, F.col(bag) if isinstance(bag, str) else bag))


def to_number(p: str, bag: str | Column = PROPS) -> Column:
    return as_number(prop(p, F.col(bag) if isinstance(bag, str) else bag))


def to_boolean(p: str, bag: str | Column = PROPS) -> Column:
    """Booleans as they are; numbers are true unless 0; text true/false in any case."""
    v = prop(p, F.col(bag) if isinstance(bag, str) else bag)
    t = F.lower(F.trim(as_text(v)))
    head = F.schema_of_variant(v)
    return (F.when(head == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(head == "STRING", F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False)))
            .when(F.try_variant_get(v, "$", "double").isNotNull(), F.try_variant_get(v, "$", "double") != 0))


def defined(p: str, bag: str | Column = PROPS) -> Column:
    return ~is_missing(prop(p, F.col(bag) if isinstance(bag, str) else bag))


def undefined(p: str, bag: str | Column = PROPS) -> Column:
    return is_missing(prop(p, F.col(bag) if isinstance(bag, str) else bag))


# Arithmetic
def divide(a: Column, b: Column) -> Column:
    """``a / b``; NULL when ``b`` is 0."""
    return F.try_divide(a, b)


def modulo(a: Column, b: Column) -> Column:
    return F.try_mod(a, b)


def round_to(x: Column, digits: int = 0) -> Column:
    return F.round(x, digits)


# Dates
def today(now: dt.datetime | str) -> Column:
    """The date of an explicit ``now``, so reruns give the same answer."""
    return F.lit(as_datetime(now).date())


def datedif(a: Column, b: Column, unit: str) -> Column:
    """Whole units from date ``a`` to date ``b`` (``b`` on or after ``a``).

    D days; M complete months; Y complete years; MD days after the last
    complete month; YM months after the last complete year; YD days after
    the last complete year. NULL when ``b`` is before ``a``.
    """
    unit = unit.upper()
    if unit not in DATEDIF_UNITS:
        raise ValueError(f"unit must be one of {DATEDIF_UNITS}")
    da, db = F.to_date(a), F.to_date(b)
    months = ((F.year(db) - F.year(da)) * 12 + F.month(db) - F.month(da)
              - F.when(F.dayofmonth(db) < F.dayofmonth(da), 1).otherwise(0))
    years = F.floor(months / 12)
    value = {
        "D": F.datediff(db, da),
        "M": months,
        "Y": years,
        "YM": months - years * 12,
        "MD": F.datediff(db, F.add_months(da, months)),
        "YD": F.datediff(db, F.add_months(da, (years * 12).cast("int"))),
    }[unit]
    return F.when(db >= da, value.cast("bigint"))


# Lists
def list_items(p: str, bag: str | Column = PROPS) -> Column:
    """A list property as ``ARRAY<VARIANT>``; NULL when it is not a list."""
    return F.try_variant_get(prop(p, F.col(bag) if isinstance(bag, str) else bag), "$", "array<variant>")


def _item_value(x: Column, key: str | None) -> Column:
    return x if key is None else F.try_variant_get(x, "$", "map<string,variant>")[key]


def list_sum(p: str, key: str | None = None, bag: str | Column = PROPS) -> Column:
    """Sum of the numbers in a list (or of one key of its objects); non-numbers add zero."""
    nums = F.transform(list_items(p, bag), lambda x: F.coalesce(as_number(_item_value(x, key)), F.lit(0.0)))
    return F.aggregate(nums, F.lit(0.0), lambda acc, v: acc + v)


def list_texts(p: str, key: str | None = None, bag: str | Column = PROPS) -> Column:
    """The list's items (or one key of its objects) as text."""
    return F.transform(list_items(p, bag), lambda x: as_text(_item_value(x, key)))


def list_any(p: str, key: str | None, value: str, ignore_case: bool = True, bag: str | Column = PROPS) -> Column:
    """Some item's text (or key) equals ``value``."""
    v = value.lower() if ignore_case else value
    return F.exists(list_texts(p, key, bag), lambda t: (F.lower(t) if ignore_case else t) == v)


def list_all(p: str, key: str | None, value: str, ignore_case: bool = True, bag: str | Column = PROPS) -> Column:
    v = value.lower() if ignore_case else value
    return F.forall(list_texts(p, key, bag), lambda t: (F.lower(t) if ignore_case else t) == v)


# Logic with formula-style text comparison
def ci_equals(a: Column, b: Column | str) -> Column:
    """Text equality ignoring case."""
    return F.lower(a) == F.lower(b if isinstance(b, Column) else F.lit(b))


def ci_in(a: Column, values: list[str]) -> Column:
    return F.lower(a).isin([v.lower() for v in values])


# JSON access
def json_path(p: str, path: str = "$", to: str = "string", bag: str | Column = PROPS) -> Column:
    """A value inside a nested property, read by JSON path and cast to ``to``."""
    return F.try_variant_get(prop(p, F.col(bag) if isinstance(bag, str) else bag), path, to)
