"""Typed property filters, built as Spark Columns over a property bag.

Every filter takes a property name and returns a boolean Column that is
never NULL, so filters combine with ``&``, ``|`` and ``~`` without
three-valued surprises. Rules:

* A missing key and a JSON ``null`` are missing. A missing value fails
  every test except ``is_not_set``, ``not_equals`` and ``not_contains``.
* Text tests are case-sensitive unless ``ignore_case=True``.
* Numeric tests read JSON numbers and numeric text; booleans and other
  text fail them.
* Date tests read ISO text (date or date-time, UTC) or Unix seconds; the
  property ``$time`` stands for the event time.
* ``bag`` is the column holding the ``MAP<STRING, VARIANT>`` of properties
  (``props`` on events), or a Column such as a list item's map.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, add_interval, as_date, as_datetime
from eventlens.functions.props import PROPS, as_bool, as_number, as_text, is_missing, json_type, prop

EVENT_TIME = "$time"
QUANTIFIERS = ("any", "all")


def _bag(bag: str | Column) -> Column:
    return F.col(bag) if isinstance(bag, str) else bag


def _text(p: str, bag: str | Column, ignore_case: bool) -> Column:
    t = as_text(prop(p, _bag(bag)))
    return F.lower(t) if ignore_case else t


def _texts(values, ignore_case: bool) -> list[str]:
    out = []
    for v in values:
        s = "true" if v is True else "false" if v is False else str(v)
        out.append(s.lower() if ignore_case else s)
    return out


def _never_null(c: Column, missing_passes: bool = False) -> Column:
    return F.coalesce(c, F.lit(missing_passes))


def equals(p: str, *values, ignore_case: bool = False, bag: str | Column = PROPS) -> Column:
    """The value's text equals any of ``values``."""
    return _never_null(_text(p, bag, ignore_case).isin(_texts(values, ignore_case)))


def not_equals(p: str, *values, ignore_case: bool = False, bag: str | Column = PROPS) -> Column:
    """The value equals none of ``values``; a missing value passes."""
    return _never_null(~_text(p, bag, ignore_case).isin(_texts(values, ignore_case)), missing_passes=True)


def contains(p: str, s: str, ignore_case: bool = False, bag: str | Column = PROPS) -> Column:
    return _never_null(_text(p, bag, ignore_case).contains(s.lower() if ignore_case else s))


def not_contains(p: str, s: str, ignore_case: bool = False, bag: str | Column = PROPS) -> Column:
    """The text does not hold ``s``; a missing value passes."""
    return _never_null(~_text(p, bag, ignore_case).contains(s.lower() if ignore_case else s),
                       missing_passes=True)


def starts_with(p: str, s: str, ignore_case: bool = False, bag: str | Column = PROPS) -> Column:
    return _never_null(_text(p, bag, ignore_case).startswith(s.lower() if ignore_case else s))


def ends_with(p: str, s: str, ignore_case: bool = False, bag: str | Column = PROPS) -> Column:
    return _never_null(_text(p, bag, ignore_case).endswith(s.lower() if ignore_case else s))


def _num(p: str, bag: str | Column) -> Column:
    return as_number(prop(p, _bag(bag)))


def greater_than(p: str, n: float, bag: str | Column = PROPS) -> Column:
    return _never_null(_num(p, bag) > F.lit(float(n)))


def less_than(p: str, n: float, bag: str | Column = PROPS) -> Column:
    return _never_null(_num(p, bag) < F.lit(float(n)))


def at_least(p: str, n: float, bag: str | Column = PROPS) -> Column:
    return _never_null(_num(p, bag) >= F.lit(float(n)))


def at_most(p: str, n: float, bag: str | Column = PROPS) -> Column:
    return _never_null(_num(p, bag) <= F.lit(float(n)))


def between(p: str, lo: float, hi: float, bag: str | Column = PROPS) -> Column:
    """Inside the inclusive range ``[lo, hi]``."""
    return _never_null(_num(p, bag).between(float(lo), float(hi)))


def not_between(p: str, lo: float, hi: float, bag: str | Column = PROPS) -> Column:
    """Strictly outside ``[lo, hi]``; a missing or non-numeric value fails."""
    v = _num(p, bag)
    return _never_null((v < F.lit(float(lo))) | (v > F.lit(float(hi))))


def is_set(p: str, bag: str | Column = PROPS) -> Column:
    return ~is_missing(prop(p, _bag(bag)))


def is_not_set(p: str, bag: str | Column = PROPS) -> Column:
    return is_missing(prop(p, _bag(bag)))


def _bool(p: str, bag: str | Column) -> Column:
    """JSON booleans, and the texts true / false in any case."""
    v = prop(p, _bag(bag))
    t = F.lower(F.trim(as_text(v)))
    return F.coalesce(as_bool(v), F.when(json_type(v) == "string",
                                         F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))))


def is_true(p: str, bag: str | Column = PROPS) -> Column:
    return _never_null(_bool(p, bag))


def is_false(p: str, bag: str | Column = PROPS) -> Column:
    return _never_null(~_bool(p, bag))


def timestamp_of(p: str, bag: str | Column = PROPS) -> Column:
    """A property read as a UTC timestamp: ISO text or Unix seconds; ``$time`` is the event time."""
    if p == EVENT_TIME:
        return F.col("event_time")
    v = prop(p, _bag(bag))
    return F.when(json_type(v) == "number", F.timestamp_seconds(F.try_variant_get(v, "$", "double"))) \
        .when(json_type(v) == "string", F.try_to_timestamp(F.regexp_replace(as_text(v), "Z$", "")))


def on(p: str, d, bag: str | Column = PROPS) -> Column:
    """Same UTC calendar day as ``d``."""
    return _never_null(F.to_date(timestamp_of(p, bag)) == F.lit(as_date(d)))


def not_on(p: str, d, bag: str | Column = PROPS) -> Column:
    return _never_null(F.to_date(timestamp_of(p, bag)) != F.lit(as_date(d)))


def before(p: str, d, bag: str | Column = PROPS) -> Column:
    """Before the start of day ``d``."""
    return _never_null(timestamp_of(p, bag) < F.lit(as_datetime(as_date(d))))


def since(p: str, d, bag: str | Column = PROPS) -> Column:
    """On or after the start of day ``d``."""
    return _never_null(timestamp_of(p, bag) >= F.lit(as_datetime(as_date(d))))


def date_between(p: str, a, b, bag: str | Column = PROPS) -> Column:
    """Within the inclusive day range ``[a, b]``."""
    return _never_null(DateRange.of(as_date(a), as_date(b)).contains(timestamp_of(p, bag)))


def date_not_between(p: str, a, b, bag: str | Column = PROPS) -> Column:
    t = timestamp_of(p, bag)
    return _never_null(t.isNotNull() & ~DateRange.of(as_date(a), as_date(b)).contains(t))


def in_the_last(p: str, n: int, unit: str, now, bag: str | Column = PROPS) -> Column:
    """In ``(now - n units, now]``; ``unit`` is hour, day, week or month."""
    t, end = timestamp_of(p, bag), F.lit(as_datetime(now))
    return _never_null((t > add_interval(end, -n, unit)) & (t <= end))


def not_in_the_last(p: str, n: int, unit: str, now, bag: str | Column = PROPS) -> Column:
    """At or before ``now - n units``, or after ``now``; a missing value fails."""
    t, end = timestamp_of(p, bag), F.lit(as_datetime(now))
    return _never_null((t <= add_interval(end, -n, unit)) | (t > end))


def in_the_next(p: str, n: int, unit: str, now, bag: str | Column = PROPS) -> Column:
    """In ``(now, now + n units]``."""
    t, start = timestamp_of(p, bag), F.lit(as_datetime(now))
    return _never_null((t > start) & (t <= add_interval(start, n, unit)))


def list_contains(p: str, *filters: Callable[[Column], Column], quantifier: str = "any",
                  bag: str | Column = PROPS, **equal_to) -> Column:
    """A list-of-objects property whose items meet every condition.

    Each entry of ``filters`` maps an item's property map to a condition,
    e.g. ``lambda item: greater_than("Price", 20, bag=item)``; keyword
    arguments add equality tests on item keys. The same item must meet all
    conditions. ``any`` needs one such item, ``all`` needs every item; an
    empty or missing list fails both.
    """
    if quantifier not in QUANTIFIERS:
        raise ValueError(f"quantifier must be one of {QUANTIFIERS}")
    items = F.try_variant_get(prop(p, _bag(bag)), "$", "array<variant>")

    def item_ok(x: Column) -> Column:
        m = F.try_variant_get(x, "$", "map<string,variant>")
        conds = [f(m) for f in filters] + [equals(k, v, bag=m) for k, v in equal_to.items()]
        return all_of(*conds) if conds else m.isNotNull()

    test = F.exists(items, item_ok) if quantifier == "any" else F.forall(items, item_ok)
    return _never_null(test & (F.size(items) > 0))


def all_of(*conds: Column) -> Column:
    """AND of the conditions; true when there are none."""
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def any_of(*conds: Column) -> Column:
    """OR of the conditions; false when there are none."""
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def combine(conds: list[Column], combinator: str = "all") -> Column:
    """Combine filters with ``all`` (AND) or ``any`` (OR)."""
    if combinator not in ("all", "any"):
        raise ValueError("combinator must be 'all' or 'any'")
    return all_of(*conds) if combinator == "all" else any_of(*conds)


def expression(where: str | Column) -> Column:
    """A free-form predicate: a Column, or Spark SQL over the event columns.

    The SQL may read properties with ``props['key']`` (variant values) and
    the helpers' typed columns; a NULL result counts as false.
    """
    c = F.expr(where) if isinstance(where, str) else where
    return _never_null(c)


def last_days(n: int, now: dt.datetime | str) -> DateRange:
    """The ``n`` calendar days ending on the date of ``now``."""
    return DateRange.last(n, as_datetime(now))
