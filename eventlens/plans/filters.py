"""Filter and computed-property jobs over the export lines of a dataset folder.

Each job applies one family of typed filters or derived values to every
event of an event type and returns one row per event with the outcome of
each form, so a report can count, split or keep rows by them. They show
the defaults on the store's own properties; the functions in
``eventlens.functions.filters`` and ``eventlens.functions.derive`` take any
property and value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import derive as dv
from eventlens.functions import filters as fl
from eventlens.functions.calendar import as_datetime, day_spine
from eventlens.functions.props import text_prop
from eventlens.plans.common import NOW, date_range, events
from eventlens.sources import profiles as ps
from eventlens.sources.export_lines import props_json
from eventlens.sources.tables import read_lines

KEY_COLUMNS = ["insert_id", "event_name", "distinct_id", "event_time"]


def _per_event(spark: SparkSession, root: str, event: str | None, **outcomes: Column) -> DataFrame:
    ev = events(spark, root, None if event is None else [event])
    return ev.select(*KEY_COLUMNS, *[c.alias(name) for name, c in outcomes.items()])


def filter_equals(spark: SparkSession, root: str, prop: str = "$browser",
                  values=("Chrome", "Safari")) -> DataFrame:
    """Page views whose browser is, or is not, one of the values (missing passes ``not_equals``)."""
    return _per_event(spark, root, "Page View", value=text_prop(prop),
                      equals=fl.equals(prop, *values), not_equals=fl.not_equals(prop, *values))


def filter_contains(spark: SparkSession, root: str, prop: str = "search_term", text: str = "usb") -> DataFrame:
    """Searches whose term holds the text, case-sensitive and ignoring case, and the negation."""
    return _per_event(spark, root, "Search", contains=fl.contains(prop, text),
                      contains_any_case=fl.contains(prop, text, ignore_case=True),
                      not_contains=fl.not_contains(prop, text, ignore_case=True))


def filter_affix(spark: SparkSession, root: str, prop: str = "$current_url") -> DataFrame:
    """Page views by URL prefix (the status probe's host) and suffix (the cart page)."""
    return _per_event(spark, root, "Page View",
                      starts_with=fl.starts_with(prop, "https://status."),
                      ends_with=fl.ends_with(prop, "/cart"))


def filter_compare(spark: SparkSession, root: str, prop: str = "price", high: float = 100.0,
                   low: float = 20.0) -> DataFrame:
    """Purchases compared with numeric thresholds; numeric text counts, other values fail."""
    return _per_event(spark, root, "Purchase", greater_than=fl.greater_than(prop, high),
                      at_least=fl.at_least(prop, high), less_than=fl.less_than(prop, low),
                      at_most=fl.at_most(prop, low))


def filter_between(spark: SparkSession, root: str, prop: str = "price", lo: float = 20.0,
                   hi: float = 100.0) -> DataFrame:
    """Purchases inside the inclusive price range, or strictly outside it."""
    return _per_event(spark, root, "Purchase", between=fl.between(prop, lo, hi),
                      not_between=fl.not_between(prop, lo, hi))


def filter_is_set(spark: SparkSession, root: str, prop: str = "utm_source") -> DataFrame:
    """Events that carry the property, or do not (JSON null counts as not set)."""
    return _per_event(spark, root, None, is_set=fl.is_set(prop), is_not_set=fl.is_not_set(prop))


def filter_boolean(spark: SparkSession, root: str, prop: str = "fatal") -> DataFrame:
    """Errors whose flag is true or false (JSON booleans or the texts true / false)."""
    return _per_event(spark, root, "Error", is_true=fl.is_true(prop), is_false=fl.is_false(prop))


def filter_date_on(spark: SparkSession, root: str, day: str = "2025-04-01") -> DataFrame:
    """Events on, or not on, one UTC day."""
    return _per_event(spark, root, None, on=fl.on(fl.EVENT_TIME, day), not_on=fl.not_on(fl.EVENT_TIME, day))


def filter_date_bound(spark: SparkSession, root: str, day: str = "2025-04-01") -> DataFrame:
    """Events before a day, or on and after it."""
    return _per_event(spark, root, None, before=fl.before(fl.EVENT_TIME, day), since=fl.since(fl.EVENT_TIME, day))


def filter_date_between(spark: SparkSession, root: str, a: str = "2025-04-01", b: str = "2025-04-30") -> DataFrame:
    """Events inside an inclusive day range, or outside it."""
    return _per_event(spark, root, None, date_between=fl.date_between(fl.EVENT_TIME, a, b),
                      date_not_between=fl.date_not_between(fl.EVENT_TIME, a, b))


def filter_date_relative(spark: SparkSession, root: str, n: int = 7, unit: str = "day",
                         now: str | dt.datetime = "2025-05-15 12:00:00") -> DataFrame:
    """Events in the last n units before ``now``, not in them, or in the next n units."""
    t = as_datetime(now)
    return _per_event(spark, root, None, in_the_last=fl.in_the_last(fl.EVENT_TIME, n, unit, t),
                      not_in_the_last=fl.not_in_the_last(fl.EVENT_TIME, n, unit, t),
                      in_the_next=fl.in_the_next(fl.EVENT_TIME, n, unit, t))


def filter_list_items(spark: SparkSession, root: str, prop: str = "cart", category: str = "Books",
                      min_price: float = 100.0) -> DataFrame:
    """Purchases whose cart has any item (or only items) of a category above a price."""
    def cond(item: Column) -> Column:
        return fl.greater_than("Price", min_price, bag=item)

    return _per_event(spark, root, "Purchase",
                      any_item=fl.list_contains(prop, cond, quantifier="any", Category=category),
                      all_items=fl.list_contains(prop, cond, quantifier="all", Category=category))


def filter_combine(spark: SparkSession, root: str) -> DataFrame:
    """Purchases over 50 combined with a newsletter source, by AND and by OR."""
    conds = [fl.greater_than("price", 50), fl.equals("utm_source", "newsletter", ignore_case=True)]
    return _per_event(spark, root, "Purchase", all=fl.combine(conds, "all"), any=fl.combine(conds, "any"))


def filter_expression(spark: SparkSession, root: str,
                      where: str = "try_variant_get(props['price'], '$', 'double') > 50 "
                                   "AND hour(event_time) BETWEEN 9 AND 17") -> DataFrame:
    """Events kept by a free-form Spark SQL predicate over event columns and properties."""
    return events(spark, root).where(fl.expression(where)).select(*KEY_COLUMNS)


def time_range(spark: SparkSession, root: str, last: int | None = 30, from_date=None, to_date=None,
               now: str | dt.datetime | None = None) -> DataFrame:
    """Events per day over an absolute range, or the last N days ending on ``now``'s date."""
    rng = fl.last_days(last, as_datetime(now) if now else NOW) if last and not from_date \
        else date_range(from_date, to_date)
    ev = events(spark, root).where(rng.contains("event_time"))
    counts = ev.groupBy(F.to_date("event_time").alias("day")).agg(F.count("*").cast("bigint").alias("events"))
    return day_spine(spark, rng).join(counts, "day", "left").fillna({"events": 0})


def derive_conditional(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with a price tier and a source that falls back to direct."""
    price = dv.to_number("price")
    return _per_event(spark, root, "Purchase",
                      price_tier=dv.tiers(price, [20.0, 100.0], ["low", "mid", "high"]),
                      source=dv.first_present(dv.clean_text(text_prop("utm_source")), F.lit("direct")),
                      big_spender=dv.ifs((price >= 200, True), default=False))


def derive_string(spark: SparkSession, root: str) -> DataFrame:
    """Searches with cleaned and cut forms of the search term."""
    s = text_prop("search_term")
    return _per_event(spark, root, "Search", upper=F.upper(s), lower=F.lower(s), length=F.length(s),
                      left3=dv.left(s, 3), right3=dv.right(s, 3), mid=dv.mid(s, 2, 4),
                      first_word=dv.split_part(s, " ", 1), starts_usb=dv.has_prefix(s, "usb"),
                      tagged=F.concat(F.lit("q:"), dv.clean_text(s)))


def derive_url(spark: SparkSession, root: str) -> DataFrame:
    """Page views with the domain, path and query of their URL."""
    u = text_prop("$current_url")
    return _per_event(spark, root, "Page View", domain=dv.url_part(u, "domain"), path=dv.url_part(u, "path"),
                      query=dv.url_part(u, "query"))


def derive_regex(spark: SparkSession, root: str) -> DataFrame:
    """Page views with the product number taken from /p/ URLs and a masked query string."""
    u = text_prop("$current_url")
    return _per_event(spark, root, "Page View", is_product=dv.regex_match(u, r"/P/\w+"),
                      product=dv.regex_extract(u, r"/p/(\w+)", 1),
                      masked=dv.regex_replace(u, r"([?&]\w+)=[^&#]*", "$1=x"))


def derive_cast(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with price as text and number, the trial flag as boolean, and presence tests."""
    return _per_event(spark, root, "Purchase", price_text=dv.to_text("price"), price_number=dv.to_number("price"),
                      trial=dv.to_boolean("is_trial"), has_source=dv.defined("utm_source"),
                      no_source=dv.undefined("utm_source"))


def derive_math(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with tax, price per cart item (NULL for empty carts) and rounded figures."""
    price = dv.to_number("price")
    items = F.size(dv.list_items("cart")).cast("double")
    return _per_event(spark, root, "Purchase", tax=dv.round_to(price * 0.2, 2),
                      per_item=dv.divide(price, items), cents=dv.modulo(F.round(price * 100), F.lit(100.0)),
                      floor=F.floor(price), ceil=F.ceil(price), capped=F.least(price, F.lit(500.0)),
                      at_least_one=F.greatest(price, F.lit(1.0)))


def derive_date(spark: SparkSession, root: str, now: str | dt.datetime = NOW) -> DataFrame:
    """Profile tenure from signup date to today in each DATEDIF unit."""
    prof = ps.current_profiles(read_lines(spark, root, "profile_records"))
    signup = F.try_to_date(text_prop("signup_date", "props"))
    t = dv.today(now)
    return prof.select("distinct_id", signup.alias("signup_date"),
                       *[dv.datedif(signup, t, u).alias(u.lower()) for u in dv.DATEDIF_UNITS])


def derive_list(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with cart totals, item count and category tests over the cart items."""
    return _per_event(spark, root, "Purchase", cart_total=dv.list_sum("cart", "Price"),
                      items=F.size(dv.list_items("cart")), brands=dv.list_texts("cart", "Brand"),
                      any_books=dv.list_any("cart", "Category", "books"),
                      all_books=dv.list_all("cart", "Category", "books"))


def derive_logic(spark: SparkSession, root: str) -> DataFrame:
    """Events with case-insensitive source tests, as formula comparisons treat text."""
    s = F.trim(text_prop("utm_source"))
    return _per_event(spark, root, None, newsletter=dv.ci_equals(s, "NEWSLETTER"),
                      paid=dv.ci_in(s, ["partner", "search"]),
                      neither=~F.coalesce(dv.ci_equals(s, "newsletter") | dv.ci_in(s, ["partner", "search"]),
                                          F.lit(False)))


def derive_json(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with values read by path inside the cart list."""
    return _per_event(spark, root, "Purchase", first_brand=dv.json_path("cart", "$[0].Brand"),
                      first_price=dv.json_path("cart", "$[0].Price", "double"),
                      first_item=dv.json_path("cart", "$[0]['Item ID']", "bigint"))


def scan_events(spark: SparkSession, root: str, names=("Purchase",), where: str | Column | None = None,
                from_date=None, to_date=None, limit: int | None = None) -> DataFrame:
    """Events of a date range, by event name and an optional predicate, with their properties as JSON.

    ``limit`` (1 to 100,000) returns only the first rows by time and insert id,
    for browsing; without it the whole range is returned.
    """
    if limit is not None and not 1 <= limit <= 100_000:
        raise ValueError("limit must be between 1 and 100000")
    ev = events(spark, root).where(date_range(from_date, to_date).contains("event_time"))
    if names:
        ev = ev.where(F.col("event_name").isin(*names))
    if where is not None:
        ev = ev.where(fl.expression(where))
    out = ev.select(*KEY_COLUMNS, props_json().alias("properties"))
    return out.orderBy("event_time", "insert_id").limit(limit) if limit else out


def scan_profiles(spark: SparkSession, root: str, plan: str = "pro",
                  properties=("$email", "$city", "ltv")) -> DataFrame:
    """Current profiles filtered by plan, projected to a few properties as text."""
    prof = ps.current_profiles(read_lines(spark, root, "profile_records"))
    return prof.where(fl.equals("plan", plan)).select(
        "distinct_id", "last_seen", *[text_prop(p).alias(p.lstrip("$")) for p in properties])


def computed_property(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """A computed price tier used three ways: as a filter (paid only), a breakdown and a measure (tax)."""
    price = dv.to_number("price")
    tier = dv.tiers(price, [20.0, 100.0], ["low", "mid", "high"])
    ev = events(spark, root).where((F.col("event_name") == "Purchase")
                                   & date_range(from_date, to_date).contains("event_time")
                                   & F.coalesce(price > 0, F.lit(False)))
    return ev.groupBy(F.to_date("event_time").alias("day"), tier.alias("price_tier")).agg(
        F.count("*").cast("bigint").alias("events"), F.round(F.sum(price * 0.2), 2).alias("tax"))
