"""Personal data in texts: checked formats, and spans that boosted trees add.

Four formats with their own checks (e-mail and IP addresses, card and phone
numbers) always count. Wider patterns propose further, overlapping spans, and
gradient-boosted trees judge them by their format and their surroundings. The
trees learn from spans that pass a check, from numbers inside longer codes or
too short to identify anyone, and from the ways in which personal and everyday
numbers are grouped.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, functions as F

from eventlens.llm.spans import apart_from, let, matches, part, pieces, scan
from eventlens.llm.trees import boosted_chance, fit_trees
from eventlens.session import write_table

KINDS = ["email", "ip", "card", "phone"]

# The same matches as the plain forms in the comments, without retries from inside a run.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What else may be personal: long numbers however they are grouped, and spelled-out addresses.
PROPOSED = {
    "phone": r"(?<![0-9])[(+]?[0-9]{1,4}[)]?(?:[\x20./-]?[(]?[0-9]{2,5}[)]?){2,5}+",
    "card": r"[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}+",
    "email": r"(?i)(?<![a-z0-9])[a-z0-9._%+-]{1,64}+(?:\x20?@\x20?[a-z0-9-]{1,63}+\x20?\.\x20?"
             r"|\x20?(?:\[at]|\(at\)|\bat\b)\x20?[a-z0-9-]{1,63}+\x20?(?:\[dot]|\(dot\)|\bdot\b)\x20?)[a-z]{2,12}+",
}
# Grouped numbers to learn from: # stands for any digit, * for one from 1 to 9, ? for 1 or 2.
PERSONAL_FORMS = [
    "(###) ###-####", "*##-###-####", "*##.###.####", "*## ### ####", "###-###-###", "*##-####", "0# ## ## ## ##", "0#.##.##.##.##",
    "0### #######", "0###/######", "0## #### ####", "0*## ### ###", "*##-##-####", "## ## ## ## ##",
    "phone *## ### ###", "call *## ### ###", "tel. *## ### ###"]  # as thousands are written, but for the word
EVERYDAY_FORMS = [
    "20##-0*-1#", "19##-1?-2#", "20##-0*-0*", "20##/0*/2#", "20##.1?.0*", "1#.0*.20##", "0*.1?.19##", "2#/0*/20##", "0*/2#/20##", "1#-1?-20##",
    "2#.0*.##", "0*/1#/##", "20##-0*-1# 1#:##", "2#.0*.20## 1#:##", "20##-20##", "19##-20##", "20## 20## 20##", "19## 20## 20## 20##",
    "*## ###", "* ### ###", "*# ### ###", "*## ### ###", "*## ### ### ###", "*##.###", "*.###.###", "*#.###.###", "*##.###.###", "*,###,###.##",
    "*.1#.2#", "1#.##.###", "20##.1#.##", "*.*.####.###", "1#.*.1####.####", "*.#####", "##.####", "*##-*##"]
PERSONAL_FORMS += [  # invented addresses, spelled out
    "jane.doe at mail dot com", "write to info at example dot org", "max at post dot de", "j_smith (at) example (dot) net", "ann [at] web [dot] fr",
    "sales at shop dot co", "office @ firm . com", "jim at home dot uk"]
EVERYDAY_FORMS += [
    "stared at one dot moving", "look at this dot on", "points at the dot in", "arrived at noon dot and", "was at every dot of",
    "order ####-####-##", "order *###-####", "part ##-####-##", "part nr. ###-####-#", "room ###-##-##", "item ### ### ###", "invoice 20##-#####",
    "ticket ####-####", "####-####-##", "article ###.###.##", "serial ####-####-####-####"]
FORM_ROWS = 300  # documents, at least, in whose surroundings each form is tried
FORM_SHARE = 0.075  # what made-up numbers weigh: as if each form were tried in this share of all documents
PRECISION = 0.95  # that the threshold of each kind must reach on examples kept from the trees
SPANS = "array<struct<start:int,rank:int,end:int>>"
NEAR = 24  # characters of surroundings


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 from 10 on."""
    each = F.split(F.reverse(digits), "")
    doubled = F.transform(each, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


CHECKS = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: F.forall(F.split(hit, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$")),
    "card": lambda hit: F.length(_digits(hit)).between(14, 19) & _luhn(_digits(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(10, 15),
}


def checked_spans(text: Column) -> Column:
    """Spans of the four formats that pass their checks: an array of (start, rank, end), rank as in KINDS."""
    found = []
    for rank, kind in enumerate(KINDS):
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: CHECKS[kind](m["hit"]))
        found.append(F.transform(valid, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"])))
    return F.array_sort(F.concat(*found))


FEATURES = ["size", "digits", "groups", "rank", "checked_like", "letters_before", "letters_after", "joined", "plus", "words_near", "digits_near",
            "date", "thousands", "dots", "code_words", "domain", "first_group", "last_group"]
CODE_WORDS = r"(?i)\b(order|part|room|item|invoice|ticket|ref|article|serial|model|case|batch|nr|sku|isbn)\b"
DOMAINS = r"(?i)\b(com|org|net|edu|gov|info|io|co|eu|de|fr|es|nl|uk|ch|pl|se|ca|au|jp|br)$"  # common ends of addresses that are no words
YEAR, DAY = "(?:19|20)[0-9]{2}", "(?:0?[1-9]|[12][0-9]|3[01])"
DATE = rf"^(?:{YEAR}([\x20./-]){DAY}\1{DAY}|{DAY}([./-]){DAY}\2(?:{YEAR}|[0-9]{{2}})|{YEAR}(?:[\x20./-]{YEAR})+)(?:\x20[0-9]{{2}})?$"


def _features(cut: Column, span: Column) -> Column:
    """What the trees see of a span, as a struct; none of it is the outcome of a check. ``cut`` has the text in pieces."""
    before = part(cut, F.greatest(F.lit(0), span["start"] - NEAR), F.least(F.lit(NEAR), span["start"]))
    near = F.struct(part(cut, span["start"], span["end"] - span["start"]).alias("hit"), before.alias("before"), part(cut, span["end"], NEAR).alias("after"))

    def described(x: Column) -> Column:
        hit, before, after = x["hit"], x["before"], x["after"]
        values = [
            F.length(hit), F.length(_digits(hit)), F.size(F.split(hit, "[^0-9A-Za-z]+")), span["rank"], hit.contains("@"),
            F.length(F.regexp_replace(before, r"[^\p{L}]", "")), F.length(F.regexp_replace(after, r"[^\p{L}]", "")),
            before.rlike(r"[\p{L}0-9_]$") | after.rlike(r"^[\p{L}0-9_]"), hit.startswith("+"),
            before.rlike(r"(?i)(phone|tel|call|card|account|mail|contact|iban|ssn|fax)"),
            F.length(_digits(before)) + F.length(_digits(after)), hit.rlike(DATE), hit.rlike(r"^[1-9][0-9]{0,2}(?:([\x20.])[0-9]{3})(?:\1[0-9]{3})*$"),
            F.length(F.regexp_replace(hit, r"[^.]", "")), before.rlike(CODE_WORDS), hit.rlike(DOMAINS),
            F.length(F.regexp_extract(hit, "[0-9]+", 0)), F.length(F.regexp_extract(hit, "([0-9]+)[^0-9]*$", 1))]
        return F.struct(*(c.cast("double").alias(n) for n, c in zip(FEATURES, values)),
                        (F.pmod(F.xxhash64(before, hit, after), F.lit(3)) == 0).alias("kept"))

    return let(near, described)


def _examples(rows: DataFrame, spans: Column, label: float) -> DataFrame:
    """(f, label) for each span of a text."""
    described = let(pieces(F.col("text")), lambda cut: F.transform(spans, lambda s: _features(cut, s)))
    return rows.select(F.explode(described).alias("f"), F.lit(label).alias("label"))


def _spans(text: Column, pattern: str, rank: int) -> Column:
    return F.transform(matches(text, pattern), lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"]))


def _proposed(text: Column) -> Column:
    return F.concat(*(_spans(text, p, KINDS.index(k)) for k, p in PROPOSED.items()))


def _in_place(rows: DataFrame, forms: list[str], label: float, share: float) -> DataFrame:
    """Examples (f, label): what is proposed once a number of some form replaces the first number of a text.

    Each form is tried in this share of the texts, by a hash of both.
    """
    text = F.col("text")
    tried = lambda form: F.pmod(F.xxhash64("hash", form), F.lit(1 << 20)) < int(share * (1 << 20))
    places = rows.select("text", matches(text, r"[+(]?[0-9][0-9().\x20/-]*+").alias("numbers")).where("size(numbers) > 0")
    places = places.select("text", F.col("numbers")[0].alias("first"), F.xxhash64("text").alias("hash"))
    places = places.select("text", "first", F.explode(F.filter(F.array(*map(F.lit, forms)), tried)).alias("form"))
    start, end = F.col("first.start"), F.col("first.end")
    before = F.substring(text, F.greatest(F.lit(1), start + 1 - NEAR), F.least(F.lit(NEAR), start))
    digit = lambda i, n: F.pmod(F.xxhash64("before", "after", "form", i), F.lit(n))
    number = F.array_join(F.transform(F.split("form", ""), lambda c, i: F.when(c == "#", digit(i, 10).cast("string")).when(
        c == "*", (digit(i, 9) + 1).cast("string")).when(c == "?", (digit(i, 2) + 1).cast("string")).otherwise(c)), "")
    places = places.select(before.alias("before"), F.concat(F.lit(" "), F.substring(text, end + 1, F.lit(NEAR))).alias("after"), "form")
    places = places.withColumn("number", number).select(
        "form", F.concat("before", "number", "after").alias("text"), F.length("before").alias("low"), F.length(F.concat("before", "number")).alias("high"))
    is_address = ~F.col("form").rlike("[#*?]")
    own = F.filter(_proposed(text), lambda p: (p["start"] < F.col("high")) & (F.col("low") < p["end"]) & (
        (p["rank"] == KINDS.index("email")) == is_address))
    return _examples(places, own, label)


def train(docs: DataFrame, text_col: str = "text"):
    """(model, thresholds by kind) from the spans of all documents, or None without examples.

    Good examples are checked spans. Bad ones are runs of digits inside
    longer codes, and numbers of two to eight digits that stand alone. Texts
    may hold few grouped numbers and spelled-out addresses, so both have
    made-up ones as well: phone and identity numbers are good, dates, versions,
    thousands, order and part numbers bad, and so are "at" and "dot" as plain
    words. In a large table each document tries about one of these forms, which
    weighs more in turn. Examples that look the same to the trees are counted
    and learned from once, with their number as weight. A third of the
    examples is kept back to find, for each kind, the smallest chance from
    which on enough spans are good.
    """
    rows = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9]{3}|@"))
    text = F.col("text")
    bad = F.concat(_spans(text, r"(?<=[A-Za-z_])[0-9]{3,}+|[0-9]{3,}+(?=[A-Za-z_])", 2),
                   _spans(text, r"(?<![0-9A-Za-z.,+-])[0-9]{2,8}+(?![0-9A-Za-z.,-])", 3))
    found = _examples(rows, checked_spans(text), 1.0).union(_examples(rows, bad, 0.0))
    least = FORM_ROWS / max(FORM_ROWS, docs.count())
    share = max(least, 1 / len(PERSONAL_FORMS + EVERYDAY_FORMS))
    made_up = _in_place(rows, PERSONAL_FORMS, 1.0, share).union(_in_place(rows, EVERYDAY_FORMS, 0.0, share))
    both = found.withColumn("n", F.lit(1.0)).union(made_up.withColumn("n", F.lit(max(1.0, FORM_SHARE / share))))
    examples = write_table(both.groupBy("f", "label").agg(F.sum("n").alias("n")).orderBy("f", "label"), "examples")
    model = fit_trees(GBTClassifier(maxIter=16, maxDepth=4, maxBins=32, seed=11, weightCol="n"),
                      examples.where("not f.kept").select("f.*", "label", "n").coalesce(2 + examples.count() // 50_000), FEATURES)
    if model is None:
        return None
    tried = examples.where("f.kept").select(F.col("f.rank").cast("int").alias("rank"), "label", "n",
                                          F.floor(boosted_chance(model, FEATURES, F.col("f")) * 20).alias("step"))
    counts = tried.groupBy("rank", "step").agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).collect()
    thresholds = {}
    for rank in range(len(KINDS)):
        thresholds[rank] = 0.95
        for step in range(19, 9, -1):
            above = [r for r in counts if r["rank"] == rank and r["step"] >= step]
            if above and sum(r["good"] for r in above) < PRECISION * sum(r["n"] for r in above):
                break
            thresholds[rank] = step / 20
    return model, thresholds


def find_personal_data(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``base`` and ``spans``, arrays of (start, rank, end), for each row of ``docs``.

    ``base`` has the checked formats only. ``spans`` has those as well as
    proposed spans whose chance reaches the threshold of their kind and that
    overlap no other. Null texts count as empty. Each row has its own result,
    repeated ones too. Positions are code points.
    """
    return _with_spans(docs, text_col).select(*keep, F.col("__base").alias("base"), F.col("__spans").alias("spans"))


def _with_spans(docs: DataFrame, text_col: str) -> DataFrame:
    """Add __base and __spans, and __text with the empty text for null."""
    learned = train(docs, text_col)
    text, none = F.col("__text"), F.array().cast(SPANS)
    rows = docs.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    rows = rows.withColumn("__base", F.when(text.rlike("[0-9@]"), checked_spans(text)).otherwise(none))
    if learned is None:
        return rows.withColumn("__spans", F.col("__base"))
    model, thresholds = learned
    proposed = F.when(text.rlike("[0-9@]|(?i:\\bat\\b.{1,80}\\bdot\\b)"), apart_from(_proposed(text), F.col("__base"))).otherwise(none)
    rows = rows.withColumn("__judged", let(pieces(text), lambda cut: F.transform(
        proposed, lambda p: F.struct(p.alias("span"), _features(cut, p).alias("f")))))

    def good(j: Column) -> Column:
        least = F.get(F.array(*(F.lit(thresholds[r]) for r in range(len(KINDS)))), j["span"]["rank"])
        return boosted_chance(model, FEATURES, j["f"]) >= least

    def first(reached: Column, p: Column) -> tuple[Column, Column]:
        fits = reached <= p["start"]
        return F.when(fits, p["end"]).otherwise(reached), F.when(fits, F.array(p)).otherwise(none)

    taken = F.array_sort(F.transform(F.filter("__judged", good), lambda j: j["span"]))
    return rows.withColumn("__spans", F.array_sort(F.concat("__base", scan(taken, F.lit(0), first, SPANS))))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets. Null texts stay null, and other columns as they are."""
    label = lambda s: F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), s["rank"]), F.lit("]"))

    def replaced(text: Column) -> Column:
        def cut(at: Column, s: Column) -> tuple[Column, Column]:
            inside = s["end"] <= at  # spans of different kinds may overlap
            new = F.array(part(text, at, s["start"] - at), label(s))
            return F.greatest(at, s["end"]), F.when(inside, F.array().cast("array<string>")).otherwise(new)

        return F.array_join(scan(F.col("__spans"), F.lit(0), cut, "array<string>"), "")

    last = F.array_max(F.transform("__spans", lambda s: s["end"]))
    new = F.concat(let(pieces(F.col("__text")), replaced), F.substring(F.col("__text"), last + 1, F.length("__text")))
    return _with_spans(docs, text_col).withColumn(text_col, F.when(F.size("__spans") > 0, new).otherwise(F.col(text_col))).select(*docs.columns)


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")
