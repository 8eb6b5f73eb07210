"""Keys, tokens and passwords left in texts.

Wide patterns propose every long enough run of code characters, and any value
that is assigned to a name like password or key. A random forest removes the false ones by the run's length, its changes between kinds
of characters, how far common words cover it, where the text comes from, and
the words beside it.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, functions as F

from eventlens.llm.spans import apart_from, let, matches, part, pieces
from eventlens.llm.trees import fit_trees, forest_votes
from eventlens.session import write_table

CANDIDATE = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{16,}+"
# A name like password, a sign of assignment and a value, up to the value's end.
ASSIGNED = (r"(?i)(?:passw|passphrase|pwd|secret|token|credential|key)[a-z0-9_-]{0,40}+[\"']?+\s{0,4}+(?:=>|:=|[=:])\s{0,4}+"
            r"(?:\"[^\"\r\n]++|'[^'\r\n]++|[^\s\"']*[^\s\"',;.)\]}])")
VALUE = r"(?i)^[a-z0-9_-]++[\"']?+\s*+(?:=>|:=|[=:])\s*+[\"']?+"  # what stands before the value
WORDS = "the|and|ing|ion|test|example|sample|user|name|data|file|config|index|page|image|version|http|www|com"
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|credential|api.?key|access.?key|private.?key|auth|bearer)"
DIGEST_WORDS = r"(?i)(sha|md5|commit|checksum|digest|hash|revision|uuid|etag|card|order|invoice)"
MADE_UP_UP_TO = 20_000  # labelled findings beside which made-up ones count once; beside more, they count as much more
NEAR = 24
LEAST_VOTES = 0.5
FEATURES = ["size", "distinct", "changes", "digits", "capitals", "words", "test_path", "secret_word", "digest_word", "letters_near"]


def _described(cut: Column, hit: Column, path: Column) -> Column:
    """The features of a candidate as a struct. ``cut`` has the text in pieces."""
    before = part(cut, F.greatest(F.lit(0), hit["start"] - NEAR), F.least(F.lit(NEAR), hit["start"]))
    return let(before, lambda before: _measured(before, hit, path))


def _measured(before: Column, hit: Column, path: Column) -> Column:
    value, size = hit["hit"], F.length(hit["hit"])
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0"), "\n", "")
    return F.struct(*(c.cast("double").alias(n) for n, c in zip(FEATURES, [
        size, F.size(F.array_distinct(F.split(value, ""))), F.length(kinds) / size,
        F.length(F.regexp_replace(value, "[^0-9]", "")) / size, F.length(F.regexp_replace(value, "[^A-Z]", "")) / size,
        1 - F.length(F.regexp_replace(value, f"(?i)({WORDS})", "")) / size,
        F.coalesce(path, F.lit("")).rlike("(?i)(test|example|fixture|sample|doc)"), before.rlike(SECRET_WORDS),
        before.rlike(DIGEST_WORDS), F.length(F.regexp_replace(before, r"[^\p{L}]", ""))])))


def _candidates(docs: DataFrame, text_col: str, path_col: str | None, keep: list[str]) -> DataFrame:
    """Assigned values, and runs of code characters apart from those."""
    path, text = F.col(path_col).cast("string") if path_col else F.lit(""), F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*keep, F.col(text_col).alias("__text"), path.alias("__path"),
                       matches(text, CANDIDATE).alias("__runs"), matches(text, ASSIGNED).alias("__assigned"))
    value = lambda m: F.regexp_replace(m["hit"], VALUE, "")
    rows = rows.withColumn("__assigned", F.transform("__assigned", lambda m: F.struct(
        (m["end"] - F.length(value(m))).alias("start"), m["end"].alias("end"), value(m).alias("hit"))))
    apart = apart_from(F.col("__runs"), F.col("__assigned"))
    return rows.withColumn("__hits", F.array_sort(F.concat("__assigned", apart))).drop("__runs", "__assigned")


def made_up_lines(count: int = 400, seed: int = 5) -> tuple[list[str], list[str]]:
    """Lines with invented passwords and keys, assigned or in running text, and lines whose codes and values are none."""
    rng = random.Random(seed)
    letters, signs = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", "!$%&*+-_?@#^~"
    words = ["blue", "horse", "river", "green", "stone", "cloud", "winter", "coffee", "tiger", "garden"]
    harmless = ["required", "true", "false", "none", "null", "string", "optional", "username", "example", "forgotten", "primary", "your-password",
                "your_api_key", "first_name", "see below", "********", "<password>", "${DB_PASSWORD}", "os.environ", "varchar(255)", "text",
                "enter your password", "value", "hidden", "3600", "12", "2048", "left", "Enter", "Password", "user.name", "invalid", "the name of the user"]
    some = lambda signs, n: "".join(rng.choice(signs) for _ in range(n))
    digest = lambda: some("0123456789abcdef", rng.choice([32, 40, 40, 64]))
    talk = lambda n: " ".join(rng.choice(words) for _ in range(n))

    def secret() -> str:
        kind = rng.randrange(4)
        if kind == 0:
            return some("0123456789abcdef", rng.choice([12, 16, 18, 20, 32, 40]))
        if kind == 1:
            return rng.choice("-_.!").join(rng.choice(words).title() for _ in range(2)) + rng.choice(signs) + str(rng.randint(1, 9999)) + rng.choice(["", "$x", "!"])
        return some(letters + signs * (kind - 2), rng.randint(8, 28))

    def key() -> str:  # keys that show what they are wherever they stand
        return rng.choice([lambda: "AKIA" + some("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 15) + "7", lambda: some(letters, 20) + "7" + some(letters, rng.randint(4, 20)),
                           lambda: rng.choice(["sk_live_", "ghp_", "xoxb-"]) + some(letters, 23) + "4"])()

    def code() -> str:  # codes that open nothing
        day = f"20{rng.randint(10, 29)}{rng.randint(10, 12)}{rng.randint(10, 28)}"
        return rng.choice([digest, lambda: f"IMG_{day}_{some('0123456789', 6)}", lambda: f"{rng.choice(words)}-{rng.choice(words)}-{rng.choice(words)}-{rng.randint(1, 2030)}",
                           lambda: "-".join(some("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)), lambda: some("0123456789", rng.randint(16, 22)),
                           lambda: f"/{rng.choice(words)}/{rng.choice(words)}{rng.randint(1, 99)}/{rng.choice(words)}"])()

    def assigned(names: list[str], value: str) -> str:
        form = rng.choice(['{} = "{}"', "{}: '{}'", '"{}": "{}"', "{}='{}'", "{}={}", "{}: {}"])
        return talk(rng.randint(0, 4)) + " " + form.format(rng.choice(names), value)

    names = ["password", "passwd", "db_password", "PASSWORD", "secret", "client_secret", "api_key", "token", "key"]
    digests = ["commit", "checksum", "sha256", "md5", "revision", "digest", "etag", "content_hash", "uuid", "build"]
    in_text = lambda value: f"{talk(rng.randint(1, 4))} {value}{rng.choice(['', '.', ',', ' ' + talk(2)])}"
    good = [assigned(names, secret()) for _ in range(count)] + [in_text(key()) for _ in range(count // 2)]
    bad = [assigned(names, rng.choice(harmless)) for _ in range(count)] + [in_text(code()) for _ in range(count // 2)]
    return good, bad + [assigned(digests, digest()) for _ in range(count // 2)]


def labelled_findings(docs: DataFrame, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Findings (f, label, n) from all documents with candidates, labelled by how they are written; ``n`` is their weight.

    A value assigned to a name like password or key counts as a secret if it is
    long and quoted. One that follows a word like commit or checksum, or holds
    digits only, does not. Others are left out. Texts may hold few of either,
    so made-up ones are added, in proportion to the others in a large table.
    """

    def described(texts: DataFrame, text: str, path: str | None) -> DataFrame:
        found = _candidates(texts, text, path, [])
        each = let(pieces(F.coalesce("__text", F.lit(""))), lambda cut: F.transform(
            "__hits", lambda h: F.struct(h["hit"].alias("hit"), _described(cut, h, F.col("__path")).alias("f"))))
        return found.select(F.explode(each).alias("x")).select("x.*")

    named, digest = F.col("f.secret_word") == 1, F.col("f.digest_word") == 1
    label = F.when(digest | F.col("hit").rlike("^[0-9-]+$"), 0.0).when(named & F.col("hit").rlike(f"^{CANDIDATE}$"), 1.0)
    found = described(docs.where(F.col(text_col).rlike(CANDIDATE)), text_col, path_col).select("f", label.alias("label"))
    found = write_table(found.where("label is not null").withColumn("n", F.lit(1.0)), "labelled")
    weight = F.lit(max(1.0, found.count() / MADE_UP_UP_TO))
    for lines, known in zip(made_up_lines(), (1.0, 0.0)):
        texts = docs.sparkSession.range(1).select(F.explode(F.split(F.lit("\n".join(lines)), "\n")).alias("text"))
        found = found.union(described(texts, "text", None).select("f", F.lit(known).alias("label"), weight.alias("n")))
    return found


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text", path_col: str | None = None,
                 findings: DataFrame | None = None) -> DataFrame:
    """The columns ``keep`` with ``n_candidates``, ``n_secrets`` and ``secrets``, for each row of ``docs``.

    ``secrets`` is an array of (start, end, votes) in code points, ends
    exclusive, with the share of trees that take it for a secret; its values
    are not repeated in the result. ``findings`` has labelled examples
    (f, label, and n if weighted) as labelled_findings makes them, which is the default. Without
    examples of both labels every candidate stays, with null votes. Null and
    empty texts have none. Repeated rows have the same result each.
    """
    examples = write_table(findings if findings is not None else labelled_findings(docs, text_col, path_col), "findings")
    weight = F.col("n") if "n" in examples.columns else F.lit(1.0)
    forest = fit_trees(RandomForestClassifier(numTrees=21, maxDepth=6, maxBins=24, seed=3, weightCol="n"),
                       examples.select("f.*", "label", weight.alias("n")).coalesce(2 + examples.count() // 50_000), FEATURES)
    rows = _candidates(docs, text_col, path_col, keep)
    judged = let(pieces(F.coalesce("__text", F.lit(""))), lambda cut: F.transform(
        "__hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"), _described(cut, h, F.col("__path")).alias("f"))))
    votes = (lambda h: forest_votes(forest, FEATURES, h["f"])) if forest else (lambda h: F.lit(None).cast("double"))
    rows = rows.withColumn("__judged", judged).withColumn(
        "__judged", F.transform("__judged", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"), votes(h).alias("votes"))))
    secrets = F.filter("__judged", lambda h: h["votes"].isNull() | (h["votes"] >= LEAST_VOTES))
    return rows.select(*keep, F.size("__hits").alias("n_candidates"), secrets.alias("secrets")).withColumn("n_secrets", F.size("secrets"))
