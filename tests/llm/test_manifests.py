"""The hash tree of a dataset against a plain version."""

import hashlib

from pyspark.sql import functions as F

from eventlens.llm.manifests import fold, manifest, row_hash, siblings

FIELDS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_hash(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(hashes):
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, a in enumerate(at):
            run = a // 3 * 3
            paths[i].append(("".join(hashes[run:a]), "".join(hashes[a + 1 : run + 3])))
            at[i] = a // 3
        hashes = ["".join(hashes[i : i + 3]) for i in range(0, len(hashes), 3)]
        hashes = [digest(h) for h in hashes]
    return hashes[0], paths


def plain_manifest(rows):
    """{doc_id: (leaf, subroot, root, path)} of (doc_id, source, text) rows with unique ids."""
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own, tops = {}, []
    for name in names:
        members = sorted((r for r in rows if r[1] == name), key=lambda r: r[0])
        leaves = [plain_hash(*r) for r in members]
        top, paths = tree(leaves)
        tops.append(top)
        own |= {r[0]: (leaf, top, path, name) for r, leaf, path in zip(members, leaves, paths)}
    root, above = tree(tops)
    return {i: (leaf, top, root, path + above[names.index(name)]) for i, (leaf, top, path, name) in own.items()}


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)


def test_every_path_is_that_of_a_plain_tree(spark):
    # One source fills more than one block of 3^7 rows; others have one to four rows.
    rows = [(i, "hot", f"text {i}") for i in range(2500)]
    rows += [(3000 + i, s, t) for i, (s, t) in enumerate(
        [(None, "a"), (None, None), ("", ""), ("é", "ü\n"), ("z", "1"), ("z", "2"), ("z", "3"), ("z", "4"), ("Z", "x" * 100_000)])]
    got = manifest(documents(spark, rows), row_hash(*FIELDS)).collect()
    want = plain_manifest(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, [tuple(level) for level in r.path]) == want[r.doc_id]


def test_a_changed_row_misses_the_root(spark):
    rows = [(i, "a" if i % 3 else "b", f"text {i}") for i in range(20)]
    docs = documents(spark, rows).withColumn("now", row_hash("doc_id", "source", F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))))
    known = manifest(docs, row_hash(*FIELDS), keep=["now"])
    found = known.select("doc_id", (fold(F.col("now"), F.col("path")) == F.col("root")).alias("same"), siblings(F.col("path")).alias("proof")).collect()
    assert {r.doc_id for r in found if not r.same} == {7}
    assert all(len(r.proof) % 64 == 0 for r in found)


def test_the_root_does_not_depend_on_how_rows_are_stored(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, None, None), (None, None, "z"), (2, "a", None)]
    roots = {r.root for docs in (rows, rows[::-1]) for r in manifest(documents(spark, docs), row_hash(*FIELDS)).collect()}
    assert len(roots) == 1


def test_one_row_and_none(spark):
    one = manifest(documents(spark, [(1, "a", "x")]), row_hash(*FIELDS)).first()
    assert one.root == one.subroot == one.leaf and one.path == []
    assert manifest(documents(spark, []), row_hash(*FIELDS)).collect() == []


def test_columns_with_names_used_inside_are_kept(spark):
    docs = documents(spark, [(1, "a", "x"), (2, "a", "y")]).withColumns({"pos": F.lit("p"), "n": F.lit("q"), "tree": F.lit("r")})
    rows = manifest(docs, row_hash(*FIELDS), keep=["pos", "n", "tree"]).collect()
    assert {(r.pos, r.n, r.tree) for r in rows} == {("p", "q", "r")}
