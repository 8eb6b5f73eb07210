"""Where patterns match in a text, as Spark expressions over whole texts.

Appending to an array copies it. Texts may have very many matches, so arrays
are built in blocks and the blocks joined at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

BLOCK = 64
PIECE = 512  # characters


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed only once, wherever it is used."""
    return F.transform(F.array(value), then)[0]


def scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What all steps over an array emit, in one array of type ``kind``.

    ``step`` takes the state so far and an item, and gives the next state and
    an array to emit.
    """
    nothing = F.array().cast(kind)

    def one(done: Column, item: Column) -> Column:
        state, out = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["out"], out).alias("out"))

    def block(items: Column) -> Callable[[Column, Column], Column]:
        return lambda done, b: let(
            F.aggregate(F.slice(items, b * BLOCK + 1, F.lit(BLOCK)), F.struct(done["state"].alias("state"), nothing.alias("out")), one),
            lambda new: F.struct(new["state"].alias("state"), F.concat(done["out"], F.array(new["out"])).alias("out")))

    begin = F.struct(start.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
    blocks = lambda items: F.aggregate(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), begin, block(items))
    return let(items, lambda items: F.when(F.size(items) > 0, F.flatten(blocks(items)["out"])).otherwise(nothing))


def pieces(text: Column) -> Column:
    """The text in pieces of equal length. Taking ``part`` of it then needs no search from its start."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}+"), F.lit(0))


def part(of: Column, start: Column, size: Column | int) -> Column:
    """``size`` characters from ``start`` on, of a text cut by ``pieces``."""
    skipped = start % PIECE
    size = F.greatest(F.lit(0), F.lit(size) if isinstance(size, int) else size)
    near = F.slice(of, F.floor(start / PIECE).cast("int") + 1, F.floor((skipped + size) / PIECE).cast("int") + 1)
    return F.substring(F.array_join(near, ""), skipped + 1, size)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches as an array of (start, end, hit), in code points, ends exclusive.

    Splitting by the pattern gives the gaps between the hits; sizes of gaps
    and hits in turn add up to positions. Java's engine recurses on repeated
    groups, so patterns should use possessive ones, which it loops over.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    kind = "array<struct<start:int,end:int,hit:string>>"

    def add(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["hit"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit")))

    # The text after the last hit is a gap without a hit.
    found = scan(F.filter(parts, lambda p: p["hit"].isNotNull()), F.lit(0), add, kind)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(kind))


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, in the order of their places.

    Going forward shows the others that begin before a span and end in it or
    later, going backward those that begin inside it.
    """
    marked = lambda xs, own: F.transform(xs, lambda x, i: F.struct(
        x["start"].alias("start"), F.lit(own).alias("own"), i.alias("i"), x["end"].alias("end"), F.lit(True).alias("free")))
    kind = "array<struct<start:int,own:boolean,i:int,end:int,free:boolean>>"

    def forward(reached: Column, x: Column) -> tuple[Column, Column]:
        return (F.when(x["own"], reached).otherwise(F.greatest(reached, x["end"])),
                F.array(F.struct(x["start"].alias("start"), x["own"].alias("own"), x["i"].alias("i"), x["end"].alias("end"),
                                 (x["start"] >= reached).alias("free"))))

    def backward(nearest: Column, x: Column) -> tuple[Column, Column]:
        kept = x["own"] & x["free"] & (x["end"] <= nearest)
        return F.when(x["own"], nearest).otherwise(x["start"]), F.when(kept, F.array(x["i"])).otherwise(F.array().cast("array<int>"))

    def free(spans: Column) -> Column:
        every = scan(F.array_sort(F.concat(marked(spans, True), marked(others, False))), F.lit(0), forward, kind)
        places = scan(F.reverse(every), F.lit(2**31 - 1), backward, "array<int>")
        return F.transform(F.reverse(places), lambda i: F.get(spans, i))

    return let(spans, lambda spans: F.when(F.size(others) == 0, F.array_sort(spans)).otherwise(free(spans)))
