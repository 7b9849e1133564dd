"""Fingerprints of document versions as invertible Bloom lookup tables of paragraph digests.

Every cell of a table holds how many digests fall into it and their exclusive
or.  Subtracting the tables of two versions cancels all paragraphs that they
share.  A cell with one digest left gives that digest away; taking it out of
its other cells frees more of them, until the paragraphs in which the
versions differ are all known.  If it stalls, larger tables are tried.

A long text has several tables, each with the digests that start with the
same bits.  Neighbours can be added up to fewer tables, so two fingerprints
of any size can be compared, and nothing but the fingerprints is needed.

A null text counts as having no paragraphs, like an empty one; a repeated
paragraph counts once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advisor.llm.common import once

#: A paragraph: a line, long ones cut at the first end of a sentence after 120 characters.
PARAGRAPH = r"[^\n]{120,}?[.!?](?=\s)|[^\n]+"
#: A table has three parts of PLACES cells, and about LOAD digests at most.
PLACES, LOAD = 20, 16
CHECK = (1 << 24) - 1
CELLS = "array<struct<n:int,x:bigint>>"
#: Numbers of leading bits by which digests can be dealt to tables.
_BITS = range(29)


def digests(text: Column) -> Column:
    """Distinct paragraph digests: 40 bits of hash and, below them, 24 bits that check it."""
    def digest(p: Column) -> Column:
        key = F.shiftleft(F.xxhash64(p), 24)
        return key.bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit(CHECK)))
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, digest))


def _unsigned(value: Column, shift) -> Column:
    return F.call_function("shiftrightunsigned", value, shift)


def _no_cells() -> Column:
    return F.array_repeat(F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x")), 3 * PLACES)


def _added(cells: Column, items: Column, sign: int) -> Column:
    """The cells with items (n, x) added or taken out; every item falls into one cell of each part."""
    def placed(d: Column) -> Column:
        places = [(_unsigned(F.xxhash64(d["x"]), F.lit(20 * part)).bitwiseAND(F.lit((1 << 20) - 1)) % PLACES + PLACES * part).cast("int")
                  for part in range(3)]
        a, b, c = (F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places)
        return F.struct((sign * d["n"]).alias("n"), d["x"].alias("x"), a.bitwiseOR(b).bitwiseOR(c).alias("cells"))

    def step(cell: Column, d: Column, i: Column) -> Column:
        here = _unsigned(d["cells"], i).bitwiseAND(F.lit(1).cast("long")) == 1
        return F.when(here, F.struct((cell["n"] + d["n"]).alias("n"), cell["x"].bitwiseXOR(d["x"]).alias("x"))).otherwise(cell)

    return once(F.transform(items, placed), lambda some: F.transform(
        cells, lambda cell, i: F.aggregate(some, cell, lambda c, d: step(c, d, i))))


def table(found: Column) -> Column:
    """The lookup table of an array of digests."""
    return _added(_no_cells(), F.transform(found, lambda d: F.struct(F.lit(1).alias("n"), d.alias("x"))), 1)


def _combined(a: Column, b: Column, sign: int) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] + sign * y["n"]).alias("n"), x["x"].bitwiseXOR(y["x"]).alias("x")))


def peel(cells: Column, rounds: int = 30) -> Column:
    """The digests left in a table or difference, each with the side it comes from (1 or -1); null if it can't be undone."""
    def pure(c: Column) -> Column:
        key = c["x"].bitwiseAND(F.lit(~CHECK))
        return (F.abs(c["n"]) == 1) & (F.xxhash64(key).bitwiseAND(F.lit(CHECK)) == c["x"].bitwiseAND(F.lit(CHECK)))

    def turn(s: Column) -> Column:
        return once(F.array_distinct(F.filter(s["cells"], pure)), lambda new: F.struct(
            F.when(F.size(new) > 0, _added(s["cells"], new, -1)).otherwise(s["cells"]).alias("cells"),
            F.concat(s["found"], new).alias("found"), (F.size(new) == 0).alias("over")))

    zero = F.struct(cells.alias("cells"), F.array().cast(CELLS).alias("found"), F.lit(False).alias("over"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), zero, lambda s, _: F.when(s["over"], s).otherwise(turn(s)),
                       lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["x"] != 0)), s["found"]))


def sketch(found: Column) -> Column:
    """The tables of an array of digests, one for every LOAD of them or so, as an array of (cells, listed).

    Now and then a table can't be undone even by itself, since some digests
    share all their cells.  Its digests are then also ``listed``.
    """
    def halves(parts: Column, bit: Column) -> Column:
        is_set = lambda d: _unsigned(d, 63 - bit).bitwiseAND(F.lit(1).cast("long")) == 1
        return F.flatten(F.transform(parts, lambda p: F.array(F.filter(p, lambda d: ~is_set(d)), F.filter(p, is_set))))

    def one(part: Column) -> Column:
        return once(table(part), lambda cells: F.struct(cells.alias("cells"), F.when(
            F.coalesce(F.size(F.array_except(part, F.transform(peel(cells), lambda d: d["x"]))) == 0, F.lit(False)),
            F.array().cast("array<bigint>")).otherwise(part).alias("listed")))

    def tables(all_: Column) -> Column:
        bits = F.least(F.ceil(F.log2(F.greatest(F.size(all_) / LOAD, F.lit(1.0)))).cast("int"), F.lit(_BITS[-1]))
        return F.transform(F.aggregate(F.slice(F.array(*map(F.lit, _BITS)), F.lit(1), bits), F.array(all_), halves), one)

    return once(found, tables)


def _undone(tables: Column) -> Column:
    """All digests of one sketch."""
    return F.flatten(F.transform(tables, lambda t: F.when(F.size(t["listed"]) > 0, t["listed"]).otherwise(
        F.transform(peel(t["cells"]), lambda d: d["x"]))))


def differing(a: Column, b: Column) -> Column:
    """How many paragraphs two versions differ in, from their sketches.

    All tables of a version are first added up to one.  If the difference
    can't be undone, four times as many are tried, up to the number that both
    have.  Two versions that differ in too much even for these are undone one
    by one, so the answer is always exact.
    """
    def folded(tables: Column, size: Column, at: Column) -> Column:
        each = F.floor(F.size(tables) / size).cast("int")
        return F.when(each == 1, F.get(tables, at)["cells"]).otherwise(F.aggregate(
            F.slice(tables, at * each + 1, each), _no_cells(), lambda cells, t: _combined(cells, t["cells"], 1)))

    def subtracted(size: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda n, at: F.when(n.isNotNull(), n + once(
            peel(_combined(folded(a, size, at), folded(b, size, at), -1)), lambda found: F.when(found.isNotNull(), F.size(found)))))

    def one_by_one() -> Column:
        return once(F.struct(_undone(a).alias("a"), _undone(b).alias("b")), lambda x: F.size(
            F.array_except(x["a"], x["b"])) + F.size(F.array_except(x["b"], x["a"])))

    most = F.least(F.size(a), F.size(b))
    sizes = F.concat(F.filter(F.array(*[F.lit(1 << k) for k in _BITS[::2]]), lambda s: s < most), F.array(most))
    return F.coalesce(F.aggregate(sizes, F.lit(None).cast("int"), lambda n, size: F.when(n.isNotNull(), n).otherwise(
        subtracted(size))), one_by_one())


def likeness(a: Column, b: Column) -> Column:
    """Share of common paragraphs among all paragraphs of two versions, from their sketches, 0 to 1; 1 if both have none."""
    def paragraphs(tables: Column) -> Column:
        return F.aggregate(tables, F.lit(0), lambda n, t: F.aggregate(F.slice(t["cells"], 1, PLACES), n, lambda m, c: m + c["n"]))

    return once(F.struct(a.alias("a"), b.alias("b")), lambda s: once(paragraphs(s["a"]) + paragraphs(s["b"]), lambda both: F.when(
        both == 0, F.lit(1.0)).otherwise(once(differing(s["a"], s["b"]), lambda n: (both - n) / (both + n)))))


def fingerprint(tables: Column) -> Column:
    """A sketch as text: tables are parted by /, their cells by dots; equal texts have equal fingerprints."""
    return F.array_join(F.transform(tables, lambda t: F.concat_ws("|", F.array_join(F.transform(t["cells"], lambda c: F.when(
        c["n"] == 0, F.lit("")).otherwise(F.concat_ws(":", c["n"], c["x"]))), "."), F.array_join(t["listed"], ","))), "/")


def read_fingerprint(text: Column) -> Column:
    """The sketch that a fingerprint was written from."""
    def cell(c: Column) -> Column:
        part = lambda i, kind: F.coalesce(F.get(F.split(c, ":"), F.lit(i)).try_cast(kind), F.lit(0).cast(kind))
        return F.struct(part(0, "int").alias("n"), part(1, "long").alias("x"))

    def one(t: Column) -> Column:
        listed = F.filter(F.split(F.split(t, r"\|")[1], ","), lambda d: d != "")
        return F.struct(F.transform(F.split(F.split(t, r"\|")[0], r"\."), cell).alias("cells"),
                        listed.cast("array<bigint>").alias("listed"))
    return F.transform(F.split(text, "/"), one)


def with_next(docs: DataFrame, order: str, carry: list[str], block_rows: int = 500) -> DataFrame:
    """Add ``next_<c>`` of the row with the next smaller ``order``; the last row's next is the first.

    Rows are cut into blocks of about ``block_rows`` at quantiles of
    ``order``, and the first row of each block is also put at the end of the
    block above it, so every block finds its next rows by itself and each row
    is shuffled once.  The quantiles are found in two steps, first those of
    the whole table and then, in Spark, those between them; above half a
    billion rows blocks grow instead, to keep the list of cuts below 8 MB.

    Of rows with the same ``order`` the one with the smallest hash of the
    carried values comes first; nulls in ``order`` come last.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63))))
    blocks = max(1, min(1_000_000, keyed.count() // block_rows))
    coarse = math.isqrt(blocks)
    cuts = sorted(set(map(int, keyed.approxQuantile("_key", [i / coarse for i in range(1, coarse)], 0.25 / coarse)))) if coarse > 1 else []

    def below(found: Column) -> Column:
        return F.size(F.filter(found, lambda c: c < F.col("_key")))

    keyed = keyed.withColumn("_part", below(F.array(*map(F.lit, cuts)).cast("array<bigint>")))
    fine = math.ceil(blocks / coarse)
    # Each part's last cut is its largest key, so every block holds the row at its cut.
    inner = keyed.groupBy("_part").agg(F.array_sort(F.array_distinct(F.percentile_approx(
        "_key", F.array(*[F.lit(i / fine) for i in range(1, fine + 1)]), F.lit(10 * fine)))).alias("_cuts"), F.max("_key").alias("_top"))
    inner = inner.select(F.col("_part").alias("_p"), F.array_sort(F.array_union("_cuts", F.array("_top"))).alias("_cuts"))
    by_part = Window.orderBy("_p")  # one row for each part, of which there are a thousand at most
    inner = inner.select("*", F.coalesce(F.sum(F.size("_cuts")).over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_from"),
                         F.sum(F.size("_cuts")).over(Window.partitionBy()).alias("_blocks"))
    placed = keyed.join(F.broadcast(inner), F.col("_part") == F.col("_p")).withColumn("_in", below(F.col("_cuts")))
    own = F.col("_from") + F.col("_in")
    here = F.struct(F.lit(False).alias("copy"), own.alias("block"))
    above = F.struct(F.lit(True).alias("copy"), ((own + 1) % F.col("_blocks")).alias("block"))
    placed = placed.withColumn("_at", F.explode(F.when(F.get("_cuts", F.col("_in")) == F.col("_key"), F.array(here, above)).otherwise(F.array(here))))
    placed = placed.drop("_part", "_p", "_cuts", "_from", "_blocks", "_in")
    rows = Window.partitionBy("_at.block").orderBy("_at.copy", F.col("_key").desc(), F.xxhash64(*carry))
    following = placed.select("*", *[F.lead(c).over(rows).alias(f"next_{c}") for c in carry])
    return following.filter(~F.col("_at.copy")).drop("_key", "_at")
