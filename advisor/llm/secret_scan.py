"""Finding secrets in texts: known forms, and strings whose characters look random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisor.llm.common import once

_ASSIGN = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kinds with a known form, in the order in which they are listed.
FORMS = {"assign": _ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
#: An assigned value has this many characters at least.
ASSIGNED_LENGTH = 8
#: Candidates of the entropy scan: long strings of the characters that keys are written in.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters in the sliding window.
WINDOW = 20
#: The bits per character that one window must reach: 97 of 100 random strings of WINDOW characters of the class do.
#: Classes with letters of one case, named by their letters, are looked for between separators.
RUN_BITS, MIXED_BITS = {"a-fA-F": 2.98, "a-z": 3.48, "A-Z": 3.44}, 3.72
#: The same for whole strings of one case in which separators break the runs: words joined by hyphens come close to it.
JOINED_BITS = 3.9
#: Allowed: strings that fall into plain words and numbers, and those of a few known harmless forms.
PLAIN_PART = r"(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[_/=+-]++|$)"
ALLOWED = r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^sha(?:1|256|384|512)-"

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def running(values: Column, add, part: int = 256) -> Column:
    """Running totals of an array of integers from 0 on: ``add`` of each one and all before it.

    Appending copies an array, so totals are built in short parts, and then
    raised by what comes before each part.
    """
    def totals(some: Column) -> Column:
        return F.aggregate(some, F.array().cast("array<int>"), lambda out, x: F.concat(
            out, F.array(add(F.coalesce(F.get(out, F.size(out) - 1), F.lit(0)), x).cast("int"))))

    def joined(parts: Column) -> Column:
        before = totals(F.transform(parts, lambda p: F.coalesce(F.get(p, F.size(p) - 1), F.lit(0))))
        return F.flatten(once(F.struct(parts.alias("parts"), before.alias("before")), lambda s: F.transform(
            s["parts"], lambda p, i: F.transform(p, lambda x: add(F.coalesce(F.get(s["before"], i - 1), F.lit(0)), x)))))

    return once(values, lambda all_: once(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(part)),
        lambda at: totals(F.slice(all_, at + 1, F.lit(part)))), joined))


def located(text: Column, pattern: str, found: Column) -> Column:
    """(start, end, part) of the matches ``found`` of ``pattern``, in code points, from the gaps between them."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    ends = running(F.zip_with(gaps, found, lambda gap, part: F.char_length(gap) + F.char_length(part)), lambda a, b: a + b)
    return F.when(F.size(found) > 0, F.zip_with(ends, found, lambda end, part: F.struct(
        (end - F.char_length(part)).alias("start"), end.alias("end"), part.alias("part")))).otherwise(
        F.array().cast("array<struct<start:int,end:int,part:string>>"))


def peak_entropy(string: Column) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of WINDOW characters of an ASCII string.

    Only the counts of the character that leaves and of the one that enters
    change from one window to the next, and with them the sum of n log n.
    """
    def n_log_n(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def count(window: Column, char: Column) -> Column:
        return F.char_length(window) - F.char_length(F.replace(window, char, F.lit("")))

    def leave(s: Column) -> Column:
        n = count(s["window"], F.substring(s["window"], 1, 1))
        return F.when(F.char_length(s["window"]) < WINDOW, s).otherwise(F.struct(
            F.substring(s["window"], 2, WINDOW).alias("window"),
            (s["sum"] + n_log_n(n - 1) - n_log_n(n)).alias("sum"), s["least"].alias("least")))

    def enter(s: Column, char: Column) -> Column:
        n = count(s["window"], char)
        total = s["sum"] + n_log_n(n + 1) - n_log_n(n)
        return F.struct(F.concat(s["window"], char).alias("window"), total.alias("sum"), F.when(
            F.char_length(s["window"]) == WINDOW - 1, F.least(s["least"], total)).otherwise(s["least"]).alias("least"))

    zero = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    # Each character takes two steps: an empty one lets the oldest leave, the character itself then enters.
    steps = F.flatten(F.transform(F.split(string, ""), lambda c: F.array(F.lit(""), c)))
    return F.aggregate(steps, zero, lambda s, c: F.when(c == "", leave(s)).otherwise(enter(s, c)),
                       lambda s: F.log2(F.lit(float(WINDOW))) - s["least"] / WINDOW)


def run_of(letters: str) -> str:
    """Pattern of a run of WINDOW or more digits and ``letters``, with some of both, that no other letter or digit touches."""
    return f"(?<![A-Za-z0-9])(?=[0-9]*[{letters}])(?=[{letters}]*[0-9])[0-9{letters}]{{{WINDOW},}}+(?![A-Za-z0-9])"


def looks_random(string: Column) -> Column:
    """Whether a candidate string has a window of high entropy for its characters and is not allowed."""
    def rated(parts: Column, bits: Column) -> Column:
        return F.transform(parts, lambda x: F.struct(x.alias("part"), bits.alias("bits")))

    plain = F.regexp_replace(string, PLAIN_PART, "") == ""
    whole = F.when(string.rlike("[a-z]") & string.rlike("[A-Z]"), F.lit(MIXED_BITS)).otherwise(F.lit(JOINED_BITS))
    parts = F.concat(*[rated(F.regexp_extract_all(string, F.lit(run_of(letters)), F.lit(0)), F.lit(bits))
                       for letters, bits in RUN_BITS.items()], rated(F.array(string), whole))
    return ~plain & ~string.rlike(ALLOWED) & string.rlike("[0-9]") & string.rlike("[A-Za-z]") & F.exists(
        parts, lambda x: peak_entropy(x["part"]) >= x["bits"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: spans (start, rank, kind, end) in code points, end exclusive, by start and then kind.

    Known forms are passwords and keys that are assigned a value of 8
    characters or more (``assign``), cloud access ids (``access``) and long
    hexadecimal strings (``hex``).  To these come other long strings with a
    window of high entropy (``entropy``) that overlap none of them.

    A null or empty text has no secrets; repeated rows, extra columns and
    empty tables pass through; a column called ``secrets`` is replaced.  All
    work is in DataFrame expressions on whole texts.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    text = F.coalesce(F.col("_text"), F.lit(""))
    patterns = FORMS | {"entropy": CANDIDATE}
    found = docs.select(*kept, F.col("text").alias("_text")).select("*", *[
        F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_found_{k}") if k != "assign" else
        F.regexp_extract_all(text, F.lit(f"({p})"), F.lit(1)).alias(f"_found_{k}") for k, p in patterns.items()])
    at = found.select("*", *[located(text, p, F.col(f"_found_{k}")).alias(f"_at_{k}") for k, p in patterns.items()])

    def spans(kind: str, rank: int, keep) -> Column:
        return F.transform(F.filter(f"_at_{kind}", keep), lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["end"].alias("end")))

    long_enough = lambda x: F.char_length(F.regexp_extract(x["part"], _ASSIGN, 1)) >= ASSIGNED_LENGTH
    known = F.concat(spans("assign", 0, long_enough), spans("access", 1, lambda x: F.lit(True)),
                     spans("hex", 2, lambda x: F.lit(True)))
    based = at.select("*", known.alias("_known"))
    random = spans("entropy", 3, lambda x: looks_random(x["part"]))
    sorted_ = based.select(*kept, F.array_sort(F.concat("_known", random)).cast(SPANS).alias("_all"))
    # A random string is free if all known spans before it have ended and the next span is no known one inside it.
    reach = running(F.transform("_all", lambda x: F.when(x["rank"] < 3, x["end"]).otherwise(0)), F.greatest)
    beside = F.arrays_zip(F.col("_all").alias("x"), reach.alias("reach"), F.slice("_all", F.lit(2), F.size("_all")).alias("next"))
    free = lambda s: (s["reach"] <= s["x"]["start"]) & ~F.coalesce(
        (s["next"]["rank"] < 3) & (s["next"]["start"] < s["x"]["end"]), F.lit(False))
    apart = F.transform(F.filter(beside, lambda s: (s["x"]["rank"] < 3) | free(s)), lambda s: s["x"])
    return sorted_.select(*kept, F.when(F.size("_all") > 1, apart).otherwise(F.col("_all")).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", block: int = 4096) -> DataFrame:
    """The documents with every secret in their texts replaced by ``mark``; other texts are unchanged.

    Texts with secrets are read in blocks of ``block`` characters, so that a
    very long text is not searched from its start for each secret.
    """
    found = find_secrets(docs.select(F.struct("*").alias("doc"), "text")).select(
        "*", F.when(F.size("secrets") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))).alias("blocks"),
        F.when(F.size("secrets") > 0, running(F.transform("secrets", lambda x: x["end"]), F.greatest)).alias("ends"))

    def between(start: Column, end: Column) -> Column:
        first = F.floor(start / block).cast("int")
        some = F.slice("blocks", first + 1, F.floor(end / block).cast("int") - first + 1)
        return F.substring(F.array_join(some, ""), start - first * block + 1, end - start)

    def cleaned(x: Column, i: Column) -> Column:
        """The text from the end of all secrets before this one, and the mark; nothing if they overlap."""
        before = F.coalesce(F.get("ends", i - 1), F.lit(0))
        return F.when(x["start"] >= before, F.concat(between(before, x["start"]), F.lit(mark))).otherwise("")

    last = F.get("ends", F.size("ends") - 1)
    clean = F.concat(F.array_join(F.transform("secrets", cleaned), ""), between(last, F.char_length("text")))
    fixed = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return found.select(*[fixed.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
