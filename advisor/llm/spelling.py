"""Grouping the spelling variants of words: each word with the far more frequent word it differs from by one letter.

Two words within one edit of each other are found by asymmetric chunks.  The
shorter word gives two chunks that do not overlap; the other gives all grams
of the same length with their positions.  One edit touches one chunk at most,
so the other chunk is one of the grams, moved by one place at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.llm.common import stage

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """One row (doc_id, word) per word of the texts: a longest run of Latin letters, with A to Z in lower case.

    Words of fewer than ``least_length`` letters, and null texts, give no row.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    word = F.col("run")
    lower = F.when(word.rlike("[A-Z]"), F.translate(word, CAPITALS, SMALL)).otherwise(word)
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower.alias("word"))


def count_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words (word, n) of at least ``least_length`` letters with at least ``least_count`` occurrences."""
    return (words.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= least_count))


def _chunk_length(word_length):
    return F.floor(word_length / 2).cast("int")


def letter_parity(word):
    """64 bits, one flipped per letter: one edit changes at most two of them."""
    bit = lambda letter: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseXOR(bit(letter)))


def near_pairs(counts: DataFrame) -> DataFrame:
    """All pairs of different words (a, b, each with its n) that one inserted, deleted or replaced letter turns into each other.

    ``counts`` holds each word once.  Words of one letter have no two chunks
    and take no part.  Each pair is returned once, the shorter word first.
    """
    sized = counts.select("word", "n", F.char_length("word").alias("length"), letter_parity(F.col("word")).alias("parity")).filter("length > 1")
    q = _chunk_length(F.col("length"))
    chunks = sized.select(
        F.struct("word", "n").alias("a"), F.col("parity").alias("a_parity"), F.col("length").alias("of"),
        F.explode(F.array(*[F.struct(at.alias("at"), F.substring("word", at + 1, q).alias("text"))
                            for at in (F.lit(0), F.col("length") - q)])).alias("chunk"))
    # Partners of the same length and of one letter less; grams that no chunk of theirs can reach are left out.
    partner = sized.select("word", "n", "parity", "length", F.explode(F.array(F.col("length") - 1, F.col("length"))).alias("of")).filter("of > 1")
    q = _chunk_length(F.col("of"))
    places = F.filter(F.sequence(F.lit(0), F.col("length") - q), lambda at: (at <= 1) | (F.abs(at - (F.col("of") - q)) <= 1))
    grams = partner.select(
        F.struct("word", "n").alias("b"), F.col("parity").alias("b_parity"), F.col("of").alias("b_of"),
        F.explode(F.transform(places, lambda at: F.struct(at.alias("at"), F.substring("word", at + 1, q).alias("text")))).alias("gram"))
    # The tables are small for the work that each key makes, so their partitions must not be merged by size.
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.select("a", "a_parity", "of", "chunk.*").repartition(parts, "of", "text")
    grams = grams.select("b", "b_parity", "b_of", F.col("gram.at").alias("b_at"), F.col("gram.text").alias("b_text"))
    grams = grams.repartition(parts, "b_of", "b_text")
    same_length = F.char_length("a.word") == F.char_length("b.word")
    near = ((F.col("of") == F.col("b_of")) & (F.col("text") == F.col("b_text"))
            & (F.abs(F.col("at") - F.col("b_at")) <= 1)
            & (F.bit_count(F.col("a_parity").bitwiseXOR(F.col("b_parity"))) <= 2)
            & (~same_length | (F.col("a.word") < F.col("b.word")))
            & (F.levenshtein("a.word", "b.word", 1) == 1))
    return chunks.join(grams, near).select("a", "b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the chain of forms (word, form) that starts at each word ends: word, root.

    A form must occur more often than its word, so chains have no loops.  Each
    round doubles the steps taken, and a chain of n words needs log2(n) rounds.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.filter("moved").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def variant_forms(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The more usual form of each word, from one row (column word) per occurrence.

    A word's form is the most frequent word within one edit of it (ties: the
    smallest in code-point order), if it occurs at least ``times`` as often.
    Null words are left out, other columns are ignored, and an empty table
    gives an empty result.

    Returns word, form (or null), root (the last of the forms that follow each
    other from the word; itself if it has none), n, n_near (words within one
    edit) and form_n.
    """
    counts = stage(count_words(words, least_length, least_count), "word-counts")
    pairs = near_pairs(counts)
    sides = F.explode(F.array(F.struct(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b").alias("near")),
                              F.struct(F.col("b.word").alias("word"), F.col("b.n").alias("n"), F.col("a").alias("near"))))
    best = F.min(F.struct((-F.col("p.near.n")).alias("n"), F.col("p.near.word").alias("word")))
    found = pairs.select(sides.alias("p")).groupBy("p.word", "p.n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    found = stage(found.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"),
                               F.when(usual, -F.col("best.n")).alias("form_n")), "near-words")
    roots = last_forms(found.filter("form is not null"))
    return (counts.join(found, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
