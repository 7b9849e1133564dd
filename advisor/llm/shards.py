"""Reproducible shuffling of a corpus into equal shards by a keyed permutation of row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisor.llm.common import stage
from advisor.operators.sequence import consecutive_ids


def feistel(number: Column, half_bits: int, seed: int, rounds: int = 4) -> Column:
    """A keyed permutation of the integers below ``4 ** half_bits``, as one expression."""
    mask = (1 << half_bits) - 1
    pair = F.struct(F.shiftright(number, half_bits).alias("l"), number.bitwiseAND(F.lit(mask)).alias("r"))

    def turn(x: Column, key: Column) -> Column:
        mixed = F.xxhash64(x["r"], key).bitwiseAND(F.lit(mask))
        return F.struct(x["r"].alias("l"), x["l"].bitwiseXOR(mixed).alias("r"))

    keys = F.array(*[F.lit(seed * 1_000_003 + i).cast("long") for i in range(rounds)])
    return F.aggregate(keys, pair, turn, lambda x: F.shiftleft(x["l"], half_bits).bitwiseOR(x["r"]))


def shuffled_shards(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Give every document a shard and a slot in it; shard sizes differ by one row at most.

    Rows are numbered by doc_id (then by content, so that repeated ids have a
    fixed order) and the numbers are permuted by a Feistel network; a result
    beyond the last row is permuted again until it falls inside (cycle
    walking).  The permuted number modulo ``shards`` is the shard, the
    quotient the slot, so either can be computed from the row number alone.
    Only ids, sizes and checksums are shuffled, not texts.

    Returns doc_id, size (UTF-8 bytes, 0 for a null text, plus 8), text_crc32
    (0 for a null text), row_number, shard and slot.  A null doc_id is
    numbered first; an empty table gives an empty result; other columns are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       F.coalesce(F.crc32(F.col("text")), F.lit(0)).cast("long").alias("text_crc32"))
    numbered = stage(consecutive_ids(rows, ["doc_id", "text_crc32", "size"], 0, output="row_number"), "numbered-rows")
    n = numbered.count()
    half_bits = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    # At least a quarter of the permutation's domain is inside, so 256 steps leave no row outside.
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(256)), feistel(F.col("row_number"), half_bits, seed),
                         lambda x, _: F.when(x >= n, feistel(x, half_bits, seed)).otherwise(x))
    placed = numbered.withColumn("place", walked)
    return placed.select("doc_id", "size", "text_crc32", "row_number",
                         F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).cast("long").alias("slot"))
