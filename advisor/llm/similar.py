"""Near duplicates by the Jaccard similarity of word n-grams, with prefix filters under several token orders.

Two sets that are similar enough must share one of their first few tokens,
whatever the order of the tokens, if both follow the same one.  With rare
tokens first, few sets share any.  The join therefore

1. counts in how many documents each n-gram occurs, and drops n-grams of one
   document only, and with them all documents that share too little of their
   text with any others;
2. takes each remaining set's prefix under three orders, all with rare tokens
   first and each with another order among equally rare ones;
3. puts sets that share a prefix token under the first order into one
   cluster, and inside a cluster compares only pairs that share a prefix
   token under all three orders.

Every step is exact but for the hashing of n-grams to 40 bits or more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advisor.llm.common import stage
from advisor.llm.components import components
from advisor.session import ship_package

PACKED = "batch long, bucket long, tokens binary, owners binary, counts binary, common binary, common_counts binary"
SETS = "doc_id long, row_key long, n_shingles long, digest long, tokens binary, first array<long>, second binary, third binary"
_ODD = np.random.default_rng(5).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray, turn: int = 0) -> np.ndarray:
    """Scramble 64-bit integers, each ``turn`` in another way."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[2 * turn]
    x = (x ^ (x >> np.uint64(29))) * _ODD[2 * turn + 1]
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words; remembers those it has met."""

    def __missing__(self, word: bytes) -> int:
        import xxhash
        h = xxhash.xxh64_intdigest(word)
        if len(self) < 500_000:
            self[word] = h
        return h


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted; a shorter text is one run, a text without words none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    k = min(size, len(h))
    if not k:
        return h
    runs = np.full(len(h) - k + 1, k, np.uint64)
    for j in range(k):
        runs += h[j:len(h) - k + 1 + j] * _ODD[10 + j]
    return np.unique(mix(runs))


def _joined(parts, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def _pack_batch(number: int, ids: list[tuple[int, int]], sets: list[np.ndarray], bits: int) -> pd.DataFrame:
    """One row per bucket with its share of the tokens of some documents, and one row about the documents.

    A token has its bucket above its lowest 32 bits.  ``tokens`` and
    ``owners`` hold those of one document here, ``common`` and
    ``common_counts`` those of several.
    """
    import xxhash
    n = np.array([len(s) for s in sets])
    digest = np.array([xxhash.xxh64_intdigest(s) for s in sets], np.uint64)
    # In place, and with the sets let go: every task of an executor holds such arrays at once.
    keys = np.concatenate(sets)
    sets.clear()
    keys >>= np.uint64(32 - bits)
    keys <<= np.uint64(16)
    keys |= np.repeat(np.arange(len(n), dtype=np.uint64), n)
    keys.sort()
    token = keys >> np.uint64(16)
    edge = np.flatnonzero(np.r_[True, token[1:] != token[:-1]]) if len(token) else np.empty(0, np.int64)
    count = np.diff(np.r_[edge, len(token)])
    once, several = edge[count == 1], edge[count > 1]
    rows = [(number, -1 - number, np.array(ids, "<i8").tobytes(), n.astype("<u4").tobytes(), digest.tobytes(),
             keys[np.repeat(count > 1, count)].tobytes(), b"")]
    at = [np.searchsorted(token[x] >> np.uint64(32), np.arange((1 << bits) + 1, dtype=np.uint64)) for x in (once, several)]
    low = [token[once].astype("<u4"), (keys[once] & np.uint64(0xFFFF)).astype("<u2"), token[several].astype("<u4"),
           count[count > 1].astype("<u4")]
    for i in range(1 << bits):
        (a, b), (c, d) = (x[i:i + 2] for x in at)
        if b > a or d > c:
            rows.append((number, i, low[0][a:b].tobytes(), low[1][a:b].tobytes(), b"", low[2][c:d].tobytes(), low[3][c:d].tobytes()))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PACKED.split(", ")])


def _count_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Keep the tokens that occur in several documents, with the number of documents; the batches' own rows pass."""
    if rows["bucket"].iloc[0] < 0:
        return rows
    tokens = [np.frombuffer(x, "<u4") for x in rows["tokens"]]
    common = [np.frombuffer(x, "<u4") for x in rows["common"]]
    seen, at = np.unique(np.concatenate([*tokens, *common]), return_inverse=True)
    each = np.r_[np.ones(sum(map(len, tokens))), _joined(rows["common_counts"], "<u4")]
    total = np.minimum(np.bincount(at, each, len(seen)), 2**32 - 1).astype("<u4")
    out = []
    for batch, bucket, own, owners, many in zip(rows["batch"], rows["bucket"], tokens, rows["owners"], common):
        n, m = total[np.searchsorted(seen, own)], total[np.searchsorted(seen, many)]
        keep = n > 1
        out.append((batch, bucket, own[keep].tobytes(), np.frombuffer(owners, "<u2")[keep].tobytes(), n[keep].tobytes(),
                    many.tobytes(), m.tobytes()))
    return pd.DataFrame(out, columns=rows.columns)


def _gather(percent: int):
    """The sets of a batch's documents from the buckets' answers."""
    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["bucket"].to_numpy() < 0
        about, rows = rows[own].iloc[0], rows[~own]
        ids, n = np.frombuffer(about["tokens"], "<i8").reshape(-1, 2), np.frombuffer(about["owners"], "<u4").astype(np.int64)
        digest = np.frombuffer(about["counts"], "<i8")

        def full(column: str) -> np.ndarray:
            lengths = [len(x) // 4 for x in rows[column]]
            return _joined(rows[column], "<u4").astype(np.uint64) | np.repeat(rows["bucket"].to_numpy(np.uint64), lengths) << np.uint64(32)

        many, many_counts = full("common"), _joined(rows["common_counts"], "<u4")
        order = np.argsort(many)
        pairs = np.frombuffer(about["common"], "<u8")
        count_of = many_counts[order][np.searchsorted(many[order], pairs >> np.uint64(16))] if len(pairs) else pairs
        token = np.r_[full("tokens"), pairs >> np.uint64(16)]
        owner = np.r_[_joined(rows["owners"], "<u2"), pairs & np.uint64(0xFFFF)].astype(np.int64)
        count = np.r_[_joined(rows["counts"], "<u4"), count_of].astype(np.int64)
        shared = np.bincount(owner, minlength=len(n))
        alive = (100 * shared >= percent * n) & (n > 0)
        keep = alive[owner]
        token, owner, count = token[keep], owner[keep], count[keep]
        orders = [np.lexsort((x, count, owner)) for x in (token, mix(token, 1), mix(token, 2))]
        start = np.searchsorted(owner[orders[0]], np.arange(len(n) + 1))
        out = []
        for i in range(len(n)):
            if not alive[i]:
                out.append((*ids[i], n[i], digest[i], None, None, None, None))
                continue
            # A prefix of the whole set starts with its tokens that no other document has.
            length = n[i] - -(-percent * n[i] // 100) + 1 - (n[i] - shared[i])
            first, second, third = (token[o[start[i]:start[i] + length]].astype(np.int64) for o in orders)
            out.append((*ids[i], n[i], digest[i], np.sort(token[orders[0][start[i]:start[i + 1]]]).tobytes(), first,
                        second.tobytes(), third.tobytes()))
        return pd.DataFrame(out, columns=[c.split()[0] for c in SETS.split(", ")])
    return gather


def shared_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The n-gram set of each document; ``tokens`` and prefixes only where enough of it occurs in other documents.

    Tokens travel as packed arrays: a task sends the n-grams of many
    documents at once, sorted by bucket, and one that several of its documents
    have only once.  The buckets answer with those that occur more than once.
    """
    ship_package(docs.sparkSession)
    bits = min(16, max(8, (docs.count() // 512).bit_length()))

    def pack(batches):
        hashes, made, held, sets, ids = WordHashes(), 0, 0, [], []
        for b in batches:
            for part, doc_id, row_key, text in zip(b["part"], b["doc_id"], b["row_key"], b["text"]):
                sets.append(shingles(text, size, hashes))
                ids.append((doc_id, row_key))
                held += len(sets[-1])
                if held >= 1_000_000 or len(sets) == 65_000:
                    yield _pack_batch((part << 24) | made, ids, sets, bits)
                    made, held, sets, ids = made + 1, 0, [], []
        if sets:
            yield _pack_batch((part << 24) | made, ids, sets, bits)

    packed = docs.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "row_key", "text").mapInPandas(pack, PACKED)
    return (packed.groupBy("bucket").applyInPandas(_count_bucket, PACKED)
            .groupBy("batch").applyInPandas(_gather(percent), SETS))


def _overlaps(lists: list[np.ndarray], mine: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many of ``mine`` each list holds; ``room`` is a zeroed flag for every token number."""
    room[mine] = 1
    ends = np.cumsum([len(x) for x in lists])
    total = np.r_[0, np.cumsum(room[np.concatenate(lists)], dtype=np.int64)]
    room[mine] = 0
    return total[ends] - total[np.r_[0, ends[:-1]]]


def linked(n: np.ndarray, tokens: list[np.ndarray], prefixes: list[list[np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of one cluster that similar pairs connect.

    A pair is compared if it shares a token in each of the prefix lists and
    is not connected yet.
    """
    numbers = np.unique(np.concatenate(tokens))
    tokens, *prefixes = ([np.searchsorted(numbers, x) for x in some] for some in (tokens, *prefixes))
    room, group, links = np.zeros(len(numbers), np.int8), np.arange(len(n)), []
    for i in range(1, len(n)):
        near = np.flatnonzero((group[:i] != group[i]) & (100 * np.minimum(n[:i], n[i]) >= percent * np.maximum(n[:i], n[i])))
        for order in prefixes:
            if len(near):
                near = near[_overlaps([order[j] for j in near], order[i], room) > 0]
        if len(near):
            both = _overlaps([tokens[j] for j in near], tokens[i], room)
            for j in near[100 * both >= percent * (n[near] + n[i] - both)]:
                if group[j] != group[i]:
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


def _row_key() -> Column:
    """Tells rows apart by doc_id and text, since a doc_id can be null or stand for several texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 75, block: int = 4096) -> DataFrame:
    """Groups of documents that links of near duplicates connect.

    Two documents are linked if their sets of word n-grams (``size`` words,
    ASCII letters in lower case) have at least ``percent`` of their union in
    common.  A text with fewer words is one n-gram; one without words, or a
    null text, is linked with nothing.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links reach from the document.

    Repeated rows are copies; a null doc_id links like any other, and a group
    without any doc_id has a null component; an empty table gives an empty
    result; other columns are ignored.
    """
    return _grouped_rows(docs, size, percent, block).select("doc_id", "n_shingles", "component_id")


def _grouped_rows(docs: DataFrame, size: int = 5, percent: int = 75, block: int = 4096) -> DataFrame:
    """The groups with the row_key of each row and first_key, that of the group's row with the smallest doc_id.

    Copies are compared once.  A cluster of more than ``block`` sets is cut
    into blocks, and each pair of blocks is compared in a task of its own.
    """
    no_id = -(1 << 63)
    sets = stage(shared_sets(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(no_id)).alias("doc_id"), "text",
                                         _row_key().alias("row_key")),
                             size, percent), "token-sets")
    by_set = Window.partitionBy("digest", "n_shingles").orderBy(F.col("doc_id") == no_id, "doc_id", "row_key")
    one = stage(sets.filter("tokens is not null").withColumn("copy", F.row_number().over(by_set))
                .filter("copy = 1").drop("copy"), "distinct-sets")
    postings = one.select("row_key", F.explode("first").alias("token"))
    least = postings.groupBy("token").agg(F.min("row_key").alias("u"), F.max("row_key").alias("v")).filter("u < v")
    stars = least.select("token", "u").join(postings, "token").select("u", F.col("row_key").alias("v"))
    clusters = components(stars)
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    member = (one.join(clusters, F.col("row_key") == F.col("node")).join(sizes, "component")
              .withColumn("own", F.pmod(F.xxhash64("row_key"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    # Small clusters share tasks.
    work = F.when(F.col("blocks") > 1, F.xxhash64("component", "low", "high")).otherwise(
        F.pmod(F.xxhash64("component"), F.lit(max(64, one.count() // 256))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, c in rows.groupby(["component", "low", "high"]):
            ids = c["row_key"].to_numpy()
            arrays = [[np.frombuffer(x, "<i8") for x in c[k]] for k in ("tokens", "second", "third")]
            firsts = [np.asarray(x) for x in c["first"]]
            found += [(ids[i], ids[j]) for i, j in linked(c["n_shingles"].to_numpy(), arrays[0], [firsts, *arrays[1:]], percent)]
        return pd.DataFrame(found, columns=["u", "v"])

    links = (member.select(work.alias("work"), "component", "low", "high", "row_key", "n_shingles", "tokens", "first", "second", "third")
             .groupBy("work").applyInPandas(compare, "u long, v long"))
    groups = components(links)
    grouped = (one.join(groups, F.col("row_key") == F.col("node"), "left")
               .select("digest", "n_shingles", "doc_id", "row_key", F.coalesce("component", "row_key").alias("of")))
    first = grouped.groupBy("of").agg(F.min(F.struct(F.col("doc_id") == no_id, "doc_id", "row_key")).alias("leader"))
    leaders = grouped.join(first, "of").select(F.col("digest").alias("g"), F.col("n_shingles").alias("m"), "leader")
    joined = sets.join(leaders, (F.col("digest") == F.col("g")) & (F.col("n_shingles") == F.col("m")), "left")
    known = lambda c: F.when(c != no_id, c)
    return joined.select(known(F.col("doc_id")).alias("doc_id"), "n_shingles",
                         known(F.coalesce("leader.doc_id", "doc_id")).alias("component_id"),
                         "row_key", F.coalesce("leader.row_key", "row_key").alias("first_key"))


def one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays, in one copy."""
    groups = stage(_grouped_rows(docs, **settings).select("row_key", "first_key"), "similar-groups")
    extra = stage(groups.filter("row_key != first_key").select(F.col("row_key").alias("_extra")).distinct(), "near-duplicates")
    left = docs.join(extra, _row_key() == F.col("_extra"), "left_anti")
    repeated = groups.groupBy("row_key").count().filter("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])
