"""Removing long passages that repeat anywhere in a corpus, by sorting suffixes.

All suffixes of a corpus need not be sorted to find repeats of a given
length.  Each string of that length has an anchor, its n-gram with the
smallest hash, and equal strings have equal anchors at the same place.  So

1. anchors are counted, and those that occur once are dropped;
2. the text around the others is sent to the bucket of its anchor;
3. there the suffixes that start at anchors are sorted, with the lengths of
   the prefixes that neighbours have in common, and the order of all longer
   suffixes is induced from theirs by one preceding byte at a time.

Text around an anchor that occurs very often would pile up in one bucket.  Its
strings are counted by their hashes instead, and each task sends a string at
most twice, however many documents hold it.

Buckets hold bounded parts of the corpus and Spark's external shuffle carries
the suffixes to them, so a corpus can be far larger than memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.llm.common import stage
from advisor.session import ship_package

#: Bytes of an anchor.
GRAM = 64
#: Bytes that are searched for anchors at once, and whose strings are counted at once.  A search needs some
#: 60 times as much memory, a count 70 times.
PIECE, COUNTED = 1 << 20, 1 << 22
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    h = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)).copy()
    for step in (8, 16, 32):
        h = h[:-step] * _ODD[0] + (h[step:] ^ (h[step:] >> np.uint64(29))) * _ODD[1]
        h ^= h >> np.uint64(32)
    return h * _ODD[2]


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    hashes, n = _gram_hashes(data), len(data) - length + 1
    out = np.zeros(n, np.uint64)
    for at in (*range(0, length - GRAM, GRAM), length - GRAM):
        out = (out ^ (out >> np.uint64(29))) * _ODD[0] + hashes[at:at + n]
    return out ^ (out >> np.uint64(32))


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, first start, last start, hash): the anchors of all strings of ``length`` bytes.

    Strings that start from the first to the last start have this anchor.
    Positions are counted in each text.  Texts are searched a few at a time,
    and long ones in pieces that overlap, so that each string is whole in one
    of them; memory does not grow with the texts.
    """
    found, pieces, held = [_anchors_of_pieces([], length)], [], 0

    def search():
        text, *places, hashes = _anchors_of_pieces([t[begin:begin + PIECE + length - 1] for t, _, begin in pieces], length)
        of, begin = (np.array([p[i] for p in pieces], np.int64)[text] for i in (1, 2))
        found.append((of, *[x + begin for x in places], hashes))

    for i, t in enumerate(texts):
        for begin in range(0, len(t) - length + 1, PIECE):
            pieces.append((t, i, begin))
            held += min(len(t) - begin, PIECE)
            if held >= PIECE:
                search()
                pieces, held = [], 0
    if pieces:
        search()
    return tuple(map(np.concatenate, zip(*found)))


def _anchors_of_pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = tuple(np.empty(0, np.int64) for _ in range(5))
    if len(data) < length:
        return none
    hashes = _gram_hashes(data)
    # Among equal hashes the first position wins; the pieces have less than 2 ** 26 bytes together.
    least = (hashes >> np.uint64(26) << np.uint64(26)) | np.arange(len(hashes), dtype=np.uint64)
    window, done = length - GRAM + 1, 1
    while done < window:
        step = min(done, window - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    of = (least & np.uint64((1 << 26) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(of)]
    start = np.flatnonzero(np.arange(len(of)) + length <= (begin + sizes)[text])
    if not len(start):
        return none
    at, text = of[start], text[start]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[first[1:], len(start)] - 1
    base = begin[text[first]]
    return text[first], at[first] - base, start[first] - base, start[last] - base, hashes[at[first]].view(np.int64)


class CommonPrefixes:
    """Shortest common prefix of any two suffixes of a sorted array, from those of neighbours."""

    def __init__(self, neighbours: np.ndarray):
        self.levels = [neighbours]
        while 2 << (len(self.levels) - 1) <= len(neighbours):
            half, low = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(low[:-half], low[half:]))
        self.flat = np.concatenate(self.levels)
        self.begin = np.cumsum([0, *map(len, self.levels[:-1])])

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Of the suffixes at places ``a`` < ``b``; entry i of the neighbours is that of i - 1 and i."""
        level = np.frexp((b - a).astype(float))[1] - 1
        base = self.begin[level]
        return np.minimum(self.flat[base + a + 1], self.flat[base + b + 1 - (1 << level)])


def repeated_starts(group: np.ndarray, text: np.ndarray, begin: np.ndarray, left: np.ndarray, right: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far before each anchor the nearest and the farthest repeated string starts; (1, 0) if none.

    Anchor i has ``left[i]`` bytes before and ``right[i]`` bytes from it on in
    ``text``, and starts at ``begin[i]``.  Only anchors of one ``group`` can
    have equal strings.
    """
    n = len(group)
    rows = np.zeros((n, 8 + length), np.uint8)
    rows[:, :8] = group.astype(">u8").view(np.uint8).reshape(n, 8)
    padded = np.r_[text, np.zeros(length, np.uint8)]
    view = np.lib.stride_tricks.sliding_window_view(padded, length)
    rows[:, 8:] = view[begin]
    rows[:, 8:][np.arange(length) >= right[:, None]] = 0
    order = np.argsort(rows.view(f"S{8 + length}").ravel(), kind="stable")
    rows = rows[order]
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), 8 + length) - 8
    reach = right[order]
    common = np.minimum(common, np.minimum(reach[1:], reach[:-1]))
    prefixes = CommonPrefixes(np.r_[0, common])
    del rows, differs
    near, far = np.ones(n, np.int64), np.zeros(n, np.int64)
    place = np.arange(n)  # suffixes still in play, by kin (same anchor and same bytes before it) and then in sorted order
    kin = np.cumsum(np.r_[True, group[order][1:] != group[order][:-1]])
    for before in range(int(left.max(initial=0)) + 1):
        if before:
            have = left[order[place]] >= before
            place, kin = place[have], kin[have]
            key = kin * 256 + text[begin[order[place]] - before]
            if (key[1:] < key[:-1]).any():
                by = np.argsort(key, kind="stable")
                place, key = place[by], key[by]
            kin = np.cumsum(np.r_[True, key[1:] != key[:-1]])[:len(key)]
        same = kin[1:] == kin[:-1]
        paired = np.r_[same, False] | np.r_[False, same] if len(kin) else same
        place, kin = place[paired], kin[paired]
        if not len(place):
            break
        pair = np.flatnonzero(kin[1:] == kin[:-1])
        equal = pair[prefixes.between(place[pair], place[pair + 1]) >= length - before]
        hit = order[place[np.union1d(equal, equal + 1)]]
        near[hit] = np.where(far[hit] >= near[hit], near[hit], before)
        far[hit] = before
        # A string right at the anchor has nothing before it: near 0, far 0.
    return near, far


def counted_strings(keys: np.ndarray, firsts: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(hash, key, start) of up to two places of each string of the pieces, and (key, start, end) of repeats among them.

    Piece i belongs to the text ``keys[i]`` and starts there at ``firsts[i]``.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    n = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), n)
    at = np.arange(len(piece)) - (np.cumsum(n) - n)[piece]
    hashes = string_hashes(np.frombuffer(b"".join(pieces), np.uint8), length)[at + (np.cumsum(sizes) - sizes)[piece]]
    start = at + firsts[piece]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again = np.r_[False, same]
    sent = order[~again | ~np.r_[False, again[:-1]]]
    hit = np.sort(order[again | np.r_[same, False]])
    edge = np.r_[True, (piece[hit][1:] != piece[hit][:-1]) | (start[hit][1:] != start[hit][:-1] + 1)][:len(hit)]
    low, high = hit[edge], hit[np.r_[edge[1:], True][:len(hit)]]
    return hashes[sent], keys[piece[sent]], start[sent], np.array([keys[piece[low]], start[low], start[high] + length], "<i8")


FOUND = "row_hash long, anchor int, first int, last int, hash long"
PACKED = "bucket int, hashes binary, row_hashes binary, anchors binary, firsts binary, lasts binary"
AROUND = "bucket int, hashes binary, row_hashes binary, anchors binary, lefts binary, rights binary, texts binary"
SPANS = "row_hash long, start int, end int"


def _buckets(key: np.ndarray, n: int):
    """(bucket, members) of integers dealt into ``n`` buckets."""
    of = (key.view(np.uint64) >> np.uint64(32)) % np.uint64(n)
    order = np.argsort(of, kind="stable")
    ends = np.searchsorted(of[order], np.arange(n + 1, dtype=np.uint64))
    for i in range(n):
        if ends[i + 1] > ends[i]:
            yield i, order[ends[i]:ends[i + 1]]


def _column(rows: pd.DataFrame, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def repeated_spans(docs: DataFrame, length: int, skipped: DataFrame, frequent: int, buckets: int | None = None) -> DataFrame:
    """Spans of bytes covered by repeated strings; they can overlap.

    ``docs`` has text and row_hash, which tells its rows apart.  Rows named in
    ``skipped`` (copies of others) are left out.  Strings whose anchor occurs
    more than ``frequent`` times are counted by their hashes.
    """
    buckets = buckets or max(32, docs.count() // 512)

    def find(batches):
        for b in batches:
            for rows in _portions(b):
                texts = [(t or "").encode("utf-8", "replace") for t in rows["text"]]
                text, at, first, last, hashes = anchors(texts, length)
                keys = rows["row_hash"].to_numpy()[text]
                yield pd.DataFrame([(i, hashes[x].astype("<u4").tobytes(), keys[x].tobytes(), at[x].astype("<i4").tobytes(),
                                     (at - first)[x].astype("<u1").tobytes(), (at - last)[x].astype("<u1").tobytes())
                                    for i, x in _buckets(hashes, buckets)], columns=_names(PACKED))

    def several(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = _column(rows, "hashes", "<u4").astype(np.int64) | int(rows["bucket"].iloc[0]) << 32
        _, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
        anchor = _column(rows, "anchors", "<i4")
        found = pd.DataFrame({"row_hash": _column(rows, "row_hashes", "<i8"), "anchor": anchor,
                              "first": anchor - _column(rows, "firsts", "<u1"), "last": anchor - _column(rows, "lasts", "<u1"),
                              "hash": hashes})
        often = found[n[at] > frequent].sort_values(["row_hash", "first"])
        # Strings that follow each other make one range, which needs no anchor.
        key, first, last = (often[c].to_numpy() for c in ("row_hash", "first", "last"))
        edge = np.r_[True, (key[1:] != key[:-1]) | (first[1:] > last[:-1] + 1)][:len(key)]
        ranges = pd.DataFrame({"row_hash": key[edge], "anchor": np.int32(-1), "first": first[edge],
                               "last": last[np.r_[edge[1:], True][:len(key)]], "hash": np.int64(0)})
        return pd.concat([found[(n[at] > 1) & (n[at] <= frequent)], ranges])

    def count(often: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        keys, firsts, pieces = zip(*often)
        hashes, keys, starts, known = counted_strings(np.array(keys, np.int64), np.array(firsts, np.int64), pieces, length)
        rows = [(-1 - i, hashes[x].tobytes(), keys[x].tobytes(), starts[x].astype("<i4").tobytes(), b"", b"", b"")
                for i, x in _buckets(hashes, buckets)]
        rows += [(-1 - i, b"", b"", b"", b"", b"", known[:, x].T.tobytes()) for i, x in _buckets(known[0], buckets)]
        return pd.DataFrame(rows, columns=_names(AROUND))

    def cut(batches):
        for b in batches:
            for rows in _portions(b):
                parts, often, held = [], [], 0
                for key, text, found in zip(rows["row_hash"], rows["text"], rows["anchors"]):
                    data = text.encode("utf-8", "replace")
                    for a in found:
                        for first in range(a["first"], a["last"] + 1, COUNTED) if a["anchor"] < 0 else ():
                            often.append((key, first, data[first:min(first + COUNTED, a["last"] + 1) + length - 1]))
                            held += len(often[-1][2])
                            if held > COUNTED:
                                yield count(often)
                                often, held = [], 0
                    parts += [(a["hash"], key, a["anchor"], a["anchor"] - a["first"], a["last"] + length - a["anchor"],
                               data[a["first"]:a["last"] + length]) for a in found if a["anchor"] >= 0]
                if often:
                    yield count(often)
                if not parts:
                    continue
                hashes, keys, at, left, right, texts = zip(*parts)
                hashes, keys = np.array(hashes, np.int64), np.array(keys, np.int64)
                at, left, right = np.array(at, "<i4"), np.array(left, "<u1"), np.array(right, "<i4")
                yield pd.DataFrame([(i, hashes[x].tobytes(), keys[x].tobytes(), at[x].tobytes(), left[x].tobytes(),
                                     right[x].tobytes(), b"".join([texts[j] for j in x])) for i, x in _buckets(hashes, buckets)],
                                   columns=_names(AROUND))

    def induce(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:
            _, at, n = np.unique(_column(rows, "hashes", "<u8"), return_inverse=True, return_counts=True)
            start, known = _column(rows, "anchors", "<i4"), _column(rows, "texts", "<i8").reshape(-1, 3)
            several = pd.DataFrame({"row_hash": _column(rows, "row_hashes", "<i8"), "start": start, "end": start + length})[n[at] > 1]
            return pd.concat([several, pd.DataFrame(known, columns=_names(SPANS))]).drop_duplicates()
        left, right = _column(rows, "lefts", "<u1").astype(np.int64), _column(rows, "rights", "<i4").astype(np.int64)
        begin = np.cumsum(left + right) - right
        near, far = repeated_starts(_column(rows, "hashes", "<i8"), _column(rows, "texts", "<u1"), begin, left, right, length)
        hit, at = far >= near, _column(rows, "anchors", "<i4")
        return pd.DataFrame({"row_hash": _column(rows, "row_hashes", "<i8"), "start": at - far, "end": at - near + length})[hit]

    found = docs.mapInPandas(find, PACKED).groupBy("bucket").applyInPandas(several, FOUND)
    by_row = (found.join(skipped, "row_hash", "left_anti").groupBy(F.col("row_hash").alias("h"))
              .agg(F.collect_set(F.struct("anchor", "first", "last", "hash")).alias("anchors")))
    around = (docs.join(by_row, F.col("row_hash") == F.col("h")).select("row_hash", "text", "anchors").mapInPandas(cut, AROUND))
    return around.groupBy("bucket").applyInPandas(induce, SPANS)


def _portions(b: pd.DataFrame, most: int = 6_000_000):
    """Parts of a batch with a bounded number of characters, or a single longer text."""
    size = b["text"].str.len().fillna(0).cumsum() // most
    for _, rows in b.groupby(size):
        yield rows


def merged(spans) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [tuple(x) for x in out]


def remove_repeats(docs: DataFrame, length: int = 200, frequent: int = 1000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Texts are UTF-8 bytes; matches never cross documents, but a document can
    repeat itself, with overlaps.  All copies of a passage go.  Returns
    doc_id, n_bytes, n_removed, removed (start and end of each run) and kept
    (the remaining bytes).  ``frequent`` changes how strings are compared, not the
    result: those around an anchor that occurs more often are compared by hash.

    A null text counts as empty; repeated rows repeat each other; a null
    doc_id is kept; an empty table gives an empty result; other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    no_id = -(1 << 63)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(no_id)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    # Copies of a whole text go as a whole, and only the first of them is searched for passages that others share.
    texts = keyed.select("row_hash", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("n_bytes"))
    copies = (texts.groupBy("text_hash", "n_bytes").agg(F.count(F.lit(1)).alias("n"), F.min("row_hash").alias("first_copy"))
              .filter((F.col("n") > 1) & (F.col("n_bytes") >= length)))
    whole = stage(texts.join(copies, ["text_hash", "n_bytes"]).select("row_hash", "first_copy", "n_bytes"), "copied-texts")
    skipped = whole.filter(F.col("row_hash") != F.col("first_copy")).select("row_hash")
    spans = stage(repeated_spans(keyed.select("row_hash", "text"), length, skipped, frequent).unionByName(
        whole.select("row_hash", F.lit(0).alias("start"), F.col("n_bytes").alias("end"))), "repeated-spans")
    by_row = spans.groupBy(F.col("row_hash").alias("h")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches):
        for b in batches:
            rows = []
            for doc_id, text, spans in zip(b["doc_id"], b["text"], b["spans"]):
                data = text.encode("utf-8", "replace")
                gone = merged((s["start"], s["end"]) for s in spans) if spans is not None else []
                ends = [0, *[x for span in gone for x in span], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                rows.append((doc_id, len(data), len(data) - len(kept), [{"start": a, "end": b} for a, b in gone], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    return (keyed.join(by_row, F.col("row_hash") == F.col("h"), "left")
            .select("doc_id", "text", "spans")
            .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:int,end:int>>, kept binary")
            .withColumn("doc_id", F.when(F.col("doc_id") != no_id, F.col("doc_id"))))
