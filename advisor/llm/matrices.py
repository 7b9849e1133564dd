"""Token-id matrices for training: best-fit-decreasing packing of whole documents into fixed-length rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.llm.tokens import encoder, vocabulary_path
from advisor.session import ship_package

MATRICES = ("part int, matrix int, n_rows int, row_length int, input_ids binary, cu_seqlens array<int>, "
            "position_ids binary, doc_ids array<long>, doc_starts array<long>")


class Capacities:
    """A segment tree over free capacities: finds the fullest row that still has room for a piece."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]
        self.any = bytearray(2 * self.size)

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        i = free + self.size
        while i and not self.any[i]:
            self.any[i] = 1
            i >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """(free capacity, row) of the smallest capacity of at least ``need``, removed from the tree."""
        i = need + self.size
        while not self.any[i]:  # up to the first filled subtree on the right
            while i & 1:
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.size:
            i = 2 * i if self.any[2 * i] else 2 * i + 1
        free = i - self.size
        row = self.rows[free].pop()
        if not self.rows[free]:
            while i and not (i < self.size and (self.any[2 * i] or self.any[2 * i + 1])):
                self.any[i] = 0
                i >>= 1
        return free, row


def best_fit_decreasing(lengths: list[int], row_length: int) -> list[list[int]]:
    """Rows of piece numbers; each piece goes to the row it fills best, longest pieces first."""
    rows: list[list[int]] = []
    free = Capacities(row_length)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        left, row = free.take(lengths[i]) or (row_length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if left > lengths[i]:
            free.add(left - lengths[i], row)
    return rows


def pack_matrices(docs: DataFrame, row_length: int = 2048, matrix_rows: int = 64, end_id: int = 1, pad_id: int = 0,
                  buffer_tokens: int = 1 << 22, vocabulary: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into matrices of ``matrix_rows`` rows of ``row_length`` ids.

    A document longer than a row is split into full rows and a rest; nothing
    is lost.  Pieces are packed by best fit decreasing within buffers of
    ``buffer_tokens`` tokens, so a task's memory is bounded and no shuffle is
    needed.  Per matrix: ``input_ids`` and ``position_ids`` (row by row,
    little-endian, two bytes per id if the vocabulary allows, positions two
    bytes up to 65536 ids a row), ``cu_seqlens`` (where each piece starts in
    the flattened matrix, then its length; padding is a piece of its own) and
    for each piece the document and its start there (-1 for padding).
    Positions start again from 0 with each piece.

    A null text counts as empty and gives the end id alone; repeated rows are
    packed as often as they occur; an empty table gives no matrix; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    path = vocabulary_path(vocabulary)

    def matrices(pieces, enc, part, number):
        rows = best_fit_decreasing([len(p[2]) for p in pieces], row_length)
        for at in range(0, len(rows), matrix_rows):
            block = rows[at:at + matrix_rows]
            ids = np.full((len(block), row_length), pad_id, dtype=f"<u{enc.width}")
            positions = np.zeros((len(block), row_length), dtype="<u2" if row_length <= 1 << 16 else "<u4")
            bounds, doc_ids, doc_starts = [], [], []
            for r, row in enumerate(block):
                x = 0
                for doc, start, part_ids in [pieces[i] for i in row] + [(-1, -1, None)]:
                    n = row_length - x if part_ids is None else len(part_ids)
                    if n:
                        if part_ids is not None:
                            ids[r, x:x + n] = part_ids
                        positions[r, x:x + n] = np.arange(n)
                        bounds.append(r * row_length + x)
                        doc_ids.append(doc)
                        doc_starts.append(start)
                        x += n
            yield (part, number + at // matrix_rows, len(block), row_length, ids.tobytes(),
                   [*bounds, len(block) * row_length], positions.tobytes(), doc_ids, doc_starts)

    def pack(batches):
        enc, pieces, held, number, part = encoder(path), [], 0, 0, 0
        columns = [c.split()[0] for c in MATRICES.split(", ")]
        for b in batches:
            for part, doc, text in zip(b["part"], b["doc_id"], b["text"]):
                ids = enc.array(enc.ids(text or "", end_id))
                doc = None if pd.isna(doc) else int(doc)
                pieces += [(doc, x, ids[x:x + row_length]) for x in range(0, len(ids), row_length)]
                held += len(ids)
                if held >= buffer_tokens:
                    for m in matrices(pieces, enc, part, number):
                        yield pd.DataFrame([m], columns=columns)
                        number += 1
                    pieces, held = [], 0
        if pieces:
            for m in matrices(pieces, enc, part, number):
                yield pd.DataFrame([m], columns=columns)

    return (docs.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(pack, MATRICES))
