"""Pack encoded documents into rows of equal length for training.

Tasks encode their documents, split overlong ones, and place the pieces by
best fit in decreasing order.  Documents are packed in groups of a few million
tokens, so memory is bounded, nothing is shuffled, and a lost task is simply
run again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.shared import table
from closingbell.llm.tokenizer import END_OF_TEXT, encoding, share_ranks

GROUP_TOKENS = 4_000_000
PACK_SCHEMA = "ids binary, cu_seqlens array<int>, position_resets array<int>, doc_ids array<long>, parts array<int>"


class Capacities:
    """The rows' free places as a segment tree over capacities: finds the tightest row that still fits."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the smallest capacity of at least ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.rows[capacity].pop()


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Rows of indices into ``lengths`` (each 1 to ``size``), none longer than ``size`` in sum."""
    rows: list[list[int]] = []
    free = Capacities(size)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        capacity, row = free.take(lengths[i]) or (size, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        free.put(capacity - lengths[i], row)
    return rows


def _packed(pieces: list[tuple[int, int, array]], size: int, pad: int) -> pa.RecordBatch:
    columns: list[list] = [[], [], [], [], []]
    for row in best_fit_decreasing([len(ids) for _, _, ids in pieces], size):
        line, ends = array(pieces[0][2].typecode), [0]
        for i in row:
            line += pieces[i][2]
            ends.append(len(line))
        filled = line + array(line.typecode, [pad]) * (size - len(line))
        for column, value in zip(columns, (filled.tobytes(), ends, ends[:-1], [pieces[i][0] for i in row], [pieces[i][1] for i in row])):
            column.append(value)
    kinds = [pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in PACK_SCHEMA.split(", ")])


def pack_documents(documents: DataFrame, size: int = 2048, ranks: str | None = None, end: int = END_OF_TEXT) -> DataFrame:
    """Rows of ``size`` token ids that hold every token of every document once.

    Each document is encoded with the rank file ``ranks`` and closed by
    ``end``; a longer one is cut into full rows and a rest.  Per row:

    - ``ids``: little-endian 16-bit ids (32-bit if ``end`` needs it), filled up with ``end``
    - ``cu_seqlens``: 0 and the cumulative segment lengths, without the filling
    - ``position_resets``: where position ids start again at 0
    - ``doc_ids, parts``: the document of each segment and its place in it

    Null and empty texts give one segment with only ``end``.  Rows without a
    ``doc_id`` are packed with a null id; repeated rows are packed each time.
    """
    shared = share_ranks(documents.sparkSession, ranks)
    kind = "H" if end < 1 << 16 else "I"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode_ordinary
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = array(kind, encode(text.as_py()))
                ids.append(end)
                pieces += [(doc_id, i // size, ids[i : i + size]) for i in range(0, len(ids), size)]
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield _packed(pieces, size, end)
                    pieces, held = [], 0
        if pieces:
            yield _packed(pieces, size, end)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(packed, PACK_SCHEMA)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack_documents(table(spark, data_dir, "documents"))
