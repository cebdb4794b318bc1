"""Documents packed into compressed blocks, and questions the blocks ask each other.

Corpus-wide facts about very many small keys (how often does this shingle, word
pair or passage occur, and where first?) are found in three steps:

1. every block reduces its texts to sorted distinct 64-bit keys,
2. keys travel to buckets (ranges of key values), where those of all blocks
   meet and each gets an answer,
3. the answers go back to the blocks that asked.

A key that occurs everywhere arrives once per block, so frequent keys make no
bucket large.  Spark places, shuffles and retries the blocks and buckets; inside
a task numpy handles each of them as a few arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block long, doc_ids array<bigint>, marks array<boolean>, ends array<bigint>, n_bytes long, packed binary"
#: Keys that meet in one bucket, on average.
BUCKET_KEYS = 1_000_000


class Block:
    """Texts of some documents as one byte array; text i is data[starts[i]:ends[i]]."""

    def __init__(self, doc_ids: pa.Array, marks: np.ndarray, ends: np.ndarray, data: np.ndarray):
        self.doc_ids, self.marks, self.ends, self.data = doc_ids, marks, ends, data
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)

    @classmethod
    def from_row(cls, table: pa.Table | pa.RecordBatch, row: int) -> Block:
        doc_ids, marks, ends, n, packed = (
            table.column(c)[row] for c in ("doc_ids", "marks", "ends", "n_bytes", "packed"))
        data = np.frombuffer(pa.decompress(packed.as_buffer(), n.as_py(), "zstd"), np.uint8) \
            if n.as_py() else np.zeros(0, np.uint8)
        return cls(doc_ids.values, marks.values.to_numpy(zero_copy_only=False), ends.values.to_numpy(), data)


def utf8_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text ends in them; null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets[1:] - offsets[0]


def pieces(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive runs of texts with at most ``most`` bytes, or one text, each."""
    first = 0
    while first < len(ends):
        begin = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + most, "right")))
        yield first, last
        first = last


def text_blocks(docs: DataFrame, mark: Column | None = None, block_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id`` and ``text`` of all documents in blocks of about ``block_bytes``; ``mark`` is kept for each."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            data, ends = utf8_texts(batch.column("text"))
            for first, last in pieces(ends, block_bytes):
                begin = ends[first - 1] if first else 0
                raw = data[begin:ends[last - 1]]
                yield pa.RecordBatch.from_pydict({
                    "block": [block],
                    "doc_ids": pa.array([batch.column("doc_id")[first:last]], pa.list_(pa.int64())),
                    "marks": pa.array([batch.column("mark")[first:last]], pa.list_(pa.bool_())),
                    "ends": pa.array([ends[first:last] - begin], pa.list_(pa.int64())),
                    "n_bytes": [len(raw)],
                    "packed": pa.array([pa.compress(raw.tobytes(), "zstd", asbytes=True)], pa.binary()),
                })
                block += 1

    mark = F.lit(True) if mark is None else F.coalesce(mark, F.lit(False))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        mark.alias("mark"))
            .mapInArrow(pack, BLOCK_SCHEMA))


def bucket_bits(blocks: DataFrame, keys_per_byte: float) -> int:
    """How many leading key bits name a bucket, so that each gets about BUCKET_KEYS keys."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(4, math.ceil(math.log2(max(1, total * keys_per_byte / BUCKET_KEYS))))


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The ``width`` low bytes of each number, all lowest bytes first: sorted or small numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T).tobytes()


def from_planes(raw: bytes, width: int, dtype: type = np.uint64) -> np.ndarray:
    """The numbers that ``to_planes`` stored."""
    planes = np.frombuffer(raw, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    out[:, :width] = planes.T
    return out.reshape(-1).view(dtype)


def ask(blocks: DataFrame, question: Callable[..., tuple[np.ndarray, ...]],
        answer: Callable[..., np.ndarray], bits: int, widths: tuple[int, ...],
        answer_type: type = np.uint8, known: DataFrame | None = None) -> DataFrame:
    """Let the keys of all blocks meet, and return the answers as (block, bucket, answer, n).

    ``question(block)`` gives sorted uint64 keys and further uint64 columns;
    ``answer(keys, ...)`` sees the rows of one bucket from all blocks, unsorted,
    and gives one number for each.  ``widths`` says how many bytes of each column
    travel: the low bytes of values, and of keys the leading bytes after the
    bucket's bits.  With fewer than 8, distinct keys of a bucket look equal with a
    probability of about BUCKET_KEYS / 256 ** width.  With ``known``, answers to an
    earlier question, the question is ``question(block, answers)``.
    """
    columns = [f"c{i}" for i in range(len(widths))]

    def rows(number: int, asked: tuple[np.ndarray, ...]) -> dict:
        # Only buckets that get keys from this block count, however many there are.
        buckets = (asked[0] >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
        full, spans = buckets[cuts], list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(buckets)], strict=False))
        if widths[0] < 8:
            asked = ((asked[0] << np.uint64(bits)) >> np.uint64(64 - 8 * widths[0]), *asked[1:])
        return {"bucket": pa.array(full, pa.int32()), "block": pa.array([number] * len(full), pa.int64())} | {
            c: pa.array([to_planes(x[a:b], w) for a, b in spans], pa.binary())
            for c, x, w in zip(columns, asked, widths, strict=True)}

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(
                    rows(batch.column("block")[row].as_py(), question(Block.from_row(batch, row))))

    def send_again(own: pa.Table, replies: pa.Table) -> pa.Table:
        parts = [pa.table(rows(own.column("block")[row].as_py(), question(Block.from_row(own, row), replies)))
                 for row in range(own.num_rows)]
        return pa.concat_tables(parts) if parts else pa.table(rows(0, tuple(np.zeros(0, np.uint64) for _ in widths)))

    def meet(table: pa.Table) -> pa.Table:
        parts = [[from_planes(x.as_py(), w) for x in table.column(c)] for c, w in zip(columns, widths, strict=True)]
        found = answer(*map(np.concatenate, parts)).astype(answer_type)
        found = np.split(found, np.cumsum([len(k) for k in parts[0]])[:-1])
        width = np.dtype(answer_type).itemsize
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                         "answer": pa.array([pa.compress(to_planes(p, width), "zstd", asbytes=True) for p in found],
                                            pa.binary()),
                         "n": pa.array([len(p) for p in found], pa.int32())})

    schema = "bucket int, block long, " + ", ".join(f"{c} binary" for c in columns)
    sent = blocks.mapInArrow(send, schema) if known is None else (
        blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(send_again, schema))
    return sent.groupBy("bucket").applyInArrow(meet, "block long, bucket int, answer binary, n int")


def answers(table: pa.Table, answer_type: type = np.uint8) -> np.ndarray:
    """The answers one block got, in the order of its sorted keys."""
    width = np.dtype(answer_type).itemsize
    got = sorted(zip(table.column("bucket").to_pylist(), table.column("answer").to_pylist(),
                     table.column("n").to_pylist(), strict=True))
    return np.concatenate([np.zeros(0, answer_type)] + [
        from_planes(pa.decompress(raw, n * width, "zstd", asbytes=True), width, answer_type) for _, raw, n in got])
