"""Packing documents into training sequences: join all tokens end to end and cut.

A first pass tokenises every text and notes where its tokens start within its
task.  The sums over earlier tasks turn these into places in one long stream,
and a second pass cuts the stream into windows of equal length.  Only the last
window is short.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bedcast.llm.storage import staged

#: How byte-level BPE splits a text before merging, written without needless backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: How tokenizer files write bytes: printable ones as themselves, the others as characters from 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = ({chr(b): b for b in _PLAIN}
                   | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PLAIN)})


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the tokenizer file at ``path``, which may name special tokens that texts can hold.

    A plain byte-level BPE is run by tiktoken, which gives the same ids about
    four times as fast.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
    if (spec["model"]["type"] == "BPE" and spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space") and split.get("use_regex", True)
            and not any(token[kind] for token in added for kind in ("single_word", "lstrip", "rstrip"))):
        special = {token["content"]: token["id"] for token in added}
        ranks = {bytes(BYTE_CHARACTERS[c] for c in token): rank for token, rank in spec["model"]["vocab"].items()
                 if token not in special}
        plain = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return functools.partial(plain.encode, allowed_special="all")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """All tokens of ``docs`` in sequences of ``length``, one row for each piece of a document.

    Columns: doc_id, start (the document's tokens before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (the
    piece's place in its sequence).  ``end_id`` closes every document, so an
    empty or null text has one token.  Rows with null or repeated ids are packed
    like others; other columns are ignored; no rows give no pieces.
    """
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, place = encoder(tokenizer_path), TaskContext.get().partitionId(), 0

        def closed(text: str | None) -> np.ndarray:
            ids = encode(text or "")
            ids.append(end_id)
            return np.array(ids, "<u4")

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [closed(text) for text in part.column("text").to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "task": pa.array([task] * len(ids), pa.int32()), "place": place + np.cumsum(sizes) - sizes,
                    "doc_id": part.column("doc_id"), "doc_tokens": sizes,
                    "ids": pa.array([x.astype("<u2").tobytes() if x.max() < 1 << 16 else x.tobytes() for x in ids],
                                    pa.binary())})
                place += int(sizes.sum())

    tokens = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(tokenize, "task int, place long, doc_id long, doc_tokens long, ids binary"), "tokens")
    # One total for each task of the first pass.
    totals = dict(tokens.groupBy("task").agg(F.sum("doc_tokens")).collect())
    tasks = sorted(totals)
    before = dict(zip(tasks, np.cumsum([0] + [totals[t] for t in tasks]).tolist(), strict=False))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                out = []
                for row in batch.slice(first, 2000).to_pylist():
                    n, at = row["doc_tokens"], before[row["task"]] + row["place"]
                    ids = np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * n else "<u4").astype("<u4")
                    for sequence in range(at // length, (at + n - 1) // length + 1):
                        begin, end = max(0, sequence * length - at), min(n, (sequence + 1) * length - at)
                        out.append((row["doc_id"], begin, end - begin, ids[begin:end].tobytes(), n, sequence,
                                    at + begin - sequence * length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k == "ids" else pa.int64())
                     for k, c in zip(names, zip(*out, strict=True), strict=True)], names)

    return tokens.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")
