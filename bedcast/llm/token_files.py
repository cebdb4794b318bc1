"""Token ids in compressed files: canonical Huffman codes of limited length, from counts over the whole corpus.

A written corpus is a folder of three Parquet tables:

* ``blocks``: whole documents one after another.  ``bits`` holds their codes,
  highest bit first, and ``checkpoints`` the place of every 256th code.  Each
  block can be decoded alone, and from all its checkpoints at once.
* ``codes``: the length of each id's code.  Codes are canonical: they count up
  through ids sorted by length and value, so lengths are all a reader needs.
* ``parts``: how many ids the parts before each one hold.

Parts and the blocks within them follow the order of doc_id.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bedcast.llm.packing import BYTE_CHARACTERS
from bedcast.llm.storage import staged

#: Longest code, unless the vocabulary needs more.
CODE_BITS = 18
CHECKPOINT = 256
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 20
#: Bytes of words that a task remembers.
WORD_MEMORY = 64 << 20


class TextEncoder:
    """Token ids of texts, by a tokenizer file.

    If it is a lower-case BPE that drops white space and marks the ends of words,
    each distinct word between white space is looked up or tokenised once, by
    tiktoken, which merges like the tokenizer itself but faster.
    """

    #: Stands for the end of a word in tiktoken's vocabulary.
    END = "\0"

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        normal = (spec.get("normalizer") or {}).get("normalizers", [])
        split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        suffix = spec["model"].get("end_of_word_suffix")
        self.by_word = bool(
            suffix and [step["type"] for step in normal] == ["NFC", "Replace", "Lowercase"]
            and normal[1]["pattern"] == {"Regex": r"\s+"} and normal[1]["content"] == " "
            and [step["type"] for step in split] == ["Split", "ByteLevel"]
            and split[0]["behavior"] == "Removed" and split[0]["invert"] and not split[1]["use_regex"])
        if not self.by_word:
            return
        self.known: dict[bytes, bytes] = {}
        self.size = 0
        self.special = [self.END, *(token["content"] for token in spec.get("added_tokens", []))]
        self.pieces = regex.compile(split[0]["pattern"]["Regex"] + r"|\n").findall
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in self.special:
                ends = token.endswith(suffix)
                body = bytes(BYTE_CHARACTERS[c] for c in (token[:-len(suffix)] if ends else token))
                ranks[body + self.END.encode() if ends else body] = rank
        self.merge = tiktoken.Encoding("words", pat_str=f"[^{self.END}]+{self.END}", mergeable_ranks=ranks,
                                       special_tokens={})
        self.line_end = ranks[b"\n" + self.END.encode()]

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Tokenise new words, all at once; white space beyond ASCII is left to the tokenizer's own pattern."""
        lines = b"\n".join([*words, b""]).decode()
        if any(name in lines for name in self.special):
            odd = {word for word in words if any(name.encode() in word for name in self.special)}
            self.known |= {word: self._plain(word.decode()).tobytes() for word in odd}
            words = [word for word in words if word not in odd]
            lines = b"\n".join([*words, b""]).decode()
        # The tokenizer lowers letters one by one, so a last sigma is like any other.
        lines = unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower()
        ids = np.array(self.merge.encode_ordinary(self.END.join([*self.pieces(lines), ""])), "<u4")
        ends, raw = (np.flatnonzero(ids == self.line_end) * 4).tolist(), ids.tobytes()
        begin = 0
        for word, end in zip(words, ends, strict=False):
            self.known[word] = raw[begin:end]
            begin = end + 4
        self.size += 200 * len(words) + len(lines) + len(raw)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return list(map(self._plain, texts))
        if self.size > WORD_MEMORY:
            self.known, self.size = {}, 0
        words = [text.encode().split() for text in texts]
        self._learn([word for word in set().union(*words) if word not in self.known])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4") for own in words]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Length of each symbol's code so that the whole is shortest with no code over ``longest`` bits.

    Package-merge: in each round the cheapest pairs of the last one compete with
    the single symbols.
    """
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.float64)
    packages, rounds = np.zeros(0), []
    for _ in range(longest):
        merged = np.concatenate([single, packages])
        by = np.argsort(merged, kind="stable")
        rounds.append(by < len(single))
        merged = merged[by]
        packages = merged[0:len(merged) - 1:2] + merged[1::2]
    lengths, take = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for is_single in reversed(rounds):
        n = int(is_single[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Codebook:
    """Canonical codes of ``ids``, and the table that decodes them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order], lengths[order]
        self.longest = int(lengths.max(initial=1))
        # A code of n bits begins 2 ** (longest - n) of all runs of ``longest`` bits.
        self.share = np.int64(1) << (self.longest - self.lengths)
        self.codes = (np.cumsum(self.share) - self.share) >> (self.longest - self.lengths)

    @functools.cached_property
    def by_id(self) -> np.ndarray:
        """For each id, its code and, in the last 5 bits, the code's length."""
        found = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        found[self.ids] = self.codes << 5 | self.lengths
        return found

    @functools.cached_property
    def table(self) -> np.ndarray:
        """For each run of ``longest`` bits, the id whose code it begins with and, in the last 5 bits, its length."""
        entries = np.repeat((self.ids << 5 | self.lengths).astype(np.uint32), self.share)
        return np.pad(entries, (0, (1 << self.longest) - len(entries)), mode="edge")

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` as bits, and the bit at which every CHECKPOINT-th begins."""
        packed, checkpoints, size = [], [np.zeros(0, np.int64)], 0
        for first in range(0, len(ids), BLOCK_IDS):
            found = self.by_id[ids[first:first + BLOCK_IDS]]
            lengths = found & 31
            end = np.cumsum(lengths)
            start = end - lengths
            # A code touches at most two words of 32 bits; no two codes share a bit, so sums put them together.
            word, spread = start >> 5, (found >> 5) << (64 - (start & 31) - lengths)
            n_words = (int(end[-1]) >> 5) + 2
            words = (np.bincount(word, spread >> 32 & 0xFFFFFFFF, n_words)
                     + np.bincount(word + 1, spread & 0xFFFFFFFF, n_words))
            packed.append(words.astype(">u4").tobytes())
            checkpoints.append(start[::CHECKPOINT] + 8 * size)
            size += len(packed[-1])
        return b"".join(packed), np.concatenate(checkpoints)

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids that ``encode`` stored; stretches between checkpoints advance together."""
        out, low, unused = [np.zeros(0, "<u4")], np.uint64(31), np.uint64(64 - self.longest)
        for first in range(0, n, BLOCK_IDS):
            at = checkpoints[first // CHECKPOINT:(first + BLOCK_IDS) // CHECKPOINT].astype(np.uint64)
            begin = int(at[0]) >> 3
            words = np.frombuffer(bits, ">u4", min(len(bits) - begin >> 2, BLOCK_IDS), begin).astype(np.uint64)
            pairs = words[:-1] << np.uint64(32) | words[1:]
            at -= np.uint64(8 * begin)
            size = min(n - first, BLOCK_IDS)
            found = np.zeros((min(CHECKPOINT, size), len(at)), "<u4")
            for step in range(len(found)):
                # The last stretch may be shorter than the others.
                if step + CHECKPOINT * (len(at) - 1) >= size:
                    at = at[:-1]
                entry = self.table[pairs[at >> np.uint64(5)] << (at & low) >> unused]
                found[step, :len(at)] = entry >> 5
                at = at + (entry & low)
            out.append(found.T.reshape(-1)[:size])
        return np.concatenate(out)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Write the token ids of all ``docs`` to the new folder ``path``, in ascending order of doc_id.

    ``end_id`` closes every document, so a null or empty text has one id.  Rows
    without doc_id come last, those that repeat one stand beside each other;
    other columns are ignored; no rows give files without documents.
    """
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [np.append(own, np.uint32(end_id))
                       for own in encode([text or "" for text in part.column("text").to_pylist()])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids": pa.array([_packed(x) for x in ids], pa.binary())})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                found = np.bincount(np.concatenate(_unpacked(batch.slice(first, 500))), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = staged(texts.mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary"), "tokens")
    # At most as many rows as the vocabulary has ids.
    counts = tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    ids, n = np.array([(row.id, row.n) for row in counts], np.int64).reshape(-1, 2).T
    lengths = code_lengths(n, max(CODE_BITS, int(len(ids)).bit_length()))
    book = Codebook(ids, lengths)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, number = TaskContext.get().partitionId(), 0, 0
        doc_ids, found, size = [], [], 0

        def block() -> pa.RecordBatch:
            bits, checkpoints = book.encode(np.concatenate(found))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                "before": pa.array([before], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "n_tokens": pa.array([[len(x) for x in found]], pa.list_(pa.int64())),
                "checkpoints": pa.array([checkpoints], pa.list_(pa.int64())), "bits": pa.array([bits], pa.binary())})

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _unpacked(batch), strict=True):
                doc_ids.append(doc_id)
                found.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    before, number = before + size, number + 1
                    doc_ids, found, size = [], [], 0
        if found:
            yield block()

    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("ids")
    (tokens.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, "part int, block int, before long, doc_ids array<bigint>, n_tokens array<bigint>, "
                         "checkpoints array<bigint>, bits binary")
     .write.parquet(f"{path}/blocks"))
    spark = docs.sparkSession
    codes = list(zip(ids.tolist(), lengths.tolist(), strict=True))
    spark.createDataFrame(codes, "id long, length int").coalesce(1).write.parquet(f"{path}/codes")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row for each task that wrote blocks.
    parts = sorted((row.part, row.n) for row in sizes.collect())
    starts = accumulate((n for _, n in parts), initial=0)
    spark.createDataFrame([(part, start) for (part, _), start in zip(parts, starts, strict=False)],
                          "part int, start long").coalesce(1).write.parquet(f"{path}/parts")


def _packed(ids: np.ndarray) -> bytes:
    """Ids in two bytes each if they fit, else in four."""
    return ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else ids.tobytes()


def _unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    found = []
    for raw, n in zip(batch.column("ids"), batch.column("n_tokens").to_pylist(), strict=True):
        raw = raw.as_buffer()
        found.append(np.frombuffer(raw, "<u2" if raw.size == 2 * n else "<u4"))
    return found


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents that ``write_tokens`` stored at ``path``.

    Columns: doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit).
    """
    codes = np.array(spark.read.parquet(f"{path}/codes").collect(), np.int64).reshape(-1, 2)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(codes[:, 0], codes[:, 1])
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch.column("n_tokens")[row].values.to_numpy()
                ids = book.decode(batch.column("bits")[row].as_py(), batch.column("checkpoints")[row].values.to_numpy(),
                                  int(sizes.sum()))
                ends = np.cumsum(sizes)
                starts = ends - sizes
                first = batch.column("before")[row].as_py() + batch.column("start")[row].as_py()
                for begin in range(0, len(sizes), 1000):
                    docs = slice(begin, begin + 1000)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_ids")[row].values[docs], "start": pa.array(first + starts[docs], pa.int64()),
                        "n_tokens": pa.array(sizes[docs], pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts[docs], ends[docs], strict=True)], pa.binary())})

    return (spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
