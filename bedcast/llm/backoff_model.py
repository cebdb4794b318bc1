"""Log-probabilities of texts under a word-pair model that is learnt from the corpus.

The model is a weighted automaton.  Every word seen in training is a state; an
arc leads from it to each word that followed it, and a failure arc leads to the
root, which knows every word by its own frequency.  Reading a text from left to
right, the state is the word just read; a word costs its arc's weight or, where
there is none, the failure arc's and the root's.

Counts are smoothed by deleted interpolation: how far a state is trusted
depends on how often it was seen, and the weights are those under which the
training words, each left out in turn, are likeliest.  The root keeps back a
part of every count for words never seen, which share one entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedcast.llm.blocks import Block, answers, ask, bucket_bits, text_blocks
from bedcast.llm.storage import staged
from bedcast.llm.words import MULTIPLIER, mix, word_hashes

END = np.uint64(0x5851F42D4C957F2D)
#: Weights of the root that are tried for each class of states.
FAILURE_WEIGHTS = np.array([0.1, 0.4, 0.7, 0.85, 0.95, 0.99])
#: A state seen n times is in class log4(n), up to the last.
CLASSES = 6
_OWNER = np.uint64(1 << 63)


class Reading:
    """The words of a block in reading order, each text closed by an end, with the pairs they form."""

    def __init__(self, block: Block):
        words, bounds = word_hashes(block)
        self.words = np.insert(words, bounds[1:], END)
        self.sizes = np.diff(bounds) + 1
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        before = np.append(END, self.words[:-1])
        self.pairs = mix(before * MULTIPLIER + self.words)
        self.learn = block.marks[self.doc]

    def counted(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct items, how often each is in a training text, and each item's place among them."""
        keys, place = np.unique(items, return_inverse=True)
        return keys, np.bincount(place, weights=self.learn, minlength=len(keys)).astype(np.uint64), place


def _total(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each key's count over all blocks; the highest bit marks one row of each key."""
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    totals = np.add.reduceat(counts[order], np.flatnonzero(new))
    out = np.empty(len(keys), np.uint64)
    out[order] = totals[np.cumsum(new) - 1] | np.where(new, _OWNER, np.uint64(0))
    return out


def _vocabulary(words: DataFrame) -> tuple[int, int, float]:
    """Training tokens, distinct training words, and what the root keeps back of each count."""
    def sizes(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                counts = answers(pa.Table.from_batches([batch.slice(row, 1)]), np.uint64)
                counts = (counts[counts >= _OWNER] & (_OWNER - np.uint64(1))).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"tokens": [int(counts.sum())], "known": [int((counts > 0).sum())],
                                                  "once": [int((counts == 1).sum())],
                                                  "twice": [int((counts == 2).sum())]})

    names = ("tokens", "known", "once", "twice")
    row = (words.mapInArrow(sizes, ", ".join(f"{n} long" for n in names))
           .agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first())
    return row.tokens, row.known, row.once / (row.once + 2 * row.twice) if row.once and row.twice else 0.5


def log_probabilities(docs: DataFrame, learn: Column) -> DataFrame:
    """Score all documents with a model of those for which ``learn`` is true.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (log10 probability from add-half word
    frequencies alone) and score (from the automaton).  A null text is empty, so
    it has the end only; rows with null or repeated ids are scored like others;
    other columns are ignored.  Without any training text, all unseen words
    share the whole probability and every score is 0.
    """
    def ask_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
        reading = Reading(block)
        return reading.counted(reading.words)[:2]

    def ask_pairs(block: Block) -> tuple[np.ndarray, np.ndarray]:
        reading = Reading(block)
        return reading.counted(reading.pairs)[:2]

    blocks = staged(text_blocks(docs, learn), "blocks")
    words = staged(ask(blocks, ask_words, _total, bucket_bits(blocks, 0.04), (8, 4), np.uint64), "word-counts")
    pairs = ask(blocks, ask_pairs, _total, bucket_bits(blocks, 0.16), (5, 4), np.uint64)
    tokens, known, kept_back = _vocabulary(words)

    def root(counts: np.ndarray) -> np.ndarray:
        """Probability of a word without context."""
        unseen = kept_back * known / tokens if tokens else 1.0
        return np.where(counts > 0, (counts - kept_back) / max(tokens, 1), unseen)

    def weighted(pair: np.ndarray, state: np.ndarray, word: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
        """Summed log10 probabilities for each group, class of states and failure weight."""
        level = np.minimum(np.log2(np.maximum(state, 1)) // 2, CLASSES - 1).astype(np.int64)
        arc = np.where(state > 0, pair / np.maximum(state, 1), word)
        return np.stack([np.bincount(group * CLASSES + level, np.log10(arc + w * (word - arc)), n * CLASSES)
                         for w in FAILURE_WEIGHTS], 1).reshape(n, -1)

    def traverse(rows: pa.Table, replies: pa.Table) -> pa.Table:
        out = [pa.table({k: pa.array([], t) for k, t in types.items()})]
        of_pairs = replies.column("of_pairs")
        for row in range(rows.num_rows):
            block = Block.from_row(rows, row)
            reading, n = Reading(block), len(block.ends)
            word, pair = ((answers(replies.filter(mask), np.uint64) & (_OWNER - np.uint64(1)))[reading.counted(items)[2]]
                          .astype(np.float64) for items, mask in (
                (reading.words, pa.compute.invert(of_pairs)), (reading.pairs, of_pairs)))
            ends = word[reading.words == END][:1]
            state = np.append(ends, word[:-1])
            scores = weighted(pair, state, root(word), reading.doc, n)
            learn = reading.learn & (state > 1)
            left_out = weighted(pair[learn] - 1, state[learn] - 1, root(np.maximum(word[learn] - 1, 0)),
                                np.zeros(int(learn.sum()), np.int64), 1)
            base = np.log10((word + 0.5) / (tokens + 0.5 * (known + 1)))
            out.append(pa.table({
                "doc_id": block.doc_ids, "n_tokens": pa.array(reading.sizes, pa.int64()),
                "n_known": pa.array(np.bincount(reading.doc, word > 0, n).astype(np.int64)),
                "base_score": pa.array(np.bincount(reading.doc, base, n)),
                "scores": pa.array(list(scores), types["scores"]),
                "left_out": pa.array([left_out[0]] + [None] * (n - 1), types["scores"])}))
        return pa.concat_tables(out)

    types = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(),
             "scores": pa.list_(pa.float64()), "left_out": pa.list_(pa.float64())}
    replies = (words.withColumn("of_pairs", F.lit(False)).unionByName(pairs.withColumn("of_pairs", F.lit(True))))
    scored = staged(blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        traverse, "doc_id long, n_tokens long, n_known long, base_score double, scores array<double>, "
                  "left_out array<double>"), "scores")

    fit = np.zeros(CLASSES * len(FAILURE_WEIGHTS))
    for place, total in (scored.select(F.posexplode("left_out")).groupBy("pos").agg(F.sum("col")).collect()):
        fit[place] = total
    best = fit.reshape(CLASSES, -1).argmax(1) + np.arange(CLASSES) * len(FAILURE_WEIGHTS)
    score = sum((F.col("scores")[int(i)] for i in best[1:]), F.col("scores")[int(best[0])])
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", score.alias("score"))
