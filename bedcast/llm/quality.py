"""A quality classifier over document statistics.

Random Fourier features turn a Gaussian kernel into a linear model, whose ridge
weights follow from sums that every task adds up over its own rows.  Isotonic
regression then turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedcast.llm.blocks import Block, pieces, utf8_texts
from bedcast.llm.storage import staged
from bedcast.llm.words import FOLDED_VALUES, rolling_sums, span_hashes, word_spans

STATISTICS = ("log_bytes", "upper", "lower", "digits", "blanks", "lines", "beyond_ascii", "marks", "symbols",
              "word_bytes", "long_words", "distinct_words", "upper_words", "marked_words", "lone_symbols")
#: Characters of ordinary sentences; all other ASCII signs count as symbols.
_MARKS = b".,;:?'\"()-"
#: Tasks that add up the normal equations of all others; each sends one matrix to the driver.
LAST_TASKS = 16


def _byte_classes() -> np.ndarray:
    b = np.arange(256)
    marks = np.isin(b, np.frombuffer(_MARKS, np.uint8))
    upper, lower, digits = (b >= 65) & (b < 91), (b >= 97) & (b < 123), (b >= 48) & (b < 58)
    blanks = np.isin(b, [9, 10, 11, 12, 13, 32])
    symbols = (b < 128) & ~(marks | upper | lower | digits | blanks)
    return np.stack([upper, lower, digits, blanks, b == 10, b >= 128, marks, symbols])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the STATISTICS of its whole text, mostly shares of its bytes or words."""
    classes = _byte_classes()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8_texts(batch.column("text"))
            for first, last in pieces(ends, 2 << 20):
                begin = ends[first - 1] if first else 0
                block = Block(batch.column("doc_id")[first:last], np.ones(last - first, bool), ends[first:last] - begin,
                              data[begin:ends[last - 1]])
                yield pa.RecordBatch.from_arrays([block.doc_ids, *map(pa.array, statistics(block))],
                                                 ["doc_id", *STATISTICS])

    def statistics(block: Block) -> list[np.ndarray]:
        sizes = np.maximum(block.ends - block.starts, 1)
        counts = [np.cumsum(np.append(0, c[block.data])) for c in classes]
        shares = [(c[block.ends] - c[block.starts]) / sizes for c in counts]
        starts, ends, bounds = word_spans(block)
        n = np.diff(bounds)
        doc, words = np.repeat(np.arange(len(n)), n), np.maximum(n, 1)
        inside = [c[ends] - c[starts] for c in counts]
        letters = inside[0] + inside[1] + inside[5]
        hashes = span_hashes(rolling_sums(block.data, FOLDED_VALUES), starts, ends)
        distinct = [len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

        def share(of_words: np.ndarray) -> np.ndarray:
            return np.bincount(doc, of_words, len(n)) / words

        return [np.log10(sizes), *shares, share(ends - starts) / 10, share(ends - starts > 12),
                np.array(distinct) / words, share((inside[0] > 1) & (inside[1] == 0)), share(inside[7] > 0),
                share(letters + inside[2] == 0)]

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)))


class KernelRidge:
    """Ridge regression on random Fourier features of standardised statistics, calibrated to 0 to 1."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, features: int, width: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.directions = rng.normal(0, 1 / width, (len(mean), features))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.outputs, self.chances = np.zeros(1), np.ones(1)

    def features(self, batch: pa.RecordBatch) -> np.ndarray:
        x = np.stack([batch.column(s).to_numpy() for s in STATISTICS], 1)
        x = np.clip((x - self.mean) / self.scale, -5, 5)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def output(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.features(batch) @ self.weights

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.interp(self.output(batch), self.outputs, self.chances)

    def calibrate(self, outputs: np.ndarray, good: np.ndarray, n: np.ndarray) -> None:
        """Pool neighbouring outputs until the share of good documents never falls."""
        pools: list[list[float]] = []
        for x, g, k in zip(outputs, good, n, strict=True):
            pools.append([x * k, g, k])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
        sums = np.array(pools)
        self.outputs, self.chances = sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(rows: DataFrame, features: int = 192, width: float = 4.0, ridge: float = 1e-3) -> KernelRidge | None:
    """Learn from ``rows`` with the STATISTICS and ``quality`` (0 or 1); None without rows."""
    moments = rows.agg(F.count("*"), *[F.avg(s) for s in STATISTICS], *[F.stddev_pop(s) for s in STATISTICS]).first()
    if not moments[0]:
        return None
    mean, deviation = np.array(moments[1:], float).reshape(2, -1)
    model = KernelRidge(mean, np.maximum(deviation, 1e-3), features, width)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = model.features(batch)
            total += x.T @ np.column_stack([x, batch.column("quality").to_numpy()])
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1) * (features + 2))
        for batch in batches:
            for part in batch.column("sums"):
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = (rows.mapInArrow(sums, "sums binary").repartition(LAST_TASKS).mapInArrow(add, "sums binary").collect())
    total = sum(np.frombuffer(p[0]).reshape(features + 1, -1) for p in parts)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * moments[0] * np.eye(features + 1) / features, total[:, -1])

    def outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.round(np.clip(model.output(batch), -1, 2) * 1000).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("quality")], ["step", "quality"])

    # At most 3001 steps, whatever the number of rows.
    steps = (rows.mapInArrow(outputs, "step long, quality double").groupBy("step")
             .agg(F.sum("quality"), F.count("*")).orderBy("step").collect())
    model.calibrate(*np.array(steps, float).T / np.array([[1000], [1], [1]]))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``doc_id`` and ``score``, the probability (0 to 1) that a document's label would be good.

    ``labels`` has doc_id and quality (0 or 1); only documents for which
    ``learn`` (of doc_id) is true are learnt from.  A null text is empty and
    scored like any other; rows with a null label or id teach nothing; repeated
    rows are scored each; other columns are ignored.  Without any label every
    score is 1: nothing is known against a document.
    """
    measured = staged(document_statistics(docs), "statistics")
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).where("quality is not null")
    model = fit(staged((measured if learn is None else measured.where(learn)).join(known, "doc_id"), "labelled"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(batch) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
