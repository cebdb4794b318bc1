"""Finding benchmark questions in documents, also when their numbers and names were changed.

Texts become templates: numbers, names and units turn into typed placeholders,
punctuation and case go.  A capitalised word that opens a sentence may be a name
or not, so every text is read both ways.  Items of very few template words would
match too much that way; their own words are looked for instead.  Windows of template words are joined
by hash, and those of one stretch of the document are added up, also when words
were put in or left out between them.  The names must then map one to one between
question and document: in a question asked about other people they do, in chance
likeness they do not.  Numbers may coincide, so they decide nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.blocks import Block, pieces, utf8_texts
from bedcast.llm.storage import staged
from bedcast.llm.words import FOLDED_VALUES, MULTIPLIER, mix, rolling_sums, span_hashes, word_spans

#: Words that are units when they follow a number.
UNITS = ("mm cm m km in ft yd mi inch inches feet foot yards mile miles meter meters metre metres mg g kg lb lbs oz "
         "gram grams kilogram kilograms pound pounds ton tons ml l liter liters litre litres gallon gallons s sec min h "
         "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar "
         "dollars usd euro euros eur percent mph kmh kph c f degrees").split()
#: Words that are no names when they open a sentence.
OPENERS = ("a an the this that these those i he she it we you they his her its our your their my there here what who "
           "whom whose which where when why how is are was were do does did has have had can could will would shall "
           "should may might must if then so but and or as at by for from in into of off on over to under with without "
           "after before during while until since because although though each every all both some any many much most "
           "more no not one two three four five six seven eight nine ten first next last later now today tomorrow "
           "yesterday find calculate compute solve let suppose assume given write explain").split()
NUMBER, NAME, UNIT = 1, 2, 3
#: Ways to read a text: capitalised words that open a sentence are no names, are names, or all words stay as they are.
CLOSED, OPEN, VERBATIM = 0, 1, 2
#: The filter that spares most windows the join has this many bits, however large the benchmark is.
FILTER_BITS = 22
_LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_ENDERS = np.isin(np.arange(256), np.frombuffer(b".!?:\n", np.uint8))


class Template:
    """The template words of all texts in a block, in one of the readings, with what each placeholder stands for."""

    def __init__(self, block: Block, reading: int):
        sums = rolling_sums(block.data, FOLDED_VALUES)
        starts, ends, bounds = word_spans(block, ~_LETTERS)
        self.words, kind = span_hashes(sums, starts, ends), np.zeros(len(starts), np.int8)
        first_word = np.zeros(len(starts) + 1, bool)
        first_word[bounds] = True
        head, second = block.data[starts], block.data[np.minimum(starts + 1, ends - 1)]
        stops = np.cumsum(np.append(0, _ENDERS[block.data]))
        opens = first_word[:-1] | (stops[starts] > stops[np.append(0, ends[:-1])[:len(starts)]])
        no_name = opens & np.isin(self.words, _hashes(OPENERS)) if reading == OPEN else opens
        kind[(head >= 65) & (head < 91) & ((second >= 97) | (second >= 128)) & ~no_name] = NAME
        kind[(head >= 48) & (head < 58)] = NUMBER
        after_number = np.append(False, kind[:-1] == NUMBER)[:len(starts)] & ~first_word[:-1]
        kind[after_number & np.isin(self.words, _hashes(UNITS)) & (kind != NUMBER)] = UNIT
        if reading == VERBATIM:
            kind[:] = 0
        # "Mary Ann Smith" and "1,250.00" are one placeholder each.
        keep = (kind == 0) | (np.append(0, kind[:-1])[:len(starts)] != kind) | first_word[:-1]
        keep |= opens & (kind == NAME)
        self.starts = starts[keep]
        self.ends = ends[np.append(np.flatnonzero(keep)[1:], len(starts)) - 1] if len(starts) else ends
        self.bounds = np.append(0, np.cumsum(keep))[bounds]
        self.slot = kind[keep] > 0
        # The last two bits say what kind of placeholder it is.
        self.values = span_hashes(sums, self.starts, self.ends) & ~np.uint64(3) | kind[keep].astype(np.uint64)
        self.words = np.where(self.slot, kind[keep].astype(np.uint64), self.words[keep])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` template words within a text."""
        n = max(0, len(self.words) - size + 1)
        runs = np.full(n, size, np.uint64)
        for i in range(size):
            runs = (runs + self.words[i:i + n]) * MULTIPLIER
        at = np.arange(n)
        inside = np.searchsorted(self.bounds, at, "right") == np.searchsorted(self.bounds, at + size - 1, "right")
        return at[inside], mix(runs[inside])


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return span_hashes(rolling_sums(data, FOLDED_VALUES), ends - [len(w) for w in words], ends)


def _readings(texts: DataFrame, cut: Callable[[dict[int, Template]], Iterator[tuple[int, int, np.ndarray, np.ndarray]]],
              readings: Sequence[int]) -> DataFrame:
    """The windows that ``cut`` picks of ``texts`` (id, text): reading, size, first words and hashes."""
    slots = pa.list_(pa.int64())
    names = ("id", "reading", "size", "place", "n_words", "begin", "stop", "window", "slots")

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8_texts(batch.column("text"))
            for first, last in pieces(ends, 2 << 20):
                begin = ends[first - 1] if first else 0
                block = Block(batch.column("id")[first:last], np.ones(last - first, bool), ends[first:last] - begin,
                              data[begin:ends[last - 1]])
                templates = {reading: Template(block, reading) for reading in readings}
                for reading, size, at, hashes in cut(templates):
                    template = templates[reading]
                    text = np.searchsorted(template.bounds, at, "right") - 1
                    yield pa.RecordBatch.from_arrays([
                        block.doc_ids.take(pa.array(text)), pa.array(np.full(len(at), reading)),
                        pa.array(np.full(len(at), size)), pa.array(at - template.bounds[text]),
                        pa.array(np.diff(template.bounds)[text]), pa.array(template.starts[at] - block.starts[text]),
                        pa.array(template.ends[at + size - 1] - block.starts[text]), pa.array(hashes.view(np.int64)),
                        pa.array([template.values[a:a + size][template.slot[a:a + size]].view(np.int64)
                                  for a in at.tolist()], slots)], names)

    return texts.mapInArrow(windows, "id long, reading long, size long, place long, n_words long, begin long, stop long, "
                                     "window long, slots array<bigint>")


def _item_windows(items: DataFrame, window: int, shortest: int) -> DataFrame:
    """Windows of benchmark items: those of ``window`` template words, or the whole item if it has fewer.

    An item below ``shortest`` template words in either reading is also kept verbatim.
    """
    def cut(templates: dict[int, Template]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        n_words = {reading: np.diff(template.bounds) for reading, template in templates.items()}
        short = np.minimum(n_words[CLOSED], n_words[OPEN]) < shortest
        for reading, template in templates.items():
            wanted = np.where(short, n_words[VERBATIM], 0) if reading == VERBATIM else np.where(
                n_words[reading] >= shortest, np.minimum(n_words[reading], window), 0)
            for size in np.unique(wanted[wanted > 0]).tolist():
                at, hashes = template.windows(size)
                own = wanted[np.searchsorted(template.bounds, at, "right") - 1] == size
                yield reading, size, at[own], hashes[own]

    return _readings(items, cut, (CLOSED, OPEN, VERBATIM))


def _document_windows(texts: DataFrame, asked: list[tuple[int, int]], wanted: np.ndarray) -> DataFrame:
    """Windows of ``texts`` in the ``asked`` readings and sizes, those only whose hash is in the filter ``wanted``."""
    def cut(templates: dict[int, Template]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for reading, size in asked:
            at, hashes = templates[reading].windows(size)
            found = wanted[hashes >> np.uint64(64 - FILTER_BITS)]
            yield reading, size, at[found], hashes[found]

    return _readings(texts, cut, sorted({reading for reading, _ in asked}))


def _filter(items: DataFrame) -> np.ndarray:
    """Which leading bits the window hashes of ``items`` have: at most 2 ** FILTER_BITS, packed by Spark.

    A fuller filter spares less but loses nothing.
    """
    place = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    bitmaps = (items.select(place.alias("place")).groupBy(F.floor(F.col("place") / 32768).alias("part"))
               .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")))
    wanted = np.zeros((1 << FILTER_BITS) // 32768 * 4096, np.uint8)
    for part, bits in bitmaps.collect():
        wanted[part * 4096:(part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return np.unpackbits(wanted, bitorder="little").astype(bool)


def _passage(matches: list[dict], n_words: int, n_windows: int) -> tuple[float, bool, int, int]:
    """Coverage, verbatim, begin and stop of the stretch that has most of an item's windows.

    A stretch holds the matches whose shifts between item and document differ by
    less than half the item's length.  The commonest shift comes first; others add
    windows that are still missing, unless their names contradict those before.
    """
    stretches, half = defaultdict(lambda: defaultdict(list)), max(1, n_words // 2)
    for match in matches:
        shift = match["place"] - match["asked_place"]
        for stretch in (shift // half - 1, shift // half):
            stretches[stretch][shift].append(match)
    best = (0.0, False, 0, 0)
    for shifts in stretches.values():
        taken, places, pairs = {}, set(), set()
        for shift in sorted(shifts, key=lambda s: (-len(shifts[s]), s)):
            new = [m for m in shifts[shift] if m["asked_place"] not in taken and m["place"] not in places]
            more = pairs.union(*(zip(m["asked"], m["found"], strict=True) for m in new))
            names = [pair for pair in more if pair[0] & 3 == NAME]
            if new and max(Counter(side for pair in names for side in enumerate(pair)).values(), default=1) == 1:
                taken |= {m["asked_place"]: m for m in new}
                places |= {m["place"] for m in new}
                pairs = more
        if taken:
            best = max(best, (len(taken) / n_windows, all(a == b for a, b in pairs),
                              min(m["begin"] for m in taken.values()), max(m["stop"] for m in taken.values())))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, coverage: float = 0.5,
                 shortest: int = 4) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Columns: doc_id, item_id, coverage (share of the item's windows found in
    one stretch), verbatim (nothing in a placeholder was changed) and the first and
    last byte of the passage.  Items shorter than ``window`` template words are
    looked for as a whole, and those below ``shortest`` word for word, ignoring
    case and punctuation.  Null texts and items without words contain nothing and are
    contained in nothing; repeated rows count once; other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = staged(_item_windows(items, window, shortest), "item-windows")
    # Sizes up to the window, and the few lengths of short items.
    asked = sorted((row.reading, row.words) for row in items.select("reading", F.col("size").alias("words")).distinct().collect())
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    found = _document_windows(texts, asked, _filter(items)).alias("d").join(items.alias("i"), ["window", "size", "reading"])
    match = F.struct("d.place", F.col("i.place").alias("asked_place"), "d.begin", "d.stop",
                     F.col("i.slots").alias("asked"), F.col("d.slots").alias("found"))
    found = (found.groupBy(F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), "reading")
             .agg(F.first("i.n_words").alias("n_words"), F.first(F.col("i.n_words") - F.col("size") + 1).alias("n_windows"),
                  F.collect_set(match).alias("matches"))
             .where(F.size(F.array_distinct("matches.asked_place")) >= coverage * F.col("n_windows")))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["doc_id"], r["item_id"], *_passage(r["matches"], r["n_words"], r["n_windows"]))
                    for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    names = ["doc_id", "item_id", "coverage", "verbatim", "begin", "stop"]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.bool_(), pa.int64(), pa.int64()]
    passages = found.mapInArrow(judge, "doc_id long, item_id long, coverage double, verbatim boolean, begin long, stop long")
    return (passages.where(F.col("coverage") >= coverage)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(*names[2:])).alias("best"))
            .select("doc_id", "item_id", "best.*"))
