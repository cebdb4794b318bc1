"""Removing passages that an earlier document already has, by prefix-free parsing.

Local minima of a rolling hash cut every text into phrases.  A phrase reaches
far enough that each string of ``length`` bytes lies in exactly one, and equal
strings lie in phrases with an equal trigger, so repeated text parses into
repeated phrases.  The dictionary of distinct phrases is compared first; only
phrases that share a trigger but differ (where a repeat begins, ends or was
edited) have their suffixes compared, each by its first ``length`` bytes.
Suffixes are ordered by the hash of those bytes: equal ones become neighbours,
which is all that is needed from the order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.blocks import Block, answers, ask, bucket_bits, text_blocks
from bedcast.llm.storage import staged
from bedcast.llm.words import BYTE_VALUES, mix, rolling_sums, span_hashes

_LAST = np.uint64((1 << 64) - 1)


class Parse:
    """The phrases of a block: where their strings start (first to last), and the dictionary they form.

    ``entry`` gives each phrase's place in the dictionary, whose entries have a
    trigger, a content hash and the smallest document id, sorted in that order.
    """

    def __init__(self, block: Block, length: int):
        n, seed = len(block.data), length // 2
        self.sums = rolling_sums(block.data, BYTE_VALUES)
        ids = block.doc_ids.to_numpy(zero_copy_only=False)
        known = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        # As unsigned numbers in the same order; a missing id comes after all others.
        order = np.where(known, np.where(known, ids, 0).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63), _LAST)
        empty = np.zeros(0, np.int64)
        starts = np.concatenate([empty, *(np.arange(a, b - length + 1) for a, b in
                                          zip(block.starts.tolist(), block.ends.tolist(), strict=True)
                                          if b - a >= length)])
        if not len(starts):
            self.first = self.last = self.entry = empty
            self.doc = self.triggers = self.contents = self.earliest = np.zeros(0, np.uint64)
            return
        at = np.arange(n - seed + 1)
        hashes = span_hashes(self.sums, at, at + seed)
        lowest = (hashes >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
        width, reach = length - seed + 1, 1
        while 2 * reach <= width:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        if reach < width:
            lowest = np.minimum(lowest[:len(lowest) - (width - reach)], lowest[width - reach:])
        trigger = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begin = np.flatnonzero(np.diff(trigger, prepend=-1))
        self.first, self.last = starts[begin], starts[np.append(begin[1:], len(starts)) - 1]
        self.doc = order[np.searchsorted(block.ends, self.first, "right")]
        # Triggers are small numbers, being minima; mixed again, they spread evenly over the buckets.
        triggers = mix(hashes[trigger[begin]])
        contents = span_hashes(self.sums, self.first, self.last + length)
        by = np.lexsort((self.doc, contents, triggers))
        new = (np.diff(triggers[by], prepend=~triggers[by[:1]]) != 0) | (
            np.diff(contents[by], prepend=~contents[by[:1]]) != 0)
        self.entry = np.empty(len(by), np.int64)
        self.entry[by] = np.cumsum(new) - 1
        heads = by[new]
        self.triggers, self.contents, self.earliest = triggers[heads], contents[heads], self.doc[heads]

    def unsettled(self, flags: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all strings that have to be compared one by one, and their phrase's document."""
        picked = (flags[self.entry] == 2) & (self.doc == self.earliest[self.entry])
        sizes = self.last[picked] - self.first[picked] + 1
        shift = np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.arange(sizes.sum()) - shift + np.repeat(self.first[picked], sizes), np.repeat(self.doc[picked], sizes)


def _compare_phrases(triggers: np.ndarray, contents: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """1: the phrase is in an earlier document; 2: it isn't, but another phrase has its trigger; else 0."""
    by = np.lexsort((docs, contents, triggers))
    key, content, doc = triggers[by], contents[by], docs[by]
    new_key = np.diff(key, prepend=~key[:1]) != 0
    new = new_key | (np.diff(content, prepend=~content[:1]) != 0)
    earliest = doc[new][np.cumsum(new) - 1]
    group = np.cumsum(new_key) - 1
    several = np.bincount(group, weights=new)[group] > 1
    out = np.empty(len(by), np.uint8)
    out[by] = np.where(doc > earliest, 1, np.where(several, 2, 0))
    return out


def _in_earlier(strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same string."""
    by = np.lexsort((docs, strings))
    new = np.diff(strings[by], prepend=~strings[by[:1]]) != 0
    out = np.empty(len(by), np.uint8)
    out[by] = docs[by] > docs[by][new][np.cumsum(new) - 1]
    return out


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes.

    Removed is every byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller doc_id.  Texts are UTF-8 and judged as
    given; a null text is empty; a cut may fall inside a character.  A null
    doc_id is larger than all others; rows that repeat a doc_id are never
    compared with each other.  Other columns are ignored.
    """
    def phrases(block: Block) -> tuple[np.ndarray, ...]:
        parse = Parse(block, length)
        return parse.triggers, parse.contents, parse.earliest

    def suffixes(block: Block, replies: pa.Table) -> tuple[np.ndarray, ...]:
        parse = Parse(block, length)
        starts, doc = parse.unsettled(answers(replies), length)
        strings = span_hashes(parse.sums, starts, starts + length)
        by = np.lexsort((doc, strings))
        by = by[np.diff(strings[by], prepend=~strings[by[:1]]) != 0]
        return strings[by], doc[by]

    def cut(rows: pa.Table, replies: pa.Table) -> pa.Table:
        late = replies.column("late")
        first, second = replies.filter(pa.compute.invert(late)), replies.filter(late)
        out = [pa.table({"doc_id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()),
                         "removed": pa.array([], span), "kept": pa.array([], pa.binary())})]
        for row in range(rows.num_rows):
            block = Block.from_row(rows, row)
            parse = Parse(block, length)
            change = np.zeros(len(block.data) + 1, np.int64)
            if len(parse.first):
                flags = answers(first)
                whole = (flags[parse.entry] == 1) | (parse.doc > parse.earliest[parse.entry])
                np.add.at(change, parse.first[whole], 1)
                np.add.at(change, parse.last[whole] + length, -1)
                starts, doc = parse.unsettled(flags, length)
                if len(starts):
                    strings = span_hashes(parse.sums, starts, starts + length)
                    by = np.lexsort((doc, strings))
                    new = np.diff(strings[by], prepend=~strings[by[:1]]) != 0
                    group = np.cumsum(new) - 1
                    repeated = np.empty(len(by), bool)
                    repeated[by] = (answers(second)[group] == 1) | (doc[by] > doc[by][new][group])
                    np.add.at(change, starts[repeated], 1)
                    np.add.at(change, starts[repeated] + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans, kept = [], []
            for a, b in zip(block.starts.tolist(), block.ends.tolist(), strict=True):
                own = gone[a:b]
                edges = np.flatnonzero(np.diff(own.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
                spans.append([{"start": x, "end": y} for x, y in edges.tolist()])
                kept.append(block.data[a:b][~own].tobytes() if len(edges) else block.data[a:b].tobytes())
            out.append(pa.table({"doc_id": block.doc_ids, "n_bytes": pa.array(block.ends - block.starts, pa.int64()),
                                 "removed": pa.array(spans, span), "kept": pa.array(kept, pa.binary())}))
        return pa.concat_tables(out)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    blocks = staged(text_blocks(docs), "blocks")
    bits = bucket_bits(blocks, 0.08)
    settled = staged(ask(blocks, phrases, _compare_phrases, bits, (5, 8, 8)), "phrase-answers")
    compared = ask(blocks, suffixes, _in_earlier, bits, (8, 8), known=settled)
    replies = (settled.withColumn("late", F.lit(False))
               .unionByName(staged(compared, "suffix-answers").withColumn("late", F.lit(True))))
    return (blocks.groupBy("block").cogroup(replies.groupBy("block"))
            .applyInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, "
                               "kept binary"))
