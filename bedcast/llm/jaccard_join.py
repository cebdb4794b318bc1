"""Near-duplicate documents: an exact Jaccard join on word shingles.

If two sets are similar enough, then under *every* order of all shingles their
first few elements (a prefix whose length follows from the threshold) have one
in common.  A pair is compared in full only if it passes this test under three
orders: rare shingles first, ascending hash, and descending hash.

Three facts keep groups of many similar documents from growing into all pairs:
equal sets are one node; documents that share a shingle are first linked with
the most typical document among them; and only pairs that are then still in
different components, and whose sizes and unshared shingles allow the
similarity, are looked at.  No link between different components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.blocks import Block, answers, ask, bucket_bits, text_blocks
from bedcast.llm.components import label_components
from bedcast.llm.storage import staged
from bedcast.llm.words import mix, shingle_sets


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their shared shingles are at least ``percent`` % of
    all their shingles; ``component_id`` is the smallest doc_id reachable by
    links.  Null and blank texts have no shingles and link with nothing.  Rows
    with a null doc_id are compared like others but never name a component;
    rows that repeat a doc_id stay separate rows.  Other columns are ignored.
    """
    blocks = staged(text_blocks(docs), "blocks")
    sets = staged(_shared_sets(blocks, shingle_words, percent), "shingle-sets")
    nodes = (sets.where("shared is not null").groupBy("node")
             .agg(*[F.first(c).alias(c) for c in ("n_shingles", "shared", "rare", "weight")]))
    nodes = staged(nodes, "shingle-nodes")

    prefixes = nodes.select("node", "n_shingles", F.size("shared").alias("n_shared"), "weight",
                            F.size("rare").alias("n_rare"), F.posexplode("rare").alias("at", "shingle"))
    groups = (prefixes.groupBy("shingle")
              .agg(F.count("*").alias("n_nodes"), F.max(F.struct("weight", "node")).alias("typical"))
              .where("n_nodes > 1"))
    met = staged(prefixes.join(groups, "shingle"), "shingle-prefixes")
    stars = met.select("node", F.col("typical.node").alias("other")).where("node <> other").distinct()
    links = staged(_verified(stars, nodes, percent), "links")
    labels = label_components(links)

    def shared_at_least(n, other):
        return F.ceil((n + other) * percent / (100 + percent))

    # A node shares no more with another than all its shingles that occur elsewhere, in prefixes or not; and
    # the first shingle that two nodes share comes the earlier in both, the more they have to share.
    bounds = (met.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("n_shared").alias("n_shared"))
              .withColumn("largest", F.floor(F.col("n_shared") * (100 + percent) / percent) - F.col("n"))
              .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    place = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1 - F.col("n_rare") + F.col("at")
    open_groups = met.select("shingle", "node", place.alias("place")).join(bounds, "node")
    for _ in range(3):
        smallest = (open_groups.groupBy("shingle")
                    .agg(F.min("n").alias("smallest"), F.min("label").alias("low"), F.max("label").alias("high"))
                    .where("low <> high"))
        open_groups = (open_groups.join(smallest, "shingle").where("largest >= smallest")
                       .where(F.col("place") <= F.col("n") - shared_at_least(F.col("n"), F.col("smallest")))
                       .drop("smallest", "low", "high"))
    open_groups = staged(open_groups, "open-groups")
    a, b = open_groups.alias("a"), open_groups.alias("b")
    least = shared_at_least(F.col("a.n"), F.col("b.n"))
    rest = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") < F.col("b.label"))
                   & (F.col("a.n") <= F.col("b.largest")) & (F.col("b.n") <= F.col("a.largest"))
                   & (F.col("a.place") <= F.col("a.n") - least) & (F.col("b.place") <= F.col("b.n") - least))
            .select(F.col("a.node").alias("node"), F.col("b.node").alias("other")).distinct())
    links = links.unionByName(staged(_verified(rest, nodes, percent), "late-links"))

    members = (sets.select("doc_id", "n_shingles", "node", F.col("shared").isNotNull().alias("linkable"))
               .join(label_components(links), "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    first = members.where("linkable").groupBy("label").agg(F.min("doc_id").alias("first_id"))
    return (members.join(first, (members.label == first.label) & members.linkable, "left")
            .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")))


def _shared_sets(blocks: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each document's set size and, where enough of it occurs elsewhere to allow a link, those shingles.

    ``shared`` is sorted by hash; ``rare`` is the prefix under the order by frequency.
    """
    def question(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(shingle_sets(block, shingle_words)[0], return_counts=True)
        return keys, np.minimum(counts, 255).astype(np.uint64)

    def frequency(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """1 for a shingle of one document, then steps of a quarter of a doubling."""
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        out = np.empty(len(keys))
        out[order] = np.repeat(1 + np.ceil(4 * np.log2(totals)), np.diff(first, append=len(keys)))
        return np.minimum(out, 255)

    def sets(rows: pa.Table, replies: pa.Table) -> pa.Table:
        out = {"doc_id": [], "n_shingles": [], "node": [], "weight": [], "shared": [], "rare": []}
        for row in range(rows.num_rows):
            block = Block.from_row(rows.combine_chunks(), row)
            shingles, starts = shingle_sets(block, shingle_words)
            known = np.unique(shingles)
            seen = answers(replies)[np.searchsorted(known, shingles)]
            for i, (begin, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
                n, own, often = end - begin, shingles[begin:end], seen[begin:end]
                elsewhere = often > 1
                linkable = n > 0 and 100 * int(elsewhere.sum()) >= percent * n
                prefix = n - -(-percent * n // 100) + 1
                order = np.lexsort((own, often))[:prefix] if linkable else []
                out["doc_id"].append(block.doc_ids[i].as_py())
                out["n_shingles"].append(n)
                out["node"].append(int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(n)]))
                                       .astype(np.int64)[0]))
                out["weight"].append(float(often.mean()) if n else 0.0)
                out["shared"].append(own[elsewhere].view(np.int64) if linkable else None)
                out["rare"].append(own[order][often[order] > 1].view(np.int64) if linkable else None)
        longs = pa.list_(pa.int64())
        return pa.table({k: pa.array(v, t) for (k, v), t in zip(
            out.items(), (pa.int64(), pa.int64(), pa.int64(), pa.float64(), longs, longs), strict=True)})

    replies = ask(blocks, question, frequency, bucket_bits(blocks, 0.16), (4, 1))
    return (blocks.groupBy("block").cogroup(replies.groupBy("block"))
            .applyInArrow(sets, "doc_id long, n_shingles long, node long, weight double, "
                                "shared array<bigint>, rare array<bigint>"))


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar; both hash orders are tried before the sets are intersected."""
    def side(name: str, prefix: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"{prefix}_n"),
                            F.col("shared").alias(f"{prefix}_set"))

    def prefix(side: str, descending: bool):
        n, items = F.col(f"{side}_n"), F.col(f"{side}_set")
        length = F.least(n - F.ceil(n * percent / 100) + 1, F.size(items))
        return F.slice(items, F.size(items) - length + 1 if descending else F.lit(1), length)

    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("node", "a"), "node").join(side("other", "b"), "other")
            .where((F.size("a_set") * (100 + percent) >= percent * (F.col("a_n") + F.col("b_n")))
                   & (F.size("b_set") * (100 + percent) >= percent * (F.col("a_n") + F.col("b_n"))))
            .where(F.arrays_overlap(prefix("a", False), prefix("b", False)))
            .where(F.arrays_overlap(prefix("a", True), prefix("b", True)))
            .where(both * (100 + percent) >= percent * (F.col("a_n") + F.col("b_n")))
            .select("node", "other"))
