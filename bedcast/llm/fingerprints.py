"""I-Match fingerprints: documents known by the terms that neither everyone nor hardly anyone uses.

A term belongs to the lexicon if its share of documents lies in a band.  A
document's distinct terms of the lexicon are hashed as a whole, and again over
random subsets of the lexicon from several families.  Within a family each subset
is a quarter of the one before; a document is known by all its terms in the
smallest subset that has any.  So texts of any length keep a share of their
hashes when a part of them is edited: a hash holds if the edit touches none of
the subset's terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcast.llm.order import numbered
from bedcast.llm.storage import staged

FAMILIES = 10
#: Sizes of a family's subsets, in 4096ths of the lexicon.
SUBSETS = (2048, 512, 128, 32, 8, 2)
#: Neighbouring ids that are read together when a text is compared with the next one.
NEIGHBOURS = 256
#: A lexicon of up to so many terms is sent to every task; a larger one is joined by shuffling.
BROADCAST_TERMS = 2_000_000
#: Stands in every document, so that one without terms of the lexicon is not lost.
_ANY = 0


def terms_of(text: Column) -> Column:
    """Hashes of the distinct lower-case terms of a text."""
    words = F.split(F.lower(text), r"\s+")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(texts: DataFrame, rarest: float = 0.002, commonest: float = 0.2) -> DataFrame:
    """Each term whose share of all documents lies between two bounds, its ``code`` and the subsets it is in.

    A document has no more terms than words, so the lexicon has at most the mean
    number of distinct words divided by ``rarest`` terms, however many documents
    there are.  One more row stands in every document.
    """
    n_docs = texts.count()
    terms = (texts.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").count()
             .where(F.col("count").between(rarest * n_docs, commonest * n_docs) & (F.col("term") != _ANY)))
    subsets = F.lit(0).cast("long")
    for family in range(FAMILIES):
        place = F.pmod(F.xxhash64("term", F.lit(family)), F.lit(4096))
        for number, size in enumerate(SUBSETS):
            bit = 1 << (family * len(SUBSETS) + number)
            subsets = subsets.bitwiseOR(F.when(place < size, F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
    every = texts.sparkSession.range(1).select(F.lit(_ANY).cast("long"), F.lit(None).cast("long"), F.lit(0).cast("long"))
    return terms.select("term", F.xxhash64("term").alias("code"), subsets.alias("subsets")).union(every)


def fingerprints(texts: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``hashes`` (over the whole lexicon, then for each family) of every row's ``text``.

    ``keys`` tell the rows apart.  Equal texts have equal hashes.  A text without
    any term of the lexicon is hashed as it is, so it is like its copies only.
    If the rows are partitioned by some of ``keys``, only the lexicon moves.
    """
    # Whatever is selected beside explode() is worked out for every term; so the whole text is dealt with before.
    found = (texts.select(*keys, F.xxhash64(F.lower("text")).alias("plain"),
                          F.array_append(terms_of(F.col("text")), F.lit(_ANY).cast("long")).alias("terms"))
             .select(*keys, "plain", F.explode("terms").alias("term")).join(terms, "term"))
    # Exclusive or puts the terms' codes together alike in any order, as if they had been sorted first.
    bits = range(FAMILIES * len(SUBSETS))
    grouped = found.groupBy(*keys, "plain").agg(F.bit_xor("code").alias("whole"), *[
        F.bit_xor(F.when(F.col("subsets").bitwiseAND(F.lit(1 << bit).cast("long")) != 0, F.col("code"))).alias(f"subset_{bit}")
        for bit in bits])

    def smallest(family: int) -> Column:
        own = [(n, F.col(f"subset_{family * len(SUBSETS) + n}")) for n in reversed(range(len(SUBSETS)))]
        return F.coalesce(*[F.when(codes.isNotNull(), F.xxhash64(F.lit(n), codes)) for n, codes in own], F.col("whole"))

    hashes = F.array("whole", *map(smallest, range(FAMILIES)))
    return grouped.select(*keys, F.when(F.col("whole").isNotNull(), hashes)
                          .otherwise(F.array_repeat("plain", FAMILIES + 1)).alias("hashes"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits of each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of their hashes in which two fingerprints agree, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def with_next_text(texts: DataFrame) -> DataFrame:
    """``texts`` with ``following``, the text with the next smaller doc_id; after the last comes the first.

    Also returns ``group`` and ``place``, which tell the rows apart and by whose
    first the result is partitioned.  The texts are shuffled once.
    """
    near = (texts.withColumn("group", F.coalesce(F.floor(F.col("doc_id") / NEIGHBOURS), F.lit(-(1 << 62))))
            .repartition("group"))
    order = Window.partitionBy("group").orderBy(F.desc_nulls_last("doc_id"), "text")
    near = near.withColumns({"place": F.row_number().over(order), "following": F.lead("text").over(order)})
    # A group's last text is followed by the first of the next group.
    firsts = near.where("place = 1").select("group", F.col("text").alias("first_text"))
    groups = numbered(texts.select(F.coalesce(F.floor(F.col("doc_id") / NEIGHBOURS), F.lit(-(1 << 62))).alias("group"))
                      .distinct(), F.desc("group"))
    n_groups = max(groups.count(), 1)
    previous = groups.select(F.pmod(F.col("position") - 1, F.lit(n_groups)).alias("position"),
                             F.col("group").alias("next_group"))
    bridge = (groups.join(previous, "position").select("group", "next_group")
              .join(firsts.withColumnRenamed("group", "next_group"), "next_group").select("group", "first_text"))
    return (near.join(bridge, "group", "left")
            .withColumn("following", F.coalesce("following", "first_text")).drop("first_text"))


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How fingerprints hold when the last third of each text is replaced by the start of the next one.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited and to the next text).
    Null texts are empty.  A null doc_id comes after all others, rows with equal
    ids are ordered by text, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("following", F.lit(1), cut))
    rows = with_next_text(texts).select("group", "place", "doc_id", n_chars.cast("long").alias("n_chars"),
                                        F.sha2(edited, 256).alias("edited_sha256"),
                                        F.array("text", edited, "following").alias("versions"))
    keys = ["group", "place", "doc_id", "n_chars", "edited_sha256"]
    versions = rows.select(*keys, F.posexplode("versions").alias("version", "text"))
    terms = staged(lexicon(texts), "lexicon")
    found = fingerprints(versions, F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms, [*keys, "version"])
    own, changed, following = (F.first(F.when(F.col("version") == v, F.col("hashes")), True) for v in range(3))
    return (found.groupBy(*keys).agg(own.alias("own"), changed.alias("changed"), following.alias("following"))
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next")))
