"""Dropping lines that many documents share but for a few fields, with a tree of line templates.

As in log parsing, a line is led down a tree: by its number of tokens (what
single spaces part), then by up to three leading tokens, where tokens with
digits count as one variable.  A leaf holds many templates.  Each line is a
template itself, and it belongs to those that keep its tokens that are commonest
in the leaf and leave the others variable.

Copies of whole documents share all their lines too.  A template is boilerplate
only if it stands in texts that mostly consist of other lines, and if what lies
outside the run of recurring lines differs, so copies are left whole for
document deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcast.llm.storage import staged

#: Leading tokens that lead down the tree.
DEPTH = 3
#: At most so many texts can each hold more than their share of the rows; their list is sent to all tasks.
MOST_COPIED = 1000


def _leaf(line: Column) -> Column:
    """The leaf a line falls into; null for blank lines."""
    line = F.trim(line)
    size = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    lead = F.regexp_replace(F.substring_index(line, " ", DEPTH), r"[^\s\d]*+\d\S*", "<*>")
    return F.when(F.length(F.regexp_replace(line, r"^\s+", "")) > 0, F.xxhash64(size, lead))


def _templates(members: DataFrame, min_docs: int, agreement: float) -> DataFrame:
    """``line_hash`` and ``template`` for all templates that each line of ``members`` belongs to."""
    tokens = (members.select("leaf", "line_hash", "n", F.size("tokens").alias("size"),
                             F.posexplode("tokens").alias("position", "token"))
              .where(~F.col("token").rlike(r"\d")))
    common = (tokens.groupBy("leaf", "position", "token").agg(F.sum("n").alias("often"))
              .where(F.col("often") >= min_docs))
    # The hash of the k commonest tokens follows from that of k - 1, so long lines cost no more per token.
    commonest = Window.partitionBy("leaf", "line_hash").orderBy(F.desc("often"), F.desc("position"))
    kept = (tokens.join(common, ["leaf", "position", "token"])
            .withColumn("kept", F.row_number().over(commonest))
            .withColumn("hash", F.bit_xor(F.xxhash64("position", "token")).over(
                commonest.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where(F.col("kept") >= F.ceil(F.col("size") * agreement)))
    return (kept.select("line_hash", F.xxhash64("leaf", "kept", "hash").alias("template"))
            .unionByName(members.select("line_hash", F.col("line_hash").alias("template"))))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, agreement: float = 0.6) -> DataFrame:
    """``docs`` with every boilerplate line removed from ``text``, and ``n_lines`` and ``n_dropped``.

    A template is dropped if it occurs in at least ``min_docs`` different texts
    with surroundings, and in different ones in at least half of them.
    Surroundings are the nearest lines that do not recur; a text that mostly
    consists of recurring lines has none.  ``agreement`` is the share of positions in which
    a line has to agree with its template.  Blank lines stay.  Null texts stay
    null and have no lines; rows with null or repeated ids are treated like
    others; all other columns are kept, except earlier ones named n_lines or
    n_dropped.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    split = F.split("text", "\n")
    # Equal texts lose the same lines, so a text's hash is all that identifies it.
    own = F.transform(split, lambda line: F.struct(_leaf(line).alias("leaf"), F.xxhash64(F.trim(line)).alias("line_hash"),
                                                   F.octet_length(line).alias("bytes")))
    lines = (texts.where("text is not null").select(F.xxhash64("text").alias("text_hash"), own.alias("own"))
             .groupBy("text_hash").agg(F.first("own").alias("own"))
             .select("text_hash", F.posexplode("own").alias("at", "line")).select("text_hash", "at", "line.*"))
    lines = staged(lines.where("leaf is not null"), "lines")

    leaves = lines.groupBy("leaf").agg(F.count_distinct("text_hash").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    members = (texts.select(F.explode(split).alias("line")).withColumn("leaf", _leaf(F.col("line")))
               .join(staged(leaves.select("leaf"), "leaves"), "leaf")
               .groupBy("leaf", F.trim("line").alias("line")).agg(F.count("*").alias("n"))
               .select("leaf", "n", F.xxhash64("line").alias("line_hash"), F.split("line", " ").alias("tokens")))
    templates = staged(_templates(staged(members, "leaf-lines"), min_docs, agreement), "templates")
    recurring = (lines.select("text_hash", "line_hash").join(templates, "line_hash").groupBy("template")
                 .agg(F.count_distinct("text_hash").alias("n_docs")).where(F.col("n_docs") >= min_docs))
    templates = staged(templates.join(recurring.select("template"), "template"), "recurring-templates")

    marked = (lines.join(templates.select("line_hash", F.lit(True).alias("recurs")).distinct(), "line_hash", "left")
              .withColumn("single", F.when(F.col("recurs").isNull(), F.col("line_hash"))))
    text = Window.partitionBy("text_hash")
    before, after = (F.coalesce(F.last("single", ignorenulls=True).over(text.orderBy(order)), F.lit(0))
                     for order in (F.asc("at"), F.desc("at")))
    mostly_own = 2 * F.sum(F.when(F.col("recurs"), F.col("bytes")).otherwise(0)).over(text) <= F.sum("bytes").over(text)
    marked = staged(marked.withColumn("around", F.when(mostly_own, F.xxhash64(before, after))).where("recurs")
                    .select("text_hash", "at", "line_hash", "around"), "recurring-lines")
    boilerplate = (marked.where("around is not null").join(templates, "line_hash").groupBy("template")
                   .agg(F.count_distinct("text_hash").alias("n_docs"), F.count_distinct("around").alias("n_around"))
                   .where((F.col("n_docs") >= min_docs) & (2 * F.col("n_around") >= F.col("n_docs"))))
    dropped = (marked.join(templates.join(boilerplate.select("template"), "template").select("line_hash").distinct(),
                           "line_hash")
               .groupBy("text_hash").agg(F.collect_set("at").alias("dropped")))

    others = [F.col(f"doc.`{c}`") if c != "text" else F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n"))
              .alias("text") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # Copies of a text that holds more than a thousandth of the rows are dealt over several tasks.
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    share = F.floor(F.count("*") * MOST_COPIED / docs.select(F.count("*")).scalar())
    copied = docs.groupBy(text_hash).agg(share.alias("parts")).where("parts > 1")
    copied = F.broadcast(staged(copied, "much-copied-texts"))
    dropped = (dropped.join(copied, "text_hash", "left")
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts"))
    labels = [F.col(f"doc.`{c}`") for c, kind in docs.dtypes if kind in ("bigint", "int", "string") and c != "text"]
    return (docs.select(F.struct("*").alias("doc"), text_hash).join(copied, "text_hash", "left")
            .withColumn("part", F.pmod(F.xxhash64(F.lit(0), *labels), F.coalesce("parts", F.lit(1))))
            .join(dropped, ["text_hash", "part"], "left")
            .select(*others, F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(0)).alias("n_lines"),
                    F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped")))
