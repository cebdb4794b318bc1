"""Jobs over the landed text tables: documents, labels, benchmark, conversations and pages.

Each takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.llm.backoff_model import log_probabilities
from bedcast.llm.centroids import cluster_vectors
from bedcast.llm.chat_repair import repair
from bedcast.llm.decontaminate import contaminated
from bedcast.llm.fingerprints import edit_robustness
from bedcast.llm.jaccard_join import near_duplicates
from bedcast.llm.line_templates import drop_recurring_lines
from bedcast.llm.packing import pack
from bedcast.llm.quality import quality_scores
from bedcast.llm.repeated_passages import remove_repeated_passages
from bedcast.llm.storage import staged
from bedcast.llm.token_files import read_tokens, write_tokens
from bedcast.llm.url_rules import judge_pages
from bedcast.llm.vector_codes import encode
from bedcast.session import checkpoint_dir

#: A document is kept if it is good with at least this probability.
GOOD = 0.7
ALLOWED = ("example.net/en/", "org/fr/")
BLOCKED = ("net/", "example.com/de/")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; by default the one that sequences are packed for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in one of ``folds`` parts of the corpus; one without id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def fingerprint_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how far they hold when a third of the text changes."""
    return edit_robustness(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other names and numbers."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    scores = log_probabilities(table(spark, folder, "documents"), ~in_fold(5, 1))
    return scores.select("doc_id", in_fold(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(table(spark, folder, "documents"))


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    found = remove_repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with legal turns, rendered for training."""
    return repair(table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    scores = quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), ~in_fold(4, 2))
    return scores.select("doc_id", in_fold(4, 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return (pack(table(spark, folder, "documents"), tokenizer_file())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its address."""
    return judge_pages(table(spark, folder, "pages"), ALLOWED, BLOCKED)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster, and how close the clusters are."""
    members, clusters = cluster_vectors(table(spark, folder, "embeddings"))
    # One row for each cluster.
    clusters = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return (members.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in four bytes, and what is lost by that, also for each label."""
    found, books = encode(table(spark, folder, "embeddings"), keep=("label",))
    found = staged(found, "vector-codes")
    components = ",".join(str(x) for book in books for x in book.ravel().tolist())
    # Read back from files, sums of few labels are broadcast and those of many are not.
    of_label = staged(found.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").alias("sums")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (found.join(of_label, F.col("sums.label").eqNullSafe(found.label))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256")))


def compressed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the compressed token files, as read back from them."""
    path = f"{checkpoint_dir(spark)}/llm/token-files-{uuid.uuid4().hex}"
    write_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
