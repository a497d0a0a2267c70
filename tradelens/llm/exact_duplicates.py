"""Exact duplicates by a tree-merge of digest runs.

Every input partition holds a run of text digests. The runs merge in rounds:
``fan_in`` neighbouring runs become one, which keeps for each digest the
smallest document id and the number of rows. Each round is an aggregation on
(digest, run), so a digest that a third of all rows share is spread over as
many tasks as it has runs, and no task ever holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

RUNS = 4096


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " ")


def merge_digest_runs(digests: DataFrame, fan_in: int = 64) -> DataFrame:
    """One row per digest: ``keep_id`` (smallest doc_id, ignoring nulls) and ``group_size``.

    ``digests`` has doc_id, digest and n_chars. Texts are equal only if both
    their SHA-256 and their length agree, which every round verifies anew.
    """
    runs = digests.select(
        "digest", "n_chars", (F.spark_partition_id() % RUNS).alias("run"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    left = RUNS
    while left > 1:
        left = -(-left // fan_in)
        runs = runs.groupBy("digest", "n_chars", F.floor(F.col("run") / fan_in).cast("int").alias("run")).agg(
            F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
    return runs.drop("run")


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; a null text counts as empty. Of equal
    texts the smallest doc_id stays. Rows without an id stay only when no
    row with the same text has one, and repeated rows with the staying id all
    count as that document. An empty table gives an empty result; further
    columns are ignored.
    """
    text = normalised(F.col("text"))
    digests = stored(
        docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.length(text).alias("n_chars")), "digests"
    )
    groups = merge_digest_runs(digests).where("group_size > 1")
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, ["digest", "n_chars"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without further copies of a text, all columns kept; rules as in :func:`mark_exact_duplicates`.

    Of rows that repeat both the staying id and the text, one stays.
    """
    text = normalised(F.col("text"))
    keyed = docs.select(F.struct("*").alias("doc"), F.unhex(F.sha2(text, 256)).alias("digest"), F.length(text).alias("n_chars"))
    copied = merge_digest_runs(keyed.select("doc.doc_id", "digest", "n_chars")).where("group_size > 1")
    joined = keyed.join(copied, ["digest", "n_chars"], "left")
    alone = joined.where(F.col("group_size").isNull())
    first = joined.where(F.col("group_size").isNotNull() & F.col("doc.doc_id").eqNullSafe(F.col("keep_id")))
    return alone.select("doc.*").unionByName(first.dropDuplicates(["digest", "n_chars"]).select("doc.*"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return mark_exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
