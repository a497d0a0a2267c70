"""From raw documents to a training mix, in five stages.

Low-quality texts go first, as that is cheapest. Then exact copies, near
copies and documents with benchmark passages are removed. The rest is mixed by source.
Every stage takes and returns a table with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.contamination import drop_contaminated
from tradelens.llm.exact_duplicates import drop_exact_duplicates
from tradelens.llm.mixing import mix_by_weight
from tradelens.llm.near_duplicates import drop_near_duplicates
from tradelens.llm.quality import fit_quality, keep_good_quality
from tradelens.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_quality(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs, size=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: one row for each time a document is used."""
    return mix_by_weight(docs)


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
