"""Clean a document corpus step by step and pack it into training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
their columns unchanged; the last one returns packed pieces. ``run`` writes every
stage's result to the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import decontaminate, host_rules, importance, jobs, simhash
from creditlens.llm.tables import stored
from creditlens.session import job


def _without(docs: DataFrame, rejected: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents whose ids are in the one column of ``rejected``."""
    ids = stored(rejected.toDF("rejected_id").distinct(), "rejected")
    return docs.join(ids, docs[id_column] == ids["rejected_id"], "left_anti")


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents drawn by importance resampling towards good, non-toxic text."""
    return importance.select_documents(docs, jobs.quality_model(spark, data_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    return _without(docs, host_rules.quality_verdicts(docs).where("not kept").select("doc_id"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, the first with the smallest id, of every group of near-duplicates.

    Rows are told apart by a number of their own, as ids may be repeated or null.
    """
    rows = stored(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicate_groups(rows, id_column="row_id").select("row_id", "component_id")
    members = stored(groups.join(rows.select("row_id", "doc_id"), "row_id"), "group_members")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    kept = members.groupBy("component_id").agg(F.min(order)["row_id"].alias("kept_id")).select("kept_id")
    rejected = members.join(kept, members["row_id"] == kept["kept_id"], "left_anti").select("row_id")
    return _without(rows, rejected, "row_id").drop("row_id")


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return _without(docs, decontaminate.contaminated(docs, jobs.read(spark, data_dir, "benchmark")).select("doc_id"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


@job
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
