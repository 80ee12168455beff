"""The corpus operators as jobs over a folder of tables (documents, labels, benchmark, pages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from . import decontaminate, host_rules, importance, infill, licenses, main_text, packing, simhash, token_counts, toxicity, warc


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> importance.ImportanceModel:
    """The importance model of labelled documents: good and not toxic against all."""
    labels = read(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1) & (F.col("toxic") == 0))
    return importance.fit_importance(read(spark, data_dir, "documents"), labels)


@job
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, also re-parameterised ones."""
    return decontaminate.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


@job
def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and where 1024 tokens end in it."""
    return token_counts.token_counts(read(spark, data_dir, "documents"))


@job
def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document: phrase places, labels and certainty."""
    scan = licenses.license_scan(read(spark, data_dir, "documents"))
    at = F.transform("places", lambda p: p["word"])
    return scan.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(at).cast("bigint").alias("first_word"),
        F.array_max(at).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


@job
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with its host's failure rate."""
    return host_rules.quality_verdicts(read(spark, data_dir, "documents"))


@job
def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row per piece."""
    return packed_pieces(read(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` in their sequences, with a check sum in place of the ids."""
    return packing.pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


@job
def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn by importance resampling towards good, non-toxic text."""
    drawn = importance.resample(read(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return drawn.where("selected").drop("selected")


@job
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


@job
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return their records as read back."""
    return warc.read_archives(warc.write_archives(read(spark, data_dir, "pages")))


@job
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(read(spark, data_dir, "pages"))


@job
def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle training, as digests of the result and of the text read back from it."""
    made = infill.fill_in_middle(read(spark, data_dir, "documents"))
    back = infill.original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    )


@job
def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic") == 1)
    docs = read(spark, data_dir, "documents")
    scored = toxicity.toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "sentences")
