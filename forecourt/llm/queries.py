"""Queries that run the corpus operators on the tables in a directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from forecourt.llm import recipe, web_archive
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.embedding_dedup import link_near_duplicates
from forecourt.llm.line_dedup import deduplicate_lines
from forecourt.llm.mixing import mix_sources
from forecourt.llm.quality import fit_quality, score_quality
from forecourt.llm.simhash import group_near_duplicates
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.tables import is_held_out, read_table, read_training_labels
from forecourt.llm.toxicity import fit_toxicity, score_toxicity
from forecourt.llm.url_rules import filter_urls
from forecourt.workspace import new_scratch_path


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page's URL as allowed or blocked using the listed rules, falling back to rules mined from them."""
    return filter_urls(read_table(spark, data_dir, "pages"), recipe.URL_RULES)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that have 80% word overlap with an earlier line."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as ZIP-packaged web archives, read them back and return each capture's metadata."""
    packages = web_archive.write_packages(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    return web_archive.describe_captures(
        web_archive.read_records(web_archive.read_index(packages))
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on confirmed toxic documents and unlabelled text."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(score_toxicity(docs, model), recipe.TOXICITY_THRESHOLD)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and summarize the removed and retained text per document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors that share a label and have a cosine similarity of at least 0.93."""
    return link_near_duplicates(read_table(spark, data_dir, "embeddings"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and maximum similarity."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy(col("doc_id").alias("leaking")).agg(
        F.max("similarity").alias("similarity"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return docs.join(
        matches_by_doc, col("doc_id").eqNullSafe(col("leaking")), "left"
    ).select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        zeroifnull("similarity").alias("similarity"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and connected component at a maximum Hamming distance of 3."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN classifier trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _with_prediction(score_quality(docs, model), recipe.QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the training mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(
        docs, recipe.source_weights, recipe.MIX_RATIO, recipe.MAX_EPOCHS
    ).usage()


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
