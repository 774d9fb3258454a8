"""Build a training mix from raw documents: filter, deduplicate, decontaminate, and pack into weighted shards.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labels and benchmark tables.
All stages except the last return only the columns of ``documents``. Empty input produces empty output. See
each operator's docstring for how it handles nulls, empty texts and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from forecourt.llm import recipe
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.line_dedup import deduplicate_lines
from forecourt.llm.mixing import mix_sources
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.tables import read_table, read_training_labels
from forecourt.llm.toxicity import drop_toxic, fit_toxicity
from forecourt.session import build_session
from forecourt.workspace import store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the confirmed toxic labels and drop the documents it flags."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return drop_toxic(docs.select(COLUMNS), model, recipe.TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines and drop any documents left blank as a result."""
    has_removed_lines = col("n_removed_lines") > 0
    return (
        deduplicate_lines(docs.select(COLUMNS))
        .filter(~has_removed_lines | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the blocks of the weighted mix, each with its shard, slot, source, text and document ids."""
    return mix_sources(
        docs, recipe.source_weights, recipe.MIX_RATIO, recipe.MAX_EPOCHS
    ).blocks(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).sort("shard", "slot").write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
