"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///corpus hdfs:///mix
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from finecast.llm.corpus import read_table
from finecast.llm.decontamination import drop_contaminated
from finecast.llm.line_templates import TemplateSettings, remove_recurring_lines
from finecast.llm.near_duplicates import drop_near_duplicates
from finecast.llm.quality_classifier import filter_by_quality
from finecast.llm.queries import train_quality_model, plan_standard_mix
from finecast.session import build_session
from finecast.sources.scratch import keeps_only_its_result, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left empty, and recompute ``n_chars``.

    Passages shared by only two to four documents are deferred to the end of the next stage. Most belong to
    near duplicates, and removing them now would leave fragments that the next stage could not match.
    """
    settings = TemplateSettings()
    return _remove_recurring_lines(
        docs, settings._replace(min_passage_documents=settings.min_documents)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, then remove any remaining shared passages."""
    return _remove_recurring_lines(
        materialize(drop_near_duplicates(docs)), TemplateSettings()
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training order: one row per document copy, with position and epoch as the first columns."""
    return plan_standard_mix(docs).arrange(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


def _remove_recurring_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    cleaned = remove_recurring_lines(docs, settings)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


@keeps_only_its_result
def _run_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "source", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).orderBy("position").write.parquet(
        arguments.output
    )
