"""Queries that run each operator with its production settings on a folder of corpus tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). See each operator's docstring for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from finecast.llm.corpus import is_held_out, read_table
from finecast.llm.decontamination import measure_contamination
from finecast.llm.language_model import score_texts, train_language_model
from finecast.llm.licenses import scan_licenses
from finecast.llm.line_templates import build_line_report
from finecast.llm.mixing import MixPlan, cyclic_weights, plan_mix
from finecast.llm.near_duplicates import near_duplicate_components
from finecast.llm.quality_classifier import (
    QualityModel,
    quality_score,
    train_classifier,
)
from finecast.llm.quality_rules import apply_quality_rules
from finecast.llm.style_tree import extract_main_text

CLASSIFIER_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, excluding the held-out third of the documents."""
    train_labels = labels.filter(~is_held_out(CLASSIFIER_FOLDS))
    return train_classifier(
        documents, train_labels.select("doc_id", col("quality").alias("label"))
    )


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 5, 2, 1 and at most three epochs per source."""
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHT_CYCLE))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained on the labels; ``held_out`` flags the test set."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_model(documents, read_table(spark, folder, "labels"))
    return documents.select(
        "doc_id",
        is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
        quality_score(model).alias("score"),
    ).withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    contamination = measure_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document and where they appear."""
    return scan_licenses(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the corpus."""
    documents = read_table(spark, folder, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to each document and list the rules it fails."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "quality_probability",
        array_join("objections", ",").alias("objections"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with recurring lines removed, along with the templates of the removed lines."""
    report = build_line_report(read_table(spark, folder, "documents"))
    return report.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed").cast("long").alias("n_removed"),
        "removed",
    )


def mix_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    allocations = plan_standard_mix(read_table(spark, folder, "documents")).takings()
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "n_copies",
        "first_position",
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
