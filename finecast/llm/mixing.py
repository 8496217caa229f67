"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents in seeded random order, repeated for extra epochs if it is smaller than
its target. A document's virtual finish time is its inclusive cumulative word count in the queue, divided by
the source's target. Sorting by finish time interleaves the sources so that every contiguous range of the mix
has the target proportions, and the mix is truncated at the word budget. Both running totals are
range-partitioned, so a large source is never processed by a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from finecast.functions.basics import sum_or_zero
from finecast.llm.corpus import WORD, double_array_literal, null_to_empty, row_key
from finecast.operators.joins import lookup_join
from finecast.operators.ordering import running_totals, with_row_number
from finecast.sources.scratch import keeps_only_its_result, materialize

_IDENTITY = ("doc_id", "source", "text")


class MixSettings(NamedTuple):
    """Word budget, maximum copies per document and random seed for a mix."""

    budget: int | None = (
        None  # in words; defaults to the total word count of all documents
    )
    max_epochs: int = 3
    seed: int = 0


class MixPlan(NamedTuple):
    """The sampling plan for a mix. It does not include document text."""

    documents: DataFrame  # row_key, doc_id, source, size, source_size, target
    copies: (
        DataFrame  # row_key, epoch (zero-based), position (one-based, within the mix)
    )

    def takings(self) -> DataFrame:
        """Return each document with its n_copies in the mix, total words sampled (``taken``) and first_position."""
        stats = self.copies.groupBy("row_key").agg(
            count("*").alias("n"), F.min("position").alias("first_position")
        )
        n_copies = coalesce("n", lit(0))
        return (
            self.documents.join(stats, "row_key", "left")
            .withColumns({"taken": n_copies * col("size"), "n_copies": n_copies})
            .drop("row_key", "n")
        )

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return the planned copies in order, with leading position and epoch columns that replace existing ones."""
        keyed = documents.drop("position", "epoch").select(
            row_key(*_IDENTITY), struct("*").alias("row")
        )
        mixed = keyed.dropDuplicates(["row_key"]).join(self.copies, "row_key")
        return mixed.select("position", "epoch", "row.*").orderBy("position")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = with_row_number(sources, [isnull("source"), "source"], "rank")
    return ranked.select(
        "source",
        double_array_literal(cycle)[((col("rank") - 1) % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``documents`` (doc_id, source, text) according to ``weights`` (source, weight).

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources. Documents are never split, so each source is
    less than one document away from its target, and the mix never exceeds the budget. The plan is
    deterministic and independent of partitioning.

    A null source is treated like any other. Sources without a positive weight are not sampled, and a source
    with multiple weights uses the maximum. Texts that are null or have no words are never sampled. Rows are
    deduplicated on all three columns; rows that differ in any of them are separate documents, even if ids match.
    """
    word_count = regexp_count(null_to_empty("text"), lit(WORD)).cast("long")
    sized = materialize(
        documents.select(
            row_key(*_IDENTITY), "doc_id", "source", word_count.alias("size")
        ).distinct()
    )
    budget = (
        sized.agg(sum_or_zero("size")).first()[0]
        if settings.budget is None
        else settings.budget
    )
    queued = _add_cumulative_words(sized, weights, budget, settings)
    return MixPlan(
        queued.drop("queued_words"), _schedule_copies(queued, budget, settings)
    )


@keeps_only_its_result
def _add_cumulative_words(
    sized: DataFrame, weights: DataFrame, budget: int, settings: MixSettings
) -> DataFrame:
    """Add source_size, target and queued_words (the inclusive running word count per source) to each document."""
    max_weights = weights.groupBy(col("source").alias("weighed")).agg(
        F.max(nanvl("weight", lit(0))).alias("weight")
    )
    sources = materialize(
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .join(max_weights, col("source").eqNullSafe(col("weighed")), "left")
    )
    targets = _allocate_targets(sources, budget, settings.max_epochs).drop(
        "weighed", "weight"
    )
    random_order = [xxhash64(lit(settings.seed), "row_key"), "row_key"]
    queued = running_totals(
        sized, random_order, {"queued_words": col("size")}, group_by=["source"]
    )
    return lookup_join(queued, targets, "source", "n_documents", ["row_key"]).drop(
        "n_documents"
    )


def _allocate_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    cap = max_epochs * col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    words_per_weight = 0.0
    while True:
        at_cap = cap <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            sum_or_zero(when(at_cap, cap)), F.sum(when(~at_cap, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


@keeps_only_its_result
def _schedule_copies(
    queued: DataFrame, budget: int, settings: MixSettings
) -> DataFrame:
    """Select copies that start before their source's target is met, sort by finish time and truncate at the budget."""
    cumulative_words = col("epoch") * col("source_size") + col("queued_words")
    copies = (
        queued.filter(col("size") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1))))
        .filter(cumulative_words - col("size") < col("target"))
        .select(
            "row_key",
            "epoch",
            "size",
            (cumulative_words / col("target")).alias("finish_time"),
        )
    )
    ordered = running_totals(
        copies,
        ["finish_time", "row_key"],
        {"position": lit(1), "mixed_words": col("size")},
    )
    return ordered.filter(col("mixed_words") <= budget).select(
        "row_key", "epoch", "position"
    )
