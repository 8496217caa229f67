"""Detect benchmark contamination in training texts and remove the matching passages or documents.

The benchmark's word n-grams are broadcast, keyed by hash. Each document n-gram is matched map-side,
and its words are compared to rule out hash collisions. The search shuffles only the hits. The module
uses only native DataFrame expressions.
"""

import math
import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from finecast.llm.corpus import index_range, null_to_empty, row_key
from finecast.sources.scratch import keeps_only_its_result, materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATOR_RANGES}]+"
_GAP = f"[{_SEPARATOR_RANGES}]*"

# Texts are split into overlapping chunks so that exploded rows do not each carry the full text.
_WORDS_PER_CHUNK = 512
_BYTES_PER_ENTRY = 16


class ContaminationSettings(NamedTuple):
    """Settings for n-gram matching and the document contamination threshold."""

    window_words: int = (
        13  # n-gram size; a shorter, non-empty item becomes a single n-gram
    )
    min_hit_percent: int = 5
    max_broadcast_bytes: int = (
        256 << 20
    )  # a larger benchmark is sharded, with one corpus scan per shard


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Measure the overlap of each row of ``documents`` (doc_id, text) with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words covered by a matching n-gram), item_ids (sorted as strings),
    spans (zero-based first_word and last_word of each run of matched words) and contaminated. A-Z is
    lower-cased. A null text has no words. Items with a null id are matched but not listed, and item_ids
    is deduplicated. Rows with null or duplicate ids are each evaluated on their own text.
    """
    word_counts = documents.select(
        "doc_id", row_key("doc_id", "text"), _count_words().alias("n_words")
    )
    hit_words = coalesce("hit_words", array())
    return word_counts.join(
        _find_hits(documents, benchmark, settings).drop("n_words"), "row_key", "left"
    ).select(
        "doc_id",
        "n_words",
        size(hit_words).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        _consecutive_ranges(hit_words).alias("spans"),
        _is_contaminated(hit_words, settings).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags and return the rest unchanged, with all columns."""
    contaminated = _find_hits(documents, benchmark, settings).filter(
        _is_contaminated(col("hit_words"), settings)
    )
    keyed_rows = documents.select(row_key("doc_id", "text"), struct("*").alias("row"))
    return keyed_rows.join(contaminated, "row_key", "left_anti").select("row.*")


def remove_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping all rows and columns."""
    text = col("row.text")
    segments = col("pieces")
    unmatched = transform(
        array_except(index_range(size(segments)), "hit_words"), lambda i: segments[i]
    )
    cleaned = concat(regexp_extract(text, f"^{_GAP}", 0), array_join(unmatched, ""))
    return (
        documents.select(row_key("doc_id", "text"), struct("*").alias("row"))
        .join(_find_hits(documents, benchmark, settings), "row_key", "left")
        .withColumn(
            "pieces",
            when(
                isnotnull("hit_words"), regexp_extract_all(text, lit(_WORD + _GAP), 0)
            ),
        )
        .select(
            col("row")
            .withField("text", when(segments.isNull(), text).otherwise(cleaned))
            .alias("row")
        )
        .select("row.*")
    )


@keeps_only_its_result
def _find_hits(
    documents: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return row_key, n_words, hit_words (ascending word indices) and item_ids for each text with a hit."""
    ngrams = materialize(_build_benchmark_ngrams(benchmark, settings.window_words))
    n_entries = size("window") + size("item_ids") + 4
    n_bytes = ngrams.agg(
        F.sum(_BYTES_PER_ENTRY * n_entries + octet_length(concat_ws("", "window")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / settings.max_broadcast_bytes)
    shards = (
        ngrams.filter(pmod("window_hash", lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    shard_hits = (
        materialize(_match_broadcast_ngrams(documents, shard, settings.window_words))
        for shard in shards
    )
    return _aggregate_hits(reduce(DataFrame.union, shard_hits))


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram with its hash and the ids of the items that contain it."""
    n_ngrams = greatest(size("words") - (ngram_size - 1), least(size("words"), lit(1)))
    return (
        benchmark.select(
            col("item_id").cast("string"), _normalized_words().alias("words")
        )
        .withColumn("start", explode(index_range(n_ngrams)))
        .groupBy(F.slice("words", col("start") + 1, ngram_size).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("window_hash", xxhash64("window"))
    )


def _match_broadcast_ngrams(
    documents: DataFrame, ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the verified hits for a set of n-grams that is small enough to broadcast."""
    # At each position, probe only the lengths of the n-grams that start with that word.
    first_words = ngrams.select(
        col("window")[0].alias("word"), size("window").alias("length")
    ).distinct()
    chunk = F.slice(
        "words", col("stretch_start") + 1, _WORDS_PER_CHUNK + ngram_size - 1
    )
    probe = F.slice("stretch", col("offset") + 1, col("length"))
    start_index = col("stretch_start") + col("offset")
    return _aggregate_hits(
        documents.select(row_key("doc_id", "text"), _normalized_words().alias("words"))
        .withColumn(
            "stretch_start", explode(index_range(size("words"), _WORDS_PER_CHUNK))
        )
        .select(
            "row_key",
            size("words").alias("n_words"),
            "stretch_start",
            chunk.alias("stretch"),
        )
        .select(
            "*",
            posexplode(F.slice("stretch", 1, _WORDS_PER_CHUNK)).alias("offset", "word"),
        )
        .join(broadcast(first_words), "word")
        # Compare the words with a non-equi predicate so that the hash is the only broadcast join key.
        .join(
            broadcast(ngrams),
            (xxhash64(probe) == col("window_hash")) & _same_words(probe, col("window")),
        )
        .withColumn("hit_words", sequence(start_index, start_index + col("length") - 1))
    )


def _same_words(left: Column, right: Column) -> Column:
    return array_contains(array(left), right)


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits to one row per text, taking the union of its hit_words and of its item_ids."""
    unions = (
        sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return hits.groupBy("row_key", "n_words").agg(*unions)


def _normalized_words() -> Column:
    normalized = translate(
        null_to_empty("text"),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _count_words() -> Column:
    return regexp_count(null_to_empty("text"), lit(_WORD)).cast("long")


def _is_contaminated(hit_words: Column, settings: ContaminationSettings) -> Column:
    n_hit = size(hit_words).cast("long")
    return (n_hit > 0) & (
        100 * n_hit >= settings.min_hit_percent * col("n_words").cast("long")
    )


def _consecutive_ranges(sorted_indices: Column) -> Column:
    """Return the first and last index of each run of consecutive indices."""
    starts = F.filter(
        sorted_indices, lambda x, i: ~get(sorted_indices, i - 1).eqNullSafe(x - 1)
    )
    ends = F.filter(
        sorted_indices, lambda x, i: ~get(sorted_indices, i + 1).eqNullSafe(x + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("first_word"), end.alias("last_word")),
    )
