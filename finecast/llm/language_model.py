"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

    P(token | history) = P(class | history) * P(subclass | class, history) * ... * P(token | subclass, history)

Tokens are ranked by slot, which groups them by suffix, and then by count. A class is a range of ranks that is
split recursively until every training token is its own leaf. Each factor is a softmax over hashed n-gram and
skip-gram features of the preceding whole words, plus the slot of the previous word. It is applied on top of the
unigram model, to which it reduces when all weights are 0.

Token counts and ranks grow with the corpus, so they stay in a distributed table where rare tokens are looked up.
Only the weights, the most frequent tokens and a histogram of token counts are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    floor,
    from_json,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from finecast.llm import tokens
from finecast.llm.array_sums import BLOCKS_SCHEMA, as_blocks, sum_large_blocks
from finecast.llm.token_lookup import (
    BUCKETS_SCHEMA,
    ROWS_PER_BLOCK,
    bucket_count,
    look_up,
    append_lookup_blocks,
)
from finecast.sources.scratch import keeps_only_its_result, materialize, scratch_block

END_TOKEN = (
    b""  # end-of-text token; cannot collide with a word, since words are never empty
)
SMOOTHING = 0.5

_SUFFIX_BYTES = 2
_LEVELS_PER_DOUBLING = 8
_LISTED_LEVELS = (
    3  # classes, slots and frequency bands; deeper levels split their ranges evenly
)
_POSITION_BITS = (
    33  # monotonically_increasing_id stores the partition id above this many bits
)
_TOKENS_PER_STEP = 1 << 16
_TOKENS_PER_SOFTMAX = (
    1 << 12
)  # small enough for the weight rows to stay in the CPU cache
_TOKENS_PER_ADDITION = 1 << 8
_ROWS_PER_UPDATE = 1 << 12
_ROW_ALIGNMENT = 128
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ENCODED_SCHEMA = f"share long, entries binary, rare_symbols binary, {BUCKETS_SCHEMA}"
_RANKED_SCHEMA = "share long, ranks binary, histories binary"
_SCORES_SCHEMA = f"row long, n_tokens long, n_known long, log_counts double, score double, {BUCKETS_SCHEMA}"
_RARE_SCORES_SCHEMA = (
    "row long, n_rare_known long, rare_log_counts double, rare_score double"
)


class LanguageModelSettings(NamedTuple):
    """Model architecture and training hyperparameters."""

    # Each feature lists the lags of its context tokens: the bigram, the trigram and two skip-grams.
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    classes: int = 16  # also the branching factor at every deeper level
    table_rows: int = 1 << 18
    rounds: int = (
        4  # each round trains on its own shard of the texts, for one epoch in total
    )
    learning_rate: float = 0.7
    damping: float = 3.0  # keeps the weights of rare features small
    broadcast_tokens: int = 1 << 17


class Slots(NamedTuple):
    """The initial grouping of tokens into slots. Half of each class's slots are shared."""

    owners: pa.Array  # tokens with a dedicated slot, most frequent first
    classes: int

    @property
    def is_shared(self) -> np.ndarray:
        """Boolean mask of the slots that tokens are assigned to by suffix."""
        return (
            np.arange(self.classes**2).reshape(self.classes, -1).T.ravel()
            >= self.classes**2 // 2
        )

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each token's slot. Classes get slots round-robin, so each has both frequent and rare tokens."""
        n_dedicated = self.classes**2 // 2
        buckets = tokens.hash_words(
            pc.binary_slice(vocabulary, -_SUFFIX_BYTES)
        ) % np.uint64(self.classes**2 - n_dedicated)
        dedicated = pc.index_in(vocabulary, self.owners).fill_null(-1).to_numpy()
        offsets, classes = np.divmod(
            np.where(dedicated >= 0, dedicated, n_dedicated + buckets.astype(np.intp)),
            self.classes,
        )
        return classes * self.classes + offsets


class Classes(NamedTuple):
    """The class hierarchy as rank ranges, with cumulative counts that give the training mass of any range."""

    slots: Slots
    bounds: np.ndarray  # band i covers the ranks [bounds[i], bounds[i + 1])
    steps: np.ndarray  # the ranks at which the slot or the count changes
    masses: np.ndarray  # cumulative smoothed count before each step

    def unseen_ranks(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the ranks of out-of-vocabulary tokens. The last rank of each shared slot is reserved for them."""
        return self.bounds[(self.slots.of(vocabulary) + 1) * self.slots.classes] - 1

    def divide(self, low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
        """Return the child boundaries of each given range at ``level``."""
        n_children = self.slots.classes
        if level < _LISTED_LEVELS:
            bounds = self.bounds[:: n_children ** (_LISTED_LEVELS - 1 - level)]
            range_ids = np.searchsorted(bounds[::n_children], low, side="right") - 1
            return bounds[range_ids[:, None] * n_children + np.arange(n_children + 1)]
        return (
            low[:, None]
            + (high - low)[:, None] * np.arange(n_children + 1) // n_children
        )

    def logits(self, edges: np.ndarray) -> np.ndarray:
        """Return the log fraction of unigram mass between adjacent edges, for each row of ascending ranks."""
        masses = np.diff(np.interp(edges, self.steps, self.masses))
        with np.errstate(divide="ignore"):
            return np.log(
                (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
            )

    def narrow(
        self, ranks: np.ndarray, low: np.ndarray, high: np.ndarray, level: int
    ) -> tuple[np.ndarray, ...]:
        """Given ascending ranks and their ranges at ``level``, return each rank's child index and child range."""
        n_children, sizes = self.slots.classes, high - low
        if level < _LISTED_LEVELS:
            bounds = self.bounds[:: n_children ** (_LISTED_LEVELS - 1 - level)]
            range_ids = np.repeat(
                np.arange(len(bounds) - 1), np.diff(np.searchsorted(ranks, bounds))
            )
            return range_ids % n_children, bounds[range_ids], bounds[range_ids + 1]
        children = ((ranks - low + 1) * n_children - 1) // sizes
        return (
            children,
            low + sizes * children // n_children,
            low + sizes * (children + 1) // n_children,
        )

    def priors(
        self, low: np.ndarray, high: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given ascending ranges at ``level``, return a table of ``logits`` and each range's row index in it.

        Evenly split ranges of the same size share a row if all tokens within each have the same count.
        """
        first_indices, row_ids = _find_runs(low)
        low = low[first_indices]
        high = high[first_indices]
        if level >= _LISTED_LEVELS:
            is_uniform = (
                high <= self.steps[np.searchsorted(self.steps, low, side="right")]
            )
            _, first_indices, inverse = np.unique(
                np.where(is_uniform, low - high, low),
                return_index=True,
                return_inverse=True,
            )
            low = low[first_indices]
            high = high[first_indices]
            row_ids = inverse[row_ids]
        return self.logits(self.divide(low, high, level)), row_ids


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and each value's run id. Values must be non-negative."""
    is_run_start = np.diff(sorted_values, prepend=-1) > 0
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


class LanguageModel(NamedTuple):
    """A trained model: the counts of all training tokens and the softmax weights."""

    counts: DataFrame  # token (binary), count, slot, rank
    n_tokens: int
    n_distinct: int
    classes: Classes
    weights: np.ndarray
    settings: LanguageModelSettings


def train_language_model(
    texts: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Train a language model on the full ``text`` of every row.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and an end-of-text token is appended. A null
    text is treated as empty, and rows are not deduplicated. In each round every task computes the
    likelihood gradient on its texts, the gradients are summed in a shuffle, and each weight is updated
    by its gradient divided by its accumulated curvature.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token binary, count long"
    )
    with _limit_arrow_batch_size(texts.sparkSession):
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
    slots = Slots(
        _collect_top_tokens(counts, settings.classes**2 // 2)["token"].combine_chunks(),
        settings.classes,
    )
    counts = _add_ranks(counts, slots)
    classes, n_tokens, n_distinct = _build_classes(counts, slots)
    frequent = _build_frequent_tokens(counts, slots, settings.broadcast_tokens)
    texts = texts.select(
        "text", pmod(xxhash64("text"), lit(settings.rounds)).alias("share")
    )

    weights = np.zeros((settings.table_rows, settings.classes), np.float32)
    curvature = np.full_like(weights, settings.damping)
    with scratch_block(), _limit_arrow_batch_size(texts.sparkSession):
        encoded = _encode_texts(
            texts, counts, bucket_count(n_distinct), frequent, slots, settings
        )
        for shard_id in range(settings.rounds):
            softmax = _FactoredSoftmax(classes, weights, settings)
            feature_counts = _compute_feature_counts(
                encoded.filter(col("share") == shard_id), frequent, softmax
            )
            _update_weights(weights, curvature, feature_counts, settings.learning_rate)
            del feature_counts
    return LanguageModel(counts, n_tokens, n_distinct, classes, weights, settings)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size, since both the JVM and Python hold several copies of each batch."""
    previous_conf = spark.conf.get(_BATCH_BYTES_SETTING, None)
    spark.conf.set(_BATCH_BYTES_SETTING, tokens.PIECE_BYTES)
    # RDD jobs propagate only thread-local properties to their tasks, not the session config.
    previous_property = spark.sparkContext.getLocalProperty(_BATCH_BYTES_SETTING)
    spark.sparkContext.setLocalProperty(_BATCH_BYTES_SETTING, str(tokens.PIECE_BYTES))
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_BATCH_BYTES_SETTING, previous_property)
        if previous_conf is None:
            spark.conf.unset(_BATCH_BYTES_SETTING)
        else:
            spark.conf.set(_BATCH_BYTES_SETTING, previous_conf)


def _update_weights(
    weights: np.ndarray,
    curvature: np.ndarray,
    feature_counts: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one gradient step in place, in row chunks to avoid temporary copies of the whole table."""
    for start in range(0, len(weights), _ROWS_PER_UPDATE):
        rows = slice(start, start + _ROWS_PER_UPDATE)
        observed, expected = feature_counts[:, rows]
        curvature[rows] += (observed + expected) / 2
        weights[rows] += learning_rate * (observed - expected) / curvature[rows]


@keeps_only_its_result
def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the likelihood of the full text of each row of ``documents`` (doc_id, text).

    Returns doc_id, n_tokens, n_known (seen in training), base_score and score (the log10 probability
    under the smoothed unigram model and the full model) and perplexity. A null text is treated as empty
    and has only the end-of-text token. Each row is scored independently, regardless of its id.
    """
    frequent = _build_frequent_tokens(
        model.counts, model.classes.slots, model.settings.broadcast_tokens
    )
    softmax = _FactoredSoftmax(model.classes, model.weights, model.settings)
    n_buckets = bucket_count(model.n_distinct)
    model_bc = documents.sparkSession.sparkContext.broadcast((softmax, frequent))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return append_lookup_blocks(
            (_score_batch(batch, *model_bc.value) for batch in _split_batches(batches)),
            n_buckets,
        )

    def score_rare(rare: pa.RecordBatch) -> pa.Table:
        return _score_rare_tokens(rare, model_bc.value[0])

    texts = documents.select(
        "doc_id", "text", monotonically_increasing_id().alias("row")
    )
    schema = StructType(
        [
            StructField("doc_id", texts.schema["doc_id"].dataType),
            *StructType.fromDDL(_SCORES_SCHEMA),
        ]
    )
    with _limit_arrow_batch_size(documents.sparkSession):
        scored = materialize(texts.mapInArrow(score_partition, schema))

    # The first pass skipped rare tokens, so look them up and add their contribution.
    rare_scores = look_up(
        scored,
        model.counts.select("token", "count", "rank"),
        n_buckets,
        score_rare,
        _RARE_SCORES_SCHEMA,
    )
    rare_scores = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in rare_scores.drop("row").columns)
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_total = float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    return (
        scored.filter(isnotnull("row"))
        .join(rare_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("n_rare_known", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (col("score") + coalesce("rare_score", lit(0.0))).alias("score"),
        )
        .withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
    )


class _Tokens(NamedTuple):
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def _tokenize(texts: pa.Array) -> _Tokens:
    words = tokens.split_words(texts)
    return _Tokens(
        pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in tokens.pieces(batch[column]))


class _FrequentTokens(NamedTuple):
    """Broadcast lookup table of the most frequent tokens, sorted by hash."""

    spellings: pa.Array  # ends with a null sentinel for hashes past the last entry
    hashes: np.ndarray
    symbols: np.ndarray
    ranks: np.ndarray
    log_counts: np.ndarray

    def entries(self, vocabulary: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each token's index in this table, or -1 if it needs a distributed lookup."""
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int32)
        indices[order] = np.searchsorted(self.hashes, hashes[order])
        is_found = pc.equal(self.spellings.take(indices), vocabulary).fill_null(False)
        return np.where(is_found.to_numpy(zero_copy_only=False), indices, -1)


def _build_frequent_tokens(
    counts: DataFrame, slots: Slots, limit: int
) -> _FrequentTokens:
    top = _collect_top_tokens(counts, limit)
    top = top.take(np.argsort(tokens.hash_words(top["token"].combine_chunks())))
    vocabulary = top["token"].combine_chunks()
    log_counts = np.log10(top["count"].to_numpy() + SMOOTHING)
    hashes = tokens.hash_words(vocabulary)
    padded = pa.concat_arrays([vocabulary, pa.nulls(1, vocabulary.type)])
    return _FrequentTokens(
        padded,
        hashes,
        _compute_symbols(vocabulary, hashes, slots),
        top["rank"].to_numpy(),
        log_counts,
    )


def _compute_symbols(
    vocabulary: pa.Array, hashes: np.ndarray, slots: Slots
) -> np.ndarray:
    """Return each token's history symbol: a hash whose remainder encodes its slot. 0 is the start-of-text marker."""
    modulus = slots.classes**2 + 1
    quotients = (hashes % np.uint64(2**32 // modulus)).astype(np.int64)
    return (quotients * modulus + slots.of(vocabulary) + 1).astype(np.uint32)


class _Occurrences(NamedTuple):
    """The token occurrences of a batch of texts, concatenated in order."""

    entries: np.ndarray  # index into the frequent tokens, or -1
    symbols: np.ndarray
    histories: np.ndarray
    bounds: np.ndarray
    rare: pa.RecordBatch  # token, history, and the label of its text


def _build_occurrences(
    texts: pa.Array,
    labels: pa.Array,
    frequent: _FrequentTokens,
    slots: Slots,
    settings: LanguageModelSettings,
) -> _Occurrences:
    vocabulary, codes, bounds = _tokenize(texts)
    hashes = tokens.hash_words(vocabulary)
    entries = frequent.entries(vocabulary, hashes).take(codes)
    symbols = _compute_symbols(vocabulary, hashes, slots).take(codes)
    histories = _build_histories(symbols, bounds, settings)
    rare_indices = np.flatnonzero(entries < 0)
    rare = {
        "token": vocabulary.take(codes[rare_indices]),
        "history": _pack(
            histories.take(rare_indices, axis=0), np.arange(len(rare_indices) + 1)
        ),
        "label": labels.take(tokens.owners(np.searchsorted(rare_indices, bounds))),
    }
    return _Occurrences(entries, symbols, histories, bounds, pa.record_batch(rare))


def _history_length(settings: LanguageModelSettings) -> int:
    return max(map(max, settings.features))


def _build_histories(
    symbols: np.ndarray, bounds: np.ndarray, settings: LanguageModelSettings
) -> np.ndarray:
    """Return each token's preceding symbols, nearest first, padded with start markers to stay within its text."""
    histories = np.empty((len(symbols), _history_length(settings)), np.uint32)
    for lag_column in histories.T:
        symbols = np.roll(symbols, 1)
        symbols[bounds[:-1]] = 0
        lag_column[:] = symbols
    return histories


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each segment of rows delimited by ``bounds`` into one binary value."""
    offsets = pa.array(
        bounds * values.itemsize * math.prod(values.shape[1:]), pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def _unpack(packed: pa.Array, dtype: type) -> np.ndarray:
    return tokens.get_word_buffers(packed.drop_null())[1].view(dtype)


def _unpack_histories(
    histories: pa.Array, settings: LanguageModelSettings
) -> np.ndarray:
    return _unpack(histories, np.uint32).reshape(-1, _history_length(settings))


class _Prediction(NamedTuple):
    """The softmax output at one level of the hierarchy for a chunk of tokens."""

    places: np.ndarray
    rows: (
        np.ndarray
    )  # for each feature, the weight row that each token's history hashes to
    odds: (
        np.ndarray
    )  # unnormalized probabilities (token x outcome); divide by totals to normalize
    totals: np.ndarray
    outcomes: np.ndarray


def _aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate an aligned array of zeros so that random row access touches as few cache lines as possible."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + _ROW_ALIGNMENT, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _ROW_ALIGNMENT :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


class _FactoredSoftmax:
    """Hierarchical softmax that predicts a token's class, then each subclass down to the token, from its history."""

    def __init__(
        self, classes: Classes, weights: np.ndarray, settings: LanguageModelSettings
    ):
        self.classes = classes
        self.weights = weights
        self.settings = settings

    def __setstate__(self, state: dict) -> None:
        vars(self).update(
            state, weights=_aligned_zeros(state["weights"].shape, np.float32)
        )
        self.weights[:] = state["weights"]

    def predict(
        self, ranks: np.ndarray, histories: np.ndarray
    ) -> Iterator[_Prediction]:
        """Yield every token's predictions at each level, in chunks to keep temporary arrays small."""
        n_children = self.settings.classes
        for start in range(0, len(ranks), _TOKENS_PER_STEP):
            # Sorting by rank makes the tokens of each range contiguous at every level.
            indices = start + np.argsort(ranks[start : start + _TOKENS_PER_STEP])
            context = histories.take(indices, axis=0).T
            features = [
                [context[lag - 1] for lag in feature]
                for feature in self.settings.features
            ]
            # The previous word's slot is informative even when that word is out of vocabulary.
            features.append([context[0] % (n_children**2 + 1)])
            keys = np.array(
                [
                    tokens.combine_hashes(*words, feature_id)
                    for feature_id, words in enumerate(features)
                ]
            )
            run_starts, run_ids = _find_runs(ranks[indices])
            unique_ranks = ranks[indices[run_starts]]
            level = 0
            low = np.zeros_like(unique_ranks)
            high = np.full_like(unique_ranks, self.classes.bounds[-1])
            while len(indices):
                salts, (logits, prior_rows) = tokens.combine_hashes(
                    low, level
                ) | np.uint64(1), self.classes.priors(low, high, level)
                children, low, high = self.classes.narrow(
                    unique_ranks, low, high, level
                )
                for chunk_start in range(0, len(indices), _TOKENS_PER_SOFTMAX):
                    chunk = slice(chunk_start, chunk_start + _TOKENS_PER_SOFTMAX)
                    runs = run_ids[chunk]
                    yield self._softmax(
                        indices[chunk],
                        keys[:, chunk] * salts[runs],
                        logits.take(prior_rows[runs], 0),
                        children[runs],
                    )
                has_children, level = high - low > 1, level + 1
                if not has_children.all():
                    active = np.flatnonzero(has_children[run_ids])
                    indices = indices[active]
                    keys = keys.take(active, axis=1)
                    run_ids = (np.cumsum(has_children) - 1)[run_ids[active]]
                    unique_ranks = unique_ranks[has_children]
                    low = low[has_children]
                    high = high[has_children]

    def scores(self, ranks: np.ndarray, histories: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token."""
        likelihoods = np.ones(len(ranks))
        row_offsets = np.arange(_TOKENS_PER_SOFTMAX) * self.settings.classes
        for indices, _, exp_logits, totals, outcomes in self.predict(ranks, histories):
            likelihoods[indices] *= (
                exp_logits.take(row_offsets[: len(outcomes)] + outcomes) / totals
            )
        return np.log10(likelihoods)

    def _softmax(
        self,
        indices: np.ndarray,
        keys: np.ndarray,
        logits: np.ndarray,
        outcomes: np.ndarray,
    ) -> _Prediction:
        keys >>= np.uint64(32)
        keys *= np.uint64(len(self.weights))
        keys >>= np.uint64(32)
        rows = keys.view(np.int64)
        buffer = np.empty_like(logits)
        for feature_rows in rows:
            # Rows are always in range; mode="clip" only avoids NumPy's bounds check and a copy.
            logits += self.weights.take(feature_rows, axis=0, out=buffer, mode="clip")
        np.exp(logits, out=logits)
        return _Prediction(indices, rows, logits, np.einsum("ij->i", logits), outcomes)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        tokenized = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokenized.vocabulary, "count": np.bincount(tokenized.codes)}
        )


@keeps_only_its_result
def _add_ranks(counts: DataFrame, slots: Slots) -> DataFrame:
    """Add each token's slot and global rank, using row numbers within sorted partitions plus partition offsets."""

    @arrow_udf("int")
    def assign_slots(vocabulary: pa.Array) -> pa.Array:
        return pa.array(slots.of(vocabulary), pa.int32())

    def build_offsets(sizes: np.ndarray) -> Column:
        return from_json(
            lit(str(tokens.sizes_to_offsets(sizes).tolist())), "array<long>"
        )

    ordered = counts.withColumn("slot", assign_slots("token")).orderBy(
        "slot", desc("count"), "token"
    )
    ordered = materialize(ordered.withColumn("id", monotonically_increasing_id()))
    partition_id = shiftright("id", _POSITION_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    partition_offset = build_offsets(
        np.array([sizes.get(i, 0) for i in range(max(sizes, default=0))])
    )[partition_id]
    rank = (
        partition_offset
        + col("id") % (1 << _POSITION_BITS)
        + build_offsets(slots.is_shared)[col("slot")]
    )
    return ordered.select("token", "count", "slot", rank.alias("rank"))


def _collect_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent tokens. A coarse histogram prefilter avoids fetching every partition's top-k."""
    level = floor(_LEVELS_PER_DOUBLING * log2("count"))
    min_level, n_candidates = 0, 0
    for min_level, size in sorted(
        counts.groupBy(level).count().collect(), reverse=True
    ):
        if (n_candidates := n_candidates + size) >= limit:
            break
    return (
        counts.filter(level >= min_level)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _build_classes(counts: DataFrame, slots: Slots) -> tuple[Classes, int, int]:
    """Split slots into bands of roughly equal mass; return the classes and the total and distinct token counts."""
    # A slot of N tokens has fewer than sqrt(2 N) distinct counts.
    observed = np.column_stack(
        counts.groupBy("slot", "count").agg(count("*")).toArrow().columns
    ).astype(np.int64)
    histogram = np.vstack(
        [observed, [(slot, 0, 1) for slot in np.flatnonzero(slots.is_shared)]]
    )
    slot_ids, values, sizes = histogram[
        np.lexsort((-histogram[:, 1], histogram[:, 0]))
    ].T
    steps = tokens.sizes_to_offsets(sizes).astype(float)
    masses = np.append(0.0, np.cumsum(sizes * (values + SMOOTHING)))
    slot_starts = np.searchsorted(slot_ids, np.arange(slots.classes**2 + 1))
    edges = [steps[slot_starts[:-1]]]
    for n_remaining in range(slots.classes, 1, -1):
        cum_mass = np.interp(edges[-1], steps, masses)
        edges.append(
            np.ceil(
                np.interp(
                    cum_mass + (masses[slot_starts[1:]] - cum_mass) / n_remaining,
                    masses,
                    steps,
                )
            )
        )
    bounds = np.append(np.column_stack(edges), steps[-1]).astype(np.int64)
    return (
        Classes(slots, bounds, steps, masses),
        int(values @ sizes),
        int(observed[:, 2].sum()),
    )


def _encode_texts(
    texts: DataFrame,
    counts: DataFrame,
    n_buckets: int,
    frequent: _FrequentTokens,
    slots: Slots,
    settings: LanguageModelSettings,
) -> DataFrame:
    """Materialize the texts as integer arrays so that training rounds need no tokenization or lookups.

    Each row has a shard id (``share``) and either one text's entries and rare_symbols or the ranks and
    histories of rare tokens.
    """
    frequent_bc = texts.sparkSession.sparkContext.broadcast(frequent)

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        entries, symbols, _, bounds, rare = _build_occurrences(
            batch["text"], batch["share"], frequent_bc.value, slots, settings
        )
        rare_indices = np.flatnonzero(entries < 0)
        packed = {
            "entries": _pack(entries, bounds),
            "rare_symbols": _pack(
                symbols[rare_indices], np.searchsorted(rare_indices, bounds)
            ),
        }
        return pa.record_batch({"share": batch["share"], **packed}), rare

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return append_lookup_blocks(
            map(encode_batch, _split_batches(batches)), n_buckets
        )

    encoded = materialize(texts.mapInArrow(encode_partition, _ENCODED_SCHEMA))
    ranked = materialize(
        look_up(
            encoded,
            counts.select("token", "rank"),
            n_buckets,
            _group_by_share,
            _RANKED_SCHEMA,
        )
    )
    return encoded.select("share", "entries", "rare_symbols").unionByName(
        ranked, allowMissingColumns=True
    )


def _group_by_share(rare: pa.RecordBatch) -> pa.Table:
    """Group rare-token lookup results by shard into rows of ``_RANKED_SCHEMA``."""
    shard_ids = rare["label"].to_numpy()
    histories = _unpack(rare["history"], np.uint32).reshape(len(rare), -1)
    order = np.argsort(shard_ids)
    starts = np.flatnonzero(
        tokens.places(tokens.sizes_to_offsets(np.bincount(shard_ids))) % ROWS_PER_BLOCK
        == 0
    )
    bounds = np.append(starts, len(order))
    return pa.table(
        {
            "share": shard_ids[order[starts]],
            "ranks": _pack(rare["rank"].to_numpy()[order], bounds),
            "histories": _pack(histories.take(order, axis=0), bounds),
        }
    )


def _compute_feature_counts(
    encoded: DataFrame, frequent: _FrequentTokens, softmax: _FactoredSoftmax
) -> np.ndarray:
    """Compute the observed and model-expected counts of each weight's (feature, outcome) pair."""
    model_bc = encoded.sparkSession.sparkContext.broadcast((softmax, frequent))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_features(batches, *model_bc.value)

    # Each task emits a full table of partial sums, so run only one task per core.
    n_tasks = encoded.sparkSession.sparkContext.defaultParallelism
    sums = sum_large_blocks(
        encoded.coalesce(n_tasks).mapInArrow(count_partition, BLOCKS_SCHEMA),
        2 * softmax.weights.size,
    )
    model_bc.destroy()
    return sums.reshape(2, *softmax.weights.shape)


def _count_features(
    batches: Iterator[pa.RecordBatch],
    softmax: _FactoredSoftmax,
    frequent: _FrequentTokens,
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sums for ``_compute_feature_counts`` from ``_encode_texts`` rows."""
    settings = softmax.settings
    symbol_table = np.append(frequent.symbols, np.uint32(0))

    def decode_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in _split_batches(batches, "entries"):
            yield _unpack(batch["ranks"], np.int64), _unpack_histories(
                batch["histories"], settings
            )
            byte_offsets, data = tokens.get_word_buffers(batch["entries"].drop_null())
            entries = data.view(np.int32)
            symbols = symbol_table.take(entries)
            frequent_indices = np.flatnonzero(entries >= 0)
            symbols[entries < 0] = _unpack(batch["rare_symbols"], np.uint32)
            histories = _build_histories(
                symbols, byte_offsets // entries.itemsize, settings
            ).take(frequent_indices, axis=0)
            yield frequent.ranks.take(entries[frequent_indices]), histories

    observed, expected = sums = _aligned_zeros((2, *softmax.weights.shape), np.float64)
    for ranks, histories in decode_batches():
        for _, rows, probs, totals, outcomes in softmax.predict(ranks, histories):
            np.add.at(
                observed.reshape(-1), (rows * settings.classes + outcomes).ravel(), 1.0
            )
            probs /= totals[:, None]
            _add_to_rows(expected, rows, probs)
    if observed.any():
        yield as_blocks(sums.ravel())


def _add_to_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add each token's values to its row for every feature, using a complex view to add two at a time.

    Tokens are processed in small chunks, column by column, so that their rows are fetched from memory only once.
    """
    if n_padding := -len(values) % _TOKENS_PER_ADDITION:
        rows = np.pad(rows, [(0, 0), (0, n_padding)])
        values = np.pad(values, [(0, n_padding), (0, 0)])
    if table.shape[1] % 2 == 0:
        table = table.view(np.complex128)
        values = values.view(np.complex64)
    width = table.shape[1]
    values = np.ascontiguousarray(
        values.reshape(-1, _TOKENS_PER_ADDITION, width).swapaxes(1, 2), table.dtype
    ).ravel()
    for row_offsets in (rows * width).reshape(len(rows), -1, 1, _TOKENS_PER_ADDITION):
        np.add.at(
            table.reshape(-1), (row_offsets + np.arange(width)[:, None]).ravel(), values
        )


def _score_batch(
    batch: pa.RecordBatch, softmax: _FactoredSoftmax, frequent: _FrequentTokens
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each text's partial score from the broadcast tokens, and the rare tokens that still need a lookup."""
    occurrences = _build_occurrences(
        batch["text"], batch["row"], frequent, softmax.classes.slots, softmax.settings
    )
    frequent_indices = np.flatnonzero(occurrences.entries >= 0)
    entries = occurrences.entries[frequent_indices]
    histories = occurrences.histories.take(frequent_indices, axis=0)
    bounds = np.searchsorted(frequent_indices, occurrences.bounds)
    scores = {
        "doc_id": batch["doc_id"],
        "row": batch["row"],
        "n_tokens": np.diff(occurrences.bounds),
        "n_known": np.diff(bounds),
        "log_counts": tokens.sum_segments(frequent.log_counts.take(entries), bounds),
        "score": tokens.sum_segments(
            softmax.scores(frequent.ranks.take(entries), histories), bounds
        ),
    }
    return pa.record_batch(scores), occurrences.rare


def _score_rare_tokens(rare: pa.RecordBatch, softmax: _FactoredSoftmax) -> pa.Table:
    """Compute each text's score contribution from a batch of rare-token lookup results."""
    counts = rare["count"].fill_null(0).to_numpy()
    ranks = rare["rank"].fill_null(0).to_numpy().copy()
    ranks[counts == 0] = softmax.classes.unseen_ranks(rare["token"].filter(counts == 0))
    scores = softmax.scores(ranks, _unpack_histories(rare["history"], softmax.settings))
    row_ids = rare["label"].dictionary_encode()
    group_ids = row_ids.indices.to_numpy()
    return pa.table(
        {
            "row": row_ids.dictionary,
            "n_rare_known": np.bincount(group_ids, counts > 0).astype(np.int64),
            "rare_log_counts": np.bincount(group_ids, np.log10(counts + SMOOTHING)),
            "rare_score": np.bincount(group_ids, scores),
        }
    )
