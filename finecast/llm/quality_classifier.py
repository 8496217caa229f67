"""A fastText-style text classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a single embedding table. A text is represented
by the mean of its embeddings and classified by a softmax layer. Each task runs stochastic gradient
descent on its own shard of the examples, and the shard models are averaged after each round.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from finecast.functions.basics import ColumnLike
from finecast.llm import tokens
from finecast.llm.array_sums import BLOCKS_SCHEMA, as_blocks, sum_blocks
from finecast.sources.scratch import materialize, scratch_block

N_CLASSES = 2

# Shared hash for bigrams of two identical words, so that the repetition signal generalises across words.
_SAME_WORD = 0
# Marks the start and end of a word. This byte never occurs in UTF-8.
_WORD_BOUNDARY = 0xFF


class ClassifierSettings(NamedTuple):
    """Model and training hyperparameters."""

    buckets: int = 1 << 18
    dimension: int = 8
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    learning_rate: float = 0.5
    rounds: int = 2
    steps_per_round: int = 4000  # per shard, rounded up to a whole number of epochs
    shard_examples: int = 1000
    max_examples: int = (
        12_000  # larger training sets are downsampled to this size by hash
    )
    seed: int = 0


class QualityModel(NamedTuple):
    """Learned n-gram embeddings and the softmax layer applied to their mean."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    settings: ClassifierSettings


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train a model on the full text of the ``documents`` (doc_id, text) that have ``labels`` (doc_id, label).

    Uses at most ``settings.max_examples`` texts. Rows with a null id or a label other than 0 or 1 are
    ignored, null texts are treated as empty, and duplicate rows count once. With no training
    examples, the model scores every text 0.5. The result does not depend on the partitioning.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    sample_order = [xxhash64(lit(settings.seed), "doc_id"), "doc_id", "label"]
    model = _initialize_model(settings)
    with scratch_block():
        sample = (
            valid_labels.join(documents, "doc_id", "left_semi")
            .orderBy(*sample_order)
            .limit(settings.max_examples)
        )
        examples = materialize(
            documents.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .distinct()
        )
        n_shards = math.ceil(examples.count() / settings.shard_examples)
        for round_number in range(settings.rounds if n_shards else 0):
            model = _train_round(examples, n_shards, model, round_number)
    return model


def quality_score(model: QualityModel, text: ColumnLike = "text") -> Column:
    """Return the probability of label 1 for the full text. Null texts and texts without words use only the bias."""
    settings = model.settings
    bias = float(model.bias[1] - model.bias[0])
    # Mean pooling and the output layer are linear, so project each embedding once instead of per text.
    bucket_log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    broadcast_log_odds = SparkSession.active().sparkContext.broadcast(bucket_log_odds)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for chunk in tokens.pieces(texts):
            margins[chunk] = (
                _Features(texts[chunk], settings).averages(broadcast_log_odds.value)
                + bias
            )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

    return score(text)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, preserving all columns."""
    return documents.filter(quality_score(model) >= min_score)


class _Features:
    """Hashed features for a batch of texts. Character n-grams are computed once per distinct word.

    Each word contributes three equally weighted terms to the average: its unigram, its bigram with the
    previous word, and the mean of its character n-grams.
    """

    def __init__(self, texts: pa.Array, settings: ClassifierSettings):
        self.words = words = tokens.split_words(texts, tokens.PRESERVE_CASE)
        vocab_hashes = tokens.hash_words(words.vocabulary)
        current = vocab_hashes[words.codes]
        previous = np.where(
            tokens.places(words.bounds) > 0, np.roll(current, 1), np.uint64(0)
        )
        bigrams = np.where(
            previous == current,
            np.uint64(_SAME_WORD),
            tokens.combine_hashes(previous, current),
        )
        self.ngram_words, ngrams = _char_ngrams(words.vocabulary, settings.char_ngrams)
        self.ngram_bounds = tokens.sizes_to_offsets(
            np.bincount(self.ngram_words, minlength=len(vocab_hashes))
        )
        self.word_buckets, self.pair_buckets, self.ngram_buckets = (
            (hashes % np.uint64(settings.buckets)).astype(np.intp)
            for hashes in (vocab_hashes, bigrams, ngrams)
        )

    def averages(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the weighted average of ``bucket_values`` over each text's features."""
        words = self.words
        ngram_sums = np.bincount(
            self.ngram_words, bucket_values[self.ngram_buckets], len(words.vocabulary)
        )
        word_values = bucket_values[self.word_buckets] + ngram_sums / np.maximum(
            np.diff(self.ngram_bounds), 1
        )
        sums = tokens.sum_segments(
            word_values[words.codes] + bucket_values[self.pair_buckets], words.bounds
        )
        return sums / np.maximum(3 * words.counts, 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their weights in the average."""
        ngrams_by_word = self.ngram_buckets[np.argsort(self.ngram_words, kind="stable")]
        for start, end in zip(self.words.bounds, self.words.bounds[1:]):
            codes, counts = np.unique(self.words.codes[start:end], return_counts=True)
            offsets = self.ngram_bounds[codes]
            sizes = self.ngram_bounds[codes + 1] - offsets
            ngrams = ngrams_by_word[
                np.repeat(offsets, sizes)
                + tokens.places(tokens.sizes_to_offsets(sizes))
            ]
            all_buckets = np.concatenate(
                [self.word_buckets[codes], self.pair_buckets[start:end], ngrams]
            )
            weights = np.concatenate(
                [
                    counts,
                    np.ones(end - start),
                    np.repeat(counts / np.maximum(sizes, 1), sizes),
                ]
            )
            buckets, inverse = np.unique(all_buckets, return_inverse=True)
            yield buckets, (
                np.bincount(inverse, weights) / max(3 * (end - start), 1)
            ).astype(np.float32)


def _char_ngrams(
    words: pa.Array, lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram, after padding the words with boundary markers."""
    bounds, data = tokens.get_word_buffers(words)
    padded = np.insert(data, np.repeat(bounds, 2)[1:-1], _WORD_BOUNDARY)
    char_bounds = np.append(np.flatnonzero(padded >> 6 != 0b10), len(padded))
    chars = tokens.sum_segments(
        padded.astype(np.int64) << 8 * tokens.places(char_bounds), char_bounds
    )
    char_to_word = tokens.owners(bounds + 2 * np.arange(len(bounds)))[char_bounds[:-1]]
    word_indices = []
    ngram_hashes = []
    hashes = tokens.combine_hashes(chars)
    for length in range(1, max(lengths) + 1):
        if length in lengths:
            within_word = char_to_word[: len(hashes)] == char_to_word[length - 1 :]
            word_indices.append(char_to_word[: len(hashes)][within_word])
            ngram_hashes.append(hashes[within_word])
        hashes = tokens.combine_hashes(hashes[:-1] ^ chars[length:].astype(np.uint64))
    return np.concatenate(word_indices), np.concatenate(ngram_hashes)


def _initialize_model(settings: ClassifierSettings) -> QualityModel:
    output = np.random.default_rng(settings.seed).normal(
        size=(settings.dimension, N_CLASSES)
    )
    embeddings = np.zeros((settings.buckets, settings.dimension), np.float32)
    return QualityModel(
        embeddings, output.astype(np.float32), np.zeros(N_CLASSES, np.float32), settings
    )


def _train_round(
    examples: DataFrame, n_shards: int, model: QualityModel, round_number: int
) -> QualityModel:
    """Train a copy of the model on each shard and average the parameters, weighted by shard size."""
    settings = model.settings
    broadcast_params = examples.sparkSession.sparkContext.broadcast(tuple(model[:3]))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("doc_id", "ascending"), ("label", "ascending"), ("text", "ascending")]
        )
        local_model = QualityModel(
            *(array.copy() for array in broadcast_params.value), settings
        )
        _run_sgd(
            local_model,
            shard["text"].combine_chunks(),
            shard["label"].to_numpy(),
            round_number,
        )
        flat_params = np.concatenate(
            [*(array.ravel() for array in local_model[:3]), [1.0]]
        )
        return pa.Table.from_batches([as_blocks(flat_params * shard.num_rows)])

    shards = examples.withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int")
    )
    sums = sum_blocks(
        shards.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, BLOCKS_SCHEMA)
    )
    broadcast_params.unpersist()
    params = np.split(
        (sums[:-1] / sums[-1]).astype(np.float32),
        np.cumsum([array.size for array in model[:2]]),
    )
    return QualityModel(
        *(param.reshape(array.shape) for param, array in zip(params, model)), settings
    )


def _run_sgd(
    model: QualityModel, texts: pa.Array, labels: np.ndarray, round_number: int
) -> None:
    """Update the model in place, one example at a time. The learning rate decays linearly to zero over all rounds."""
    embeddings, output, bias, settings = model
    bags = [
        bag
        for chunk in tokens.pieces(texts)
        for bag in _Features(texts[chunk], settings).bags()
    ]
    rng = np.random.default_rng([settings.seed, round_number])
    n_epochs = math.ceil(settings.steps_per_round / len(bags))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(n_epochs)])
    for step, example_index in enumerate(order):
        learning_rate = settings.learning_rate * (
            1 - (round_number + step / len(order)) / settings.rounds
        )
        buckets, weights = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ vectors
        logits = mean_embedding @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[example_index]] -= 1
        error *= learning_rate
        embeddings[buckets] = vectors - np.outer(weights, output @ error)
        output -= np.outer(mean_embedding, error)
        bias -= error
