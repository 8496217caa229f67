"""URL classification by longest matching rule, falling back to logistic regression.

The model's features are hashed character n-grams of the host and path. Training and scoring use
DataFrame expressions; only the fixed-size weight vector passes through the driver.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    greatest,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    size,
    split,
    sqrt,
    startswith,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from finecast.functions.basics import sum_or_zero
from finecast.llm.corpus import (
    double_array_literal,
    extract_host,
    index_range,
    let,
    lower_ascii,
    null_to_empty,
    extract_path,
)
from finecast.llm.quasi_newton import minimize
from finecast.sources.scratch import materialize, scratch_block

ALLOW, BLOCK = "allow", "block"

_BYTES_PER_RULE = 100
_RULE_SALTS = 64


class RegressionSettings(NamedTuple):
    """Feature hashing and training settings for the logistic regression."""

    buckets: int = 1 << 15
    ngrams: tuple[int, ...] = (3, 4, 5)
    penalty: float = 0.02  # L2 regularization strength
    max_passes: int = 20
    max_examples: int = (
        50_000  # larger training sets are downsampled to this size by hash
    )


class UrlModel(NamedTuple):
    """A trained URL model with one weight per hash bucket, followed by the intercept."""

    weights: list[float]
    settings: RegressionSettings


def train_url_model(
    labelled_urls: DataFrame, settings: RegressionSettings = RegressionSettings()
) -> UrlModel:
    """Fit the model to ``labelled_urls`` (url, blocked boolean), running one Spark job per gradient evaluation.

    Trains on at most ``settings.max_examples`` rows after dropping duplicates and rows with nulls.
    With no training examples, every URL gets a probability of 0.5 and is allowed.
    """
    sampled = (
        labelled_urls.select("url", col("blocked").cast("int"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
        .limit(settings.max_examples)
    )
    with scratch_block():
        # The training set is small and bounded, so summing the gradient in one task is faster than shuffling.
        examples = materialize(
            _with_ngram_features(_with_host_and_path(sampled), settings)
        ).coalesce(1)
        weights = minimize(
            partial(_loss_and_gradient, examples, settings),
            settings.buckets + 1,
            settings.max_passes,
        )
    return UrlModel(weights.tolist(), settings)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: DataFrame,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and block_probability for each row of ``pages`` (page_id, url).

    A row of ``rules`` (host, path, verdict) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule wins, with ties going to block. If no rule matches, a URL is blocked
    when the model's probability exceeds 0.5. A URL that is null or lacks ``://`` has an empty host and
    path and is scored by the intercept alone. A valid rule needs a host and a verdict of allow or block; a
    null path is treated as empty. Rows are classified independently, regardless of id.
    """
    matched = _with_best_matching_rule(
        _with_host_and_path(pages.select("page_id", "url")), rules, max_broadcast_bytes
    )
    is_blocked = coalesce(col("best.blocks"), col("block_probability") > 0.5)
    return (
        _with_ngram_features(matched, model.settings)
        .withColumn("block_probability", _probability(_log_odds(model.weights)))
        .withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
        .select("page_id", "host", "path", "best.rule", "verdict", "block_probability")
    )


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    return urls.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).drop("url")


def _with_ngram_features(urls: DataFrame, settings: RegressionSettings) -> DataFrame:
    """Add a ``features`` column with the hash bucket of every n-gram in the dot-padded host and the path."""

    def hash_ngrams(part: str, n: int) -> Column:
        def hash_ngram_at(start: Column) -> Column:
            ngram = (col(part)[start + offset] for offset in range(n))
            return pmod(F.hash(lit(part), *ngram), lit(settings.buckets))

        return transform(index_range(size(part) - (n - 1)), hash_ngram_at)

    parts = {
        "host_chars": concat(lit("."), "host", lit(".")),
        "path_chars": lower_ascii("path"),
    }
    return (
        urls.withColumns({name: split(part, "") for name, part in parts.items()})
        .withColumn(
            "features",
            concat(*(hash_ngrams(part, n) for part in parts for n in settings.ngrams)),
        )
        .drop(*parts)
    )


def _feature_value() -> Column:
    """Return the per-n-gram value that normalizes the feature vector for URL length."""
    return 1 / sqrt(greatest(size("features"), lit(1)))


def _log_odds(weights: list[float]) -> Column:
    def sum_weights(weight_array: Column) -> Column:
        return aggregate(
            "features", lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
        )

    return (
        let(double_array_literal(weights), sum_weights) * _feature_value() + weights[-1]
    )


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _loss_and_gradient(
    examples: DataFrame, settings: RegressionSettings, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularized log loss and gradient. Two extra buckets sum the intercept gradient and the loss."""
    log_odds = col("log_odds")
    blocked = col("blocked")
    bucket = col("bucket")
    loss = (
        log1p(exp(-F.abs(log_odds))) + greatest(log_odds, lit(0.0)) - blocked * log_odds
    )
    value = when(bucket < settings.buckets, col("value")).otherwise(1.0)
    totals = (
        examples.withColumns(
            {"log_odds": _log_odds(weights.tolist()), "value": _feature_value()}
        )
        .withColumn(
            "bucket",
            explode(concat("features", lit([settings.buckets, settings.buckets + 1]))),
        )
        .groupBy("bucket")
        .agg(
            F.sum(
                when(bucket > settings.buckets, loss).otherwise(
                    (_probability(log_odds) - blocked) * value
                )
            )
        )
    )
    sums = np.zeros(settings.buckets + 2)
    for bucket_index, total in totals.collect():
        sums[bucket_index] = total
    return (
        sums[-1] + settings.penalty * (weights @ weights) / 2,
        sums[:-1] + settings.penalty * weights,
    )


def _with_best_matching_rule(
    urls: DataFrame, rules: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Add the ``best`` matching rule, using one equi-join per distinct domain depth (label count) in the rules.

    If the rules are too large to broadcast, the join is salted because URLs are skewed toward a few domains.
    """
    domain = lower_ascii("host")
    prefix = null_to_empty("path")
    name = concat(domain, prefix)
    rule = struct(
        length(name),
        (col("verdict") == BLOCK).alias("blocks"),
        name.alias("rule"),
        prefix.alias("prefix"),
    )
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    estimated_bytes, depths = valid_rules.agg(
        sum_or_zero(_BYTES_PER_RULE + 2 * octet_length(name)),
        collect_set(size(split("host", r"\."))),
    ).first()
    by_domain = valid_rules.groupBy(domain.alias("domain")).agg(
        collect_set(rule).alias("rules")
    )
    if estimated_bytes <= max_broadcast_bytes:
        by_domain = broadcast(by_domain)
        join_keys = ["domain"]
    else:
        by_domain = by_domain.withColumn("salt", explode(index_range(lit(_RULE_SALTS))))
        join_keys = ["domain", "salt"]

    matching_rules = F.filter(
        "rules", lambda candidate: startswith("path", candidate["prefix"])
    )
    null_rule = lit(None).cast(by_domain.schema["rules"].dataType.elementType)
    urls = urls.withColumns(
        {"best": null_rule, "salt": pmod(F.hash(*urls.columns), lit(_RULE_SALTS))}
    )
    for depth in sorted(depths):
        urls = (
            urls.withColumn("domain", substring_index("host", ".", -depth))
            .join(by_domain, join_keys, "left")
            .withColumn("best", greatest("best", array_max(matching_rules)))
            .drop("domain", "rules")
        )
    return urls
