"""Quality filtering by weak supervision.

Each rule votes that a text is good or bad, or abstains. Each rule's accuracy on good and on bad texts
is estimated solely from the agreement between rules, using expectation-maximisation (Dawid and
Skene, 1979). Texts are filtered on their posterior probability of being good, so a single unreliable rule
cannot reject a text. Implemented entirely with DataFrame expressions.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from finecast.functions.basics import safe_divide
from finecast.llm.corpus import (
    double_array_literal,
    index_range,
    let,
    null_to_empty,
    split_words,
)
from finecast.sources.scratch import materialize, scratch_block

ABSTAIN, GOOD, BAD = 0, 1, 2

# Hard limits: shorter or more repetitive texts are rejected regardless of the votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Label model priors. Their pseudo-count is a fixed fraction of the corpus size, with a minimum of a few
# documents, which keeps the classes separated when the corpus has very few bad texts.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_RIGHT_ON_GOOD = 0.95
_PRIOR_RIGHT_ON_BAD = 0.5
_PRIOR_WEIGHT = 0.01
_PRIOR_DOCUMENTS = 5


class Rule(NamedTuple):
    """A labelling function on a ratio of signal expressions: votes GOOD within ``good``, BAD outside ``tolerable``."""

    name: str
    count: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return the rule's vote, abstaining if the denominator is zero or null."""
        ratio = safe_divide(expr(self.count), expr(self.per))
        return (
            when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    Rule(
        "symbol_characters",
        "n_symbols",
        "word_chars",
        good=(0, 0.01),
        tolerable=(0, 0.08),
    ),
    Rule("letters", "n_letters", "word_chars", good=(0.92, 1), tolerable=(0.8, 1)),
    Rule(
        "words_without_letters",
        "n_letterless_words",
        "n_words",
        good=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    Rule("word_length", "word_chars", "n_words", good=(3.5, 7), tolerable=(3, 10)),
    Rule("capitals", "n_capitals", "n_letters", good=(0, 0.15), tolerable=(0, 0.5)),
    Rule(
        "exclamations", "n_exclamations", "n_words", good=(0, 0.02), tolerable=(0, 0.2)
    ),
    Rule(
        "sentence_ends",
        "n_sentences",
        "n_words",
        good=(0.02, 0.25),
        tolerable=(0.005, 0.5),
    ),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.3)),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.2),
        tolerable=(0, 0.4),
    ),
    Rule(
        "variety",
        "n_distinct_words",
        "sqrt(n_words)",
        good=(4, math.inf),
        tolerable=(2.5, math.inf),
    ),
)


class LabelModel(NamedTuple):
    """The fraction of good texts, and each rule's accuracy on good and on bad texts."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good given its votes. Abstentions are ignored."""
        log_ratios = [
            (
                (
                    0.0,
                    math.log(sensitivity / (1 - specificity)),
                    math.log((1 - sensitivity) / specificity),
                )
                if sensitivity + specificity > 1
                else (0.0, 0.0, 0.0)
            )  # a rule that does worse than chance is ignored, never inverted
            for sensitivity, specificity in zip(self.right_on_good, self.right_on_bad)
        ]
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        weights = double_array_literal(
            [prior_log_odds, *(value for by_vote in log_ratios for value in by_vote)]
        )
        evidence = transform(
            votes, lambda vote, rule_index: weights[1 + 3 * rule_index + vote]
        )
        return 1 / (1 + exp(-aggregate(evidence, weights[0], lambda acc, x: acc + x)))


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``compute_text_signals`` columns and rule results for each row of ``documents`` (doc_id, text).

    Adds base_failed (too short or too repetitive), kept (not base_failed, and meets ``min_probability``),
    quality_probability and objections (the rules that voted BAD). Each row is evaluated on its own text,
    regardless of its id. A null text has no words, so all rules abstain and base_failed is true.
    """
    votes_df = materialize(compute_text_signals(documents)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    probability = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    rule_names = array(*(lit(rule.name) for rule in rules))
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= min_probability),
        "quality_probability": probability,
        "objections": F.filter(
            rule_names, lambda _, rule_index: col("votes")[rule_index] == BAD
        ),
    }
    return votes_df.withColumns(result_columns).drop("votes")


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_iterations: int = 50, tolerance: float = 1e-3
) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` arrays of all rows.

    The corpus is scanned once to count each distinct vote pattern. The EM iterations run only on those
    counts, which have at most 3 ** n_rules rows.
    """
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_RIGHT_ON_GOOD,) * n_rules,
        (_PRIOR_RIGHT_ON_BAD,) * n_rules,
    )
    with scratch_block():
        pattern_counts = materialize(
            votes_df.groupBy("votes").agg(F.count("*").alias("n"))
        )
        for _ in range(max_iterations):
            old_model, model = model, _run_em_step(pattern_counts, model)
            old_params, new_params = (
                (m.good_share, *m.right_on_good, *m.right_on_bad)
                for m in (old_model, model)
            )
            if math.dist(old_params, new_params) < tolerance:
                break
    return model


def _run_em_step(pattern_counts: DataFrame, model: LabelModel) -> LabelModel:
    """Compute the expected good and bad counts for each vote pattern (E-step), then re-estimate the model (M-step)."""
    vote_counts = (
        pattern_counts.withColumn("good", col("n") * model.probability(col("votes")))
        .select("n", "good", posexplode("votes").alias("rule", "vote"))
        .groupBy("rule", "vote")
        .agg(F.sum("good").alias("good"), F.sum(col("n") - col("good")).alias("bad"))
        .collect()
    )

    def sum_counts(label: str, rule_index: int, *votes: int) -> float:
        return sum(
            row[label]
            for row in vote_counts
            if row.rule == rule_index and row.vote in votes
        )

    n_good, n_bad = (
        sum_counts(label, 0, ABSTAIN, GOOD, BAD) for label in ("good", "bad")
    )
    pseudo_count = max(_PRIOR_DOCUMENTS, _PRIOR_WEIGHT * (n_good + n_bad))

    def estimate_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + pseudo_count * prior) / (
            successes + failures + pseudo_count
        )

    rule_indices = range(len(model.right_on_good))
    return LabelModel(
        estimate_rate(n_good, n_bad, _PRIOR_GOOD_SHARE),
        tuple(
            estimate_rate(
                sum_counts("good", i, GOOD),
                sum_counts("good", i, BAD),
                _PRIOR_RIGHT_ON_GOOD,
            )
            for i in rule_indices
        ),
        tuple(
            estimate_rate(
                sum_counts("bad", i, BAD),
                sum_counts("bad", i, GOOD),
                _PRIOR_RIGHT_ON_BAD,
            )
            for i in rule_indices
        ),
    )


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return each row's doc_id and the counts used by the rules, computed over the full text."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count("skeleton", lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": col("word_chars"),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words, col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_letters": col("word_chars") - count_matches(r"[\P{IsAlphabetic}&&\S]"),
        "n_letterless_words": count_matches(r"(?<!\S)[\P{IsAlphabetic}&&\S]++(?!\S)"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": count_matches("!"),
        "n_sentences": count_matches(r"[.!?](?!\S)"),
    }

    def pack_hash_and_offset(i: Column) -> Column:
        return coalesce(
            shiftleft(F.hash(words[i], words[i + 1], words[i + 2]).cast("long"), 32)
            + i,
            lit(0),
        )

    derived_columns = {
        "word_chars": length(concat_ws("", words)),
        # Collapse runs of lowercase words to one letter. They make up most of a text and don't affect the regex counts.
        "skeleton": regexp_replace(text, "[a-z][a-z ]*[a-z]", "a"),
        # Encode trigrams as longs, which sort much faster than strings.
        "windows": sort_array(
            transform(index_range(size(words) - 2), pack_hash_and_offset)
        ),
    }
    return (
        documents.select("doc_id", null_to_empty("text").alias("text"))
        .withColumns(
            {
                "words": split_words(text),
                "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
            }
        )
        .withColumns(derived_columns)
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
    )


def _count_repeated_trigram_words(words: Column, packed_trigrams: Column) -> Column:
    """Count the words covered by repeated trigrams. Hash matches are compared by text to rule out collisions."""

    def decode_trigram(packed: Column) -> Column:
        i = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("phrase"),
            i.alias("start"),
        )

    candidates = sort_array(
        transform(
            _adjacent_duplicates(packed_trigrams, lambda x: shiftright(x, 32)),
            decode_trigram,
        )
    )
    starts = let(
        candidates,
        lambda trigrams: _adjacent_duplicates(trigrams, lambda x: x["phrase"])["start"],
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(item: Column, i: Column) -> Column:
        return (key(item) == key(get(sorted_array, i - 1))) | (
            key(item) == key(get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)
