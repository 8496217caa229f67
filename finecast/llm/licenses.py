"""Detect license texts and notices anywhere in a document using patience alignment against templates.

The word overlap between a text window and a template is an upper bound on their alignment length. This bound
is computed for whole batches at once, and only windows that could reach the minimum coverage are aligned.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from finecast.llm import tokens
from finecast.llm.alignment import Pair, patience_align
from finecast.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate

_ALPHABET = tokens.make_translation_table(string.whitespace + string.punctuation)
# Maximum match length relative to its template. The slack allows for inserted names and clause numbers.
_MAX_SPAN_RATIO = 1.5
_MATCH_TYPE = "array<struct<license: string, terms: string, coverage: double, start: long, end: long>>"
_MATCH_FIELDS = {
    "license": "string",
    "terms": "string",
    "coverage": "double",
    "start": "int64",
    "end": "int64",
}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Detect licenses in the full text of each row of ``documents`` (doc_id, text).

    Returns doc_id, licenses (sorted, comma-separated), terms (most restrictive), coverage (highest),
    n_matches and matches. Each match has license, terms, coverage (the fraction of template words
    aligned) and zero-based character offsets [start, end). Case and ASCII punctuation are ignored.
    When matches overlap on most of their words, the highest-scoring one is kept, with ties broken by
    template order. Texts with no match, including null and empty texts, get empty licenses and
    null terms. Rows are scanned independently, regardless of doc_id.
    """

    @arrow_udf(_MATCH_TYPE)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(templates, min_coverage)
        for texts in batches:
            matches = [
                doc_matches
                for chunk in tokens.pieces(texts)
                for doc_matches in scanner.scan(texts[chunk])
            ]
            yield pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    def with_rank(terms: Column) -> Column:
        return struct(array_position(lit(list(TERMS)), terms), terms.alias("terms"))

    return documents.select("doc_id", find_matches("text").alias("matches")).select(
        "doc_id",
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        array_max(transform("matches.terms", with_rank))["terms"].alias("terms"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        size("matches").cast("long").alias("n_matches"),
        "matches",
    )


class _Match(NamedTuple):
    template: LicenseTemplate
    coverage: float
    places: list[int]  # positions of the aligned words in the text
    closeness: int  # alignment score: aligned words minus missing and inserted words


class _Pattern:
    """A license template encoded with the scanner's vocabulary."""

    def __init__(
        self,
        template: LicenseTemplate,
        codes: np.ndarray,
        n_codes: int,
        min_coverage: float,
    ):
        self.template = template
        self.codes = codes.tolist()
        self.counts = np.bincount(codes, minlength=n_codes)
        self.needed = max(1, math.ceil(round(min_coverage * len(codes), 9)))
        self.width = int(_MAX_SPAN_RATIO * len(codes))
        segments = tokens.split_words(
            pa.array(re.split(r"[\[\]]", template.text)), _ALPHABET
        )
        self.required = set(np.flatnonzero(tokens.owners(segments.bounds) % 2).tolist())

    def matches(self, text_codes: np.ndarray) -> Iterator[_Match]:
        """Yield the best alignment in each candidate region, from left to right."""
        starts, upper_bounds = self._promising_starts(text_codes)
        next_candidate = 0
        while next_candidate < len(starts):
            end = np.searchsorted(starts, starts[next_candidate] + self.width)
            best: list[Pair] = []
            for i in next_candidate + np.argsort(
                -upper_bounds[next_candidate:end], kind="stable"
            ):
                if upper_bounds[i] <= len(best):
                    break
                best = max(best, self._align(text_codes, int(starts[i])), key=len)
            if best:
                positions = [position for position, _ in best]
                n_edits = (
                    len(self.codes) + positions[-1] + 1 - positions[0] - 2 * len(best)
                )
                yield _Match(
                    self.template,
                    len(best) / len(self.codes),
                    positions,
                    len(best) - n_edits,
                )
            next_candidate = np.searchsorted(starts, best[-1][0] + 1) if best else end

    def _align(self, text_codes: np.ndarray, start: int) -> list[Pair]:
        pairs = patience_align(
            text_codes[start : start + self.width].tolist(), self.codes
        )
        is_match = len(pairs) >= self.needed and self.required <= {j for _, j in pairs}
        return [(start + i, j) for i, j in pairs] if is_match else []

    def _promising_starts(
        self, text_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and word overlap counts of windows that could reach the minimum coverage."""
        positions = np.flatnonzero(self.counts[text_codes])
        by_word = positions[np.argsort(text_codes[positions], kind="stable")]
        # Cap each word's contribution to a window's overlap at its frequency in the template.
        lag_indexes = np.arange(len(by_word)) - self.counts[text_codes[by_word]]
        lagged = by_word.take(lag_indexes, mode="clip")
        cap_positions = np.where(
            (lag_indexes >= 0) & (text_codes[lagged] == text_codes[by_word]), lagged, -1
        )
        earliest_starts = np.sort(np.maximum(cap_positions, by_word - self.width) + 1)
        overlap = np.searchsorted(earliest_starts, positions, side="right") - np.arange(
            len(positions)
        )
        return positions[overlap >= self.needed], overlap[overlap >= self.needed]


class _Scanner:
    """Matches texts against all templates using a shared vocabulary. The last code marks out-of-vocabulary words."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = tokens.split_words(
            pa.array([template.text for template in templates], pa.string()), _ALPHABET
        )
        self.vocabulary = words.vocabulary
        self.n_codes = len(words.vocabulary) + 1
        self.patterns = [
            _Pattern(template, codes, self.n_codes, min_coverage)
            for template, codes in zip(
                templates, np.split(words.codes, words.bounds[1:-1])
            )
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matches for each text, ordered by position."""
        words = tokens.split_words(texts, _ALPHABET)
        oov_code = self.n_codes - 1
        codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(oov_code)
            .to_numpy()[words.codes]
        )
        known = codes != oov_code
        keys, counts = np.unique(
            tokens.owners(words.bounds)[known] * self.n_codes + codes[known],
            return_counts=True,
        )
        text_indexes, word_codes = np.divmod(keys, self.n_codes)

        matches = defaultdict(list)
        for pattern in self.patterns:
            overlap = np.bincount(
                text_indexes, np.minimum(counts, pattern.counts[word_codes])
            )
            for i in np.flatnonzero(overlap >= pattern.needed).tolist():
                matches[i] += pattern.matches(
                    codes[words.bounds[i] : words.bounds[i + 1]]
                )
        return [
            (
                _matches_to_rows(_select_best_matches(matches[i]), texts[i], words, i)
                if matches.get(i)
                else []
            )
            for i in range(len(texts))
        ]


def _select_best_matches(matches: list[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda match: -match.closeness):
        if 2 * len(covered_positions.intersection(match.places)) < len(match.places):
            selected.append(match)
            covered_positions.update(match.places)
    return sorted(selected, key=lambda match: match.places[0])


def _matches_to_rows(
    matches: list[_Match], text: pa.Scalar, words: tokens.Words, text_index: int
) -> list[tuple]:
    """Convert matches to output rows, mapping UTF-8 byte offsets to character offsets."""
    char_offsets = tokens.sizes_to_offsets(
        np.frombuffer(text.as_buffer(), np.uint8) >> 6 != 0b10
    )
    rows = []
    for template, coverage, positions, _ in matches:
        first = words.bounds[text_index] + positions[0]
        last = words.bounds[text_index] + positions[-1]
        end = words.starts[last] + len(words.vocabulary[words.codes[last]].as_py())
        rows.append(
            (
                template.license,
                template.terms,
                coverage,
                char_offsets[words.starts[first]],
                char_offsets[end],
            )
        )
    return rows
