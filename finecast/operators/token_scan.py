"""Scan published text for retired figures and phrases."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    lit,
    octet_length,
    posexplode,
    size,
    split,
    substring,
    substring_index,
    when,
)

from finecast.errors import ConfigurationError
from finecast.functions.text import matches_any_glob, strip_white_space

_EXCERPT_LENGTH = 100
_ALLOWLIST_SEPARATOR = " @ "


@dataclass(frozen=True)
class ScanRules:
    """Tokens to scan for and rules for excluding documents.

    An allowlist entry is either a glob pattern of documents to skip, or ``TOKEN @ pattern`` to allow
    one token in matching documents. A pattern must match a document's full path or its file name.
    """

    tokens: Sequence[str]
    allowlist: Sequence[str] = ()
    skipped_folders: Sequence[str] = (".git", "node_modules")
    skipped_file_names: Sequence[str] = ()
    max_bytes: int = 2_000_000

    def __post_init__(self):
        if not self.tokens:
            raise ConfigurationError(
                "The list of retired tokens is empty, so a scan would prove nothing"
            )

    def skipped_patterns(self) -> list[str]:
        """Return the glob patterns of documents excluded from the scan."""
        return [entry for entry in self.allowlist if _ALLOWLIST_SEPARATOR not in entry]

    def patterns_permitting(self, token: str) -> list[str]:
        """Return the glob patterns of documents in which ``token`` is allowed."""
        entries = (entry.partition(_ALLOWLIST_SEPARATOR) for entry in self.allowlist)
        return [
            pattern.strip()
            for name, separator, pattern in entries
            if separator and name.strip() == token
        ]


def find_tokens(documents: DataFrame, rules: ScanRules) -> DataFrame:
    """Return one row per document, line and forbidden token found.

    ``documents`` must have ``path`` and ``text`` columns. The rules are compiled to column expressions,
    so the scan is a single pass with no join or shuffle. Only documents containing a token are split into lines.
    """
    segments = split("path", "/")
    file_name = substring_index("path", "/", -1)

    def matches_path_or_name(patterns: Iterable[str]) -> Column:
        return matches_any_glob("path", patterns) | matches_any_glob(
            file_name, patterns
        )

    folders = F.slice(segments, 1, size(segments) - 1)
    is_skipped = (
        arrays_overlap(folders, lit(list(rules.skipped_folders)).cast("array<string>"))
        | matches_any_glob(file_name, rules.skipped_file_names)
        | matches_path_or_name(rules.skipped_patterns())
    )
    token_matches = (
        when(
            col("text").contains(token)
            & ~matches_path_or_name(rules.patterns_permitting(token)),
            token,
        )
        for token in dict.fromkeys(rules.tokens)
    )
    id_columns = documents.drop("path", "text").columns
    return (
        documents.filter((octet_length("text") <= rules.max_bytes) & ~is_skipped)
        .select("*", explode(array(*token_matches)).alias("token"))
        .filter(col("token").isNotNull())
        .select(
            *id_columns,
            "path",
            "token",
            posexplode(split("text", r"\r\n|\r|\n")).alias("index", "line"),
        )
        .filter(col("line").contains(col("token")))
        .select(
            *id_columns,
            (col("index") + 1).alias("line_no"),
            "token",
            "path",
            substring(strip_white_space("line"), 1, _EXCERPT_LENGTH).alias("excerpt"),
        )
    )
