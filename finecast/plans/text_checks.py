"""Jobs that check published text for retired figures and phrases."""

import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from finecast.operators.token_scan import ScanRules, find_tokens
from finecast.sources.scratch import materialize
from finecast.sources.tables import Source, open_tables
from finecast.sources.texts import read_list

logger = logging.getLogger(__name__)

_LISTS_DIR = Path(__file__).resolve().parent / "lists"
DEFAULT_TOKEN_LIST = f"file:{_LISTS_DIR / 'retired_tokens.txt'}"
DEFAULT_ALLOWLIST = f"file:{_LISTS_DIR / 'allowlist.txt'}"


def load_scan_rules(
    spark: SparkSession,
    token_list: str = DEFAULT_TOKEN_LIST,
    allowlist: str | None = DEFAULT_ALLOWLIST,
    **settings,
) -> ScanRules:
    """Load rules from the token list and allowlist files, forwarding ``settings`` to ``ScanRules``.

    The token list must exist and contain at least one token. A missing allowlist is treated as empty.
    """
    allowlist_entries = read_list(spark, allowlist, required=False) if allowlist else []
    return ScanRules(read_list(spark, token_list), allowlist_entries, **settings)


def scan_step(documents: DataFrame, rules: ScanRules) -> DataFrame:
    """Scan documents with ``path`` and ``text`` columns, logging the overall status and hit count per token."""
    hits = materialize(find_tokens(documents, rules))
    hit_counts = dict.fromkeys(rules.tokens, 0) | dict(
        hits.groupBy("token").count().collect()
    )
    logger.info(
        "Token scan: %s, hits per token: %s",
        "dirty" if any(hit_counts.values()) else "clean",
        hit_counts,
    )
    return hits


def retired_token_scan(
    spark: SparkSession, source: Source, rules: ScanRules | None = None
) -> DataFrame:
    """Find lines of text in the ``documents`` table that still contain a retired figure or phrase."""
    path = concat(coalesce("source", lit("")), lit("/"), "doc_id", lit(".txt"))
    documents = (
        open_tables(spark, source)
        .read("documents")
        .select("doc_id", path.alias("path"), "text")
    )
    return scan_step(documents, rules or load_scan_rules(spark))
