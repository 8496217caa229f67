"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each node represents a branch path. Repeated parts are
treated as boilerplate and varying parts as content: a node's importance is the entropy of its layouts and
texts across the pages that contain it. Each page is then scored against the tree and its low-importance
branches are pruned. The tree is a table of counts, so no task has to load all pages of a host.

Entropy is uninformative for single-page hosts, and rotating ads or user comments vary as much as
articles do. Text importance is therefore also discounted by link density, and set to zero where the
markup identifies a branch as page chrome, such as a menu or an ad.
"""

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from finecast.llm.corpus import extract_host, null_to_empty, row_key
from finecast.llm.page_layout import (
    ARTICLE,
    CHROME,
    HEADLINE,
    PARAGRAPH,
    Layout,
    parse_layout,
    sibling_keys,
)
from finecast.operators.joins import lookup_join
from finecast.sources.scratch import keeps_only_its_result, materialize

_OUTLINE_TYPE = (
    "array<struct<node: long, parent: int, role: int, is_named: boolean, chars: long, link_chars: long, "
    "style: long, texts: array<struct<value: long, chars: long>>>>"
)
# Each additional layout of a node scales the weight of its subtree's importance by this factor.
_ATTENUATION = 0.9
# Importance floor for text repeated on every page. Without it, a site of duplicates would have no main branch.
_MIN_IMPORTANCE = 0.1
_ARTICLE_WEIGHT = 20
_DOMINANT_TEXT_FRACTION = 0.9
# Minimum number of pages for a node's statistics to be reliable.
_MIN_PAGES = 3


class ExtractionSettings(NamedTuple):
    """Thresholds for pruning a branch as boilerplate. Both are relative to the page's main branch."""

    min_importance: float = 0.4
    min_information: float = 0.3  # applies only outside the main branch


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return page_id, url, the main text and n_chars for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Null html is treated as empty, and a page without main text yields an
    empty string. Pages whose URL is null or has no host do not share a tree. Duplicate rows each count
    toward the tree, and every input row gets a result regardless of its id.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array, kept: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_branch_text, _iter_strings(htmls), kept.to_pylist()),
            pa.string(),
        )

    keyed = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        null_to_empty("html").alias("html"),
    )
    keyed = keyed.withColumn("row_key", row_key("page_id", "host", "html"))
    return (
        keyed.join(_select_content_branches(keyed, settings), "row_key", "left")
        .select("page_id", "url", extract_text_udf("html", "kept").alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def build_style_tree(branches: DataFrame) -> DataFrame:
    """Aggregate the branches of all page outlines into n_pages, n_styles, importances and mean_chars per node.

    Both importances range from 0 (all pages are identical) to 1 (all differ, or there is only one page).
    Presentation importance is the entropy of the layouts. Content importance is one minus the
    length-weighted mean entropy of each text across pages.
    """
    layout = struct(col("style").alias("value"), lit(None).cast("long").alias("chars"))
    is_style = isnull("chars")
    n = col("n")
    chars = col("chars")
    node_stats = (
        branches.select("node", inline(array_append("texts", layout)))
        .where(isnotnull("value"))
        .groupBy("node", "value")
        .agg(count("*").alias("n"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            F.sum(when(is_style, n)).alias("n_pages"),
            count_if(is_style).alias("n_styles"),
            (F.sum(when(is_style, n * log(n))) / F.sum(when(is_style, n))).alias(
                "style_repeats"
            ),
            try_divide(F.sum(chars * log(n)), F.sum(chars)).alias("text_repeats"),
            coalesce(F.sum(chars), lit(0)).alias("chars"),
        )
    )

    def importance(col_name: str) -> Column:
        return greatest(
            F.round(1 - coalesce(try_divide(col_name, log("n_pages")), lit(0)), 9),
            lit(0.0),
        )

    return node_stats.select(
        "node",
        "n_pages",
        "n_styles",
        importance("style_repeats").alias("presentation"),
        importance("text_repeats").alias("content"),
        (chars / col("n_pages")).alias("mean_chars"),
    )


class _AnnotatedBranch(NamedTuple):
    """A page branch joined with the statistics of its style tree node."""

    number: int
    node: int
    parent: int
    role: int
    is_named: bool
    chars: int
    link_chars: int
    n_pages: int
    n_styles: int
    presentation: float
    content: float
    mean_chars: float


@keeps_only_its_result
def _select_content_branches(
    pages: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Return each row_key with the indices of its content branches in the ``kept`` column."""
    outline_type = DataType.fromDDL(_OUTLINE_TYPE)
    arrow_type = to_arrow_type(outline_type)

    @arrow_udf(outline_type)
    def outline_udf(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_outline, _iter_strings(hosts), _iter_strings(htmls)), arrow_type
        )

    @arrow_udf("array<int>")
    def prune_udf(annotated_pages: pa.Array) -> pa.Array:
        trees = (
            [_AnnotatedBranch(**branch) for branch in page.as_py()]
            for page in annotated_pages
        )
        return pa.array(
            (_prune(tree, settings) for tree in trees), pa.list_(pa.int32())
        )

    branches = materialize(
        pages.select(
            "row_key",
            posexplode_outer(outline_udf("host", "html")).alias("number", "branch"),
        ).select("row_key", "number", "branch.*")
    )
    return (
        lookup_join(
            branches.drop("style", "texts"),
            build_style_tree(branches),
            "node",
            "n_pages",
            ["row_key"],
        )
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct(*_AnnotatedBranch._fields))).alias("placed"))
        .select("row_key", prune_udf("placed").alias("kept"))
    )


def _iter_strings(values: pa.Array) -> Iterator[str]:
    return (value.as_py() for value in values)


def _hash(text: str, ignoring: bytes = b"") -> int:
    return int.from_bytes(
        hashlib.blake2b(
            text.encode().translate(None, ignoring), digest_size=8
        ).digest(),
        signed=True,
    )


def _build_outline(host: str, html: str) -> list[tuple]:
    """Return a page's branches as ``_OUTLINE_TYPE`` rows. Only a node's first branch carries its style and texts."""
    branches, blocks = layout = parse_layout(html)
    nodes = [_hash(host or html)]
    for branch, key in list(zip(branches, sibling_keys(branches)))[1:]:
        nodes.append(_hash(f"{nodes[branch.parent]}/{key}"))

    styles = _hash_styles(layout, nodes)
    sizes = [[0, 0] for _ in branches]
    texts = defaultdict(dict)
    for branch, text, link_chars in blocks:
        sizes[branch][0] += len(text)
        sizes[branch][1] += link_chars
        # Ignore digits so that dates and counters do not make boilerplate look unique.
        texts[nodes[branch]][_hash(text, ignoring=b"0123456789")] = len(text)
    return [
        (
            node,
            parent,
            role,
            "." in label,
            *size,
            styles.pop(node, None),
            list(texts.pop(node, {}).items()),
        )
        for node, (parent, label, role), size in zip(nodes, branches, sizes)
    ]


def _hash_styles(layout: Layout, nodes: list[int]) -> dict[int, int]:
    """Hash the distinct child labels of each node in a page, in order of first appearance."""
    children = {node: {} for node in nodes}
    for parent, label, _ in layout.branches[1:]:
        children[nodes[parent]][label] = None
    return {
        node: _hash("\n".join(["", *labels, ""])) for node, labels in children.items()
    }


def _extract_branch_text(html: str, kept: list[int]) -> str:
    branches = set(kept)
    return "\n".join(
        block.text for block in parse_layout(html).blocks if block.branch in branches
    )


def _prune(tree: list[_AnnotatedBranch], settings: ExtractionSettings) -> list[int]:
    """Return the indices of a page's content branches, dropping boilerplate.

    The core is the branch with the most informative text, on this page and across the site. The main branch
    is the article containing the core, or else the nearest container. Every branch must meet an importance
    threshold relative to the core; those outside the main branch must also meet a mean information threshold.
    """
    trusted_mask = _trust_in_markup(tree)
    importance = [
        max(branch.content, _MIN_IMPORTANCE)
        * (1 - branch.link_chars / (branch.chars + 1))
        * trusted
        for branch, trusted in zip(tree, trusted_mask)
    ]
    information = [
        score * math.sqrt(branch.chars * branch.mean_chars)
        for branch, score in zip(tree, importance)
    ]
    article = _propagate_down(
        tree,
        lambda branch, inherited: branch if branch.role == ARTICLE else inherited,
        None,
    )
    candidates = [
        branch.number for branch in tree if branch.chars and importance[branch.number]
    ]
    if not candidates:
        return []
    core = max(
        candidates,
        key=lambda i: information[i] * (_ARTICLE_WEIGHT if article[i] else 1),
    )
    main = article[core] or tree[core]
    while main.role in (PARAGRAPH, HEADLINE):
        main = tree[main.parent]
    in_main = _propagate_down(
        tree, lambda branch, inherited: inherited or branch.node == main.node, False
    )
    composite = _composite_importance(tree, importance, trusted_mask)
    node_counts = Counter(branch.node for branch in tree)
    information_threshold = (
        settings.min_information * importance[core] * tree[core].mean_chars
    )

    def is_content(branch: _AnnotatedBranch) -> bool:
        i = branch.number
        importance_threshold = settings.min_importance * importance[core]
        if in_main[i]:
            return (
                branch.role in (ARTICLE, HEADLINE)
                or max(importance[i], composite[i]) >= importance_threshold
            )
        if min(importance[i], composite[i]) < importance_threshold:
            return False
        is_informative = (
            importance[i] * branch.mean_chars / node_counts[branch.node]
            >= information_threshold
        )
        if main.role == ARTICLE:
            return branch.role == HEADLINE or bool(
                is_informative and article[i] and article[i].parent == main.parent
            )
        # Unnamed siblings may be paragraphs of one text. Keep them unless enough pages show they are uninformative.
        is_paragraph = branch.parent == main.parent and not (
            branch.is_named or main.is_named
        )
        return (
            branch.role == HEADLINE
            or is_informative
            or (is_paragraph and branch.n_pages < _MIN_PAGES)
        )

    return [i for i in candidates if is_content(tree[i])]


def _trust_in_markup(tree: list[_AnnotatedBranch]) -> list[bool]:
    """Return a mask that is False for branches marked up as page chrome and for their descendants.

    A form or "with-sidebar" column is exempt if it wraps the headline and either the article or nearly all text.
    """
    headlines, articles = (
        _sum_subtrees(tree, [b.role == role for b in tree])
        for role in (HEADLINE, ARTICLE)
    )
    chars = _sum_subtrees(tree, [branch.chars for branch in tree])

    def is_trusted(branch: _AnnotatedBranch, parent_trusted: bool) -> bool:
        i = branch.number
        wraps_content = headlines[i] > 0 and (
            articles[i] > 0 or chars[i] >= _DOMINANT_TEXT_FRACTION * chars[0]
        )
        return parent_trusted and (branch.role != CHROME or wraps_content)

    return _propagate_down(tree, is_trusted, True)


def _propagate_down(
    tree: list[_AnnotatedBranch], func: Callable, initial: object
) -> list:
    """Compute ``func(branch, parent_value)`` for each branch top-down, passing ``initial`` to the root."""
    values = []
    for branch in tree:
        values.append(func(branch, values[branch.parent] if values else initial))
    return values


def _sum_subtrees(tree: list[_AnnotatedBranch], values: list[int]) -> list[int]:
    """Sum ``values`` over each branch and its descendants."""
    sums = list(values)
    for branch in tree[:0:-1]:
        sums[branch.parent] += sums[branch.number]
    return sums


def _composite_importance(
    tree: list[_AnnotatedBranch], importance: list[float], trusted_mask: list[bool]
) -> list[float]:
    """Combine each branch's presentation importance with the text importance of its subtree, bottom-up."""
    chars = _sum_subtrees(
        tree, [branch.chars * trusted for branch, trusted in zip(tree, trusted_mask)]
    )
    weighted = [branch.chars * score for branch, score in zip(tree, importance)]
    composite = [0.0] * len(tree)
    for branch in reversed(tree):
        i = branch.number
        subtree_weight = _ATTENUATION ** (branch.n_styles - 1)
        composite[i] = (
            1 - subtree_weight
        ) * branch.presentation + subtree_weight * weighted[i] / max(chars[i], 1)
        if i:
            weighted[branch.parent] += chars[i] * composite[i]
    return composite
