"""Remove boilerplate lines whose template recurs across documents.

Lines are parsed like log messages with a fixed-depth parse tree (Drain; He et al., 2017), grouped first by
token count and then by leading tokens. Within a leaf, fields with infrequent values are treated as
variables, so "Posted in news by alice" and "Posted in news by bob" share a template. The original
algorithm clusters lines online; this one uses frequency counts, so it is order-independent and can be
distributed across tasks. It is implemented entirely with DataFrame expressions.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from finecast.functions.basics import sum_or_zero
from finecast.llm.corpus import index_range, row_key
from finecast.operators.joins import MAX_HOT_KEYS, lookup_join
from finecast.sources.scratch import keeps_only_its_result, materialize

WILDCARD = "<*>"

# Numbers, dates, email addresses and URLs are treated as variables at any position.
_MARK_CHARACTERS = "0123456789@"
_LINK_MARK = "://"
_VARIABLE_MARK = f"[{_MARK_CHARACTERS}]|{_LINK_MARK}"
_VARIABLE_TOKEN = rf"(?<!\S)\S*?(?:{_VARIABLE_MARK})\S*"
_OTHER_SPACES = "\t\v\f\r"
_LINE_KEY = ("row_key", "line_number")
_VARIANT_COLUMNS = ("variant", "leaf", "n_lines", "n_tokens")
# A leaf with at most this many tokens always fits in a single task.
_SMALL_LEAF_TOKENS = 1 << 15


class TemplateSettings(NamedTuple):
    """Thresholds for grouping lines into templates and flagging templates as recurring."""

    min_documents: int = 5
    passage_tokens: int = (
        50  # a longer line or run of short lines is a passage, unlikely to repeat by chance
    )
    min_passage_documents: int = 2
    leading_tokens: int = 2  # prefix length; each token after the prefix is a field
    min_similarity: float = (
        0.6  # minimum fraction of a line's fields that must match its template
    )
    keep_first: bool = (
        True  # keep the line in the document with the smallest id, so that no text is lost
    )


def remove_recurring_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove recurring lines from ``documents`` (doc_id, text), preserving all columns.

    Documents that lose all their words are dropped. Other lines, including blank ones, are unchanged,
    as are null and empty texts. See ``build_line_report`` for how documents are counted.
    """
    is_emptied = isnotnull("removed") & ~col("cleaned").rlike(r"\S")
    cleaned = _with_cleaned_text(documents, settings).filter(~is_emptied)
    return cleaned.select(
        col("row").withField("text", col("cleaned")).alias("row")
    ).select("row.*")


def build_line_report(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return each row's doc_id, text without recurring lines, n_lines and ``removed`` lines.

    Each removed line has its zero-based line_number, its template and that template's document count (n_documents).
    Documents are counted by distinct doc_id, so duplicate lines and rows do not inflate the count. All rows with
    a null doc_id count as one document, which is never treated as the first. Null text stays null and has no lines.
    """
    lines = col("lines")
    removed = coalesce("removed", array())

    def with_template(line: Column) -> Column:
        template = _render_template(
            lines[line["line_number"]], line["constants"], settings
        )
        return line.withField("template", template).dropFields("constants")

    return _with_cleaned_text(documents.select("doc_id", "text"), settings).select(
        "row.doc_id",
        col("cleaned").alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        transform(removed, with_template).alias("removed"),
    )


def _with_cleaned_text(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    lines = col("lines")
    retained = transform(
        array_except(index_range(size(lines)), col("removed.line_number")),
        lambda i: lines[i],
    )
    return (
        documents.select(row_key("doc_id", "text"), struct("*").alias("row"))
        .join(_find_lines_to_remove(documents, settings), "row_key", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn(
            "cleaned",
            when(isnull("removed"), col("row.text")).otherwise(
                array_join(retained, "\n")
            ),
        )
    )


@keeps_only_its_result
def _find_lines_to_remove(
    documents: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the row_key and sorted ``removed`` lines for each text that has lines to remove."""
    lines = materialize(_parse_lines(documents, settings))
    # Include every frequent variant, even if it is its own template, so lookup_join can detect it as a hot key.
    frequent = (
        lines.groupBy("variant")
        .agg(F.count("*").alias("n_lines"))
        .filter(f"n_lines >= {settings.min_documents}")
    )
    templates = _infer_templates(lines, settings).join(
        frequent, ["variant", "n_lines"], "full"
    )
    templated = materialize(
        lookup_join(
            lines.drop("leaf", "fields"), templates, "variant", "n_lines", _LINE_KEY
        ).select(
            *_LINE_KEY,
            "doc_id",
            "place",
            "n_tokens",
            "constants",
            coalesce("template", "variant").alias("template"),
        )
    )
    doc_counts = _find_frequent_keys(
        templated,
        "template",
        min(settings.min_documents, settings.min_passage_documents),
    )
    shared_lines = materialize(
        lookup_join(templated, doc_counts, "template", "n_documents", _LINE_KEY).filter(
            isnotnull("n_documents")
        )
    ).withColumn("line", struct("line_number", "n_documents", "constants"))
    runs = materialize(_find_shared_passages(shared_lines, settings))
    passage_lines = (
        lookup_join(
            runs,
            _find_frequent_keys(runs, "run", settings.min_passage_documents),
            "run",
            "n_documents",
            ["row_key"],
        )
        .filter(isnotnull("n_documents"))
        .select("row_key", "doc_id", "first_id", explode("lines").alias("line"))
    )
    should_keep = (
        lit(settings.keep_first)
        & isnotnull("doc_id")
        & (col("doc_id") == col("first_id"))
    )
    return (
        shared_lines.filter(col("n_documents") >= _recurrence_threshold(settings))
        .select(*passage_lines.columns)
        .union(passage_lines)
        .filter(~should_keep)
        .groupBy("row_key")
        .agg(sort_array(collect_set("line")).alias("removed"))
    )


def _is_passage(settings: TemplateSettings) -> Column:
    return col("n_tokens") > settings.passage_tokens


def _recurrence_threshold(settings: TemplateSettings) -> Column:
    """Return the minimum document count for a line's template to be considered recurring."""
    return when(_is_passage(settings), settings.min_passage_documents).otherwise(
        settings.min_documents
    )


def _find_frequent_keys(df: DataFrame, key: str, min_documents: int) -> DataFrame:
    """Return the keys found in at least ``min_documents`` documents, with n_documents and first_id."""
    return (
        df.select(key, "doc_id")
        .distinct()
        .groupBy(key)
        .agg(F.count("*").alias("n_documents"), F.min("doc_id").alias("first_id"))
        .filter(col("n_documents") >= min_documents)
    )


def _find_shared_passages(
    shared_lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the hash (run) and lines of the shortest passages starting and ending at each shared line.

    These passages consist of consecutive shared lines, ignoring blank ones, and together cover any longer passage
    common to two texts. A line that is itself a passage contributes to the hash but not to the token count,
    so it does not cause a single adjacent short line to be removed.
    """
    text_window = Window.partitionBy("row_key")
    segment_window = Window.partitionBy("row_key", "stretch")
    is_passage = _is_passage(settings)
    running_window = text_window.orderBy("place")
    short_lines = (
        shared_lines.select(
            "row_key", "doc_id", "place", "n_tokens", "template", "line"
        )
        .distinct()
        .withColumns(
            {
                "stretch": col("place") - row_number().over(running_window),
                "end": F.sum(when(is_passage, 0).otherwise(col("n_tokens"))).over(
                    running_window
                ),
                "passed": bit_xor(when(is_passage, col("template")).otherwise(0)).over(
                    running_window
                ),
            }
        )
        .filter(~is_passage)
        .withColumn("start", col("end") - col("n_tokens"))
    )
    members = collect_list(struct("start", "end", "template", "passed", "line"))
    run = col("members")
    forward_run = members.over(
        segment_window.orderBy("start").rangeBetween(0, settings.passage_tokens)
    )
    backward_run = members.over(
        segment_window.orderBy("end").rangeBetween(-settings.passage_tokens, 0)
    )
    hashes = transform(
        run,
        lambda line: xxhash64(
            line["template"], line["passed"].bitwiseXOR(run[0]["passed"])
        ),
    )
    return (
        short_lines.select(
            "row_key", "doc_id", array(forward_run, backward_run).alias("both")
        )
        .select("row_key", "doc_id", explode("both").alias("members"))
        .filter(element_at(run, -1)["end"] - run[0]["start"] > settings.passage_tokens)
        .select(
            "row_key",
            "doc_id",
            xxhash64(hashes).alias("run"),
            run["line"].alias("lines"),
        )
    )


def _parse_lines(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return non-blank lines, indexed consecutively (place), with hashes of their leaf, tokens (variant) and fields."""
    tokens = col("tokens")
    n_leading = settings.leading_tokens
    numbered = transform(
        split("text", "\n"),
        lambda line, i: struct(i.alias("line_number"), line.alias("line")),
    )
    non_blank = F.filter(numbered, lambda entry: entry["line"].rlike(r"\S"))
    return (
        documents.select(row_key("doc_id", "text"), "doc_id", "text")
        .select("row_key", "doc_id", posexplode(non_blank).alias("place", "numbered"))
        .select("row_key", "doc_id", "place", "numbered.*")
        .withColumn("tokens", _mask_variable_tokens(col("line")))
        .select(
            *_LINE_KEY,
            "doc_id",
            "place",
            xxhash64(size(tokens), F.slice(tokens, 1, n_leading)).alias("leaf"),
            xxhash64(tokens).alias("variant"),
            size(tokens).alias("n_tokens"),
            transform(
                F.slice(tokens, n_leading + 1, size(tokens)),
                lambda token: F.hash(token),
            ).alias("fields"),
        )
    )


def _mask_variable_tokens(line: Column) -> Column:
    """Tokenize a line and mask obvious variables. A line with only variables is treated as data and left unmasked.

    Substring search and single-character splits are several times faster than regexes, so regexes only run
    on lines that contain a variable.
    """
    normalized = translate(line, _OTHER_SPACES, " " * len(_OTHER_SPACES))
    normalized = when(_contains_any(line, _OTHER_SPACES), normalized).otherwise(line)
    has_variable = _contains_any(line, [*_MARK_CHARACTERS, _LINK_MARK])
    has_plain_token = line.rlike(rf"(?<!\S)(?!\S*(?:{_VARIABLE_MARK}))\S")
    masked = when(
        has_variable & has_plain_token,
        regexp_replace(normalized, _VARIABLE_TOKEN, WILDCARD),
    )
    return array_remove(split(masked.otherwise(normalized), " "), "")


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, substrings))


@keeps_only_its_result
def _infer_templates(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return n_lines, the template and a constant-field mask for each variant that has variable fields.

    A field is constant if the number of lines in the leaf with its value meets the recurrence threshold.
    Near-duplicate passages edited at different positions have different constants. To group them, the smallest
    variant with a given value is that value's leader, and a passage uses as its template the variant that is
    the leader for at least ``min_similarity`` of its fields.

    Lines are partitioned by leaf so fields can be compared without another shuffle. Only skewed leaves, with more
    than 1 / ``MAX_HOT_KEYS`` of all tokens, are distributed by field; there are few enough of them to broadcast.
    """
    is_frequent = col("support") >= _recurrence_threshold(settings)
    is_candidate = is_frequent & (col("least") < col("greatest"))
    leaf_aggs = {
        "support": F.count("*"),
        "least": F.min("variant"),
        "greatest": F.max("variant"),
    }
    value_aggs = {"support": F.sum("n_lines"), "leader": F.min("variant")}
    max_tokens = max(
        _SMALL_LEAF_TOKENS,
        lines.agg(sum_or_zero("n_tokens")).first()[0] // MAX_HOT_KEYS,
    )
    hot_leaves = materialize(
        _aggregate_by_group(lines, ["leaf", "n_tokens"], leaf_aggs).filter(
            col("support") * col("n_tokens") > max_tokens
        )
    )

    unskewed = lines.join(broadcast(hot_leaves), "leaf", "left_anti").repartition(
        "leaf"
    )
    unskewed = _explode_fields(
        _count_variants(
            _add_window_aggregates(unskewed, ["leaf"], leaf_aggs).filter(is_candidate)
        )
    )
    unskewed = _add_window_aggregates(unskewed, ["value", "leaf"], value_aggs)

    skewed = _explode_fields(
        materialize(
            _count_variants(
                lines.join(
                    broadcast(hot_leaves.filter(is_candidate)), "leaf", "left_semi"
                )
            )
        )
    )
    constants = (
        _aggregate_by_group(skewed, ["value", "n_tokens"], value_aggs)
        .filter(is_frequent)
        .drop("n_tokens")
    )
    skewed = lookup_join(skewed, constants, "value", "support", ["variant"])
    return _build_templates(unskewed.filter(is_frequent), settings).union(
        _build_templates(skewed.filter(is_frequent), settings)
    )


def _aggregate_by_group(
    df: DataFrame, keys: list[str], aggregates: dict[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _add_window_aggregates(
    df: DataFrame, keys: list[str], aggregates: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
    )


def _count_variants(lines: DataFrame) -> DataFrame:
    return lines.groupBy("leaf", "variant", "n_tokens", "fields").agg(
        F.count("*").alias("n_lines")
    )


def _explode_fields(variants: DataFrame) -> DataFrame:
    """Explode variants to one row per field, with ``value`` set to a hash of its leaf, position and token."""
    fields = variants.select(
        *_VARIANT_COLUMNS, posexplode("fields").alias("field", "hash")
    )
    return fields.select(
        *_VARIANT_COLUMNS, "field", xxhash64("leaf", "field", "hash").alias("value")
    )


def _build_templates(
    constant_fields: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Build the output of ``_infer_templates`` from each variant's constant fields and their leaders."""
    n_fields = col("n_tokens") - settings.leading_tokens
    n_constants = size("constants")
    min_constants = settings.min_similarity * n_fields
    fallback = struct(
        bit_xor("template").alias("template"),
        flatten(collect_list("constants")).alias("constants"),
    )
    leader_template = F.min(
        when(
            _is_passage(settings) & (n_constants >= min_constants),
            F.expr("(leader AS template, constants)"),
        )
    )
    return (
        constant_fields.withColumn("leader", when(_is_passage(settings), col("leader")))
        .groupBy(*_VARIANT_COLUMNS, "leader")
        .agg(
            bit_xor("value").alias("template"), collect_list("field").alias("constants")
        )
        .groupBy(*_VARIANT_COLUMNS)
        .agg(coalesce(leader_template, fallback).alias("found"))
        .select(*_VARIANT_COLUMNS, "found.*")
        .filter((n_constants >= min_constants) & (n_constants < n_fields))
        .select(
            "variant",
            "n_lines",
            "template",
            _indexes_to_mask(col("constants"), n_fields).alias("constants"),
        )
    )


def _indexes_to_mask(numbers: Column, count: Column) -> Column:
    """Convert the indexes in ``numbers`` to a boolean mask of length ``count``. Sorting avoids a search per index."""
    present = transform(numbers, lambda index: 2 * index + 1)
    absent = transform(
        array_except(index_range(count), numbers), lambda index: 2 * index
    )
    return transform(
        sort_array(concat(present, absent)), lambda encoded: encoded % 2 == 1
    )


def _render_template(
    line: Column, constants: Column, settings: TemplateSettings
) -> Column:
    """Replace a line's variable fields with wildcards. ``constants`` is null if the line has no variable fields."""

    def mask_token(token: Column, i: Column) -> Column:
        return when(~get(constants, i - settings.leading_tokens), WILDCARD).otherwise(
            token
        )

    return array_join(transform(_mask_variable_tokens(line), mask_token), " ")
