"""Tests for template-based line deduplication, with an in-memory reference implementation."""

import re
from collections import Counter, defaultdict
from itertools import takewhile

from finecast.llm import line_templates, queries
from finecast.llm.corpus import read_table
from finecast.llm.line_templates import (
    TemplateSettings,
    build_line_report,
    remove_recurring_lines,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, get_physical_plan

NAMES = ("ada", "bo", "cy", "dee", "eli")


def clean_texts_in_memory(
    texts: dict[int, str], settings: TemplateSettings
) -> dict[int, str]:
    def parse_line(line):
        words = re.findall(r"\S+", line, re.ASCII)
        masked = ["<*>" if re.search("[0-9@]|://", word) else word for word in words]
        tokens = words if set(masked) == {"<*>"} else masked
        return (len(tokens), *tokens[: settings.leading_tokens]), tuple(
            enumerate(tokens[settings.leading_tokens :])
        )

    lines = [
        (doc_id, line, *parse_line(line))
        for doc_id, text in texts.items()
        for line in text.split("\n")
    ]
    field_counts = Counter(
        (leaf, field) for _, _, leaf, fields in lines for field in fields
    )
    tokens_df = frame(
        "tokens array<string>",
        *(([*line[2][1:], *dict(line[3]).values()],) for line in lines),
    )
    variant_hashes = {
        line[2:]: row[0]
        for line, row in zip(lines, tokens_df.selectExpr("xxhash64(tokens)").collect())
    }
    representatives = {}
    for _, _, leaf, fields in sorted(lines, key=lambda line: variant_hashes[line[2:]]):
        for field in fields:
            representatives.setdefault((leaf, field), fields)

    def get_min_support(leaf):
        return (
            settings.min_passage_documents
            if leaf[0] > settings.passage_tokens
            else settings.min_documents
        )

    def infer_template(leaf, fields):
        constants = tuple(
            field
            for field in fields
            if field_counts[leaf, field] >= get_min_support(leaf)
        )
        for representative, n_votes in Counter(
            representatives[leaf, field] for field in constants
        ).items():
            if leaf[
                0
            ] > settings.passage_tokens and n_votes >= settings.min_similarity * len(
                fields
            ):
                return leaf, representative
        return leaf, (
            constants
            if len(constants) >= settings.min_similarity * len(fields)
            else fields
        )

    templates = [infer_template(leaf, fields) for _, _, leaf, fields in lines]
    docs_by_template = defaultdict(set)
    nonblank_indices = defaultdict(list)
    kept_lines = defaultdict(list)
    for index, (doc_id, _, leaf, _) in enumerate(lines):
        docs_by_template[templates[index]].add(doc_id)
        if leaf != (0,):
            nonblank_indices[doc_id].append(index)

    runs_by_hash = defaultdict(list)
    for doc_id, indices in nonblank_indices.items():
        for start in range(len(indices)):
            run_hash, short_line_indices = (), []
            for index in takewhile(
                lambda index: len(docs_by_template[templates[index]]) > 1,
                indices[start:],
            ):
                run_hash = hash((run_hash, templates[index]))
                if lines[index][2][0] <= settings.passage_tokens:
                    short_line_indices = [*short_line_indices, index]
                if (
                    sum(lines[i][2][0] for i in short_line_indices)
                    > settings.passage_tokens
                ):
                    runs_by_hash[run_hash].append((doc_id, short_line_indices))
    duplicate_run_indices = set()
    for occurrences in runs_by_hash.values():
        if (
            len(doc_ids := {doc_id for doc_id, _ in occurrences})
            >= settings.min_passage_documents
        ):
            duplicate_run_indices.update(
                *(
                    short_line_indices
                    for doc_id, short_line_indices in occurrences
                    if doc_id != min(doc_ids)
                )
            )

    for index, (doc_id, line, leaf, _) in enumerate(lines):
        doc_ids = docs_by_template[templates[index]]
        if index not in duplicate_run_indices and (
            leaf == (0,)
            or len(doc_ids) < get_min_support(leaf)
            or doc_id == min(doc_ids)
        ):
            kept_lines[doc_id].append(line)
    return {doc_id: "\n".join(kept_lines[doc_id]) for doc_id in texts}


def test_sample_matches_in_memory_reference(spark, medium_source):
    texts = dict(
        read_table(spark, medium_source, "documents").select("doc_id", "text").collect()
    )
    report = collect_by_id(queries.deduplicated_lines(spark, medium_source))
    assert {
        doc_id: row.text for doc_id, row in report.items()
    } == clean_texts_in_memory(texts, TemplateSettings())
    assert (
        0
        < sum(row.n_removed for row in report.values())
        < 0.2 * sum(row.n_lines for row in report.values())
    )


def test_masks_variable_fields_and_keeps_line_in_first_document():
    texts = [
        f"{generate_text(n, 12)}\n\nPosted in  news by {name} on 2024-0{n + 1}-01"
        for n, name in enumerate(NAMES)
    ]
    report = collect_by_id(build_line_report(documents(texts)))
    assert tuple(report[0]) == (0, texts[0], 3, [])
    assert tuple(report[4]) == (
        4,
        f"{generate_text(4, 12)}\n",
        3,
        [(2, 5, "Posted in news by <*> on <*>")],
    )
    assert all(
        row.removed
        for row in build_line_report(
            documents(texts), TemplateSettings(keep_first=False)
        ).collect()
    )


def test_keeps_lines_that_share_only_prefix_or_structure():
    texts = [
        f"It was {generate_text(n, 6)}\n{n} {n + 1} {n + 2}\nIn four\nIn four"
        for n in range(4)
    ]
    texts += [
        f"It was {generate_text(n, 6)}\n{n} {n + 1} {n + 2}" for n in range(4, 12)
    ]
    assert_rows_equal(remove_recurring_lines(documents(texts)), enumerate(texts))


def test_deduplicates_passage_but_not_shorter_line_across_two_documents():
    passage, shorter_line, unshared_passage = (
        generate_text(seed, n_words, line_words=100)
        for seed, n_words in enumerate([51, 50, 60])
    )
    texts = [
        f"{passage}\n{shorter_line}",
        f"Intro\n{passage}\n{shorter_line}",
        f"{unshared_passage}\n{unshared_passage}",
    ]
    assert_rows_equal(
        remove_recurring_lines(documents(texts)),
        enumerate([texts[0], f"Intro\n{shorter_line}", texts[2]]),
    )


def test_removes_near_duplicate_passages_across_two_to_four_documents():
    in_two_docs, in_three_docs, in_four_docs = (
        generate_text(seed, 60, line_words=100) for seed in range(3)
    )
    texts = [
        in_two_docs,
        edited(in_two_docs, [30]),
        in_three_docs,
        in_three_docs,
        edited(in_three_docs, [9]),
        *(edited(in_four_docs, [10 + n]) for n in range(4)),
    ]
    report = collect_by_id(build_line_report(documents(texts)))
    assert sorted(doc_id for doc_id, row in report.items() if row.text) == [0, 2, 5]
    assert report[1].removed == [(0, 2, edited(in_two_docs, [30], "<*>"))]


def test_deduplicates_multiline_passage_only_when_lines_are_consecutive():
    first = generate_text(1, 30)
    second = generate_text(2, 21)
    last = generate_text(3, 5)
    texts = [f"{first}\n{second}\n{last}", f"Intro\n{first}\n\n{second}\n{last}\nEnd"]
    texts += [f"{first}\nAside\n{second}\n{last}", f"{second}\n{first}"]
    assert_rows_equal(
        remove_recurring_lines(documents(texts)),
        enumerate([texts[0], "Intro\n\nEnd", *texts[2:]]),
    )


def test_compares_long_lines_without_truncation():
    line = generate_text(1, 40_000, line_words=10**6)
    second_half = range(20_000, 40_000)
    texts = [
        *(edited(line, [39_000], name) for name in NAMES),
        edited(line, second_half),
    ]
    assert sorted(collect_by_id(remove_recurring_lines(documents(texts)))) == [0, 5]


def test_masks_scattered_variable_words_without_masking_adjacent_words():
    line = generate_text(1, 50, line_words=100)
    variable_positions = range(3, 50, 4)
    report = collect_by_id(
        build_line_report(
            documents(edited(line, variable_positions, name) for name in NAMES)
        )
    )
    assert [report[n].removed for n in range(5)] == [[]] + [
        [(0, 5, edited(line, variable_positions, "<*>"))]
    ] * 4


def test_preserves_edge_case_rows_and_extra_columns():
    duplicate_rows = [(20, "Only a footer")] * 6
    null_id_rows = [(None, "Only a footer")] * 6
    df = with_conflicting_columns(
        frame(
            DOCUMENTS_SCHEMA,
            *enumerate(EDGE_CASE_TEXTS),
            *duplicate_rows,
            *null_id_rows,
        )
    )
    cleaned_df = remove_recurring_lines(df)
    assert cleaned_df.columns == df.columns
    assert_rows_equal(cleaned_df, df.collect())


def test_cleans_rows_with_null_or_duplicate_ids_independently():
    df = frame(
        DOCUMENTS_SCHEMA,
        (1, "Footer"),
        (2, "Footer\nOne"),
        (2, "Two\nFooter"),
        (None, "Footer\n "),
        (3, None),
    )
    settings = TemplateSettings(min_documents=3)
    assert_rows_equal(
        remove_recurring_lines(df, settings),
        [(1, "Footer"), (2, "One"), (2, "Two"), (3, None)],
    )
    assert tuple(collect_by_id(build_line_report(df, settings))[3]) == (3, None, 0, [])


def test_splits_on_ascii_whitespace_without_regexp_extract_all():
    separators = [" ", "\t", " \v ", "\f\r", "   ", "\u00a0"]
    corpus = documents(
        f"{sep}Mail{sep}to{sep}me@{n}{sep}\nSee{sep}a://b\nThe{sep}end"
        for n, sep in enumerate(separators)
    )
    expected_removed = [(0, 5, "Mail to <*>"), (1, 5, "See <*>"), (2, 5, "The end")]
    report = collect_by_id(build_line_report(corpus))
    assert [report[n].removed for n in range(6)] == [[], *[expected_removed] * 4, []]
    assert "regexp_extract_all" not in get_physical_plan(
        line_templates._parse_lines(corpus, TemplateSettings())
    )


def test_handles_empty_input():
    assert build_line_report(documents([])).isEmpty()


def test_shuffles_fields_only_for_large_leaves_without_changing_results(monkeypatch):
    # Synthetic bylines fall in one leaf; two variants of a passage fall in another with more tokens.
    passage = " ".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    corpus = documents(
        [
            *(f"Posted in the daily news by {name}" for name in NAMES),
            f"{passage} x",
            f"{passage} y",
        ]
    )
    shuffled_row_counts = []
    original_join = line_templates.lookup_join

    def lookup_join_spy(df, lookup_df, key, *args):
        if key == "value":
            shuffled_row_counts.append(df.count())
        return original_join(df, lookup_df, key, *args)

    monkeypatch.setattr(line_templates, "lookup_join", lookup_join_spy)
    expected = build_line_report(corpus).collect()
    monkeypatch.setattr(line_templates, "_SMALL_LEAF_TOKENS", 100)
    assert_rows_equal(build_line_report(corpus), expected)
    assert sum(len(row.removed) for row in expected) == 5 and shuffled_row_counts == [
        0,
        2 * 63,
    ]
