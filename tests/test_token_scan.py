"""Tests for the retired token scan: token list and allowlist loading, scan rules and exit codes."""

import pytest

from finecast.cli import EXIT_FAILURE, EXIT_FINDINGS, main
from finecast.operators.token_scan import ScanRules, find_tokens
from finecast.plans import frames
from finecast.plans.text_checks import load_scan_rules
from finecast.sources.texts import read_text_files
from tests.support import assert_rows_equal


@pytest.fixture
def site(tmp_path):
    files = {
        "index.md": b"Losses were $680K.\n\n  Yes, $680K and 12%!  \n",
        "old notes/2023 é.md": b"$680K, 12%",
        "build/page.md": b"$680K",
        "app.min.js": b"$680K",
        "image.png": b"\xff\xfe$680K",
        "dump.txt": b"$680K" * 100,
    }
    for name, content in files.items():
        path = tmp_path / "my site" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "my site"


def test_find_tokens_applies_scan_rules(spark, site):
    rules = ScanRules(
        ["$680K", "12%", "12%"], ["12% @ 2023*"], ["build"], ["*.min.js"], max_bytes=100
    )
    assert_rows_equal(
        find_tokens(read_text_files(spark, site, rules.max_bytes), rules),
        [
            (1, "$680K", "index.md", "Losses were $680K."),
            (3, "$680K", "index.md", "Yes, $680K and 12%!"),
            (3, "12%", "index.md", "Yes, $680K and 12%!"),
            (1, "$680K", "old notes/2023 é.md", "$680K, 12%"),
        ],
    )


def test_load_scan_rules_skips_blanks_and_comments_and_treats_missing_allowlist_as_empty(
    spark, tmp_path
):
    (tmp_path / "tokens").write_text(
        "# retired in May\n\n  a # b  \né\n", encoding="utf-8"
    )
    assert load_scan_rules(
        spark, tmp_path / "tokens", tmp_path / "absent"
    ) == ScanRules(["a # b", "é"], [])


@pytest.mark.parametrize(
    "tokens, code, message",
    [
        ("$680K", EXIT_FINDINGS, "dirty"),
        ("$1M", 0, "clean"),
        ("# nothing", EXIT_FAILURE, "is empty"),
        (None, EXIT_FAILURE, "is absent"),
    ],
)
def test_exit_code_distinguishes_clean_dirty_and_misconfigured_scans(
    site, tmp_path, caplog, tokens, code, message
):
    if tokens:
        (tmp_path / "tokens").write_text(tokens)
    assert main(["scan", str(site), "--tokens", str(tmp_path / "tokens")]) == code
    assert message in caplog.text


def test_scan_reports_all_hits_in_hidden_and_special_character_paths(
    tmp_path, capsys, output, workspace
):
    names = [
        "_site/index.html",
        "_config.yml",
        "pkg/__init__.py",
        ".github/x.md",
        "a%20b/[c]#?.txt",
    ]
    for name in (*names, ".git/log", ".venv/lib.py"):
        path = tmp_path / "100% site" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("$680K\n" * 6)
    (tmp_path / "tokens").write_text("$680K")
    cli_args = [
        "scan",
        str(tmp_path / "100% site"),
        "--tokens",
        str(tmp_path / "tokens"),
    ]
    assert main([*cli_args, "--skip-folders", ".git", ".venv"]) == EXIT_FINDINGS
    expected_hits = [
        f"{name}:{line}: $680K: $680K" for name in sorted(names) for line in range(1, 7)
    ]
    assert capsys.readouterr().out.splitlines() == expected_hits
    assert main([*cli_args, "--output", output]) == EXIT_FINDINGS
    hits_df = workspace.read(frames.TOKEN_HITS_CSV)
    assert_rows_equal(
        hits_df.select("path"), [(name,) for name in (*names, ".venv/lib.py")] * 6
    )
