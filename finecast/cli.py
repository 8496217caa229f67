"""Command-line interface for running the full pipeline, a single job, or a scan of text files."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finecast import plans, streaming
from finecast.errors import ConfigurationError, FinecastError
from finecast.model.trees import BoostingSettings
from finecast.operators.token_scan import ScanRules
from finecast.plans import frames
from finecast.plans.journal import run_history, run_steps
from finecast.plans.runs import build_steps, run_inputs, run_report
from finecast.plans.text_checks import load_scan_rules, scan_step
from finecast.session import build_session
from finecast.sources.database import URL_VARIABLE, Database
from finecast.sources.tables import Source, open_tables
from finecast.sources.texts import read_text_files
from finecast.sources.workspace import Frame, Workspace

logger = logging.getLogger(__name__)

EXIT_FINDINGS = 1
EXIT_FAILURE = 2


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in ``plans`` and ``streaming`` that take ``spark`` and ``source``."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _resolve_source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    return (
        Database(spark, schema=arguments.database_schema)
        if arguments.source == "database"
        else arguments.source
    )


def _setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as a date or Python literal and falling back to a string."""
    name, value = text.split("=", 1)
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return name, date.fromisoformat(value)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(arguments: argparse.Namespace) -> int:
    spark = build_session()
    workspace = Workspace(spark, arguments.output)
    tables = open_tables(spark, _resolve_source(spark, arguments))
    settings = BoostingSettings(
        arguments.trees,
        arguments.depth,
        arguments.learning_rate,
        max_bins=arguments.bins,
    )
    steps = build_steps(
        tables,
        workspace,
        extract=arguments.extract,
        synthetic_labels=arguments.synthetic_labels,
        settings=settings,
        force_empty=arguments.force_empty,
        only=arguments.only,
        resume=arguments.resume,
    )
    run_steps(
        workspace,
        steps,
        arguments.resume,
        run_inputs(tables, arguments.synthetic_labels, settings),
    )
    if not arguments.only:
        run_report(workspace).show(vertical=True)
    return 0


def _show_history(arguments: argparse.Namespace) -> int:
    history = run_history(Workspace(build_session(), arguments.output))
    history.show(history.count(), truncate=False)
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = discover_jobs().get(arguments.name)
    if job is None:
        raise ConfigurationError(
            f"There is no job '{arguments.name}'; 'finecast jobs' lists them"
        )
    options = dict(arguments.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if not set(options) <= set(valid_options):
        raise ConfigurationError(
            f"The settings of {arguments.name} are {valid_options}, not {list(options)}"
        )
    if "output" in valid_options:
        options["output"] = arguments.output
    spark = build_session()
    result = job(spark, _resolve_source(spark, arguments), **options)
    if arguments.output:
        result = Workspace(spark, arguments.output).write(
            Frame(f"results/{arguments.name}"), result
        )
    result.show(truncate=60)
    return 0


def _scan(arguments: argparse.Namespace) -> int:
    spark = build_session()
    skip_options = {
        "skipped_file_names": arguments.skip_files,
        "skipped_folders": arguments.skip_folders,
    }
    rules = load_scan_rules(
        spark, arguments.tokens, arguments.allowlist, **skip_options
    )
    texts = read_text_files(
        spark, arguments.folder, rules.max_bytes, rules.skipped_folders
    )
    hits = scan_step(texts, rules).orderBy("path", "line_no", "token")
    if arguments.output:
        Workspace(spark, arguments.output).write(frames.TOKEN_HITS_CSV, hits)
    else:
        for hit in hits.toLocalIterator():
            print(f"{hit.path}:{hit.line_no}: {hit.token}: {hit.excerpt}")
    return 0 if hits.isEmpty() else EXIT_FINDINGS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "finecast", description="Explain, predict and prevent retailer chargebacks."
    )
    commands = parser.add_subparsers(required=True)
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source",
        required=True,
        help=f"a folder of Parquet tables, or 'database' for the one in {URL_VARIABLE}",
    )
    source_parser.add_argument(
        "--database-schema", help="the database schema that holds the tables"
    )

    bool_flag = argparse.BooleanOptionalAction
    run = commands.add_parser(
        "run",
        parents=[source_parser],
        help="run the steps from source tables to published files",
    )
    run.add_argument(
        "--output",
        required=True,
        help="the folder for saved frames and published files",
    )
    run.add_argument(
        "--only", nargs="+", default=(), metavar="STEP", help="run just these steps"
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="continue the folder's last run where it stopped",
    )
    run.add_argument(
        "--extract",
        action=bool_flag,
        default=True,
        help="copy the penalties from the source first",
    )
    run.add_argument(
        "--synthetic-labels",
        action=bool_flag,
        default=True,
        help="train on labels drawn by the risk rule",
    )
    run.add_argument(
        "--force-empty",
        action="store_true",
        help="let an empty ledger replace the published one",
    )
    run.add_argument("--trees", type=int, default=BoostingSettings.n_trees)
    run.add_argument("--depth", type=int, default=BoostingSettings.max_depth)
    run.add_argument(
        "--learning-rate", type=float, default=BoostingSettings.learning_rate
    )
    run.add_argument(
        "--bins",
        type=int,
        default=BoostingSettings.max_bins,
        help="the most bins per feature",
    )
    run.set_defaults(command=_run)

    history = commands.add_parser(
        "history", help="show how far each run in an output folder got"
    )
    history.add_argument("--output", required=True)
    history.set_defaults(command=_show_history)

    job = commands.add_parser(
        "job",
        parents=[source_parser],
        help="run one job and show the start of its result",
    )
    job.add_argument("name")
    job.add_argument(
        "--output", help="the folder for the job's frames and its whole result"
    )
    job.add_argument(
        "--set",
        nargs="+",
        type=_setting,
        default=(),
        metavar="NAME=VALUE",
        help="the job's settings",
    )
    job.set_defaults(command=_run_job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    scan = commands.add_parser(
        "scan", help="look for retired figures and phrases in a folder of text files"
    )
    scan.add_argument("folder")
    scan.add_argument(
        "--tokens", required=True, help="a text file with one retired token per line"
    )
    scan.add_argument(
        "--allowlist",
        help="a text file of patterns to skip and of 'TOKEN @ pattern' entries",
    )
    scan.add_argument(
        "--skip-files",
        nargs="+",
        default=(),
        metavar="PATTERN",
        help="file names not to scan",
    )
    scan.add_argument(
        "--skip-folders",
        nargs="*",
        default=ScanRules.skipped_folders,
        metavar="NAME",
        help="default: %(default)s",
    )
    scan.add_argument(
        "--output",
        help="a folder in which to save the hits as CSV, instead of printing them",
    )
    scan.set_defaults(command=_scan)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a scan has findings, or 2 on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("finecast").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except FinecastError as error:
        logger.error("%s", error)
        return EXIT_FAILURE
