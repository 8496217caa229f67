"""A run's output folder: named, versioned datasets that are replaced atomically.

A dataset is stored in ``<folder>/<name>/v000001``, ``v000002`` and so on. A version is committed by
a marker file, which is written last, and readers use the latest committed version. A job can therefore
read the dataset it is replacing, and a failed write leaves the previous version current.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finecast.concurrency import run_concurrently
from finecast.errors import MissingInputError
from finecast.sources.files import Location
from finecast.sources.scratch import PARQUET_OPTIONS, scratch_folder

MODEL, RULE = "model", "rule"

COMPLETE_MARKER = "_COMPLETE"
_LINEAGE_FILE = "_BUILT_FROM"
_VERSION_PATTERN = re.compile(r"v(\d+)")

_WRITE_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false", "encoding": "UTF-8"},
}
_READ_OPTIONS = {
    "parquet": {},
    # With the default nullValue, a quoted empty string would be read as null, like a missing value.
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": "\0",
    },
    "json": {},
}


@dataclass(frozen=True)
class Frame:
    """The name and file format of a saved dataset. CSV and JSON require a schema; Parquet embeds its own.

    Values that do not match the schema raise an error, or are read as null if ``lenient`` is set.
    """

    name: str
    format: str = "parquet"
    schema: str | StructType | None = None
    lenient: bool = False
    partition_by: str | None = None


class Workspace:
    """Reads and writes versioned datasets in a folder, which defaults to a new scratch folder.

    Each version's commit marker records the ``scorer`` it was written for.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, scorer: str = MODEL
    ):
        self.spark, self.scorer = spark, scorer
        self.root = Location(spark, str(folder)) if folder else scratch_folder(spark)

    def of_rule(self) -> "Workspace":
        """Return a nested workspace for rule-based scoring, so its results never overwrite the model's."""
        return Workspace(self.spark, (self.root / RULE).uri, RULE)

    def scorer_of(self, dataset: Frame) -> str:
        """Return the scorer recorded for the current version of a dataset."""
        return (self.require(dataset.name) / COMPLETE_MARKER).read_text() or MODEL

    def complete_versions(
        self, name: str, newest_first: bool = False
    ) -> Iterator[Location]:
        """Iterate over the folders of all committed versions of an output."""
        folders = (
            self._version_folder(name, version)
            for version in sorted(self._versions(name), reverse=newest_first)
        )
        return (folder for folder in folders if (folder / COMPLETE_MARKER).exists())

    def current(self, name: str) -> Location | None:
        """Return the folder of an output's latest committed version, or None if there is none."""
        return next(self.complete_versions(name, newest_first=True), None)

    def require(self, name: str) -> Location:
        """Like ``current``, but raise ``MissingInputError`` if the output has no committed version."""
        folder = self.current(name)
        if folder is None:
            raise MissingInputError(
                f"'{name}' is absent from {self.root.uri}; run the step that writes it"
            )
        return folder

    @contextmanager
    def new_version(
        self, name: str, built_from: Frame | None = None
    ) -> Iterator[Location]:
        """Yield the folder for a new version, and commit it only if the block exits without error.

        ``built_from`` is an upstream dataset whose current version is recorded as lineage.
        """
        folder = self._version_folder(name, max(self._versions(name), default=0) + 1)
        upstream_path = (
            self.require(built_from.name).uri.removeprefix(self.root.uri)
            if built_from
            else None
        )
        yield folder
        if upstream_path:
            (folder / _LINEAGE_FILE).create_text(upstream_path.lstrip("/"))
        (folder / COMPLETE_MARKER).create_text(self.scorer)

    def has(self, dataset: Frame) -> bool:
        """Return whether the dataset has a committed version."""
        return self.current(dataset.name) is not None

    def read(self, dataset: Frame) -> DataFrame:
        """Read the current version of a dataset."""
        return self._load(dataset, self.require(dataset.name))

    def read_origin(self, name: str) -> DataFrame:
        """Read the version of the upstream Parquet dataset that an output was built from."""
        upstream_path = (self.require(name) / _LINEAGE_FILE).read_text()
        return self.spark.read.parquet((self.root / upstream_path).uri)

    def write(
        self,
        dataset: Frame,
        df: DataFrame,
        check: Callable[[DataFrame], object] | None = None,
        built_from: Frame | None = None,
    ) -> DataFrame:
        """Write a new version of a dataset and return the stored copy.

        ``check`` validates the written rows before the commit, and rejects them by raising.
        """
        with self.new_version(dataset.name, built_from) as folder:
            df.write.save(
                folder.uri,
                dataset.format,
                partitionBy=dataset.partition_by,
                **_WRITE_OPTIONS[dataset.format],
            )
            written_df = self._load(
                replace(dataset, schema=dataset.schema or df.schema), folder
            )
            if check:
                check(written_df)
        return written_df

    def write_all(self, outputs: Mapping[Frame, DataFrame]) -> list[DataFrame]:
        """Write new versions of independent datasets concurrently and return the stored copies."""
        return run_concurrently(
            self.spark,
            *(partial(self.write, dataset, df) for dataset, df in outputs.items()),
        )

    def append(self, dataset: Frame, df: DataFrame) -> None:
        """Append rows to the current version of a dataset, creating the dataset if it does not exist."""
        folder = self.current(dataset.name)
        if folder is None:
            self.write(dataset, df)
        else:
            df.write.save(
                folder.uri,
                dataset.format,
                "append",
                dataset.partition_by,
                **_WRITE_OPTIONS[dataset.format],
            )

    def read_or_start(self, dataset: Frame, initial_df: DataFrame) -> DataFrame:
        """Read the current version of a dataset, initializing it from ``initial_df`` if it does not exist."""
        return (
            self.read(dataset) if self.has(dataset) else self.write(dataset, initial_df)
        )

    def _load(self, dataset: Frame, folder: Location) -> DataFrame:
        mode = "PERMISSIVE" if dataset.lenient else "FAILFAST"
        return self.spark.read.load(
            folder.uri,
            dataset.format,
            dataset.schema,
            mode=mode,
            **_READ_OPTIONS[dataset.format],
        )

    def _versions(self, name: str) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, (self.root / name).names())
        return [int(match[1]) for match in matches if match]

    def _version_folder(self, name: str, version: int) -> Location:
        return self.root / name / f"v{version:06d}"
