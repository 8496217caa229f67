"""Readers for plain text sources: directory trees and short config lists."""

from collections.abc import Collection, Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8

from finecast.errors import MissingInputError
from finecast.sources.files import Location
from finecast.sources.literals import literal_frame
from finecast.sources.scratch import materialize


def read_list(spark: SparkSession, path: str, required: bool = True) -> list[str]:
    """Read a file with one entry per line, skipping blank lines and ``#`` comments."""
    location = Location(spark, str(path))
    if not location.exists():
        if required:
            raise MissingInputError(f"The list {path} is absent")
        return []
    entries = (line.strip() for line in location.read_text().splitlines())
    return [entry for entry in entries if entry and not entry.startswith("#")]


def read_text_files(
    spark: SparkSession,
    folder: str,
    max_bytes: int,
    excluded_folders: Collection[str] = (),
) -> DataFrame:
    """Recursively read the UTF-8 files under a folder, returning each file's relative ``path`` and ``text``.

    Files over ``max_bytes`` are not opened, binary files are dropped, and ``excluded_folders`` are not traversed.
    Spark's built-in file sources ignore names starting with a dot or an underscore, so tasks list
    the tree breadth-first and read the files directly.
    """
    root = Location(spark, str(folder))
    if not root.exists():
        raise MissingInputError(f"The folder {folder} is absent")
    uri = quote(root.qualified(), safe="/:@")
    n_partitions = spark.sparkContext.defaultParallelism

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                {"path": f"{parent}/{entry.base_name}", "is_file": entry.is_file}
                for entry in filesystem.get_file_info(
                    fs.FileSelector(root_path + parent)
                )
                if (entry.is_file and entry.size <= max_bytes)
                or (
                    entry.type == fs.FileType.Directory
                    and entry.base_name not in excluded_folders
                )
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_file(root_path + path) as file:
                yield pa.record_batch({"path": [path[1:]], "content": [file.read()]})

    folders = literal_frame(spark, [("",)], "path string")
    levels = []
    while not folders.isEmpty():
        levels.append(
            materialize(
                folders.mapInArrow(list_entries, "path string, is_file boolean")
            )
        )
        folders = levels[-1].filter("NOT is_file").repartition(n_partitions, "path")
    files = (
        reduce(DataFrame.union, levels)
        .filter("is_file")
        .repartition(n_partitions, "path")
    )
    contents = files.mapInArrow(read_files, "path string, content binary")
    return contents.filter(is_valid_utf8("content")).select(
        "path", col("content").cast("string").alias("text")
    )
