"""Scratch storage in the cluster's shared checkpoint directory."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from finecast.errors import ConfigurationError
from finecast.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# The stored data is mostly identifiers, whose digits compress poorly with the default codec.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# A function that writes a DataFrame to storage and returns the stored copy, like ``materialize``.
Store = Callable[[DataFrame], DataFrame]

_block_scratch_folders: ContextVar[list[Location]] = ContextVar("scratch_folders")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also made known to MLlib.

    Only a session on a single machine may do without the setting; it uses its warehouse folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = spark.conf.get("spark.sql.warehouse.dir")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession) -> Location:
    """Create an empty shared folder that is deleted when the enclosing ``scratch_block`` or the application exits."""
    folder = Location(spark, checkpoint_root(spark)) / f"finecast-{uuid.uuid4().hex}"
    folder.create_temporary_folder()
    _block_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_block() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. They must not be read afterwards."""
    created_folders: list[Location] = []
    token = _block_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _block_scratch_folders.reset(token)
        for folder in created_folders:
            folder.release_temporary_folder()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so multiple passes avoid recomputing it.

    Unlike a cache, the copy survives executor loss, and each pass reads only the columns it needs.
    """
    return _store(frame, scratch_folder(frame.sparkSession))


def keeps_only_its_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(frame.sparkSession)
        with scratch_block():
            return _store(build(frame, *args, **kwargs), folder)

    return wrapper


def _store(frame: DataFrame, folder: Location) -> DataFrame:
    path = (folder / "rows").uri
    frame.write.options(**PARQUET_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
