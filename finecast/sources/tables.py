"""The supplier's source tables, read with their declared schemas."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from finecast.errors import MissingInputError
from finecast.sources.files import Location
from finecast.sources.schemas import TABLE_SCHEMAS


class TableSource(ABC):
    """Base class for reading the source tables. Tables are opened lazily on access."""

    spark: SparkSession
    identity: str  # Uniquely identifies the source; contains no credentials

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, filling missing columns with nulls."""

    @abstractmethod
    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with its stored schema instead of the declared one."""

    @property
    def orders(self) -> DataFrame:
        """One row per purchase order."""
        return self.read("retailer_orders")

    @property
    def order_lines(self) -> DataFrame:
        """One row per order line."""
        return self.read("retailer_order_lines")

    @property
    def shipments(self) -> DataFrame:
        """One row per shipment of an order."""
        return self.read("retailer_shipments")

    @property
    def chargebacks(self) -> DataFrame:
        """One row per chargeback; ``month`` is the charge date."""
        return self.read("retailer_chargebacks")

    @property
    def remittance_lines(self) -> DataFrame:
        """One row per raw line of the remittance CSV files sent by retailers."""
        return self.read("remittance_lines")

    @property
    def deductions(self) -> DataFrame:
        """One row per amount that a retailer deducted from a payment."""
        return self.read("retailer_deductions")

    @property
    def deduction_codes(self) -> DataFrame:
        """One row per retailer deduction code."""
        return self.read("retailer_deduction_codes")

    @property
    def retailers(self) -> DataFrame:
        """The approved retailers."""
        return self.read("retailers")

    @property
    def products(self) -> DataFrame:
        """Current product master data, one row per SKU."""
        return self.read("product_master")

    @property
    def history(self) -> DataFrame:
        """Snapshots of which product fields were populated, per SKU and date."""
        return self.read("product_master_history")

    @property
    def distribution_log(self) -> DataFrame:
        """One row per period in which a store is authorized to sell a product."""
        return self.read("distribution_log")

    @property
    def change_log(self) -> DataFrame:
        """One row per logged change to a product field."""
        return self.read("product_change_log")

    @property
    def edi_exceptions(self) -> DataFrame:
        """One row per error that a retailer reported in the supplier's EDI documents."""
        return self.read("edi_exceptions")


class ParquetTableSource(TableSource):
    """A source backed by a folder containing one ``<table>.parquet`` file or subfolder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self.identity = self.folder.qualified()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self._require(table).uri
        )

    def read_as_stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._require(table).uri)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        self._require(table)
        # The default maxFileAge would skip files that arrive with a timestamp over a week old.
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet((self.folder / f"{{{table}.parquet}}").uri)

    def _require(self, table: str) -> Location:
        location = self.folder / f"{table}.parquet"
        if not location.exists():
            raise MissingInputError(
                f"Source table '{table}' is absent from {self.folder.uri}"
            )
        return location


Source = str | TableSource


def open_tables(spark: SparkSession, source: Source) -> TableSource:
    """Resolve a job's ``source``: a Parquet folder path, or an existing ``TableSource`` such as a database."""
    return (
        source if isinstance(source, TableSource) else ParquetTableSource(spark, source)
    )
