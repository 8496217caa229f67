"""Exceptions raised by Finecast jobs."""


class FinecastError(Exception):
    """Base class for all Finecast exceptions."""


class ConfigurationError(FinecastError, ValueError):
    """A setting or parameter is missing or invalid."""


class MissingInputError(FinecastError, FileNotFoundError):
    """A required table, dataset or list does not exist."""


class DataQualityError(FinecastError, ValueError):
    """The data violates a constraint that downstream steps rely on."""


class ModelGateError(FinecastError):
    """The model cannot be trained or fails its quality gate."""


class DatabaseError(FinecastError):
    """The operational database rejected a query."""


class DatabaseConnectionError(DatabaseError):
    """The operational database is not configured or cannot be reached."""
