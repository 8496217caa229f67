"""Reduce row size in shuffles and sorts, where each column takes eight bytes per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

# Flags are nullable, so each one takes two bits.
_FLAGS_PER_WORD = 31
_TYPE_SORT_ORDER = {"string": 1, "boolean": 2, "double": 3, "int": 4, "bigint": 5}


def _group_flags_by_word(flags: Sequence[str]) -> dict[str, Sequence[str]]:
    offsets = range(0, len(flags), _FLAGS_PER_WORD)
    return {
        f"_flags_{offset}": flags[offset : offset + _FLAGS_PER_WORD]
        for offset in offsets
    }


def pack_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Bit-pack the given boolean columns into as few long columns as possible."""
    packed_columns = {
        word: sum(
            coalesce(col(name).cast("long"), lit(2)) * 4**position
            for position, name in enumerate(names)
        )
        for word, names in _group_flags_by_word(flags).items()
    }
    return df.withColumns(packed_columns).drop(*flags)


def unpack_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Restore the boolean columns packed by ``pack_flags``."""
    flags_by_word = _group_flags_by_word(flags)
    unpacked_columns = {
        name: when(
            col(word).bitwiseAND(2 * 4**position) == 0,
            col(word).bitwiseAND(4**position) != 0,
        )
        for word, names in flags_by_word.items()
        for position, name in enumerate(names)
    }
    return df.withColumns(unpacked_columns).drop(*flags_by_word)


def reorder_for_compression(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Reorder columns by data type to improve compression, placing ``keys`` last within each type.

    Each byte range that varies between rows adds codec overhead. Round doubles vary in their trailing bytes
    and integers in their leading bytes, so placing them next to each other merges two ranges into one.
    """
    type_ranks = {
        name: _TYPE_SORT_ORDER.get(data_type, 0) for name, data_type in df.dtypes
    }
    names = sorted(
        df.columns,
        key=lambda name: (type_ranks[name], keys.index(name) if name in keys else -1),
    )
    return select_columns(df, names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by name, escaping any special characters."""
    return df.select(*(f"`{name.replace('`', '``')}`" for name in names))
