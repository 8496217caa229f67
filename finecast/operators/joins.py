"""DataFrame unions and skew-tolerant joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    date_sub,
    explode,
    isnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from finecast.functions.basics import all_of, is_true, month_number, sum_or_zero
from finecast.functions.windows import in_order
from finecast.sources.scratch import materialize

MAX_HOT_KEYS = 8192

_BITMAP_WORDS = 1 << 19
_MONTH_SALT_BUCKETS = 12


def union_named_frames(
    dfs: Mapping[str | int, DataFrame], name_column: str
) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``name_column`` to identify each row's source."""
    tagged_dfs = (
        df.select(lit(name).alias(name_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits a skewed join only if both inputs come directly from a shuffle, which is not the case
    after an aggregation or another join on the same keys. Adding a hash of the keys to the join condition
    forces a new shuffle on both sides. Hashes do not compress, so the hash is not stored as a column.
    """
    right_keys = [f"_right_{key}" for key in keys]
    keys_match = all_of(
        col(key) == col(right_key) for key, right_key in zip(keys, right_keys)
    )
    joined = left.select(*keys, *left.drop(*keys).columns).join(
        right.withColumnsRenamed(dict(zip(keys, right_keys))),
        keys_match & (xxhash64(*keys) == xxhash64(*right_keys)),
        how,
    )
    if how.startswith(("right", "full", "outer")):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in zip(keys, right_keys)}
        )
    return joined.drop(*right_keys)


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``build_side``, without shuffling them.

    Each build-side key sets one bit in a broadcast bitmap of bounded size. The false positive rate rises
    as the bitmap fills, so the possible matches still need an exact join.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = is_true(col("_bits").bitwiseAND(bit_mask) != 0)
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        ~may_match
    ).select(*rows.columns)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    frequency: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join ``rows`` to a lookup table without concentrating a hot key in one task.

    ``table`` has one narrow row per key, with that key's row count in the ``frequency`` column, and must include
    every potentially hot key. A key is hot if it accounts for more than ``1 / MAX_HOT_KEYS`` of all rows, so
    there are fewer than ``MAX_HOT_KEYS`` of them and they are broadcast. Rows matched by the broadcast are salted
    with ``spread_by`` in the shuffle join that handles the remaining keys. Key comparison is null-safe.
    """
    value_columns = [name for name in table.columns if name != key]
    entries = materialize(
        table.select(
            col(key).alias("_key"),
            struct(*value_columns).alias("_cold"),
            lit(0).cast("long").alias("_salt"),
        )
    )
    row_count = col("_cold")[frequency]
    hot_entries = entries.filter(
        row_count * MAX_HOT_KEYS > entries.agg(sum_or_zero(row_count)).first()[0]
    ).selectExpr("_key", "_cold AS _hot")
    keys_match = col(key).eqNullSafe(col("_key"))
    salt = when(isnull("_hot"), 0).otherwise(xxhash64(*spread_by))
    return (
        rows.join(broadcast(hot_entries), keys_match, "left")
        .drop("_key")
        .join(entries, keys_match & (salt == col("_salt")), "left")
        .select(
            *rows.columns,
            *(coalesce("_hot", "_cold")[name].alias(name) for name in value_columns),
        )
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_date: str,
    state_date: str,
) -> DataFrame:
    """Left join each event to the latest state for its key on or before the event date.

    ``states`` must be unique by key and date, so the date range bounds the number of states per key.
    The join is salted by month of year: each state is replicated to the months in which it is valid
    (at most twelve), so a hot key is spread across tasks and each event is compared with only a few states.
    """
    valid_from = col(state_date)
    valid_to = col("_until")
    event_day = col(event_date)
    state_keys = [f"_state_{key}" for key in keys]
    first_month = month_number(valid_from)
    last_month = least(
        month_number(date_sub(valid_to, 1)), first_month + (_MONTH_SALT_BUCKETS - 1)
    )
    salted_states = (
        states.withColumn("_until", lead(valid_from).over(in_order(keys, valid_from)))
        .withColumn("_month", explode(sequence(first_month, last_month)))
        .withColumn("_month", pmod("_month", lit(_MONTH_SALT_BUCKETS)))
        .withColumnsRenamed(dict(zip(keys, state_keys)))
    )
    join_condition = (
        (
            xxhash64(*keys, pmod(month_number(event_day), lit(_MONTH_SALT_BUCKETS)))
            == xxhash64(*state_keys, "_month")
        )
        & all_of(col(key) == col(state_key) for key, state_key in zip(keys, state_keys))
        & (valid_from <= event_day)
        & (valid_to.isNull() | (event_day < valid_to))
    )
    # Force a sort-merge join: states compress so well that Spark would auto-broadcast them even when far too large.
    joined = events.join(salted_states.hint("merge"), join_condition, "left")
    return joined.drop("_until", "_month", *state_keys)
