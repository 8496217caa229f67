"""Join token occurrences to a vocabulary that is too large to broadcast.

One row per occurrence would cost more to store, shuffle and sort than to process. Instead, both sides are
hash-partitioned into buckets by token, serialized into blocks of rows, and joined per bucket in a cogroup.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finecast.llm import tokens

BUCKETS_SCHEMA = "bucket long, n_rows long, block binary"
ROWS_PER_BLOCK = 1 << 10

_BUCKETS = pa.schema({"bucket": pa.int64(), "n_rows": pa.int64(), "block": pa.binary()})
_TOKENS_PER_BUCKET = 1 << 17
_ROWS_PER_FLUSH = 1 << 17
_ROWS_PER_GROUP = 1 << 18


def bucket_count(vocab_size: int) -> int:
    """Return the number of hash buckets for a vocabulary of the given size."""
    return vocab_size // _TOKENS_PER_BUCKET + 1


def append_lookup_blocks(
    results: Iterable[tuple[pa.RecordBatch, pa.RecordBatch]], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows and its bucketed lookup blocks from (rows, occurrences) pairs.

    Occurrences must have a ``token`` column. The output has the task's own columns followed by those of
    ``BUCKETS_SCHEMA``. In each row, one of these two sets of columns is null.
    """
    buffered = []
    for rows, occurrences in results:
        schema = pa.schema([*rows.schema, *_BUCKETS])
        yield _pad_to_schema(rows, schema)
        buffered.append(occurrences)
        if sum(map(len, buffered)) >= _ROWS_PER_FLUSH:
            yield _pad_to_schema(_partition_into_buckets(buffered, n_buckets), schema)
            buffered = []
    if any(map(len, buffered)):
        yield _pad_to_schema(_partition_into_buckets(buffered, n_buckets), schema)


def look_up(
    df: DataFrame,
    vocabulary: DataFrame,
    n_buckets: int,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
) -> DataFrame:
    """Left-join token occurrences to ``vocabulary`` and apply ``func`` to one bounded-size group at a time.

    ``df`` is the materialized output of ``append_lookup_blocks``. ``vocabulary`` must have one row per token;
    unmatched occurrences get nulls. A skewed bucket, such as one with a hot token, is salted across several
    groups, and its vocabulary entries are replicated to each.
    """

    def bucket_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return append_lookup_blocks(
            ((pa.record_batch({}), batch) for batch in batches), n_buckets
        )

    def join_group(probe_blocks: pa.Table, vocab_blocks: pa.Table) -> pa.Table:
        if not len(probe_blocks):
            return empty_result
        rows = _deserialize_blocks(probe_blocks)
        entries = (
            _deserialize_blocks(vocab_blocks) if len(vocab_blocks) else empty_vocab
        )
        matches = entries.drop_columns("token").take(
            pc.index_in(rows["token"], entries["token"])
        )
        joined = pa.table(
            [*rows.columns, *matches.columns],
            names=[*rows.column_names, *matches.column_names],
        )
        return func(_as_batch(joined))

    empty_vocab = to_arrow_schema(vocabulary.schema).empty_table()
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    blocks = df.select(*_BUCKETS.names).where(isnotnull("bucket"))
    fanout = broadcast(
        blocks.groupBy("bucket").agg(
            ceil(F.sum("n_rows") / _ROWS_PER_GROUP).alias("n_groups")
        )
    )
    probes = blocks.join(fanout, "bucket").select(
        "bucket", pmod(xxhash64("block"), "n_groups"), "block"
    )
    vocab = vocabulary.mapInArrow(bucket_vocabulary, BUCKETS_SCHEMA).join(
        fanout, "bucket"
    )
    vocab = vocab.select(
        "bucket", explode(sequence(lit(0), col("n_groups") - 1)), "block"
    )
    probes, vocab = (
        side.toDF("bucket", "group", "block").groupBy("bucket", "group")
        for side in (probes, vocab)
    )
    return probes.cogroup(vocab).applyInArrow(join_group, schema)


def _partition_into_buckets(
    batches: list[pa.RecordBatch], n_buckets: int
) -> pa.RecordBatch:
    rows = _as_batch(pa.Table.from_batches(batches))
    hashes = np.concatenate([tokens.hash_words(batch["token"]) for batch in batches])
    buckets = (hashes % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(buckets)
    starts = np.flatnonzero(
        tokens.places(tokens.sizes_to_offsets(np.bincount(buckets))) % ROWS_PER_BLOCK
        == 0
    )
    rows, sizes = rows.take(order), np.diff(starts, append=len(order))
    blocks = [
        _serialize_block(rows.slice(start, size)) for start, size in zip(starts, sizes)
    ]
    return pa.record_batch([buckets[order[starts]], sizes, blocks], schema=_BUCKETS)


def _serialize_block(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(blocks: pa.Table) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks["block"]
    )


def _as_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def _pad_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        batch[f.name] if f.name in batch.schema.names else pa.nulls(len(batch), f.type)
        for f in schema
    ]
    return pa.record_batch(columns, schema=schema)
