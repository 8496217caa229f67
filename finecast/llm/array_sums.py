"""Element-wise summation of fixed-size arrays, such as gradients, produced one per task.

The arrays are shuffled in blocks, so no process ever holds more than one full array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

BLOCKS_SCHEMA = "block int, numbers binary"

_N_BLOCKS = 1024
_FLOAT_BYTES = _LENGTH_BYTES = 4


def as_blocks(array: np.ndarray) -> pa.RecordBatch:
    """Split a flat array into rows matching ``BLOCKS_SCHEMA``."""
    return _rows(dict(enumerate(np.array_split(array, _N_BLOCKS))))


def sum_blocks(blocks: DataFrame) -> np.ndarray:
    """Return the element-wise sum of the arrays in ``blocks``, or an empty array for empty input."""
    return _concatenate_blocks(_sum_by_block(blocks).collect())


def sum_large_blocks(blocks: DataFrame, size: int) -> np.ndarray:
    """Sum arrays of a known size like ``sum_blocks``, returning zeros for empty input.

    The result is streamed to the driver one partition at a time and written in place, so it is never held
    in memory twice. Its shuffle files are cleaned up immediately so they do not accumulate.
    """
    total = np.zeros(size, np.float32)
    block_views = np.array_split(total, _N_BLOCKS)
    # The second shuffle computes all sums in parallel. Counting a cached RDD would start a second Python worker pool.
    block_sums = _sum_by_block(blocks).repartition("block").rdd
    for block_id, payload in block_sums.toLocalIterator():
        block_views[block_id][:] = _decompress_block(payload)
    block_sums.cleanShuffleDependencies(blocking=True)
    return total


def _sum_by_block(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("block").mapInArrow(_sum_partition, BLOCKS_SCHEMA)


def _concatenate_blocks(sums: list[Row]) -> np.ndarray:
    return np.concatenate(
        [
            np.zeros(0, np.float32),
            *(_decompress_block(row.numbers) for row in sorted(sums)),
        ]
    )


def _sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, payload in zip(batch["block"].to_pylist(), batch["numbers"]):
            sums[block_id] = sums.get(block_id, 0) + _decompress_block(
                payload.as_py()
            ).astype(np.float64)
    yield _rows(sums)


def _rows(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    payloads = [_compress_block(block) for block in blocks.values()]
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int32()),
            "numbers": pa.array(payloads, pa.binary()),
        }
    )


def _compress_block(block: np.ndarray) -> bytes:
    """Cast a block to float32, group its bytes by position (byte shuffle), and compress losslessly with zstd."""
    byte_planes = (
        block.astype(np.float32)
        .view(np.uint8)
        .reshape(-1, _FLOAT_BYTES)
        .T.copy()
        .tobytes()
    )
    return len(byte_planes).to_bytes(_LENGTH_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_block(payload: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        payload[_LENGTH_BYTES:],
        int.from_bytes(payload[:_LENGTH_BYTES]),
        "zstd",
        asbytes=True,
    )
    return (
        np.column_stack(np.frombuffer(byte_planes, np.uint8).reshape(_FLOAT_BYTES, -1))
        .ravel()
        .view(np.float32)
    )
