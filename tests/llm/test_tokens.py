"""Tests for the kernels that run inside Spark tasks."""

import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from finecast.llm import tokens
from finecast.llm.array_sums import (
    BLOCKS_SCHEMA,
    as_blocks,
    sum_blocks,
    sum_large_blocks,
)
from finecast.llm.minhash import shingle_sets
from finecast.llm.page_layout import parse_layout

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé𝒜 \t\n\x0b\x00\N{NO-BREAK SPACE}", max_size=12), max_size=6
)


@given(TEXTS_STRATEGY)
def test_split_words_matches_builtin_split(texts):
    words = tokens.split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual_words = words.vocabulary.take(words.codes).to_pylist()
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        text_bytes = (text or "").encode().lower()
        assert actual_words[start:end] == text_bytes.split()
        assert all(
            text_bytes.startswith(word, offset)
            for word, offset in zip(actual_words[start:end], words.starts[start:end])
        )


def test_word_hashes_are_deterministic_and_distinct():
    words = [f"{n}".encode() for n in range(50_000)] + [
        b"",
        b"\0",
        b"\0\0",
        b"ab",
        b"ba",
    ]
    hashes = tokens.hash_words(pa.array(words))
    assert len(set(hashes.tolist())) == len(words)
    assert tokens.hash_words(pa.array(words)[-2:]).tolist() == hashes[-2:].tolist()


def test_chunks_cover_each_text_once_without_splitting(monkeypatch):
    monkeypatch.setattr(tokens, "PIECE_BYTES", 10)
    texts = pa.array(["abcd", None, "efghijk", "x" * 50, "", "y"])
    assert list(tokens.pieces(texts)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert not list(tokens.pieces(texts[:0]))


def test_sums_arrays_across_tasks(spark):
    arrays = [np.arange(3000) * factor for factor in (1, 2, 4)]
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(map(as_blocks, arrays)), BLOCKS_SCHEMA
    )
    assert sum_blocks(blocks_df).tolist() == (7 * np.arange(3000)).tolist()
    assert sum_blocks(blocks_df.limit(0)).size == 0


def test_kernels_run_on_workers_without_library_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda: (list(shingle_sets(pa.array(["a b"]), 5)), parse_layout("<p>a"))
    )
    worker_script = "import pickle, sys; pickle.load(sys.stdin.buffer)(); assert 'finecast' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )


def test_large_sum_keeps_peak_driver_memory_below_twice_result_size(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    size = 2_000_003
    blocks_df = spark.range(0, 2, 1, 2).mapInArrow(
        lambda batches: (as_blocks(np.arange(size)) for _ in batches), BLOCKS_SCHEMA
    )
    tracemalloc.start()
    try:
        total = sum_large_blocks(blocks_df, size)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(total, 2 * np.arange(size)) and peak_bytes < 2 * total.nbytes
    assert not sum_large_blocks(blocks_df.limit(0), size).any()


def test_block_encoding_is_lossless_and_uses_under_one_byte_per_count(spark):
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.5, 2_000_000)
    assert as_blocks(counts).nbytes < len(counts)
    for array in (counts, rng.normal(size=7).astype(np.float32)):
        blocks_df = spark.createDataFrame(
            pa.Table.from_batches([as_blocks(array)]), BLOCKS_SCHEMA
        )
        assert np.array_equal(sum_blocks(blocks_df), array)
