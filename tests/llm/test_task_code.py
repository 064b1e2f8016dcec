"""Tests that task code is pickled by value and task input is split into size-bounded batches."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from tablewright.llm.arrays import consecutive_groups, sized_batches
from tablewright.llm.near_duplicates import shingle_sets
from tablewright.llm.queries import TOKENIZER
from tablewright.llm.subword_model import train_subword_model
from tablewright.llm.tokenizer import load_encoder


def test_task_code_unpickles_without_library_installed(tmp_path):
    payload = cloudpickle.dumps(
        [load_encoder(TOKENIZER, 0), shingle_sets, train_subword_model]
    )
    script = "import pickle, sys; sys.modules['tablewright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_splits_and_merges_batches_to_target_size():
    texts = ["x" * size for size in [0, 3000, 20_000, *[700] * 40, *[0] * 100]]
    batches = list(sized_batches(pa.table({"text": texts}).to_batches(7), "text", 5000))
    text_batches = [batch["text"].to_pylist() for batch in batches]
    assert sum(text_batches, []) == texts
    assert all(len("".join(text_batch[:-1])) < 5000 for text_batch in text_batches)
    assert 7 < max(map(len, text_batches)) < 100


def test_merges_groups_across_batch_boundaries():
    table = pa.table({"a": [1, 1, 1, 1, 1, 2, 2], "b": [0, 0, 0, 0, 1, 1, 1]})
    for batch_size in (1, 2, 7):
        assert list(
            map(len, consecutive_groups(table.to_batches(batch_size), "a", "b"))
        ) == [4, 1, 2]
