"""Read and write a corpus as flat files of token ids that a training job can memory-map.

The folder holds shards of consecutive documents. A shard is three files of little-endian integers:

- ``NAME.tokens``: token ids, unsigned 16-bit if the vocabulary fits and 32-bit otherwise.
- ``NAME.offsets``: each document's start offset, plus the final end offset, unsigned 64-bit.
- ``NAME.docs``: document ids, signed 64-bit. Null ids sort last and are omitted from this file.

The Parquet table ``manifest`` lists each shard's ``name``, ``id_bytes``, ``n_docs``, ``n_tokens``
and ``base``, the token count of all preceding shards. Each task attempt writes under a unique name
and only shards in the manifest are read, so a lost executor leaves at worst some orphaned files.
"""

from __future__ import annotations

import uuid
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import InvalidTargetError
from tablewright.llm.arrays import BATCH_BYTES, Batches, pack_bytes
from tablewright.llm.frames import cast_id, normalize_text
from tablewright.llm.tokenizer import TOKEN_ID_DTYPE, Encoder
from tablewright.session import create_report_df
from tablewright.skew import sort_with_salt
from tablewright.warehouse.files import FileSystemClient

_SHARD_SCHEMA = "name STRING, id_bytes INT, n_docs BIGINT, n_tokens BIGINT"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, base BIGINT"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize ``docs``, write them to ``folder`` in ascending id order and return the manifest.

    Executors write the shards through PyArrow, so the folder must be on a shared mount, HDFS or an
    object store. Raises ``InvalidTargetError`` if it already has a manifest. A null or empty text
    is encoded as just the end token. Null ids sort last, and rows with duplicate ids are all
    written, ordered by a hash of the text.
    """
    spark = docs.sparkSession
    fs_client = FileSystemClient(spark, folder)
    folder = fs_client.absolute(folder)
    if fs_client.exists(f"{folder}/manifest"):
        raise InvalidTargetError(f"{folder} already holds token files")
    normalized_df = docs.select(
        cast_id(id).alias("doc_id"),
        F.make_valid_utf8(normalize_text(text)).alias("text"),
    )
    sorted_df = sort_with_salt(
        normalized_df.withColumn("tie", F.xxhash64("text")),
        [F.asc_nulls_last("doc_id"), F.asc("tie")],
    )
    shards_df = sorted_df.mapInArrow(
        partial(_write_shard, folder=folder, encoder=encoder), _SHARD_SCHEMA
    )
    shards = sorted(shards_df.collect())
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = create_report_df(
        spark,
        [(*shard, base) for shard, base in zip(shards, base_offsets)],
        _MANIFEST_SCHEMA,
    )
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers.
    """
    folder = FileSystemClient(spark, folder).absolute(folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, folder=folder),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def map_file(uri: str, dtype: str) -> np.ndarray:
    """Load a shard file as an array, memory-mapping local files and downloading remote ones."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(batches: Batches, folder: str, encoder: Encoder) -> Batches:
    encoded_batches = encoder.encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    name = f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}"
    id_bytes = 2 if encoder.largest_id() < 2**16 else 4
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{path}/{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch, token_ids, offsets in chain([first_batch], encoded_batches):
            token_file.write(token_ids.astype(f"<u{id_bytes}"))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
    shard_stats = {
        "id_bytes": np.int32([id_bytes]),
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }
    yield pa.record_batch({"name": [name], **shard_stats})


def _read_shards(batches: Batches, folder: str) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{shard['name']}"
        tokens = map_file(f"{stem}.tokens", f"<u{shard['id_bytes']}")
        offsets = map_file(f"{stem}.offsets", "<i8")
        non_null_ids = pa.array(map_file(f"{stem}.docs", "<i8"))
        if (len(offsets) - 1, len(tokens)) != (shard["n_docs"], shard["n_tokens"]):
            raise OSError(f"the files of {stem} do not have the sizes in the manifest")
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64())]
        )
        start = 0
        while start < len(doc_ids):
            stop = np.searchsorted(
                offsets, offsets[start] + BATCH_BYTES // TOKEN_ID_DTYPE.itemsize
            )
            bounds = offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack_bytes(
                        tokens[bounds[0] : bounds[-1]].astype(TOKEN_ID_DTYPE),
                        bounds - bounds[0],
                    ),
                }
            )
            start = stop
