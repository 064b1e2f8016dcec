"""Document toxicity scoring with a subword model trained on labelled documents."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.columns import as_column
from tablewright.llm.arrays import Batches, sized_batches
from tablewright.llm.frames import (
    KEY_TYPE,
    cast_id,
    row_key,
    materialize,
    normalize_text,
)
from tablewright.llm.hyperminhash import band_keys, sketch
from tablewright.llm.near_duplicates import shingle_sets
from tablewright.llm.subword_model import (
    SubwordModel,
    SubwordSettings,
    train_subword_model,
)
from tablewright.session import create_report_df, unique_name
from tablewright.skew import skew_join_aggregate

_PARAMETER_SCHEMA = "subwords ARRAY<BIGINT>, embeddings ARRAY<DOUBLE>, output ARRAY<DOUBLE>, bias ARRAY<DOUBLE>"


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    *,
    sample_docs: int = 10_000,
    sample_bytes: int = 12_000_000,
    label: str = "toxic",
    id: str = "doc_id",
    text: str = "text",
) -> SubwordModel:
    """Train a toxicity model on the documents whose ``label`` in ``labels`` is 0 or 1.

    Training runs in a single task on a hash-based sample of full texts. The sample is capped at
    ``sample_docs`` documents and ``sample_bytes`` bytes, split evenly between the classes, and
    excludes texts over 5% of ``sample_bytes``. Sample weights restore the original class balance.
    Near-duplicates with the same label are deduplicated; otherwise the model would learn the
    harmless words of a heavily duplicated text as toxic.

    Labels with a null id or value are ignored, and an id with conflicting labels is toxic.
    Duplicate rows count once. With only one class, the model always predicts that class; with no
    labels, it always predicts non-toxic.
    """
    label_value = as_column(label).cast("int")
    labels_by_id = labels.filter(label_value.isin(0, 1)).groupBy(
        cast_id(id).alias("id")
    )
    texts = docs.select(
        row_key(id, normalize_text(text)).alias("key"),
        normalize_text(text).alias("text"),
    )
    sizes = texts.select(
        "key", "key.id", F.octet_length("text").alias("size")
    ).distinct()
    labelled = skew_join_aggregate(
        sizes, labels_by_id.agg(F.max(label_value).alias("label")), "id", "inner"
    )
    labelled = materialize(
        labelled.filter(F.col("size") <= sample_bytes // 20), "labelled"
    )

    sampled_keys = []
    for class_label, count in labelled.groupBy("label").count().collect():
        keys = _sample_keys(
            labelled.filter(F.col("label") == class_label),
            sample_docs // 2,
            sample_bytes // 2,
        )
        sampled_keys += [(key, class_label, count / len(keys)) for key in keys]
    if not sampled_keys:
        return train_subword_model(
            pa.array([], pa.string()), np.int32([]), np.empty(0), settings
        )
    sampled_keys = create_report_df(
        docs.sparkSession, sampled_keys, f"key {KEY_TYPE}, label INT, weight DOUBLE"
    )
    sample = texts.join(F.broadcast(sampled_keys), "key").distinct().repartition(1)
    [params] = sample.mapInArrow(
        partial(_train, settings=settings), _PARAMETER_SCHEMA
    ).collect()
    return SubwordModel(
        settings,
        np.array(params.subwords, np.int64),
        np.reshape(params.embeddings, (-1, settings.dimensions)),
        np.reshape(params.output, (settings.dimensions, -1)),
        np.array(params.bias),
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, *, name: str = "toxicity", text: str = "text"
) -> DataFrame:
    """Add column ``name`` with the probability that each document is toxic, without a shuffle.

    The score depends only on the text. Null and empty texts get the score of a non-toxic text.
    """

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        batches = sized_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate([model.probabilities(batch["text"]) for batch in batches])
        )

    return docs.withColumn(name, probability(normalize_text(text)))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.3, *, text: str = "text"
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    score_col = unique_name("toxicity")
    scored = score_toxicity(docs, model, name=score_col, text=text)
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def _sample_keys(labelled: DataFrame, max_docs: int, max_bytes: int) -> list[tuple]:
    """Return the keys with the smallest hashes, up to the ``max_docs`` and ``max_bytes`` limits."""
    rows = labelled.orderBy(F.xxhash64("key")).limit(max_docs).collect()
    cumulative_bytes = accumulate(row.size for row in rows)
    return [
        tuple(row.key)
        for row, total in zip(rows, cumulative_bytes)
        if total <= max_bytes
    ]


def _train(batches: Batches, settings: SubwordSettings) -> Batches:
    sample = pa.Table.from_batches(batches).flatten()
    sample = sample.sort_by([("key.id", "ascending"), ("key.content", "ascending")])
    sample = sample.filter(_is_first_copy(sample))
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    model = train_subword_model(
        sample["text"].combine_chunks(), labels, weights, settings
    )
    param_names = ("subwords", "embeddings", "output", "bias")
    yield pa.record_batch(
        {name: [getattr(model, name).ravel()] for name in param_names}
    )


def _is_first_copy(sample: pa.Table) -> np.ndarray:
    """Return a mask of texts that share no LSH band with an earlier text of the same label."""
    batches = sized_batches(sample.to_batches(), "text")
    registers = np.concatenate(
        [sketch(*shingle_sets(batch["text"], 5)) for batch in batches]
    )
    bands = band_keys(registers, width=4) ^ sample["label"].to_numpy()[:, None]
    first_seen_rows = np.unique(bands, return_index=True)[1] // bands.shape[1]
    return np.bincount(first_seen_rows, minlength=len(bands)) == bands.shape[1]
