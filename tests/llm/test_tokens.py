import json
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.errors import InvalidTargetError
from tablewright.llm import tokenizer
from tablewright.llm.packing import explode_pieces, pack_documents
from tablewright.llm.queries import TOKENIZER
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokenizer import Encoder, load_encoder
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import assert_rows, final_plan


def ids_in(token_bytes):
    return tuple(np.frombuffer(token_bytes, "<u4").tolist())


def make_sample_documents():
    sizes = [int(random.Random(i).lognormvariate(3, 1.2)) for i in range(600)]
    return [(i, generate_text(i, size)) for i, size in enumerate(sizes)]


@pytest.mark.parametrize("normalizer", [None, {"type": "Lowercase"}])
def test_encoder_matches_reference_tokenizer(normalizer, monkeypatch):
    monkeypatch.setattr(tokenizer, "sized_batches", lambda batches, column: batches)
    monkeypatch.setattr(tokenizer, "_MAX_KNOWN_PIECES", 5000)
    fragments = [
        *"   \n\n\t\r.,'as1é漢\0\x1c\x85\xa0\u2003\u3000—",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(8000)]
    definition = json.loads(load_encoder(TOKENIZER, 0).definition) | {
        "normalizer": normalizer
    }
    reference = Tokenizer.from_str(json.dumps(definition))
    encoder = Encoder(json.dumps(definition), 7)
    batches = pa.table({"text": [""] * 1000 + texts}).to_batches(1000)
    for batch, token_ids, offsets in encoder.encode(batches):
        expected = reference.encode_batch(
            batch["text"].to_pylist(), add_special_tokens=False
        )
        assert [token_ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            [*e.ids, 7] for e in expected
        ]


@pytest.mark.parametrize("end_id, dtype", [(0, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_all_documents_in_order(
    spark, settings, tmp_path, encode, end_id, dtype
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_sample_documents() + make_edge_case_documents()
    output_dir = tmp_path / "token files"
    docs_df = documents(spark, rows)
    encoder = load_encoder(TOKENIZER, end_id)
    shards = write_token_files(docs_df, str(output_dir), encoder).collect()
    (output_dir / "shard-00000000-lost.tokens").write_bytes(b"left by a failed attempt")

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [(doc_id, (*encode(text), end_id)) for doc_id, text in rows]
    assert_rows([(row.doc_id, ids_in(row.ids)) for row in stored_rows], expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    token_ids = np.concatenate(
        [np.memmap(output_dir / f"{s.name}.tokens", dtype, "r") for s in shards]
    )
    assert len(shards) > 1 and tuple(token_ids) == ids_in(
        b"".join(row.ids for row in stored_rows)
    )
    with pytest.raises(InvalidTargetError):
        write_token_files(docs_df, str(output_dir), encoder)


def test_packs_every_token_exactly_once_with_bounded_padding(spark, encode):
    rows = make_sample_documents() + make_edge_case_documents()
    packed_df = pack_documents(
        documents(spark, rows), load_encoder(TOKENIZER, 1), 256, pad_id=9
    )
    sequences = packed_df.collect()
    ids_by_sequence = defaultdict(tuple)
    token_counts = Counter()
    for piece in explode_pieces(packed_df).orderBy("offset").collect():
        assert (
            piece.offset == len(ids_by_sequence[piece.sequence_id]) and piece.length > 0
        )
        ids_by_sequence[piece.sequence_id] += ids_in(piece.ids)
        indexed_tokens = enumerate(ids_in(piece.ids), piece.start)
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
        )

    encoded_docs = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    assert token_counts == Counter(
        (i, len(ids), *token) for i, ids in encoded_docs for token in enumerate(ids)
    )
    assert len(sequences) == len(ids_by_sequence)
    for row in sequences:
        assert ids_in(row.ids) == ids_by_sequence[row.sequence_id] + (9,) * (
            256 - row.n_tokens
        )
    assert sum(row.n_tokens < 0.92 * 256 for row in sequences) <= 3


def test_packs_whole_documents_by_size_class_without_shuffle(spark):
    text_expr = "repeat(' a', array(60, 40, 30, 7)[CAST(id % 4 AS INT)] - 1) AS text"
    docs_df = spark.range(0, 336, 1, 2).selectExpr("id AS doc_id", text_expr)
    packed_df = pack_documents(docs_df, load_encoder(TOKENIZER, 1), 100, max_padding=1)
    layout_counts = Counter(
        tuple(piece.length for piece in row.pieces) for row in packed_df.collect()
    )
    assert layout_counts == {(60,): 84, (40,) * 2: 42, (30,) * 3: 28, (7,) * 14: 6}
    assert "Exchange" not in final_plan(packed_df)


def test_handles_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    encoder = load_encoder(TOKENIZER, 0)
    write_token_files(empty_df, str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert pack_documents(empty_df, encoder).count() == 0
