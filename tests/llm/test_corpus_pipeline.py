from collections import Counter

import corpus_pipeline
from tablewright.llm.frames import materialize
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.llm.test_toxicity import sample_text

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_corpus(spark, frame, folder, texts, labels):
    rows = [
        (*row, None, ("a", "b", None)[index % 3], None)
        for index, row in enumerate(texts)
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    frame("doc_id BIGINT, toxic INT", *labels).write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_applies_each_stage_and_preserves_clean_documents(
    spark, frame, tmp_path, encode
):
    passage = generate_text("passage", 55)
    injected = [
        (1001, sample_text(1)),
        (1002, sample_text(2) + " indeed"),
        (1003, f"{generate_text('a', 90)} <{passage}>"),
        (1004, f"({passage}) {generate_text('b', 90)}"),
    ]
    texts = (
        [(i, sample_text(i)) for i in range(300)]
        + injected
        + make_edge_case_documents()
    )
    docs = write_corpus(
        spark, frame, tmp_path, texts, [(i, int(i % 5 == 0)) for i in range(250)]
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    non_toxic, deduped, trimmed, mixed = (
        Counter(row[:2] for row in result.collect()) for result in results[1:-1]
    )

    assert Counter(texts) - non_toxic == Counter(texts[:300:5])
    assert non_toxic - deduped == Counter(
        [*injected[:2], (903, generate_text("twice", 90))]
    )
    assert trimmed - deduped == Counter(
        (i, text.replace(passage, "")) for i, text in injected[2:]
    )
    assert results[3].filter("NOT n_chars <=> length(text)").isEmpty()
    assert mixed.keys() <= trimmed.keys() and max(mixed.values()) == 2
    expected_token_count = sum(len(encode(text)) + 1 for _, text in mixed.elements())
    assert results[-1].selectExpr("sum(length)").first()[0] == expected_token_count


def test_empty_corpus_produces_no_sequences(spark, frame, tmp_path):
    write_corpus(spark, frame, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
