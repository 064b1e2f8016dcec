import pytest

from tablewright.llm.frames import (
    _SHUFFLE_CLEANUP,
    BucketedDatabase,
    _shuffle_cleanup_enabled,
    materialize,
)
from tests.support import assert_rows


@pytest.mark.parametrize("before", ["false", "true"])
def test_overlapping_shuffle_cleanup_contexts_restore_session_conf(
    spark, settings, before
):
    settings({_SHUFFLE_CLEANUP: before})
    first = _shuffle_cleanup_enabled(spark)
    second = _shuffle_cleanup_enabled(spark)
    first.__enter__()
    with second:
        assert spark.conf.get(_SHUFFLE_CLEANUP) == "true"
        first.__exit__(None, None, None)
    assert spark.conf.get(_SHUFFLE_CLEANUP) == before


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, "")]]
)
def test_bucketing_preserves_null_keys_and_duplicates(frame, rows):
    df = frame("id BIGINT, text STRING", *rows)
    bucketed_db = BucketedDatabase.sized_for(df)
    assert_rows(materialize(df, "texts", bucketed_db, key="id"), rows)
    assert_rows(materialize(df, "texts", bucketed_db, key="id"), 2 * rows)


def test_bucket_count_scales_with_input(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "3"})
    for num_files, expected_buckets in [(1, 3), (5, 5)]:
        path = str(tmp_path / str(num_files))
        spark.range(10, numPartitions=num_files).write.parquet(path)
        assert (
            BucketedDatabase.sized_for(spark.read.parquet(path)).count
            == expected_buckets
        )
