"""Tests for atomic table creation and reuse across runs."""

import pytest

from settlemill.storage import get_or_create_table


def test_table_creation_is_atomic_and_idempotent(spark, tmp_path):
    def build_failing_df():
        return spark.range(4).filter("id < 3 OR raise_error('stopped') IS NULL")

    with pytest.raises(Exception, match="stopped"):
        get_or_create_table(spark, str(tmp_path), "numbers", build_failing_df)
    assert not any(tmp_path.iterdir())
    assert (
        get_or_create_table(
            spark, str(tmp_path), "numbers", lambda: spark.range(4)
        ).count()
        == 4
    )
    assert (
        get_or_create_table(spark, str(tmp_path), "numbers", build_failing_df).count()
        == 4
    )
