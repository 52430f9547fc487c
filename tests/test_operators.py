"""Reusable operators on small inputs."""

import tempfile

from metaforge.operators.sizing import broadcast_if_bounded, row_count_at_most


def test_bound_is_rechecked_when_the_files_change(spark):
    path = tempfile.mkdtemp(prefix="bound-") + "/t"
    spark.range(3).write.parquet(path)
    assert row_count_at_most(spark.read.parquet(path), 5)
    assert row_count_at_most(spark.read.parquet(path), 5)
    spark.range(10).write.mode("overwrite").parquet(path)
    assert not row_count_at_most(spark.read.parquet(path), 5)
    df, hinted = broadcast_if_bounded(spark.read.parquet(path), 5)
    assert not hinted and df.count() == 10
    assert broadcast_if_bounded(spark.read.parquet(path), 10)[1]
