import os

import pytest

from lodgeflow.session import intermediate_folder, intermediates_removed


def store(spark, name):
    path = intermediate_folder(spark, name)
    spark.range(3).write.parquet(path)
    return path.removeprefix("file:")


def test_only_folders_of_the_block_are_removed(spark):
    earlier = store(spark, "earlier")
    with intermediates_removed(spark):
        outer = store(spark, "outer")
        with intermediates_removed(spark):
            inner = store(spark, "inner")
        assert os.path.exists(outer) and not os.path.exists(inner)
    later = store(spark, "later")
    assert [os.path.exists(p) for p in (earlier, outer, later)] == [True, False, True]


def test_a_failed_block_keeps_its_data(spark):
    with pytest.raises(ValueError), intermediates_removed(spark):
        kept = store(spark, "kept")
        raise ValueError
    assert os.path.exists(kept)
