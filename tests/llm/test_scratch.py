"""Tests for the location and cleanup of scratch tables."""

from pathlib import Path

from spendstrata.llm.scratch import SHUFFLE_CLEANUP, scratch_tables


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_retained_table_survives_scratch_and_shuffle_cleanup(spark, shared_dir):
    numbers_df = spark.range(1000)
    files_before = list_shuffle_files(spark)
    with scratch_tables(numbers_df) as scratch:
        counts_df = scratch.save(
            numbers_df.groupBy((numbers_df.id % 7).alias("rest")).count()
        )
        retained_df = scratch.keep(counts_df)
        assert Path(scratch.folder).parent == shared_dir
    assert not Path(scratch.folder).exists()
    assert len(retained_df.collect()) == 7
    assert (
        list_shuffle_files(spark) <= files_before
        and spark.conf.get(SHUFFLE_CLEANUP) == "false"
    )
