"""Job results must be unaffected by losing shuffle data and cached blocks between steps."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyloom.llm import jobs, staging
from tests.llm.corpora import assert_rows


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "repeated_passages", "packing_plan"]
)
def test_recovers_from_shuffle_and_cache_loss_after_each_checkpoint(
    spark, sample_dir, monkeypatch, name
):
    jvm_context, original_checkpoint = (
        spark.sparkContext._jsc.sc(),
        DataFrame.checkpoint,
    )
    expected = jobs.JOBS[name](spark, sample_dir).collect()
    end_shuffle_id = jvm_context.newShuffleId()

    def checkpoint_and_drop_executor_state(df):
        nonlocal end_shuffle_id
        checkpointed_df = original_checkpoint(df)
        start_shuffle_id, end_shuffle_id = end_shuffle_id, jvm_context.newShuffleId()
        for shuffle_id in range(start_shuffle_id, end_shuffle_id):
            jvm_context.env().blockManager().master().removeShuffle(shuffle_id, True)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_drop_executor_state)
    assert_rows(jobs.JOBS[name](spark, sample_dir), expected)
    assert spark.conf.get(staging.SHUFFLE_CLEANUP_CONF) == "false"
