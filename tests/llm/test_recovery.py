"""Test that multi-step operators return the same rows when executors are lost between steps."""

import pytest

from seekerlens.llm import queries
from tests.conftest import samples
from tests.support import assert_frames_equal, simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.document_likelihoods,
        queries.rule_verdicts,
        queries.nearest_vectors,
        queries.duplicate_groups,
        queries.source_mix,
    ],
)
def test_recovers_from_executor_loss_after_each_checkpoint(spark, query, monkeypatch):
    data_dir = samples("sf0.001")
    df_class = type(spark.range(1))
    checkpoints = []
    expected = query(spark, data_dir).toArrow()

    def checkpoint_with_executor_loss(df, original_checkpoint=df_class.checkpoint):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    assert_frames_equal(query(spark, data_dir), expected)
    assert checkpoints and len(expected)
