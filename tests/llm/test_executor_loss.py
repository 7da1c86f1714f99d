"""Check that results are unchanged when all executor state is lost and the input is repartitioned."""

import pytest

from purser.llm.frames import Workspace
from purser.llm.jaccard import similarity_classes
from purser.llm.passages import repeated_passages
from tests.llm.corpora import documents, replace_random_words, prose
from tests.support import assert_rows
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize("operator", [similarity_classes, repeated_passages])
def test_result_is_unchanged_by_executor_loss_after_each_step(
    spark, monkeypatch, operator
):
    docs = documents(
        spark, [replace_random_words(prose(i % 5, 200), i, i % 3) for i in range(30)]
    )
    expected = operator(docs).collect()
    original_stage = Workspace.stage

    def stage_with_executor_loss(workspace, df):
        staged_df = original_stage(workspace, df)
        simulate_executor_loss(spark)
        return staged_df

    monkeypatch.setattr(Workspace, "stage", stage_with_executor_loss)
    result = operator(docs.repartition(3, "text"))
    simulate_executor_loss(spark)
    assert len(expected) >= 25
    assert_rows(result, expected)
