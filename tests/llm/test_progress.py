import pytest
from pyspark.errors import PySparkException

from tests.llm.support import to_multiset, create_documents_df
from tillbook.llm.progress import Progress

ROWS = [(1, "one"), (2, None), (None, ""), (1, "one")]


def never():
    pytest.fail("A finished stage was computed again")


@pytest.mark.parametrize("rows", [ROWS, []])
def test_reuses_checkpoint_regardless_of_input_order(spark, tmp_path, rows):
    docs = create_documents_df(spark, rows)
    Progress.of(docs, str(tmp_path)).result("copy", lambda: docs)
    restored_df = Progress.of(
        create_documents_df(spark, rows[::-1], partitions=1), str(tmp_path)
    ).result("copy", never)
    assert restored_df.dtypes == docs.dtypes and to_multiset(
        restored_df
    ) == to_multiset(docs)


def test_failed_stage_is_recomputed(spark, tmp_path):
    docs = create_documents_df(spark, ROWS)
    progress = Progress.of(docs, str(tmp_path))
    with pytest.raises(PySparkException, match="cut short"):
        progress.result(
            "copy",
            lambda: docs.filter("assert_true(text IS NOT NULL, 'cut short') IS NULL"),
        )
    assert to_multiset(progress.result("copy", lambda: docs)) == to_multiset(docs)


def test_changed_input_uses_new_checkpoint_dir(spark, tmp_path):
    inputs = [
        ROWS,
        ROWS[1:],
        [*ROWS, ROWS[0]],
        [ROWS[0], (2, ""), *ROWS[2:]],
        [(3, "one"), *ROWS[1:3], (3, "one")],
    ]
    assert len(
        {
            Progress.of(create_documents_df(spark, rows), str(tmp_path)).folder
            for rows in inputs
        }
    ) == len(inputs)


def test_runs_without_work_dir_do_not_share_checkpoints(spark):
    docs = create_documents_df(spark, ROWS)
    assert Progress.of(docs, None).folder != Progress.of(docs, None).folder
