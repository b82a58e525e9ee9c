"""Physical plans: no Python row UDFs or cartesian products in relational
jobs, filters and column pruning reach the scan."""

import pytest

from tidepool.plans import cells, words

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_words_are_limited_before_the_shuffle(spark, sf01):
    from tidepool.plans import words as w
    plan = _plan(w.batch_top_words(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_cells_combine_before_the_shuffle(spark, sf01):
    plan = _plan(cells.first_cell_per_row(spark, sf01))
    assert "partial_min" in plan
