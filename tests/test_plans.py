"""Physical plans: no Python in the hot path, pruned scans, partial top-k."""

import os

from kwtally.operators.versions import changed_lines
from kwtally.plans import corpus_queries as Q
from kwtally.plans.report_queries import ranked_runs, report_lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_plan_stays_in_the_jvm_and_prunes_columns(spark, sf_small):
    df = Q.keyword_counts(spark, sf_small)
    plan = _plan(df)
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "ReadSchema: struct<path:string,offset:bigint,line:string>" in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_top_k_uses_partial_group_limit(spark, sf_small):
    df = Q.top_k_per_keyword(spark, sf_small)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_entity_from_filename_moves_no_text(spark, sf_small):
    plan = _plan(Q.entity_from_filename(spark, sf_small))
    assert "line:string" not in plan


def test_data_dir_exists(sf_small):
    assert os.path.exists(os.path.join(sf_small, "page_lines.parquet"))


def test_counting_shuffles_hits_once(spark, sf_small):
    plan = _plan(Q.keyword_counts(spark, sf_small))
    # The line-keyed spread of the small scan, then the final (entity, keyword) aggregation:
    # removing copies of a line needs no exchange of its own.
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_changed_lines_shuffle_the_text_twice(spark, sf_small):
    pages = spark.sql("select * from values ('e', 'a', null), ('e', 'b', 'a') as t(entity, path, previous_path)")
    # Once to remove copies, and once to bring the versions of a line together.
    assert _plan(changed_lines(Q.lines(spark, sf_small), pages)).count("Exchange hashpartitioning") == 2


def test_runs_are_ranked_before_failed_ones_are_left_out(spark, sf_small):
    plan = _plan(ranked_runs(report_lines(spark, sf_small))[0])
    assert plan.index("LeftAnti") < plan.index("Window")
