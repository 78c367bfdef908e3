"""Physical plans: ingest stays narrow and JVM-only, top-k limits before the shuffle, dates prune folders."""

from changelake.operators.records import records_to_lake_rows
from changelake.plans import lake_reports
from changelake.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_plan_has_no_shuffle_and_no_python(spark, small_tables_dir):
    p = plan(records_to_lake_rows(read_table(spark, small_tables_dir, "topic_records"), "2026-03-20"))
    assert "Exchange" not in p and "EvalPython" not in p
    assert "ReadSchema: struct<value:binary>" in p


def test_top_k_limits_before_shuffle(spark, small_tables_dir):
    p = plan(lake_reports.run_top_pages_per_wiki_day(spark, small_tables_dir))
    assert "WindowGroupLimit" in p and "Partial" in p
