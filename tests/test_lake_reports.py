import pytest

from changelake.plans import lake_reports as lr
from tests.compare import assert_same, duck

CASES = [
    (lr.run_changes_by_wiki_type, lr.CHANGES_BY_WIKI_TYPE_SQL),
    (lr.run_hourly_changes_per_wiki, lr.HOURLY_CHANGES_PER_WIKI_SQL),
    (lr.run_bot_share_by_wiki_day, lr.BOT_SHARE_BY_WIKI_DAY_SQL),
    (lr.run_namespace_breakdown, lr.NAMESPACE_BREAKDOWN_SQL),
    (lr.run_top_pages_per_wiki_day, lr.TOP_PAGES_PER_WIKI_DAY_SQL),
    (lr.run_top_editors_per_wiki, lr.TOP_EDITORS_PER_WIKI_SQL),
    (lr.run_new_editors_per_wiki_day, lr.NEW_EDITORS_PER_WIKI_DAY_SQL),
    (lr.run_changes_by_site_family, lr.CHANGES_BY_SITE_FAMILY_SQL),
    (lr.run_unknown_site_changes, lr.UNKNOWN_SITE_CHANGES_SQL),
    (lr.run_late_arrival_report, lr.LATE_ARRIVAL_REPORT_SQL),
    (lr.run_schema_version_counts, lr.SCHEMA_VERSION_COUNTS_SQL),
    (lr.run_multi_dim_rollup, lr.MULTI_DIM_ROLLUP_SQL),
    (lr.run_site_field_consistency, lr.SITE_FIELD_CONSISTENCY_SQL),
    (lr.run_editor_retention, lr.EDITOR_RETENTION_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_report_matches_sql(spark, request, which, run, sql):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), duck(folder), sql)
