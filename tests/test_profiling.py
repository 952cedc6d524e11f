"""Profiling and ranking jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from lendscope.plans import explorer, profiling, ranking
from tests.oracle import assert_matches

CASES = [
    (profiling.column_roles, profiling.COLUMN_ROLES_SQL),
    (profiling.encode_target_report, profiling.ENCODE_TARGET_SQL),
    (profiling.labeled_loans, profiling.LABELED_ROWS_SQL),
    (profiling.portfolio_summary, profiling.PORTFOLIO_SUMMARY_SQL),
    (profiling.class_distribution, profiling.CLASS_DISTRIBUTION_SQL),
    (profiling.missing_by_column, profiling.MISSING_BY_COLUMN_SQL),
    (profiling.histogram_by_class, profiling.HISTOGRAM_BY_CLASS_SQL),
    (profiling.box_stats_by_class, profiling.BOX_STATS_BY_CLASS_SQL),
    (profiling.category_levels, profiling.CATEGORY_LEVELS_SQL),
    (profiling.dummy_encode, profiling.DUMMY_ENCODE_SQL),
    (profiling.input_defaults, profiling.INPUT_DEFAULTS_SQL),
    (profiling.input_ranges, profiling.INPUT_RANGES_SQL),
    (ranking.target_correlations, ranking.TARGET_CORRELATIONS_SQL),
    (ranking.attribute_default_ranking, ranking.ATTRIBUTE_DEFAULT_RANKING_SQL),
    (explorer.filtered_portfolio, explorer.CATEGORY_FILTER_SQL),
    (explorer.clean_portfolio, explorer.CLEAN_MEDIAN_MODE_SQL),
    (explorer.portfolio_explorer_export, explorer.PORTFOLIO_EXPLORER_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)
