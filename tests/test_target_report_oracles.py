"""Each report over the loaded target agrees with its reference SQL."""

import os

import pytest

from tablewash.plans import target_reports as J, target_reports_sql as S
from tests.compare import assert_same, duck, rows_of_duck
from tests.conftest import data_root

CASES = [
    (J.loaded_row_count, S.LOADED_ROW_COUNT_SQL),
    (J.uniqueness_counts, S.UNIQUENESS_COUNTS_SQL),
    (J.required_null_counts, S.REQUIRED_NULL_COUNTS_SQL),
    (J.future_hire_count, S.FUTURE_HIRE_COUNT_SQL),
    (J.salary_band_distribution, S.SALARY_BAND_DISTRIBUTION_SQL),
    (J.department_distribution, S.DEPARTMENT_DISTRIBUTION_SQL),
    (J.status_distribution, S.STATUS_DISTRIBUTION_SQL),
    (J.age_range_stats, S.AGE_RANGE_STATS_SQL),
    (J.tenure_range_stats, S.TENURE_RANGE_STATS_SQL),
    (J.check_primary_key, S.CHECK_PRIMARY_KEY_SQL),
    (J.check_unique_email, S.CHECK_UNIQUE_EMAIL_SQL),
    (J.check_not_null, S.CHECK_NOT_NULL_SQL),
    (J.check_widths, S.CHECK_WIDTHS_SQL),
    (J.department_salary_stats, S.DEPARTMENT_SALARY_STATS_SQL),
    (J.band_by_department_rollup, S.BAND_BY_DEPARTMENT_ROLLUP_SQL),
    (J.hires_by_year_department, S.HIRES_BY_YEAR_DEPARTMENT_SQL),
    (J.top_salaries_per_department, S.TOP_SALARIES_PER_DEPARTMENT_SQL),
    (J.headcount_by_month, S.HEADCOUNT_BY_MONTH_SQL),
    (J.direct_report_counts, S.DIRECT_REPORT_COUNTS_SQL),
    (J.orphan_manager_refs, S.ORPHAN_MANAGER_REFS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_is_lowest_ids(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = J.preview_rows(spark, data_dir).collect()
    want = rows_of_duck(duck(data_dir), S.PREVIEW_ROWS_SQL)
    assert len(got) == len(want)
    assert sorted(r.employee_id for r in got) == sorted(int(w[0]) for w in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verification_report_holds_every_value(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    report = {(r.check_name, r.grp, r.metric): r.metric_value
              for r in J.verification_report(spark, data_dir).collect()}
    for job, name in [(J.uniqueness_counts, "uniqueness_counts"),
                      (J.age_range_stats, "age_range_stats"),
                      (J.tenure_range_stats, "tenure_range_stats")]:
        row = job(spark, data_dir).collect()[0].asDict()
        for metric, value in row.items():
            got = report[(name, None, metric)]
            assert (got is None and value is None) or abs(got - float(value)) < 1e-9
    for job, name, key in [(J.salary_band_distribution, "salary_band_distribution", "salary_band"),
                           (J.department_distribution, "department_distribution", "department")]:
        for r in job(spark, data_dir).collect():
            assert report[(name, r[key], "count")] == r["count"]
    n_dist = sum(1 for k in report if k[0].endswith("_distribution"))
    n_sb = J.salary_band_distribution(spark, data_dir).count()
    n_d = J.department_distribution(spark, data_dir).count()
    n_s = J.status_distribution(spark, data_dir).count()
    assert n_dist == 2 * n_sb + n_d + n_s
    assert len(report) == n_dist + 1 + 3 + 6 + 1 + 3 + 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verification_report_matches_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(J.verification_report(spark, data_dir), duck(data_dir), S.VERIFICATION_REPORT_SQL)
