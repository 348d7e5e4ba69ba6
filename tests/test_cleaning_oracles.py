"""Each cleaning job agrees with its reference SQL, on clean and odd data."""

import os

import pytest

from tablewash.plans import cleaning, cleaning_sql as S
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (cleaning.proper_case_names, S.PROPER_CASE_NAMES_SQL),
    (cleaning.normalize_emails, S.NORMALIZE_EMAILS_SQL),
    (cleaning.email_domains, S.EMAIL_DOMAINS_SQL),
    (cleaning.parse_salaries, S.PARSE_SALARIES_SQL),
    (cleaning.salary_bands, S.SALARY_BANDS_SQL),
    (cleaning.parse_dates, S.PARSE_DATES_SQL),
    (cleaning.canonical_status, S.CANONICAL_STATUS_SQL),
    (cleaning.standardize_departments, S.STANDARDIZE_DEPARTMENTS_SQL),
    (cleaning.employee_age, S.EMPLOYEE_AGE_SQL),
    (cleaning.employee_tenure, S.EMPLOYEE_TENURE_SQL),
    (cleaning.full_names, S.FULL_NAMES_SQL),
    (cleaning.conform_columns, S.CONFORM_COLUMNS_SQL),
    (cleaning.dedupe_raw_ids, S.DEDUPE_RAW_IDS_SQL),
    (cleaning.drop_future_hires, S.DROP_FUTURE_HIRES_SQL),
    (cleaning.require_fields, S.REQUIRE_FIELDS_SQL),
    (cleaning.clean_employees, S.CLEAN_EMPLOYEES_SQL),
    (cleaning.count_invalid_emails, S.COUNT_INVALID_EMAILS_SQL),
    (cleaning.stage_funnel, S.STAGE_FUNNEL_SQL),
    (cleaning.defect_census, S.DEFECT_CENSUS_SQL),
    (cleaning.email_domain_distribution, S.EMAIL_DOMAIN_DISTRIBUTION_SQL),
    (cleaning.possible_same_person, S.POSSIBLE_SAME_PERSON_SQL),
    (cleaning.id_collisions_after_cast, S.ID_COLLISIONS_AFTER_CAST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


MORE = [
    (cleaning.conflicting_duplicates, S.CONFLICTING_DUPLICATES_SQL),
    (cleaning.profile_missing_raw, S.PROFILE_MISSING_RAW_SQL),
    (cleaning.profile_missing_clean, S.PROFILE_MISSING_CLEAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE, ids=[j.__name__ for j, _ in MORE])
def test_reports_match_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_generator_fixed_columns_match_recipe(spark):
    from tablewash.plans import synthetic
    data_dir = os.path.join(data_root(), "sf0.001")
    got = synthetic.synthesize_dirty_employees(spark, data_dir).select(
        "employee_id", "hire_date", "manager_id", "zip_code", "birth_date")
    assert_same(got, duck(data_dir), synthetic.SYNTHESIZED_FIXED_COLUMNS_SQL)
