"""Feature jobs carry through the deduplication only the export columns that their result needs."""

from __future__ import annotations

import re

import pytest

from rosterlake.plans import features

TEXTS = {"division", "department", "job_title", "city", "marital_status", "education_level"}
NUMBERS = {"nominal_salary", "grade", "age", "gender", "tax_category"}
NAMES = {"first_name", "last_name", "departure_type"}


@pytest.mark.parametrize("job, unread", [
    ("attrition_cohort", NAMES),
    ("derived_features", NAMES | TEXTS | {"grade", "gender", "tax_category"}),
    ("encode_features", NAMES | NUMBERS),
    ("fold_rare_categories", NAMES | NUMBERS),
    ("candidate_features", NAMES),
    ("train_test_split", NAMES | TEXTS | NUMBERS),
    ("cohort_summary", NAMES | TEXTS | NUMBERS),
    ("salary_to_grade_ratio", NAMES | TEXTS | {"age", "gender", "tax_category"}),
    ("normalize_features", NAMES | TEXTS),
])
def test_only_needed_columns_are_read(spark, tiny_dir, job, unread):
    plan = getattr(features, job)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    read = [set(re.findall(r"(\w+)#\d+", scan)) for scan in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]
    lines = [columns for columns in read if "registry_number" in columns]
    assert lines and not set().union(*lines) & unread
