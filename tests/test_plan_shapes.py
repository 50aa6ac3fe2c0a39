"""Regression tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest
from millrace.plans.air_quality.responses import (
    validate_responses,
    explode_hourly_readings,
    is_usable,
)
from millrace.plans.air_quality.series import compact_snapshots
from millrace.plans.employees.deliveries import explode_file_records, parse_downloads
from millrace.plans.orders.documents import validate_documents, is_valid
from millrace.plans.run_logs.files import parse_log_files
from millrace.sources.datasets import load
from tests.support import get_physical_plan

# Maps each dataset to a function returning its valid rows and a substring of its parse expression.
PARSER_CASES = {
    "order_docs": (
        lambda df: validate_documents(df).filter(is_valid()),
        "regexp_extract_all(payload",
    ),
    "employee_files": (
        lambda df: explode_file_records(parse_downloads(df), []),
        "regexp_extract_all(body",
    ),
    "aq_responses": (
        lambda df: explode_hourly_readings(validate_responses(df).filter(is_usable())),
        "(us_aqi,",
    ),
    "log_files": (lambda df: parse_log_files(df).filter("readable"), "(logger,"),
}


@pytest.mark.parametrize("dataset", PARSER_CASES)
def test_input_is_parsed_once_without_python_udfs_or_shuffles(
    spark, sample_dir, dataset
):
    validate, parse_fragment = PARSER_CASES[dataset]
    plan = get_physical_plan(validate(load(spark, sample_dir, dataset)))
    assert plan.count(parse_fragment) == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_compact_snapshots_uses_one_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(
            compact_snapshots(load(spark, sample_dir, "aq_snapshots"))
        ).count("Exchange")
        == 1
    )
