"""Tests for data quality rules and cleaning, using hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from beatbook.plans import quality
from beatbook.plans.layouts import STAGING
from beatbook.runtime.session import create_local_df


def make_date(month: int, day: int) -> datetime:
    return datetime(2016, month, day)


COLUMNS = (
    "crime_id",
    "crime_type",
    "crime_status",
    "report_date",
    "close_date",
    "region_name",
)
CRIMES = [
    (1, "Robbery", "CLOSED", make_date(3, 1), make_date(3, 1), "north"),
    (2, "Car theft", "OPEN", make_date(3, 31), None, "North"),
    (3, "Fraud", " Closed ", make_date(4, 1), None, "North"),
    (4, "Fraud", "CLOSED", make_date(10, 10), make_date(10, 5), "North"),
    (5, None, "OPEN", make_date(2, 29), None, "North"),
    (6, "Fraud", "OPEN", make_date(12, 31), None, "north,east"),
    (7, "Fraud", None, make_date(5, 1), make_date(5, 2), "North"),
    (8, "Fraud", "OPEN", make_date(5, 1), None, None),
    (9, "Fraud", "CLOSED", None, make_date(5, 2), "North"),
    (10, "Fraud", "OPEN", None, None, "North"),
    (11, None, "CLOSED", make_date(6, 1), None, "a, b"),
    (12, "Fraud", " ", make_date(5, 1), None, "North"),
    (13, "Fraud", "CLOSED", None, None, ","),
]


@pytest.fixture
def staged(spark):
    rows = [
        {
            **dict(zip(COLUMNS, crime)),
            "source_system": "PRCS",
            "crime_severity": "Unknown",
        }
        for crime in CRIMES
    ]
    return create_local_df(spark, rows, STAGING.schema)


def test_each_crime_is_assigned_exactly_one_route(staged):
    ids_by_route = {
        route: [
            row.crime_id for row in quality.filter_by_route(staged, route).collect()
        ]
        for route in quality.ROUTES
    }
    assert ids_by_route == {
        "good": [1, 2, 10],
        "bad": [3, 4, 5, 6, 11, 13],
        "unclassified": [7, 8, 9, 12],
    }


def test_crime_can_violate_multiple_rules(staged):
    flags = quality.with_quality_flags(staged).filter("crime_id = 11").first()
    assert [rule for rule in quality.RULES if flags[rule]] == [
        "missing_type",
        "closed_undated",
        "comma_in_region",
    ]


def test_clean_repairs_and_normalizes_values_and_drops_unclassified_rows(staged):
    cleaned_df = quality.clean(staged)
    assert list(map(tuple, cleaned_df.select(*COLUMNS).collect())) == [
        (1, "Robbery", "CLOSED", make_date(3, 1), make_date(3, 1), "North"),
        (2, "Car Theft", "OPEN", make_date(3, 31), None, "North"),
        (3, "Fraud", " Closed ", make_date(4, 1), make_date(4, 16), "North"),
        (4, "Fraud", "CLOSED", make_date(10, 5), make_date(10, 10), "North"),
        (5, "Forgery", "OPEN", make_date(2, 29), None, "North"),
        (6, "Fraud", "OPEN", make_date(12, 31), None, "Northeast"),
        (10, "Fraud", "OPEN", None, None, "North"),
        (11, "Blackmail", "CLOSED", make_date(6, 1), make_date(6, 11), "A B"),
        (13, "Fraud", "CLOSED", None, None, None),
    ]
    assert {row.crime_severity for row in cleaned_df.collect()} == {"Unknown"}


def test_seed_affects_only_rows_with_imputed_values(staged):
    diff_df = quality.clean(staged, seed=1).exceptAll(quality.clean(staged))
    assert {3, 11} <= {row.crime_id for row in diff_df.collect()} <= {3, 5, 11}
