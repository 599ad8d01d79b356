"""Tests for column expressions. All names in the test data are fictitious."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, lit

from beatbook.functions import dates, draws, measures, text
from tests.helpers import create_df


def apply(spark, data_type, values, column_fn):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_title_case_starts_a_word_after_any_non_alphanumeric_character(spark):
    cases = {
        "o'VESK-zalt": "O'Vesk-Zalt",
        "2ND notice": "2nd Notice",
        "  two  SPACES ": "  Two  Spaces ",
        "tab\there\nand_under": "Tab\tHere\nAnd_Under",
        "ŵYTH âBER": "Ŵyth Âber",
        "ⓐⒷ circled": "ⓐⒷ Circled",
        "": "",
        None: None,
    }
    assert apply(spark, "string", cases, text.title_case) == list(cases.values())


def test_title_case_is_idempotent(spark):
    first_pass = apply(
        spark,
        "string",
        ["ßeta", "aİb", "ﬁne", "ŉa", "ΟΔΟΣ ΟΔΟΣ", "ée", "ǆa"],
        text.title_case,
    )
    assert apply(spark, "string", first_pass, text.title_case) == first_pass


def test_plain_lowercases_and_trims_spaces_but_not_tabs(spark):
    assert apply(spark, "string", [" Closed ", "CLOSED\t", " ", None], text.plain) == [
        "closed",
        "closed\t",
        None,
        None,
    ]


def test_full_name_keeps_separators_for_null_parts(spark):
    df = create_df(
        spark,
        "a string, b string, c string",
        [("Ann", None, "Lee"), (None, None, None)],
    )
    assert [row[0] for row in df.select(text.full_name("a", "b", "c")).collect()] == [
        "Ann  Lee",
        "  ",
    ]


def test_epoch_micros_is_exact_for_extreme_years_and_dst_transitions(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 31, 1, 30),
        datetime.max,
    ]
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert apply(spark, "timestamp_ntz", timestamps, dates.epoch_micros) == expected


def test_period_labels_are_not_zero_padded(spark):
    df = create_df(spark, "year int, month int", [(2016, 3), (None, None)])
    assert [row[0] for row in df.select(dates.period_label()).collect()] == [
        "2016-3",
        "-",
    ]


def test_bin_lower_bound_is_inclusive(spark):
    values = [0, 1, 302, 303, 909, -1, -303, 2**60]
    indexes = apply(
        spark,
        "bigint",
        values,
        lambda value: measures.bin_index(value, Decimal("0.303")),
    )
    assert indexes == [value * 1000 // 303 for value in values]


def test_bin_index_supports_custom_origin(spark):
    assert apply(
        spark,
        "bigint",
        [4, 5, 15],
        lambda v: measures.bin_index(v, Decimal(10), Decimal(5)),
    ) == [-1, 0, 1]


def test_null_safe_isin_matches_null(spark):
    matches = apply(
        spark,
        "string",
        ["a", "b", None],
        lambda v: measures.null_to_false(measures.null_safe_isin(v, ["a", None])),
    )
    assert matches == [True, False, True]


def test_percentage_is_null_for_zero_denominator(spark):
    assert apply(
        spark, "bigint", [4, 0], lambda total: measures.percentage(lit(1), total)
    ) == [25.0, None]


def test_threshold_flag_is_set_only_above_threshold(spark):
    flags = [
        spark.range(size).agg(measures.threshold_flag(100)).first()[0]
        for size in (100, 101)
    ]
    assert flags == [0, 1]


def test_weighted_choice_respects_weights_and_is_deterministic_per_seed(spark):
    def sample_choices(seed: int, num_partitions: int) -> list[str]:
        choice_col = draws.weighted_choice(
            draws.seeded_hash(seed, "type", ["id"]), {"rare": 1, "common": 9}
        )
        return [
            row[0]
            for row in spark.range(5000, numPartitions=num_partitions)
            .select(choice_col)
            .collect()
        ]

    assert 420 < Counter(sample_choices(1, 1))["rare"] < 580
    assert sample_choices(1, 1) == sample_choices(1, 7) != sample_choices(2, 7)
