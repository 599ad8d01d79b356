"""Tests for analyses not expressible in SQL, checked against brute force, error bounds or injected anomalies."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest

from beatbook.analytics.significance import TOLERATED_EXCESS, scan
from beatbook.queries import analysis
from beatbook.queries.layers_sql import with_layer_ctes
from tests.helpers import (
    bag,
    create_df,
    find_connected_components,
    is_one_edit_apart,
    run_sql,
    to_tuples,
)


@pytest.fixture(params=["awkward_exports", "sample_exports"])
def exports(request):
    return request.getfixturevalue(request.param)


def select(source_dir: str, sql: str) -> list[tuple]:
    return to_tuples(run_sql(source_dir, with_layer_ctes(sql)))


def test_linked_case_groups_match_brute_force(spark, exports):
    pairs = select(
        exports,
        " UNION ALL ".join(
            f"""
            SELECT a.source_system, a.crime_id, b.source_system, b.crime_id FROM clean_rows AS a JOIN clean_rows AS b
            ON a.crime_type = b.crime_type AND {join_condition}
                AND b.report_date BETWEEN a.report_date AND a.report_date + INTERVAL 7 DAY"""
            for join_condition in (
                "a.crime_location = b.crime_location",
                "a.source_system = b.source_system AND a.lead_officer_id = b.lead_officer_id",
            )
        ),
    )
    edges = [(pair[:2], pair[2:]) for pair in pairs]
    groups = [
        group
        for group in find_connected_components(
            {crime for edge in edges for crime in edge}, edges
        )
        if len(group) > 1
    ]
    expected = [
        (*crime, *min(group), len(group)) for group in groups for crime in group
    ]
    assert expected and bag(analysis.linked_case_groups(spark, exports)) == bag(
        expected
    )


def test_officer_networks_match_brute_force(spark, exports):
    teams = defaultdict(set)
    allocations_sql = """
        SELECT reported_crime_id, emp_id FROM pl_work_allocation
        JOIN pl_reported_crime ON s_reported_crime_id = reported_crime_id
        JOIN pl_police_employee ON lead_police_officer = emp_id"""
    for crime, employee in select(exports, allocations_sql):
        teams[crime].add(employee)
    employees = [
        row[0] for row in select(exports, "SELECT emp_id FROM pl_police_employee")
    ]

    expected = []
    for network in find_connected_components(
        employees, [pair for team in teams.values() for pair in combinations(team, 2)]
    ):
        crime_count = sum(not team.isdisjoint(network) for team in teams.values())
        expected += [
            (employee, min(network), len(network), crime_count) for employee in network
        ]
    assert bag(analysis.officer_networks(spark, exports)) == bag(expected)


def test_conformed_city_names_match_brute_force(spark, exports):
    names = select(
        exports, "SELECT region_id, coalesce(city_name, '') FROM wales_location"
    )
    counts = Counter(
        (region, name.strip(" ").lower()) for region, name in names if name.strip(" ")
    )
    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]

    expected = []
    for component in find_connected_components(counts, edges):
        _, canonical_name = min(
            component, key=lambda member: (-counts[member], member[1])
        )
        expected += [
            (*member, counts[member], canonical_name, sum(map(counts.get, component)))
            for member in component
        ]
    assert edges and bag(analysis.conform_city_names(spark, exports)) == bag(expected)


def test_approx_distinct_areas_are_within_five_percent(spark, exports):
    exact_sql = """
        SELECT ['region_year', 'region', NULL, 'all'][grouping(region_name, year) + 1], region_name, year, count(*),
            count(DISTINCT crime_location)
        FROM (SELECT *, year(report_date) AS year FROM clean_rows WHERE crime_location IS NOT NULL)
        GROUP BY ROLLUP (region_name, year)"""
    expected = {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2)
        for row in select(exports, exact_sql)
    }
    assert {
        row[:4]: row[4]
        for row in analysis.approx_distinct_areas(spark, exports).collect()
    } == expected


def test_approx_days_to_close_has_rank_error_within_one_percent(spark, exports):
    exact_sql = """
        SELECT region_name, crime_type, list_sort(list((epoch_us(close_date) - epoch_us(report_date)) / 1e6 / 86400))
        FROM formatted_rows WHERE close_date IS NOT NULL AND report_date IS NOT NULL AND NOT closed_undated
        GROUP BY ALL"""
    durations = {
        (region, crime_type): days
        for region, crime_type, days in select(exports, exact_sql)
    }
    estimates = analysis.approx_days_to_close(spark, exports).collect()

    assert {row[:2]: row.crimes for row in estimates} == {
        group: len(days) for group, days in durations.items()
    }
    for region, crime_type, size, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            low = max(1, math.floor((quantile - 0.01) * size))
            high = min(size, math.ceil((quantile + 0.01) * size))
            assert (
                durations[region, crime_type][low - 1]
                <= estimate
                <= durations[region, crime_type][high - 1]
            )


def test_approx_hot_areas_finds_all_heavy_hitters_within_error_bound(spark, exports):
    exact_sql = """
        SELECT translate(replace(postcode, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS area, count(*)
        FROM (
            SELECT DISTINCT reported_crime_id, crime_postcode AS postcode FROM pl_reported_crime
            UNION ALL
            SELECT DISTINCT crime_id, post_code FROM wales_crime_register JOIN wales_location USING (location_id))
        WHERE area != '' GROUP BY area"""
    counts = dict(select(exports, exact_sql))
    margin = 0.001 * sum(counts.values())
    estimates = dict(analysis.approx_hot_areas(spark, exports).collect())

    assert {
        area for area, crime_count in counts.items() if crime_count >= 2 * margin
    } <= estimates.keys()
    assert all(
        counts[area] >= margin and abs(estimate - counts[area]) <= margin
        for area, estimate in estimates.items()
    )


def simulate_events(spark, rate_multipliers: dict[tuple[int, int], float]):
    """Generate synthetic events for 30 places of widely varying size, with strong trend and seasonality."""
    rng = np.random.default_rng(1)
    rows = []
    for place in range(30):
        for month in range(48):
            baseline_rate = (
                0.3
                * 1.2**place
                * 1.02**month
                * (1 + 0.5 * math.sin(month * math.pi / 6))
            )
            event_time = datetime(2020 + month // 12, month % 12 + 1, 15)
            rows += [(place, event_time)] * rng.poisson(
                baseline_rate * rate_multipliers.get((place, month), 1)
            )
    return create_df(spark, "place int, at timestamp_ntz", [*rows, (1, None)])


def test_size_trend_and_seasonality_alone_are_not_significant(spark):
    assert scan(simulate_events(spark, {}), ["place"], "at", alpha=0.05).collect() == []


def test_scan_detects_injected_spikes_and_their_periods(spark):
    rate_multipliers = {(20, 5): 4, (20, 6): 4, (20, 7): 4, (20, 30): 5, (12, 47): 9}
    hotspots_df = scan(
        simulate_events(spark, rate_multipliers), ["place"], "at", alpha=0.05
    )
    assert bag(hotspots_df.select("place", "first_month", "last_month")) == bag(
        [
            (20, date(2020, 6, 1), date(2020, 8, 1)),
            (20, date(2022, 7, 1), date(2022, 7, 1)),
            (12, date(2023, 12, 1), date(2023, 12, 1)),
        ]
    )


def test_year_long_excess_is_one_hotspot_unless_within_tolerance(spark):
    events_df = simulate_events(spark, {(25, month): 3 for month in range(14, 26)})
    hotspots_df = scan(events_df, ["place"], "at", alpha=0.05)
    assert bag(hotspots_df.select("place", "first_month", "last_month")) == bag(
        [(25, date(2021, 3, 1), date(2022, 2, 1))]
    )
    assert (
        scan(events_df, ["place"], "at", alpha=0.05, tolerated_excess=2).collect() == []
    )


def test_extreme_spike_causes_no_false_positives_elsewhere(spark):
    hotspots_df = scan(
        simulate_events(spark, {(29, 20): 400}), ["place"], "at", alpha=0.05
    )
    assert bag(hotspots_df.select("place", "first_month")) == bag(
        [(29, date(2021, 9, 1))]
    )


def test_sample_hotspots_have_correct_counts_and_conservative_p_values(
    spark, sample_exports
):
    monthly_sql = """
        SELECT source_system, station_id, date_trunc('month', report_date)::DATE, count(*) FROM clean_rows
        WHERE report_date IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC"""
    monthly_counts = [
        (row[:2], *row[2:]) for row in select(sample_exports, monthly_sql)
    ]
    num_tests = len({station for station, _, _ in monthly_counts}) * math.comb(
        len({month for _, month, _ in monthly_counts}) + 1, 2
    )
    hotspots = analysis.hotspot_significance_scan(spark, sample_exports).collect()
    station_rows = [row for row in hotspots if row.level == "station"]
    station_hotspots = {
        ((row.source_system, row.station_id), row.first_month): row
        for row in station_rows
    }

    assert {row.level for row in hotspots} == {"station", "area"}
    assert monthly_counts[0][:2] in station_hotspots
    totals = Counter()
    for station, _, crime_count in monthly_counts:
        totals[station] += crime_count
    for (station, _), row in station_hotspots.items():
        period_counts = [
            (place, n)
            for place, month, n in monthly_counts
            if row.first_month <= month <= row.last_month
        ]
        share = sum(n / math.sqrt(totals[place]) for place, n in period_counts) / sum(
            map(math.sqrt, totals.values())
        )
        assert row.observed == sum(n for place, n in period_counts if place == station)
        assert row.expected == pytest.approx(share * totals[station])

        mean = row.expected * (1 + TOLERATED_EXCESS)
        exact_p_value = num_tests * sum(
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
            for n in range(row.observed, 2000)
        )
        assert exact_p_value <= row.p_value <= min(1.1 * exact_p_value, 0.05)
