"""Tests comparing sketches, the audit sample and pass probabilities with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lanewright.reports.qualification import sample_loads_for_audit
from tests.builders import NOON, make_delivery, rep
from tests.helpers import (
    connect_duckdb,
    parametrize_result,
    collect_rows,
    fetch_sql_rows,
)

RUNS_SQL = """
    generate_series(TIMESTAMP '2024-01-01 12:00', TIMESTAMP '2024-01-31 12:00',
        INTERVAL 1 DAY) r(run)
"""


def assert_near_quantile(estimate, sorted_values, quantile, tolerance):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert (
        lower_rank / len(sorted_values) <= quantile + tolerance
        and upper_rank / len(sorted_values) >= quantile - tolerance
    )


@parametrize_result("approx_delay_quantiles", "large", "awkward")
def test_delay_quantile_rank_error_is_within_half_a_percent(result, data_dir):
    exact_sql = f"""
        SELECT run::DATE, list(delay_seconds ORDER BY delay_seconds) FROM {RUNS_SQL}
        JOIN deliveries ON arrival <= run AND arrival > run - INTERVAL 14 DAY GROUP BY 1 ORDER BY 1
    """
    actual = result.rows
    for row, (day, delays) in zip(
        actual, fetch_sql_rows(data_dir, "deliveries", exact_sql), strict=True
    ):
        assert row[:2] == (day, len(delays))
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, delays, quantile, 0.005)


@parametrize_result("approx_callin_lag", "large", "awkward")
def test_lag_quantile_rank_error_is_within_a_fifth_of_a_percent(result, data_dir):
    exact_sql = """
        SELECT coalesce(channel, 'unknown'),
            list_sort(list(floor((epoch_us(received_at) - epoch_us(called_at)) / 1e6)::BIGINT))
        FROM callins WHERE called_at IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    actual = result.rows
    for row, (channel, lags) in zip(
        actual, connect_duckdb(data_dir).sql(exact_sql).fetchall(), strict=True
    ):
        assert row[:4] == (
            channel,
            len(lags),
            sum(lag > 86400 for lag in lags),
            lags[-1],
        )
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(estimate, lags, quantile, 0.002)


@parametrize_result("approx_reporting_loads", "large", "awkward")
def test_reporting_load_counts_are_within_five_percent(result, data_dir):
    exact_sql = f"""
        SELECT run::DATE, coalesce(channel, 'unknown'), count(DISTINCT movement_id) FROM {RUNS_SQL}
        JOIN fixes ON called_at <= run AND called_at > run - INTERVAL 14 DAY
            GROUP BY ALL ORDER BY ALL
    """
    actual = result.rows
    for row, (*key, load_count) in zip(
        actual, fetch_sql_rows(data_dir, "fixes", exact_sql), strict=True
    ):
        assert row == (*key, pytest.approx(load_count, rel=0.05, abs=2))


@parametrize_result("approx_flooding_loads", "large", "awkward")
def test_flooding_loads_include_all_heavy_hitters_and_no_low_volume_loads(
    result, data_dir
):
    exact_sql = """
        SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, movement_id, count(*) AS sent,
            sum(sent) OVER (PARTITION BY day)
        FROM callins GROUP BY 1, 2
    """
    actual = {row[:2]: row[2:] for row in result.rows}
    for day, load_id, callin_count, daily_total in (
        connect_duckdb(data_dir).sql(exact_sql).fetchall()
    ):
        if (day, load_id) in actual:
            assert callin_count >= 0.01 * daily_total
            assert actual.pop((day, load_id)) == (
                daily_total,
                pytest.approx(callin_count, abs=0.01 * daily_total),
            )
        else:
            assert callin_count < 0.02 * daily_total
    assert not actual


def compute_expected_pass_probability(flags):
    """Compute the exact bootstrap pass probability by dynamic programming over miss counts."""
    sample_size = len(flags)
    state_probs = {(0, 0): 1.0}
    outcome_counts = Counter(flags).items()
    for _ in flags:
        previous_probs = state_probs
        state_probs = defaultdict(float)
        for (untracked, late), probability in previous_probs.items():
            for (tracked, on_time), load_count in outcome_counts:
                misses = untracked + (not tracked), late + (not on_time)
                if 5 * misses[0] <= sample_size and 10 * misses[1] <= sample_size:
                    state_probs[misses] += probability * load_count / sample_size
    return sum(state_probs.values())


@parametrize_result("qualification_confidence", "large", "awkward")
def test_pass_probabilities_are_exact(result, data_dir):
    flags_sql = (
        "SELECT user_id, list((tracked, on_time)) FROM counted GROUP BY 1 ORDER BY 1"
    )
    qualified_by_user = dict(
        fetch_sql_rows(
            data_dir, "scorecard", "SELECT user_id, qualified FROM scorecard"
        )
    )
    actual = result.rows
    for row, (user_id, flags) in zip(
        actual, fetch_sql_rows(data_dir, "counted", flags_sql), strict=True
    ):
        probability = compute_expected_pass_probability(flags)
        expected = (
            probability
            if probability in (0, 1)
            else pytest.approx(probability, abs=1e-8)
        )
        assert row == (user_id, len(flags), qualified_by_user[user_id], expected)


@parametrize_result("scorecard_audit_sample", "large", "awkward")
def test_audit_sample_draws_from_each_reps_counted_loads(result, data_dir):
    population_sql = (
        "SELECT user_id, map(list(movement_id), list(on_time)) FROM counted GROUP BY 1"
    )
    samples_by_user = defaultdict(list)
    for user_id, *draw in result.rows:
        samples_by_user[user_id].append(draw)
    for user_id, population in fetch_sql_rows(data_dir, "counted", population_sql):
        draw_numbers, load_ids, flags, weights = zip(
            *samples_by_user.pop(user_id), strict=True
        )
        assert draw_numbers == tuple(range(1, min(5, len(population)) + 1))
        assert len(set(load_ids)) == len(load_ids) and flags == tuple(
            map(population.get, load_ids)
        )
        assert set(weights) == {len(population) / len(load_ids)}
    assert not samples_by_user


def test_audit_sample_is_uniform_and_deterministic(tables_of):
    user_ids = [f"rep{i}" for i in range(400)]
    loads = [
        make_delivery(f"{user_id}-{index}", user_id)
        for user_id in user_ids
        for index in range(10)
    ]
    samples = [
        collect_rows(sample_loads_for_audit(tables.reps, tables.movements, NOON))
        for rows in (loads, loads[::-1] + loads[::10] * 3)
        for tables in [tables_of(reps=list(map(rep, user_ids)), movements=rows)]
    ]
    assert samples[0] == samples[1]
    index_counts = Counter(load_id[-1] for _, _, load_id, *_ in samples[0])
    assert all(160 <= index_counts[str(index)] <= 240 for index in range(10))
