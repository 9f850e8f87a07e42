"""Tests comparing sketch-based and sample-based estimates with exact results."""

from collections import Counter
from datetime import timedelta

from fixlake.plans import estimates
from tests.comparing import assert_same_rows
from tests.plain import wire
from tests.plain.lake import ReferenceLake, group_by


def group_well_formed_by_exchange(data_dir):
    return group_by(
        [r for r in ReferenceLake(data_dir).logs if r.intact], lambda r: r.exchange_name
    )


def test_tag_cardinalities_are_within_tolerance(spark, data_dir):
    rows = {
        row[:2]: row
        for row in estimates.approx_tag_cardinality(spark, data_dir).collect()
    }
    for exchange, records in group_well_formed_by_exchange(data_dir):
        for tag, fields in group_by(
            [f for r in records for f in r.fields], lambda field: field[0]
        ):
            row, distinct_count = rows.pop((exchange, tag)), len(set(fields))
            assert row.occurrences == len(fields)
            assert abs(row.distinct_values - distinct_count) <= max(
                2, 0.05 * distinct_count
            )
    assert not rows


def test_delay_quantiles_are_within_tolerance(spark, data_dir):
    rows = {
        row[0]: row for row in estimates.approx_landing_delay(spark, data_dir).collect()
    }
    for exchange, records in group_well_formed_by_exchange(data_dir):
        timestamps = [
            (r.landed_at, wire.timestamp(wire.tag(r.message, 52))) for r in records
        ]
        delays = [
            (landed - sent) // timedelta(seconds=1)
            for landed, sent in timestamps
            if sent
        ]
        row = rows.pop(exchange)
        assert (row.messages, row.max_delay) == (len(delays), max(delays))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert sum(delay < estimate for delay in delays) <= (
                quantile + 0.005
            ) * len(delays)
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.005
            ) * len(delays)
            assert estimate in delays
    assert not rows


def test_frequent_layouts_are_exact(spark, data_dir):
    expected = [
        (exchange, layout, count, len(records))
        for exchange, records in group_well_formed_by_exchange(data_dir)
        for layout, count in Counter(
            ",".join(tag for tag, _ in r.fields) for r in records
        ).items()
        if 100 * count >= len(records)
    ]
    assert_same_rows(estimates.approx_frequent_layouts(spark, data_dir), expected)


def test_sampled_success_rates_are_within_tolerance(spark, data_dir):
    rows = {
        row[0]: row for row in estimates.sampled_success_rate(spark, data_dir).collect()
    }
    for exchange, records in group_by(
        ReferenceLake(data_dir).selected, lambda r: r.exchange_name
    ):
        row, exact_rate = rows.pop(exchange), wire.percent(
            sum(not r.fault for r in records), len(records)
        )
        assert (row.records, row.sampled) == (len(records), min(len(records), 2000))
        assert abs(row.success_rate - exact_rate) <= (
            5 if row.sampled < row.records else 0
        )
    assert not rows
