"""Tests that approximate aggregations and clustering stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import get_expected_rows, sort_rows, read_records, rows
from tillhouse.plans.activity.services import api_latency_percentiles
from tillhouse.plans.customers.cohorts import approx_monthly_buyers
from tillhouse.plans.customers.rfm import (
    RFM_METRICS,
    approx_rfm_cut_points,
    customer_rfm_segments,
    rfm_clusters,
)


def assert_is_percentile(estimate, values, quantile, tolerance):
    if not values:
        assert estimate is None
        return
    assert estimate in values
    assert np.mean(np.array(values) < estimate) <= quantile + tolerance
    assert np.mean(np.array(values) <= estimate) >= quantile - tolerance


def test_monthly_buyers(spark, source_dir):
    buyers_by_period = defaultdict(set)
    for order in read_records(source_dir, "raw_orders"):
        order_date = order["order_date"]
        is_cancelled = (order["status"] or "").strip(" ").lower() == "cancelled"
        if order_date and order["customer_id"] is not None and not is_cancelled:
            for period in (f"{order_date:%Y-%m}", f"{order_date:%Y}", "ALL"):
                buyers_by_period[period].add(order["customer_id"])
    exact_counts = {period: len(ids) for period, ids in buyers_by_period.items()}
    assert dict(rows(approx_monthly_buyers(spark, source_dir))) == pytest.approx(
        exact_counts, rel=0.05
    )


def test_high_cardinality_buyer_estimates_ignore_duplicates_and_row_order(
    spark, sources
):
    orders = [(f"O{n}", f"C{n}", f"2024-{1 + n % 2:02}-01") for n in range(50_000)]
    estimates = dict(rows(approx_monthly_buyers(spark, sources(raw_orders=orders))))
    assert estimates == pytest.approx(
        {"2024-01": 25_000, "2024-02": 25_000, "2024": 50_000, "ALL": 50_000}, rel=0.05
    )
    assert (
        dict(
            rows(
                approx_monthly_buyers(spark, sources(raw_orders=orders[::-3] + orders))
            )
        )
        == estimates
    )


def test_latency_percentiles(spark, source_dir):
    calls = read_records(source_dir, "api_responses")
    result = rows(api_latency_percentiles(spark, source_dir))
    assert {row[0] for row in result} == {call["endpoint"] for call in calls}
    for (
        endpoint,
        call_count,
        error_count,
        mean_latency,
        max_latency,
        *estimates,
    ) in result:
        endpoint_calls = [call for call in calls if call["endpoint"] == endpoint]
        latencies = [
            call["response_ms"]
            for call in endpoint_calls
            if call["response_ms"] is not None
        ]
        failed_calls = [
            call
            for call in endpoint_calls
            if call["status_code"] is None or call["status_code"] >= 400
        ]
        assert (call_count, error_count, max_latency) == (
            len(endpoint_calls),
            len(failed_calls),
            max(latencies),
        )
        assert mean_latency == pytest.approx(np.mean(latencies), abs=0.005001)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_is_percentile(estimate, latencies, quantile, 0.002)


def test_rfm_cut_points(spark, source_dir):
    result = rows(approx_rfm_cut_points(spark, source_dir))
    assert [row[:2] for row in result] == sort_rows(
        (name, n) for name in RFM_METRICS for n in (25, 50, 75)
    )
    for metric, percentile, customer_count, cut_point in result:
        values = [
            value
            for (value,) in get_expected_rows(customer_rfm_segments, source_dir, metric)
            if value is not None
        ]
        assert customer_count == len(values)
        assert_is_percentile(cut_point, values, percentile / 100, 0.005)


def compute_squared_distances(points, labels):
    """Return the squared distance from each point to each centroid, with clusters indexed from 0."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_inertia(points, seed):
    """Run Lloyd's algorithm from four random points and return the final sum of squared distances."""
    initial_centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    labels = None
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    while not np.array_equal(labels, distances.argmin(axis=1)):
        labels = distances.argmin(axis=1)
        distances = compute_squared_distances(points, labels)
    return distances.min(axis=1).sum()


@pytest.mark.parametrize("source_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_cluster_inertia_is_close_to_best_kmeans_run(spark, source_dir):
    result = rows(rfm_clusters(spark, source_dir))
    buyers = get_expected_rows(
        customer_rfm_segments, source_dir, "customer_id", *RFM_METRICS
    )
    assert [row[:4] for row in result] == [
        buyer for buyer in buyers if None not in buyer
    ]

    log_rfm = np.log1p(np.maximum([row[1:4] for row in result], 0))
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = np.array([row[4] - 1 for row in result])
    mean_spend = [points[labels == label, 2].mean() for label in range(4)]
    distances = compute_squared_distances(points, labels)
    assert mean_spend == sorted(mean_spend)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert np.choose(labels, distances.T).sum() <= 1.15 * min(
        compute_kmeans_inertia(points, seed) for seed in range(30)
    )


@pytest.mark.parametrize(
    "amounts", [[], [5, 5], [5, 5, 7, 900], [5, 5.01, 5.02, 900_000]]
)
def test_small_input_gets_one_cluster_per_distinct_point(spark, sources, amounts):
    orders = [
        (f"O{n}", f"C{n}", "2024-12-01", None, None, amount)
        for n, amount in enumerate(amounts)
    ]
    clusters = rows(
        rfm_clusters(spark, sources(raw_orders=orders)), "monetary", "cluster_no"
    )
    assert clusters == [
        (amount, sorted(set(amounts)).index(amount) + 1) for amount in amounts
    ]
