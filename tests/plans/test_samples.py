"""Check that sample tables have the expected distributions and do not depend on partitioning."""

import math
from datetime import datetime
from itertools import product

import pandas as pd

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.plans.samples import queries, synthetic
from tests.support import plain_json
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.folders import read_table


def _assert_sampling_rate(mask, probability):
    expected = len(mask) * probability
    assert abs(mask.sum() - expected) <= 5 * math.sqrt(expected * (1 - probability)) + 1


def test_random_values_depend_only_on_key_seed_and_name(spark):
    def sample_uniform(df, seed=42, name="x"):
        return dict(
            collect_rows(df.select("id", DeterministicRandom("id", seed).uniform(name)))
        )

    ids_df = spark.range(4000)
    baseline = sample_uniform(ids_df)
    assert sample_uniform(ids_df.repartition(7)) == baseline
    for other in (sample_uniform(ids_df, seed=43), sample_uniform(ids_df, name="y")):
        assert abs(pd.Series(baseline).corr(pd.Series(other))) < 0.06


def test_log_lines_are_ordered_by_timestamp(spark, sample_dir):
    log_pdf = (
        queries.synthetic_log_table(spark, sample_dir).toPandas().sort_values("line_no")
    )
    assert list(log_pdf.line_no) == list(
        range(1, len(read_table(sample_dir, "web_logs")) + 1)
    )
    gaps = (
        log_pdf.ts - log_pdf.ts.shift(fill_value=datetime(2025, 3, 1))
    ).dt.total_seconds()
    assert set(gaps) == set(range(6))
    for gap in range(6):
        _assert_sampling_rate(gaps == gap, 1 / 6)
    for status in (200, 301, 302, 404, 500, 503):
        _assert_sampling_rate(log_pdf.status == status, 0.8 if status == 200 else 0.04)
    assert log_pdf.bytes.between(120, 250_000).all()


def test_churn_rate_matches_risk_factors(spark, sample_dir):
    customers_pdf = queries.synthetic_churn_table(spark, sample_dir).toPandas()
    assert sorted(customers_pdf.customer_no) == list(range(len(customers_pdf)))
    risk_factors = [
        (customers_pdf.contract == "monthly", 1 / 3, 0.22),
        (customers_pdf.monthly_charges > 90, 30 / 102, 0.12),
        (customers_pdf.tenure_months < 6, 6 / 73, 0.18),
    ]
    for combination in product((False, True), repeat=3):
        segment_mask = True
        segment_share = 1.0
        churn_probability = 0.12
        for is_present, (factor_mask, frequency, added_risk) in zip(
            combination, risk_factors
        ):
            segment_mask &= factor_mask == is_present
            segment_share *= frequency if is_present else 1 - frequency
            churn_probability += added_risk * is_present
        _assert_sampling_rate(segment_mask, segment_share)
        _assert_sampling_rate(
            segment_mask & (customers_pdf.churn == 1), segment_share * churn_probability
        )


def test_only_purchases_and_refunds_have_positive_amounts(spark):
    events_pdf = synthetic.shop_events(spark, 15_000).toPandas()
    assert (
        (events_pdf.amount > 0) == events_pdf.event_type.isin(["purchase", "refund"])
    ).all()
    for event_type, weight in synthetic.EVENT_TYPES.items():
        _assert_sampling_rate(events_pdf.event_type == event_type, weight / 100)


def test_orders_have_expected_defect_rates(spark):
    orders_pdf = synthetic.sales_orders(spark, 8_000).toPandas()
    _assert_sampling_rate(orders_pdf.region.isna(), 0.06)
    _assert_sampling_rate(orders_pdf.quantity >= 500, 0.01)
    _assert_sampling_rate(orders_pdf.unit_price < 0, 0.005)


def test_user_responses_contain_four_validation_error_types(spark):
    files = [
        row.asDict() for row in synthetic.generate_user_files(spark, 200).collect()
    ]
    errors = [
        plain_json.validate_user(user).errors
        for *_, user in plain_json.records(files, "users")
    ]
    assert len(errors) == synthetic.USERS_PER_FILE * 200
    _assert_sampling_rate(pd.Series(map(bool, errors)), 1 - 0.975**4)
    assert set().union(*errors) == {
        ("age", "range"),
        ("email", "format"),
        ("email", "missing"),
        ("profile.score", "range"),
    }


def test_inject_defects_changes_only_flagged_values(spark, data_dir):
    corrupted_df = queries.inject_defects(spark, data_dir)
    rows_by_key = {row.p_partkey: row for row in corrupted_df.collect()}
    expected = []
    for part in read_table(data_dir, "part"):
        row, price = rows_by_key[part["p_partkey"]], part["p_retailprice"]
        if row.negative_price:
            price = price and -abs(price)
        elif row.blank_price:
            price = None
        size = min(max(row.p_size, 500), 2000) if row.huge_size else part["p_size"]
        brand = None if row.blank_brand else part["p_brand"]
        expected.append((row.p_partkey, brand, size, price, *row[4:]))
    assert_same_rows(corrupted_df, expected)

    corrupted_pdf = corrupted_df.toPandas()
    for flag, rate in zip(
        corrupted_df.columns[4:], (0.06, 0.04, 0.01, 0.005), strict=True
    ):
        _assert_sampling_rate(corrupted_pdf[flag], rate)


def test_empty_tables_produce_empty_samples(spark, empty_dir):
    assert queries.synthetic_log_table(spark, empty_dir).isEmpty()
    assert queries.synthetic_churn_table(spark, empty_dir).isEmpty()
