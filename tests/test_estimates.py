"""Test approximate aggregates against exact results, and models against held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import connect_duckdb, running_ahead, to_sorted_tuples
from tests.samples import export, make_input_df
from wattledger.crosscheck import prepend_ctes
from wattledger.ledger import Ledger
from wattledger.operators.contracts import number_contracts
from wattledger.plans.customers.reports import SEGMENT_MEASURES, customer_segments
from wattledger.plans.models import reports as models

APPROXIMATE_QUERIES = [
    "customer_segments",
    "predict_supplier_switch",
    "estimate_missing_amounts",
    "predict_deal_type",
    "approx_portfolio_counts",
    "approx_amount_quantiles",
    "format_free_dates",
]


@pytest.fixture(scope="module")
def result(spark, data_dir):
    with running_ahead(spark, data_dir, APPROXIMATE_QUERIES) as futures:
        yield lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def exact(data_dir):
    return lambda statement: connect_duckdb(data_dir).sql(prepend_ctes(statement)).df()


def test_portfolio_counts_are_within_five_percent(result, exact):
    expected_df = exact(
        """
        SELECT introducer_key, coalesce(year(signed_date)::VARCHAR, 'all') AS signing_year, count(*) AS contract_count,
               count(DISTINCT meter) AS meters, count(DISTINCT customer) AS customers
        FROM contracts WHERE signed_date NOTNULL GROUP BY introducer_key, ROLLUP (year(signed_date))"""
    )
    joined_df = result("approx_portfolio_counts").merge(expected_df, how="outer")
    assert len(joined_df) == len(expected_df)
    assert (
        (joined_df.meter_estimate - joined_df.meters).abs() <= 0.05 * joined_df.meters
    ).all()
    assert (
        (joined_df.customer_estimate - joined_df.customers).abs()
        <= 0.05 * joined_df.customers
    ).all()


def test_quantiles_are_within_one_percent_in_rank(result, exact):
    expected_df = exact("""
        SELECT product_key, type_key, list(price ORDER BY price) AS prices
        FROM contracts WHERE price NOTNULL GROUP BY ALL""")
    for group in (
        result("approx_amount_quantiles").merge(expected_df, how="outer").itertuples()
    ):
        assert group.contract_count == len(group.prices)
        for quantile, estimate in (
            (0.5, group.p50),
            (0.9, group.p90),
            (0.99, group.p99),
        ):
            ranks = np.flatnonzero(group.prices == estimate) + 1
            assert (
                np.abs(ranks - quantile * group.contract_count).min()
                <= group.contract_count / 100 + 1
            )


def test_free_dates_differ_from_strict_parsing_only_for_excel_serial_dates(
    result, exact
):
    joined_df = (
        result("format_free_dates")
        .query("origin == 'contract_rows'")
        .merge(
            exact("SELECT source_id, row_no, start_text AS strict FROM read_rows"),
            how="outer",
        )
    )
    is_serial_date = joined_df.strict.str.fullmatch(r"\d{5}")
    assert (joined_df.start_text == joined_df.strict)[~is_serial_date].all()
    expected_dates = pd.to_datetime(
        joined_df.strict[is_serial_date].astype(int), unit="D", origin="1899-12-30"
    )
    assert (
        len(expected_dates) > 0
        and (
            joined_df.start_text[is_serial_date]
            == expected_dates.dt.strftime("%d/%m/%Y")
        ).all()
    )


def test_amount_estimates_halve_median_baseline_error(result, exact):
    predictions_df = result("estimate_missing_amounts")
    train_df = predictions_df[predictions_df.subset == "train"]
    test_df = predictions_df[predictions_df.subset == "test"]
    assert (
        len(predictions_df) == len(exact("SELECT 1 FROM contracts WHERE amount >= 0"))
        and len(test_df) >= 500
    )
    assert (np.isfinite(predictions_df.estimate) & (predictions_df.estimate > 0)).all()
    baseline_error = np.log(train_df.amount.median() / test_df.amount).abs().mean()
    assert (
        np.log(test_df.estimate / test_df.amount).abs().mean() <= 0.5 * baseline_error
    )


def test_deal_type_accuracy_beats_majority_class_by_fifteen_points(result, exact):
    predictions_df = result("predict_deal_type")
    train_df = predictions_df[predictions_df.subset == "train"]
    test_df = predictions_df[predictions_df.subset == "test"]
    assert (
        len(predictions_df) == len(exact("SELECT 1 FROM contracts"))
        and len(test_df) >= 500
    )
    assert predictions_df.predicted_type.isin(models.DEAL_TYPES).all()
    baseline_accuracy = (test_df.known_type == train_df.known_type.mode()[0]).mean()
    assert (
        test_df.predicted_type == test_df.known_type
    ).mean() >= baseline_accuracy + 0.15


def test_switch_probabilities_meet_auc_and_calibration_thresholds(result):
    predictions_df = result("predict_supplier_switch")
    test_df = predictions_df[predictions_df.subset == "test"]
    switched = test_df.switched.to_numpy(bool)
    probability = test_df.probability.to_numpy()
    assert len(test_df) >= 500 and predictions_df.probability.between(0, 1).all()
    assert (
        np.greater.outer(probability[switched], probability[~switched]).mean() >= 0.65
    )
    assert abs(probability.mean() - switched.mean()) <= 0.08


def test_segments_are_compact_and_converged(result):
    segments_df = result("customer_segments")
    log_features = np.log1p(segments_df[list(SEGMENT_MEASURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_df.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_df.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(segments_df)), segments_df.segment].sum()
        <= 0.4 * (scaled_features**2).sum().sum()
    )


@pytest.mark.parametrize(
    ("model", "field", "changed", "output"),
    [
        (models.estimate_amounts, "unit_price", "123456", "estimate"),
        (models.predict_deal_types, "deal_type", "Conquête", "predicted_type"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, awkward_dir, model, field, changed, output
):
    contracts_df = (
        Ledger(spark, awkward_dir)
        .numbered_contracts()
        .where(~col("unit_price").startswith("-"))
    )
    modified_df = contracts_df.withColumn(
        field,
        when(col("meter_id").rlike(r"^\d{13}[89]$"), changed).otherwise(col(field)),
    )
    before, after = (
        [row[2] for row in to_sorted_tuples(model(df), "source_id", "row_no", output)]
        for df in (contracts_df, modified_df)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("last_digit", "expected"),
    [("1", (5.0, "CONQUETE", 1.0)), ("9", (None, None, None))],
)
def test_models_handle_single_row_or_empty_training_set(spark, last_digit, expected):
    meter_id = "1" * 13 + last_digit
    rows = [
        {
            "client": "A",
            "meter_id": meter_id,
            "starts_on": "1/1/2024",
            "unit_price": "5",
            "deal_type": "Conquête",
        },
        {
            "client": "B",
            "meter_id": meter_id,
            "starts_on": "1/1/2025",
            "annual_mwh": "1e300",
            "product": "Inconnu",
        },
    ]
    contracts_df = number_contracts(
        make_input_df(spark, "contract_rows", export(1, rows))
    )
    for model, prediction in zip(
        (models.estimate_amounts, models.predict_deal_types, models.predict_switches),
        expected,
    ):
        assert [row[-1] for row in model(contracts_df).collect()] == pytest.approx(
            [prediction] * 2
        )


def test_identical_customers_share_one_segment(spark):
    rows = export(1, [{"account_name": name, "unit_price": "-5"} for name in "ABC"])
    assert (
        to_sorted_tuples(
            customer_segments(
                number_contracts(make_input_df(spark, "contract_rows", rows))
            ),
            "segment",
        )
        == [(0,)] * 3
    )
