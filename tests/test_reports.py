"""Test reports on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.comparing import to_sorted_tuples
from tests.samples import FOOTER, export, make_input_df
from wattledger.operators.contracts import number_contracts
from wattledger.operators.deliveries import deliveries
from wattledger.plans.accounting import reports as accounting
from wattledger.plans.deals import reports as deals
from wattledger.plans.quality import reports as quality
from wattledger.plans.revenue import reports as revenue

METER = "1" * 14


def make_export_rows_df(spark, *exports: list[dict]):
    """Build a `contract_rows` DataFrame, assigning source IDs from 1 and appending a footer to each export."""
    rows = [
        row
        for source_id, contracts in enumerate(exports, 1)
        for row in export(source_id, contracts + FOOTER)
    ]
    return make_input_df(spark, "contract_rows", rows)


def make_export_log_df(spark, *paths: str):
    """Build a deliveries DataFrame with one delivery per day, assigning source IDs from 1."""
    log_entries = [
        (source_id, path, None, None, datetime(2025, 1, source_id))
        for source_id, path in enumerate(paths, 1)
    ]
    return deliveries(make_input_df(spark, "export_log", log_entries))


def make_contract(starts_on: str, ends_on: str, price: str = "") -> dict:
    return {
        "meter_id": METER,
        "starts_on": starts_on,
        "ends_on": ends_on,
        "unit_price": price,
    }


def test_overlaps_and_gaps_handle_nested_periods(spark):
    periods = [
        ("1/1/24", "31/12/24"),
        ("1/2/24", "2/2/24"),
        ("30/12/24", "9/1/25"),
        ("13/1/25", "1/3/25"),
    ]
    contracts_df = number_contracts(
        make_export_rows_df(spark, [make_contract(*period) for period in periods])
    )
    overlaps = to_sorted_tuples(
        deals.overlapping_deals(contracts_df), "start_date", "overlap_days"
    )
    assert overlaps == [(date(2024, 2, 1), 2), (date(2024, 12, 30), 2)]
    assert to_sorted_tuples(deals.supply_gaps(contracts_df)) == [
        (METER, date(2025, 1, 10), date(2025, 1, 12), 3)
    ]


def test_commission_accrues_daily_across_leap_year_february(spark):
    contracts_df = number_contracts(
        make_export_rows_df(
            spark,
            [
                make_contract("31/1/24", "2/3/24", "320"),
                make_contract("1/3/24", "1/3/24"),
            ],
        )
    )
    monthly_accruals = to_sorted_tuples(
        revenue.commission_accrual(contracts_df),
        "supply_month",
        "active_count",
        "accrued",
    )
    assert monthly_accruals == [
        ("2024-01", 1, 10.0),
        ("2024-02", 1, 290.0),
        ("2024-03", 2, 20.0),
    ]


def test_double_billing_excess_keeps_precision_with_large_first_amount(spark):
    rows_df = make_export_rows_df(
        spark,
        [make_contract("1/1/25", "", "1e20")],
        [make_contract("2025-01-01", "", "0,25")] * 2,
    )
    assert to_sorted_tuples(
        deals.double_billing(rows_df, make_export_log_df(spark, "a", "b"))
    ) == [(METER, date(2025, 1, 1), 3, 2, 1, 17, 0.5)]


def test_corrected_share_reallocates_commission_between_accounts(spark, book):
    contract = {"introducer": "Alpha", "unit_price": "200"}
    rows_df = make_export_rows_df(
        spark,
        [contract | {"share": "75"}],
        [contract | {"share": "60"}],
        [contract | {"share": "0.6"}],
    )
    assert to_sorted_tuples(
        accounting.correcting_entries(
            rows_df, make_export_log_df(spark, "a", "a", "a"), book
        )
    ) == [
        (2, 1, "49,,,31", 150.0, 120.0, -30.0),
        (2, 1, "49,,,76", 50.0, 80.0, 30.0),
    ]


@pytest.mark.parametrize(
    ("closing_rows", "billed", "cut", "billed_total_row"),
    [(2, 10, -5, 0), (3, 15, 0, 0), (4, 1232, 0, 1217)],
)
def test_control_totals_break_down_difference_by_cause(
    spark, closing_rows, billed, cut, billed_total_row
):
    report_rows = [
        *({"unit_price": price} for price in ("10", "1 200", "5")),
        {"client": "Total", "unit_price": "1217"},
    ]
    rows_df = make_input_df(
        spark,
        "contract_rows",
        export(1, report_rows + [{"client": "Fin"}] * closing_rows),
    )
    expected_breakdown = (-1200.0, cut, billed_total_row, -2.0)
    assert to_sorted_tuples(quality.control_totals(rows_df)) == [
        (1, 1217.0, billed, billed - 1217, *expected_breakdown)
    ]
