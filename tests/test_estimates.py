"""Compare approximate aggregates with exact results and evaluate ML models on held-out data."""

import math
from statistics import mean

import pytest

from ledgerspark.plans.bookkeeping.tagging import suggest_missing_branch
from ledgerspark.plans.receivables.partners import (
    approx_payment_delays,
    predict_payment_days,
)
from ledgerspark.plans.reports.invoices import approx_invoice_reach
from tests.builders import company, entry, ledger, line, make_company, settlement
from tests.comparing import query_duckdb, rows

EXACT_DISTINCT_COUNTS_SQL = """
    SELECT if(grouping(i.branch_key) = 1, 'company', 'branch'), i.company_key, year(i.posting_date), i.branch_key,
        count(*), count(DISTINCT i.partner_id), count(DISTINCT product_key), count(DISTINCT entry_id)
    FROM journal_items i JOIN journal_entries e USING (entry_id)
    WHERE entry_state = 'posted' AND entry_type <> 'entry' AND product_key IS NOT NULL
    GROUP BY i.company_key, year(i.posting_date), ROLLUP (i.branch_key)"""

ALL_DELAYS_SQL = """
    SELECT owed.company_key, owed.branch_key, list(max_date - coalesce(owed.maturity_date, owed.posting_date))
    FROM settlements
    JOIN journal_items owed ON owed.item_id = debit_item_id
    JOIN journal_entries invoice ON invoice.entry_id = owed.entry_id
    JOIN journal_items paid ON paid.item_id = credit_item_id
    JOIN journal_entries payment ON payment.entry_id = paid.entry_id
    WHERE invoice.entry_state = 'posted' AND invoice.entry_type = 'out_invoice'
        AND payment.entry_state = 'posted' AND payment.payment_type IS NOT NULL
    GROUP BY ALL"""

ACTUAL_DAYS_SQL = """
    SELECT item_id, year(i.posting_date) < 2024 AS is_history,
        if(reconciled, (SELECT max(max_date) FROM settlements WHERE debit_item_id = item_id), NULL)
            - i.posting_date AS actual_days
    FROM journal_items i JOIN journal_entries USING (entry_id) JOIN accounts USING (account_key)
    WHERE entry_state = 'posted' AND entry_type = 'out_invoice' AND internal_type = 'receivable' AND balance > 0"""

BASELINE_BRANCH_ACCURACY_SQL = """
    SELECT avg((branch_key = commonest)::INTEGER) FROM journal_entries
    JOIN (SELECT company_key, mode(branch_key) AS commonest FROM journal_entries
        WHERE created_at < '2024-07-01' GROUP BY ALL) USING (company_key)
    WHERE created_at >= '2024-07-01'"""


@pytest.fixture(params=["sample_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    estimated = {
        row[:4]: row[4:] for row in approx_invoice_reach(spark, folder).collect()
    }
    exact = {
        row[:4]: row[4:] for row in query_duckdb(folder, EXACT_DISTINCT_COUNTS_SQL)[1]
    }
    assert estimated.keys() == exact.keys()
    for group, (line_count, *distinct_counts) in exact.items():
        assert estimated[group][0] == line_count
        assert list(estimated[group][1:]) == pytest.approx(distinct_counts, rel=0.05)


def test_delay_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    estimated = {
        row[:2]: row[2:] for row in approx_payment_delays(spark, folder).collect()
    }
    exact = {row[:2]: row[2] for row in query_duckdb(folder, ALL_DELAYS_SQL)[1]}
    assert exact and estimated.keys() == exact.keys()
    for group, delays in exact.items():
        count, *quantiles = estimated[group]
        assert count == len(delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert (
                sum(delay < value for delay in delays) <= (probability + 0.01) * count
            )
            assert (
                sum(delay <= value for delay in delays) >= (probability - 0.01) * count
            )


def test_held_out_invoices_have_finite_predictions_and_actual_days(spark, folder):
    predictions = rows(predict_payment_days(spark, folder))
    expected = query_duckdb(
        folder,
        f"SELECT item_id, actual_days FROM ({ACTUAL_DAYS_SQL}) WHERE NOT is_history ORDER BY 1",
    )[1]
    assert [row[:2] for row in predictions] == expected
    assert all(math.isfinite(days) and days >= 0 for *_, days in predictions)


def test_predictions_beat_median_baseline_on_held_out_invoices(spark, sample_dir):
    [(median,)] = query_duckdb(
        sample_dir,
        f"SELECT median(actual_days) FROM ({ACTUAL_DAYS_SQL}) WHERE is_history",
    )[1]
    paid_invoices = rows(
        predict_payment_days(spark, sample_dir).where("actual_days IS NOT NULL")
    )
    mae = mean(abs(actual - predicted) for _, actual, predicted in paid_invoices)
    assert mae <= 0.8 * mean(abs(actual - median) for _, actual, _ in paid_invoices)


def test_prediction_uses_partner_history_without_target_leakage(spark, books_dir):
    def make_invoice(entry_id, posting_date, partner_id):
        receivable = line("receivable", 10, partner_id=partner_id, reconciled=True)
        return entry(
            entry_id, receivable, entry_type="out_invoice", posting_date=posting_date
        )

    history = [
        settlement(1, 101, 9, 10, "2023-01-01"),
        settlement(2, 201, 9, 10, "2023-03-02"),
    ]
    tables = ledger(
        make_invoice(1, "2023-01-01", 1),
        make_invoice(2, "2023-01-01", 2),
        *(
            make_invoice(entry_id, "2024-01-01", partner_id)
            for entry_id, partner_id in [(3, 1), (4, None), (5, 2)]
        ),
    )
    before_payment, after_payment = (
        rows(
            predict_payment_days(spark, books_dir(**tables, settlements=settlements)),
            "item_id",
            "predicted_days",
        )
        for settlements in (
            history,
            [*history, settlement(3, 301, 9, 10, "2024-12-31")],
        )
    )
    (_, fast_payer_days), (_, unknown_payer_days), (_, slow_payer_days) = before_payment
    assert fast_payer_days < unknown_payer_days == 30 < slow_payer_days
    assert after_payment == before_payment


def test_suggests_same_company_branch_for_every_entry_outside_training_set(
    spark, folder
):
    expected = query_duckdb(
        folder,
        """SELECT entry_id, branch_key, list_transform(branches, lambda branch: branch.branch_key)
        FROM journal_entries JOIN companies USING (company_key)
        WHERE branch_key IS NULL OR created_at >= '2024-07-01' ORDER BY 1""",
    )[1]
    suggestions = rows(suggest_missing_branch(spark, folder))
    assert [row[:2] for row in suggestions] == [row[:2] for row in expected]
    assert all(
        branch in valid_branches and 0 < confidence <= 1
        for (*_, branch, confidence), (*_, valid_branches) in zip(suggestions, expected)
    )


def test_suggestions_beat_majority_baseline_with_calibrated_confidence(
    spark, sample_dir
):
    [(baseline,)] = query_duckdb(sample_dir, BASELINE_BRANCH_ACCURACY_SQL)[1]
    held_out = rows(
        suggest_missing_branch(spark, sample_dir).where("actual_branch IS NOT NULL")
    )
    accuracy = mean(actual == suggested for _, actual, suggested, _ in held_out)
    assert accuracy >= baseline + 0.3
    assert mean(confidence for *_, confidence in held_out) == pytest.approx(
        accuracy, abs=0.1
    )


def test_cold_start_uses_user_default_branch_without_target_leakage(spark, books_dir):
    entries = entry(1, user_key="ann", created_at="2024-07-01T00:00"), entry(
        2, company_key="B", branch_key=None
    )
    companies = [
        company(staff=[{"user_key": "ann", "branch_key": "south"}]),
        make_company(),
    ]
    suggestions = suggest_missing_branch(
        spark, books_dir(**ledger(*entries), companies=companies)
    )
    assert rows(suggestions, "entry_id", "actual_branch", "suggested_branch") == [
        (1, "north", "south"),
        (2, None, None),
    ]
