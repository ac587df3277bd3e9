"""Idempotency tests: jobs produce the same tables after a single run, a rerun, or a retry after a crash."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerspark import Table
from ledgerspark.jobs import discover_jobs
from tests.comparing import row_multiset
from tests.stopping import SimulatedCrash

JOBS = discover_jobs()

# Jobs that append to or update their tables, mapped to the table write at which a crash is injected.
FAILURE_TABLE_BY_JOB = {
    "apply_budget_actions": "budgets",
    "bank_remainder_payments": "remainder_payments",
    "build_expense_sheets": "refused_batches",
    "clearing_lines": "ledger_lines",
    "link_bank_payments": "paid_invoices",
    "load_ledger": "quarantined_items",
    "merge_entry_feed": "feed_drafts/commit=2",
    "new_partner_bank_accounts": "partner_bank_accounts",
    "post_entries": "ledger_entries",
    "post_expenses": "ledger_lines",
    "procurement_groups": "procurement_groups/commit=2",
    "propagate_dimensions": "journal_items/commit=2",
    "purchase_shortfall": "draft_moves",
    "reconcile_bank_lines": "bank_settlements",
    "refresh_monthly_balances": "monthly_balances/commit=2",
    "register_payments": "rejected_payments",
    "retag_settled_payments": "retagged_payment_lines",
    "route_purchase_receipts": "unrouted_purchases",
    "sale_procurement_demand": "procurement_requests",
    "settle_till_orders": "till_items",
}
# These jobs report only work not yet recorded in their output, so a rerun omits rows containing the marker.
COMPLETION_MARKER_BY_JOB = {
    "clearing_lines": "entry_id=",
    "post_entries": "outcome='posted'",
    "retag_settled_payments": "item_id=",
}


def read_stored_tables(spark, output_dir):
    return {
        table_dir.name: row_multiset(Table(spark, str(table_dir)).read())
        for table_dir in Path(output_dir).iterdir()
    }


@pytest.fixture(scope="module")
def attempts(request, spark, messy_dir, tmp_path_factory, stops):
    """Yield a future per selected job with its result and tables after a clean run and after a crash plus two reruns."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "attempts" in item.fixturenames
    }
    base_dir = tmp_path_factory.mktemp("reruns")

    def run_scenarios(name):
        job = JOBS[name]
        clean_dir = f"{base_dir}/{name}-clean"
        rerun_dir = f"{base_dir}/{name}-troubled"
        expected = row_multiset(
            job(spark, messy_dir, output=clean_dir)
        ), read_stored_tables(spark, clean_dir)
        stops.add(f"{rerun_dir}/{FAILURE_TABLE_BY_JOB[name]}/")
        with pytest.raises(SimulatedCrash):
            job(spark, messy_dir, output=rerun_dir)
        job(spark, messy_dir, output=rerun_dir)
        return expected, (
            row_multiset(job(spark, messy_dir, output=rerun_dir)),
            read_stored_tables(spark, rerun_dir),
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_scenarios, name)
            for name in FAILURE_TABLE_BY_JOB
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", FAILURE_TABLE_BY_JOB)
def test_reruns_after_crash_match_clean_run(attempts, job):
    (expected_result, expected_tables), (result, tables) = attempts[job].result()
    assert expected_result
    assert result == {
        row: count
        for row, count in expected_result.items()
        if job not in COMPLETION_MARKER_BY_JOB
        or COMPLETION_MARKER_BY_JOB[job] not in row
    }
    assert tables == expected_tables
