"""Jobs that post drafts, payments and expenses.

These jobs write amendments to the books in their output folder, which several jobs can share. To read the postings
in another job or report, pass that folder before the input folder. Rerunning a completed or interrupted job does
not create duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.operators import (
    expenses,
    ledger,
    payments,
    posting,
    selection,
    tagging,
)
from ledgerspark.plans.bookkeeping.postings import Postings
from ledgerspark.plans.defaults import QUARTER, TAGGED_SCOPE
from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store
from ledgerspark.workspace import run_concurrently, materialize


def _reroute_order_entries(postings: Postings) -> None:
    books = postings.books()
    rerouted_entries = materialize(
        tagging.reroute_order_entries(books.entries, books.setup)
    )
    items = selection.prefilter_by_entries(books.items, rerouted_entries).drop(
        "journal_key"
    )
    postings.write_lines(
        changed=items.join(
            rerouted_entries.select("entry_id", "journal_key"), "entry_id"
        )
    )
    postings.change_entries(rerouted_entries)


def _post_drafts(postings: Postings) -> DataFrame:
    books = postings.books()
    drafts = books.entries.where(col("entry_state") == "draft")
    validated = materialize(
        posting.validate(
            drafts, selection.prefilter_by_entries(books.items, drafts), books.setup
        )
    )
    rejected = validated.where(col("outcome") != "posted").select(
        "entry_id", col("outcome").alias("reason")
    )
    run_concurrently(
        postings.store.spark,
        lambda: postings.post_drafts(validated),
        lambda: postings.store.table("rejected_entries").replace(rejected),
    )
    return validated


def _clear_units(postings: Postings, *states: str) -> DataFrame:
    books = postings.books()
    entries = books.entries.where(col("entry_state").isin(*states))
    missing_lines = materialize(
        posting.find_missing_clearing_rows(entries, books.items, books.setup)
    )
    postings.write_lines(posting.to_ledger_lines(missing_lines))
    return missing_lines


def _book_payments(books: Books, postings: Postings) -> DataFrame:
    requested_payments = materialize(payments.get_requested_payments(books))
    rejected = requested_payments.where(col("reason").isNotNull()).select(
        "entry_id", "reason"
    )
    run_concurrently(
        postings.store.spark,
        lambda: postings.book_payments(requested_payments),
        lambda: postings.store.table("rejected_payments").replace(rejected),
    )
    return requested_payments


def post_entries(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    reroute_orders: bool = False,
) -> DataFrame:
    """Post all draft entries: propagate the header's unit to the items, validate, and add clearing lines.

    Invalid entries remain drafts and are listed with their reason in `rejected_entries`. With `reroute_orders`, an
    order's entry in another unit's journal is first moved to a journal of its own unit.
    """
    postings = Postings(Books.open(spark, data_dir), Store(spark, output))
    if reroute_orders:
        _reroute_order_entries(postings)
    return posting.summarize_outcomes(_post_drafts(postings))


def post_and_report(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    scope: Scope = TAGGED_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Update the books and write the `trial_balance`.

    Order entries are moved to their own unit's journal, drafts are posted or listed in `rejected_entries`, and
    missing clearing lines are added to posted entries. Each step reads the previous step's stored output.
    """
    postings = Postings(Books.open(spark, data_dir), Store(spark, output))
    _reroute_order_entries(postings)
    _post_drafts(postings)
    _clear_units(postings, "posted")
    return postings.store.publish(
        "trial_balance", ledger.trial_balance(postings.books(), scope, period)
    )


def clearing_lines(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Generate the missing inter-unit clearing lines for draft and posted entries, and add them to the books."""
    missing_lines = _clear_units(
        Postings(Books.open(spark, data_dir), Store(spark, output)), "draft", "posted"
    )
    return missing_lines.select(
        "entry_id",
        "unit_key",
        "account_key",
        "journal_key",
        "posting_date",
        "partner_id",
        "branch_key",
        "debit",
        "credit",
    )


def register_payments(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Book requested payments as balanced lines, adding clearing lines where one unit pays another's invoices.

    A payment is posted unless its journal defers posting until bank reconciliation. Payments that cannot be booked
    are listed with their reason in `rejected_payments`.
    """
    books = Books.open(spark, data_dir)
    lines = payments.lines(_book_payments(books, Postings(books, Store(spark, output))))
    return lines.select(
        "entry_id", "line_kind", "account_key", "unit_key", "branch_key", "balance"
    )


def settle_payments(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Book the requested payments, settle their invoices and update the invoice payment states.

    Payments are allocated oldest first to the items with the earliest due dates; any excess remains open. Returns
    one row per payment-item match, with the resulting payment state of the item's invoice.
    """
    books = Books.open(spark, data_dir)
    postings = Postings(books, Store(spark, output))
    settlements = postings.pay_invoices(_book_payments(books, postings))
    return payments.join_invoices(settlements, *postings.follow_settlements())


def refresh_payment_states(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Recompute each posted invoice's amount due from its settlements and update its payment state."""
    postings = Postings(Books.open(spark, data_dir), Store(spark, output))
    books = postings.books()
    invoices = materialize(
        payments.compute_payment_states(
            books.entries.where(payments.is_posted_invoice()), books
        )
    )
    postings.change_entries(invoices.where("changed"))
    return invoices.select(
        "entry_id", "total_amount", "due_amount", "payment_state", "changed"
    )


def retag_settled_payments(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Reassign each payment's destination items to the unit of the invoices it settled, and rebalance the payment.

    `retagged_payment_lines` holds all lines of each changed payment, including clearing lines, without duplicates.
    The retagged items and their clearing lines are added to the books in a single write.
    """
    postings = Postings(Books.open(spark, data_dir), Store(spark, output))
    books = postings.books()
    payments_to_retag = materialize(payments.find_payments_to_retag(books))
    items = materialize(payments.retagged_items(payments_to_retag, books.items))
    lines = materialize(
        payments.build_retagged_lines(payments_to_retag, items, books.setup)
    )
    is_new = col("item_id").isNull()
    postings.store.ledger("retagged_payment_lines", "line_key").insert(lines)
    postings.write_lines(lines.where(is_new), changed=lines.where(~is_new))
    return payments.get_retag_changes(payments_to_retag, items, books.setup)


def build_expense_sheets(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Build `expense_sheets` from expense batches, listing those with mixed or missing units in `refused_batches`."""
    store = Store(spark, output)
    batches = materialize(
        expenses.sheets_from_batches(Books.open(spark, data_dir).expenses)
    )
    is_created = col("outcome") == "created"
    rejected = (
        batches.where(~is_created)
        .withColumnRenamed("outcome", "reason")
        .drop("unit_key")
    )
    run_concurrently(
        spark,
        lambda: store.table("expense_sheets", "batch_id").merge(
            batches.where(is_created).drop("outcome")
        ),
        lambda: store.table("refused_batches").replace(rejected),
    )
    return batches


def post_expenses(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Post expense sheets as two lines per expense. Both use the sheet's unit, falling back to the expense's unit.

    If any expense is invalid, the whole sheet is rejected and listed with its reasons in `rejected_sheets`.
    """
    books = Books.open(spark, data_dir)
    store = Store(spark, output)
    claims = expenses.get_sheet_expenses(books.expenses)
    rejected = store.publish(
        "rejected_sheets", expenses.rejected_sheets(claims, books.setup)
    )
    lines = expenses.lines(claims.join(rejected, "sheet_id", "left_anti"))
    Postings(books, store).add_documents(
        materialize(expenses.as_ledger_lines(lines, books.setup))
    )
    return lines.select(
        "expense_id", "line_kind", "sheet_id", "account_key", "unit_key", "balance"
    )
