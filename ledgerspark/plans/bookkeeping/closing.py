"""The period close job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.functions import col

from ledgerspark.functions.money import TOTAL_TYPE
from ledgerspark.joins import union_all
from ledgerspark.operators import (
    ageing,
    audits,
    bank,
    booking,
    cash_flow,
    closing,
    expenses,
    journals,
    ledger,
    partners,
    payments,
    posting,
    statements,
    taxes,
)
from ledgerspark.operators.ledger_lines import source_key
from ledgerspark.plans.bookkeeping.postings import Postings
from ledgerspark.plans.defaults import QUARTER, TAGGED_SCOPE
from ledgerspark.scope import Period
from ledgerspark.session import create_low_memory_session
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.overlay import AMENDMENT_TABLES
from ledgerspark.sources.tables import Store
from ledgerspark.workspace import run_concurrently, materialize

STEPS = ("documents", "posting", "ledger", "audit", "statements")
# Tables whose debits and credits sum to a control total. The others contain subtotals or have no such amounts.
CONTROL_TOTAL_TABLES = ("proposed_lines", "ledger_lines", "trial_balance")
INPUT_TABLES = (
    *AMENDMENT_TABLES,
    "bank_lines",
    "expenses",
    "partners",
    "accounts",
    "companies",
)
# Each running table build holds its query plan and broadcasts in memory. A few are enough to saturate a cluster.
MAX_CONCURRENT_TABLES = 3


class _CloseCheckpoint:
    """Checkpoints the tables of a period close. Tables completed by an earlier run are reused, not recomputed."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.tables: dict[tuple[str, str], DataFrame] = {}

    def make(self, step: str, **builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Build or load the named tables concurrently. They must not depend on each other."""
        actions = (
            partial(self._once, *named_builder) for named_builder in builders.items()
        )
        results = run_concurrently(
            self.store.spark, *actions, at_most=MAX_CONCURRENT_TABLES
        )
        self.tables |= {(step, name): df for name, df in zip(builders, results)}
        return results

    def note(self, step: str, *names: str) -> None:
        """Register tables written as a side effect of a builder so they appear in the summary."""
        self.tables |= {(step, name): self.store.read(name) for name in names}

    def require_same(self, fingerprint: DataFrame) -> None:
        """Raise `ValueError` if the input fingerprint differs from that of the first run."""
        if (
            self._once("input_fingerprint", lambda: fingerprint).first()
            != fingerprint.first()
        ):
            raise ValueError(
                f"The books have changed since the close in {self.store.path} began; use a new output."
            )

    def is_finished(self) -> bool:
        """Return whether an earlier run has written every table."""
        return self.store.table("close_summary").exists()

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each table's row count, plus debit and credit totals for `CONTROL_TOTAL_TABLES`, read via `spark`."""
        table_summaries = [
            df.agg(
                lit(STEPS.index(step) + 1).alias("step_no"),
                lit(step).alias("step"),
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                *(
                    F.sum(side).cast(TOTAL_TYPE).alias(side)
                    for side in ("debit", "credit")
                    if name in CONTROL_TOTAL_TABLES
                ),
            )
            for (step, name), df in self.tables.items()
        ]
        self._once("close_summary", lambda: union_all(*table_summaries))
        return Store(spark, self.store.path).read("close_summary")

    def _once(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        table = self.store.table(name)
        if not table.exists():
            table.replace(builder())
        return table.read()


def get_close_folder(output: str, period: Period) -> str:
    """Return the subfolder of `output` that holds the period's close tables."""
    return f"{output}/close_{period.start}_{period.end}"


def period_close(
    spark: SparkSession,
    data_dir: DataDir,
    period: Period = QUARTER,
    output: str | None = None,
) -> DataFrame:
    """Close a period: post pending documents, audit the result, and write all statements from the updated ledger.

    Drafts, requested payments, expense sheets and bank lines dated on or before the period end are posted. Payments
    and bank lines settle their invoices, and the invoice payment states are updated. Records that cannot be posted
    are listed with the reason in `validated_drafts` and `rejected_documents`.

    Only changed records are written to the close folder (see `get_close_folder`). To read the closed books in a later
    job, pass that folder before this job's input folders. An interrupted run resumes from its checkpoint, but raises
    `ValueError` if the input has changed since the close began.

    Returns one row per table written, with its step, row count and control totals.
    """
    period.require_bounds()
    session = create_low_memory_session(spark)
    books = Books.open(session, data_dir, check=True)
    checkpoint = _CloseCheckpoint(
        Store(session, get_close_folder(Store(spark, output).path, period))
    )
    checkpoint.require_same(books.fingerprint(INPUT_TABLES))
    postings = Postings(books, checkpoint.store)
    _post_due_entries(books, period, checkpoint, postings)
    checkpoint.note("ledger", *AMENDMENT_TABLES.values())
    closed_books = (
        postings.books()
        if checkpoint.is_finished()
        else closing.materialize_for_statements(postings.books())
    )
    checkpoint.make(
        "audit", ledger_violations=lambda: audits.ledger_violations(closed_books)
    )
    _write_statements(closed_books, period, checkpoint)
    return checkpoint.summary(spark)


def _book_documents(
    books: Books, period: Period, checkpoint: _CloseCheckpoint
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger lines for accepted payments, expense sheets and bank lines, and the accepted bank matches."""
    setup = books.setup
    matches, requested_payments, claims = checkpoint.make(
        "documents",
        bank_matches=lambda: bank.get_valued_matches(
            closing.get_due_bank_lines(books, period), books
        ),
        requested_payments=lambda: payments.get_requested_payments(books).where(
            period.with_history.contains()
        ),
        expense_claims=lambda: closing.get_due_sheet_expenses(
            expenses.get_sheet_expenses(books.expenses), books, period
        ),
    )

    def build_proposed_lines() -> DataFrame:
        return union_all(
            bank.to_ledger_lines(bank.entry_lines(matches, setup), setup),
            payments.as_ledger_lines(payments.lines(requested_payments)),
            expenses.as_ledger_lines(expenses.lines(claims), setup),
        )

    def find_rejected_documents() -> DataFrame:
        rejections_by_kind = {
            "bank_line": bank.find_rejections(matches, books.items),
            "entry": requested_payments.where(col("reason").isNotNull()),
            "sheet": expenses.rejected_sheets(claims, setup),
        }
        keyed_dfs = (
            df.withColumn("entry_key", source_key(kind, f"{kind}_id"))
            for kind, df in rejections_by_kind.items()
        )
        return (
            union_all(*keyed_dfs, booking.find_unbookable_entries(proposed, setup))
            .select("entry_key", "reason")
            .distinct()
        )

    (proposed,) = checkpoint.make("documents", proposed_lines=build_proposed_lines)
    (rejected,) = checkpoint.make(
        "documents", rejected_documents=find_rejected_documents
    )
    is_rejected = source_key("bank_line", "bank_line_id") == col("entry_key")
    accepted_lines, accepted_matches = run_concurrently(
        checkpoint.store.spark,
        lambda: materialize(proposed.join(rejected, "entry_key", "left_anti")),
        lambda: materialize(matches.join(rejected, is_rejected, "left_anti")),
    )
    return accepted_lines, accepted_matches


def _post_due_entries(
    books: Books, period: Period, checkpoint: _CloseCheckpoint, postings: Postings
) -> None:
    """Post all valid documents and drafts that are due by the period end."""
    lines, matches = _book_documents(books, period, checkpoint)
    links, bank_settlements, *_ = checkpoint.make(
        "posting",
        linked_payments=lambda: bank.build_payment_links(matches, books),
        bank_settlements=lambda: bank.compute_counterpart_settlements(matches, books),
        remainder_payments=lambda: bank.remainder_payments(matches, books.bank_lines),
        partner_bank_accounts=lambda: bank.find_new_partner_accounts(matches),
    )
    drafts = closing.get_due_drafts(books, period, links)
    (validated,) = checkpoint.make(
        "posting",
        validated_drafts=lambda: posting.validate(drafts, books.items, books.setup),
    )

    def apply_postings() -> DataFrame:
        is_payment = col("origin") == "payment"
        requested_payments = checkpoint.store.read("requested_payments")
        requested_payments = materialize(
            requested_payments.join(lines.where(is_payment), "entry_id", "left_semi")
        )
        postings.add_documents(lines.where(~is_payment))
        postings.book_payments(requested_payments)
        postings.post_drafts(validated)
        # Leave payments that failed to post unlinked, so their bank lines can release them in a later close.
        valid_links = materialize(
            links.join(
                validated.where(col("outcome") != "posted"), "entry_id", "left_anti"
            )
        )
        postings.write_lines(
            changed=bank.get_linked_items(
                valid_links, postings.items_near(valid_links, "item_id")
            )
        )
        postings.change_entries(
            bank.get_paid_headers(
                valid_links, postings.entries_near(bank.paid_invoices(valid_links))
            )
        )
        postings.settle_bank_lines(bank_settlements)
        payment_settlements = postings.pay_invoices(requested_payments)
        return payments.join_invoices(
            payment_settlements, *postings.follow_settlements()
        )

    checkpoint.make("posting", payment_settlements=apply_postings)


def _write_statements(
    books: Books, period: Period, checkpoint: _CloseCheckpoint
) -> None:
    scope = TAGGED_SCOPE
    as_of = period.end
    prior_year = period.year_earlier()
    periods_by_column = {"amount": period, "comparison_amount": prior_year}
    cash_flow_details, *_ = checkpoint.make(
        "statements",
        cash_flow_details=lambda: cash_flow.build_statement_details(
            books, scope, period, language=None
        ),
        trial_balance=lambda: ledger.trial_balance(books, scope, period),
        general_ledger=lambda: ledger.general_ledger(books, scope, [period]).drop(
            "period_number"
        ),
        balance_sheet=lambda: statements.balance_sheet(
            books, scope, as_of, first_fiscal_month=period.first_fiscal_month
        ),
        profit_and_loss=lambda: statements.profit_and_loss(books, scope, period),
        financial_statement=lambda: statements.financial_statement(
            books, scope, periods_by_column
        ),
        tax_report=lambda: taxes.tax_report(
            books, scope, [period, period.previous(), prior_year]
        ),
        consolidated_journals=lambda: journals.consolidated_journals(
            books, scope, period
        ),
        partner_ledger=lambda: partners.partner_ledger(books, scope, period),
        aged_receivables=lambda: ageing.aged_item_details(
            books, scope, as_of, "receivable"
        ),
        aged_payables=lambda: ageing.aged_by_partner(books, scope, as_of, "payable"),
    )
    checkpoint.make(
        "statements",
        cash_flow_statement=lambda: cash_flow.build_statement(cash_flow_details),
    )
