"""Jobs for end-to-end bank reconciliation and its individual steps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import size_of
from ledgerspark.operators import bank, booking
from ledgerspark.plans.bookkeeping.postings import Postings
from ledgerspark.sources import schemas
from ledgerspark.sources.books import Books, DataDir
from ledgerspark.sources.tables import Store
from ledgerspark.workspace import run_concurrently, materialize


def _store_links(
    links: DataFrame, postings: Postings, document_lines: DataFrame | None = None
) -> None:
    """Link items to bank lines and post pending payments. Each changed record is also logged once.

    Any new `document_lines` are booked in the same write as the items.
    """
    store = postings.store
    setup = postings.books().setup
    items = postings.items_near(links, "entry_id")
    pending_payments = postings.entries_near(bank.get_released_payments(links))
    invoices = postings.entries_near(bank.paid_invoices(links))
    (linked_items, changed_items), posted_payments, paid_invoices = run_concurrently(
        store.spark,
        lambda: bank.linked_items(links, items),
        lambda: materialize(
            booking.to_headers(
                booking.posted(
                    bank.get_released_headers(links, pending_payments), setup
                )
            )
        ),
        lambda: materialize(booking.to_headers(bank.get_paid_headers(links, invoices))),
    )
    write_lines = (
        postings.write_lines
        if document_lines is None
        else partial(postings.add_documents, document_lines)
    )
    run_concurrently(
        store.spark,
        lambda: write_lines(changed=changed_items),
        lambda: store.table("linked_items", "item_id").insert(
            linked_items.select(schemas.JOURNAL_ITEMS.names)
        ),
        lambda: store.table("posted_payments", "entry_id").insert(posted_payments),
        lambda: store.table("paid_invoices", "entry_id").insert(paid_invoices),
    )
    postings.change_entries(
        posted_payments.unionByName(
            paid_invoices.join(posted_payments, "entry_id", "left_anti")
        )
    )


def _store_remainders(remainders: DataFrame, store: Store) -> None:
    store.table("remainder_payments", "bank_line_id").insert(remainders)


def _store_accounts(accounts: DataFrame, store: Store) -> None:
    store.table("partner_bank_accounts", "partner_id", "account_number").insert(
        accounts
    )


def reconcile_bank_lines(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Validate the proposed matches and book one balanced entry for each valid bank line.

    Returns the entries in the transaction currency. They are written to the books in the company currency, along with
    their settlements and the updated invoice payment states. Accepted lines are also linked to their booked payments
    and populate `remainder_payments`, `bank_settlements` and `partner_bank_accounts`. Rejected lines are written to
    `rejected_bank_lines`. Reruns do not create duplicates.
    """
    books = Books.open(spark, data_dir)
    store = Store(spark, output)
    matches = materialize(bank.get_valued_matches(books.bank_lines, books))
    rejected = store.publish(
        "rejected_bank_lines", bank.find_rejections(matches, books.items)
    )
    accepted_matches = matches.join(rejected, "bank_line_id", "left_anti")
    accepted_bank_lines = books.bank_lines.join(rejected, "bank_line_id", "left_anti")
    entry_lines = bank.entry_lines(accepted_matches, books.setup)
    settlements = store.table("bank_settlements", "bank_line_id", "line_no")
    postings = Postings(books, store)
    links, document_lines, *_ = run_concurrently(
        spark,
        lambda: materialize(bank.build_payment_links(accepted_matches, books)),
        lambda: materialize(bank.to_ledger_lines(entry_lines, books.setup)),
        lambda: _store_remainders(
            bank.remainder_payments(accepted_matches, books.bank_lines), store
        ),
        lambda: settlements.insert(
            bank.compute_counterpart_settlements(
                accepted_matches, books, settlements.read_if_exists()
            )
        ),
        lambda: _store_accounts(
            bank.find_new_partner_accounts(accepted_bank_lines), store
        ),
    )
    _store_links(links, postings, document_lines)
    postings.settle_bank_lines(settlements.read())
    postings.follow_settlements()
    return entry_lines.select(
        "bank_line_id",
        "line_no",
        "line_kind",
        "account_key",
        "partner_id",
        "branch_key",
        col("transaction_currency").alias("currency"),
        col("proposed").alias("balance"),
    )


def link_bank_payments(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Link booked payments to their matching bank lines and post the payments pending reconciliation.

    Newly posted payments and all their items take the bank line's date. The books are updated, and the changes are
    logged in `linked_items`, `posted_payments` and `paid_invoices`.
    """
    books = Books.open(spark, data_dir)
    links = materialize(
        bank.build_payment_links(bank.proposals(books.bank_lines), books)
    )
    _store_links(links, Postings(books, Store(spark, output)))
    paid_count = size_of("paid_invoice_ids").cast("bigint").alias("paid_invoice_count")
    return links.select(
        "item_id",
        "bank_line_id",
        "branch_key",
        "posted_now",
        "posting_date",
        paid_count,
    )


def bank_remainder_payments(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Insert a payment into `remainder_payments` for each bank line amount not covered by its booked payments."""
    books = Books.open(spark, data_dir)
    matches = bank.with_currencies(
        bank.with_items(bank.proposals(books.bank_lines), books.items), books.setup
    )
    remainders = materialize(bank.remainder_payments(matches, books.bank_lines))
    _store_remainders(remainders, Store(spark, output))
    return remainders


def bank_currency_amounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert the proposed lines to the company currency from any statement and transaction currency."""
    books = Books.open(spark, data_dir)
    return bank.compute_booking_values(books.bank_lines, books.setup)


def bank_settlements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Settle open items against their proposed bank lines, capped at the outstanding amount."""
    books = Books.open(spark, data_dir)
    settlements = bank.compute_counterpart_settlements(
        bank.get_valued_matches(books.bank_lines, books), books
    )
    return settlements.select(
        "bank_line_id", "line_no", "item_id", "amount", "max_date"
    )


def new_partner_bank_accounts(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Insert new accounts found on bank statements into `partner_bank_accounts`."""
    accounts = materialize(
        bank.find_new_partner_accounts(Books.open(spark, data_dir).bank_lines)
    )
    _store_accounts(accounts, Store(spark, output))
    return accounts
