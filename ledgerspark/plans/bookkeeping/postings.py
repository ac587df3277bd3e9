"""The single write path through which jobs modify the books."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.functions import col

from ledgerspark.functions.conditions import is_true
from ledgerspark.joins import bloom_filter_by_keys, union_all
from ledgerspark.operators import (
    bank,
    booking,
    ledger_lines,
    payments,
    posting,
    settlements,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.overlay import AMENDMENT_TABLES
from ledgerspark.sources.tables import Store, Table
from ledgerspark.workspace import run_concurrently, materialize


class Postings:
    """Manages the items, entries and settlements inserted or updated by jobs that share an output directory.

    Every step is idempotent, so it can be retried after a partial failure without creating duplicates. Lines are
    written before the header that posts them, so reports never read a partially written entry.
    """

    def __init__(self, source_books: Books, store: Store) -> None:
        self.store, self._given = store, source_books
        self._lines = store.ledger(AMENDMENT_TABLES["journal_items"], "item_id")
        self._entries = store.table(AMENDMENT_TABLES["journal_entries"], "entry_id")
        self._settlements = store.table(
            AMENDMENT_TABLES["settlements"], "debit_item_id", "credit_item_id"
        )

    def books(self) -> Books:
        """Return the amended books. Each table reflects the amendments stored when it is first accessed."""
        return self._given.amended_by(self.store)

    def items_near(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Bloom-filter the amended items by the `item_id` or `entry_id` in `keys_df`. May return false positives."""
        return self._near("journal_items", keys_df, key)

    def entries_near(self, keys_df: DataFrame) -> DataFrame:
        """Bloom-filter the amended entries by the `entry_id` in `keys_df`. May return false positives."""
        return self._near("journal_entries", keys_df, "entry_id")

    def write_lines(
        self, new: DataFrame | None = None, changed: DataFrame | None = None
    ) -> None:
        """Assign IDs to the `new` ledger lines that are not yet stored, and write them with the `changed` items."""
        if new is not None:
            new = booking.with_item_ids(
                self._unbooked(new), self._booked("journal_items")
            )
        self._store_lines(new, changed)

    def change_entries(self, headers: DataFrame) -> None:
        """Upsert entry headers. If an entry's state changes, all of its items must be written first."""
        _upsert_and_compact(self._entries, booking.to_headers(headers))

    def add_documents(self, lines: DataFrame, changed: DataFrame | None = None) -> None:
        """Book ledger lines that have no entry yet, creating one entry per document.

        The `changed` items are included in the same write, since upserting them later would rewrite all the new lines.
        """
        is_first_write = not self._lines.exists()
        booked_tables = self._booked("journal_entries"), self._booked("journal_items")
        self._store_lines(
            booking.with_entry_ids(self._unbooked(lines), *booked_tables), changed
        )
        stored_lines = self._lines.read()
        stored_lines = (
            stored_lines.where(ledger_lines.is_generated())
            if is_first_write
            else stored_lines.join(lines, "line_key", "left_semi")
        )
        self._entries.insert(
            booking.to_headers(
                booking.build_document_headers(stored_lines, self._given.setup)
            )
        )

    def post_drafts(self, validated_drafts: DataFrame) -> None:
        """Post the drafts that passed `posting.validate`, along with their clearing lines."""
        valid_drafts = validated_drafts.where(col("outcome") == "posted")
        clearing_lines = posting.to_ledger_lines(
            posting.build_clearing_rows(valid_drafts)
        )
        self.write_lines(
            clearing_lines,
            changed=posting.build_posted_items(
                valid_drafts, self.items_near(valid_drafts, "entry_id")
            ),
        )
        self.change_entries(booking.posted(valid_drafts, self._given.setup))

    def book_payments(self, requested_payments: DataFrame) -> None:
        """Book the accepted payments from `payments.get_requested_payments`, and post those not awaiting the bank."""
        self.write_lines(payments.as_ledger_lines(payments.lines(requested_payments)))
        self._entries.insert(
            booking.to_headers(
                payments.build_headers(requested_payments, self._given.setup)
            )
        )

    def add_settlements(self, matches: DataFrame) -> None:
        """Insert matched item pairs as settlements, skipping pairs that are already stored."""
        if self._settlements.exists():
            matches = matches.join(
                self._settlements.read(), self._settlements.key, "left_anti"
            )
        self._settlements.insert(
            booking.to_settlements(matches, self._booked("settlements"))
        )

    def pay_invoices(self, requested_payments: DataFrame) -> DataFrame:
        """Settle booked payments against invoices and return all their settlements as `settlements.ends` rows."""
        payment_keys = requested_payments.select(
            payments.destination_line_key().alias("line_key"), "invoice_ids"
        )
        payment_lines = materialize(self._lines.read().join(payment_keys, "line_key"))
        items = self.items_near(
            payment_lines.select(explode("invoice_ids").alias("entry_id")), "entry_id"
        )
        self.add_settlements(
            payments.match_payments_to_invoices(
                payment_lines, self.books().with_tables(journal_items=items)
            )
        )
        return settlements.ends(self._settlements.read()).join(
            payment_lines.select("item_id", "entry_id"), "item_id"
        )

    def settle_bank_lines(self, matches: DataFrame) -> None:
        """Book the output of `bank.compute_counterpart_settlements`. Its bank lines must already be booked."""
        self.add_settlements(
            bank.with_counterpart_item_ids(matches, self._lines.read())
        )

    def follow_settlements(self) -> tuple[DataFrame, DataFrame]:
        """Mark items closed by the stored settlements as reconciled, and update their invoices' payment states.

        Returns the settled items and the result of `payments.compute_payment_states` for their entries.
        """
        books = self.books()
        settlement_ends = settlements.ends(self._settlements.read())
        item_ids = materialize(settlement_ends.select("item_id").distinct())
        settled_items = self.items_near(item_ids, "item_id").join(item_ids, "item_id")
        items = materialize(
            settlements.with_residuals(settled_items, books.settlements, near=item_ids)
        )
        invoices = materialize(
            self.entries_near(items).join(
                items.select("entry_id").distinct(), "entry_id"
            )
        )
        entry_ids = materialize(
            union_all(
                invoices.select("entry_id"),
                payments.get_draft_payment_ids(books.entries),
            )
        )
        amounts = self.items_near(entry_ids, "entry_id").select(
            "item_id", "entry_id", "account_key", "balance"
        )
        states = materialize(
            payments.compute_payment_states(
                invoices, books.with_tables(journal_items=materialize(amounts))
            )
        )
        reconciled_items = items.where(
            (col("residual") == 0) & ~is_true("reconciled")
        ).withColumn("reconciled", lit(True))
        run_concurrently(
            self.store.spark,
            partial(self.write_lines, changed=reconciled_items),
            partial(
                self.change_entries,
                states.where(payments.is_posted_invoice() & col("changed")),
            ),
        )
        return items, states

    def _near(self, table_name: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Bloom-filter the source table before applying amendments, to avoid shuffling the full table."""
        filtered_df = bloom_filter_by_keys(
            self._given.load(table_name), keys_df, key, stay_first=True
        )
        return (
            self._given.with_tables(**{table_name: filtered_df})
            .amended_by(self.store)
            .load(table_name)
        )

    def _store_lines(
        self, new_lines: DataFrame | None, changed: DataFrame | None
    ) -> None:
        stored_lines = self._lines.read_if_exists()
        if changed is not None:
            changed_lines = ledger_lines.from_items(changed, stored_lines)
            _upsert_and_compact(
                self._lines,
                (
                    changed_lines
                    if new_lines is None
                    else union_all(changed_lines, new_lines)
                ),
            )
        elif stored_lines is None or not new_lines.isEmpty():
            self._lines.insert(new_lines)

    def _booked(self, table_name: str) -> list[DataFrame]:
        amendments = self.store.table(AMENDMENT_TABLES[table_name])
        return [
            self._given.load(table_name),
            *([amendments.read()] if amendments.exists() else []),
        ]

    def _unbooked(self, lines: DataFrame) -> DataFrame:
        return (
            lines.join(self._lines.read(), "line_key", "left_anti")
            if self._lines.exists()
            else lines
        )


def _upsert_and_compact(table: Table, updates: DataFrame) -> None:
    """Upsert `updates` by rewriting the table, so that downstream reports do not have to merge on read."""
    if not table.exists():
        table.replace(updates)
    elif not (updates := materialize(updates)).isEmpty():
        table.replace(
            union_all(updates, table.read().join(updates, table.key, "left_anti"))
        )
