"""Company master data and the chart of accounts as flat lookup tables."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, inline, lit
from pyspark.sql.functions import col

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of a table's files. Spark reports a very large value when the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class Setup:
    """Lookup tables derived from `companies` and `accounts`, which do not grow with the ledger.

    Lookups are broadcast as long as their source tables fit within `broadcast_limit` bytes. Above that limit
    they use a regular join, and adaptive query execution splits the skewed partitions of large companies.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ) -> None:
        self._load = load_table
        self._bytes: dict[str, int] = {}
        self.broadcast_limit = broadcast_limit

    @cached_property
    def nested(self) -> DataFrame:
        """The raw `companies` table, including its nested array columns."""
        return self._open("companies")

    @cached_property
    def accounts(self) -> DataFrame:
        """The chart of accounts."""
        return self._open("accounts")

    @property
    def is_small(self) -> bool:
        """Whether the loaded setup tables are known to be small enough to broadcast."""
        return bool(self._bytes) and sum(self._bytes.values()) <= self.broadcast_limit

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join `df` to a lookup whose size is bounded by the setup tables."""
        return df.join(
            self.small(lookup_df), on if isinstance(on, str) else list(on), how
        )

    def small(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the setup tables are small. The lookup's size must be bounded by theirs."""
        return broadcast(lookup_df) if self.is_small else lookup_df

    def with_company(self, df: DataFrame, *columns: str) -> DataFrame:
        """Enrich each row with the given company columns."""
        return self._attach(df, self.companies, ["company_key"], columns)

    def with_account(self, df: DataFrame, *columns: str) -> DataFrame:
        """Enrich each row with the given account columns."""
        return self._attach(df, self.accounts, ["account_key"], columns)

    def with_journal(self, df: DataFrame, *columns: str) -> DataFrame:
        """Enrich each row with the given journal columns, or nulls if its company does not list the journal."""
        return self._attach(df, self.journals, ["company_key", "journal_key"], columns)

    def with_branch(self, df: DataFrame, *columns: str) -> DataFrame:
        """Enrich each row with the given branch columns."""
        return self._attach(df, self.branches, ["branch_key"], columns)

    def on_accounts(self, items_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
        """Filter items to those whose account is in `accounts_df`."""
        return self.join(items_df, accounts_df, "account_key", "left_semi")

    @cached_property
    def companies(self) -> DataFrame:
        """One row per company, with `company_currency` and its unit keys as `company_units`."""
        return self.nested.select(
            "company_key",
            "company_name",
            "parent_key",
            "report_rate",
            "clearing_account",
            coalesce("self_balanced", lit(False)).alias("self_balanced"),
            col("currency").alias("company_currency"),
            col("units.unit_key").alias("company_units"),
        )

    @cached_property
    def journals(self) -> DataFrame:
        """One row per journal, with its unit as `journal_unit` and its currency as `journal_currency`."""
        column_mapping = {"unit_key": "journal_unit", "currency": "journal_currency"}
        return self._listed("journals").withColumnsRenamed(column_mapping)

    @property
    def branches(self) -> DataFrame:
        """One row per branch."""
        return self._listed("branches")

    @property
    def units(self) -> DataFrame:
        """One row per unit, including inactive units."""
        return self._listed("units")

    @property
    def taxes(self) -> DataFrame:
        """One row per tax."""
        return self._listed("taxes")

    @property
    def staff(self) -> DataFrame:
        """One row per user."""
        return self._listed("staff")

    @property
    def rates(self) -> DataFrame:
        """One row per valid (positive) exchange rate."""
        return self._listed("rates").where(col("rate") > 0)

    @property
    def analytic_accounts(self) -> DataFrame:
        """One row per cost centre."""
        return self._listed("analytic_accounts")

    @property
    def positions(self) -> DataFrame:
        """One row per budget position."""
        return self._listed("positions")

    @property
    def warehouses(self) -> DataFrame:
        """One row per warehouse."""
        return self._listed("warehouses")

    @property
    def tills(self) -> DataFrame:
        """One row per till."""
        return self._listed("tills")

    def _attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        return self.join(df.drop(*columns), lookup_df.select(*keys, *columns), keys)

    def _open(self, table_name: str) -> DataFrame:
        df = self._load(table_name)
        self._bytes[table_name] = _estimate_size_bytes(df)
        return df

    def _listed(self, array_column: str) -> DataFrame:
        return self.nested.select("company_key", inline(array_column))
