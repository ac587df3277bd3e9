"""Reports, postings and controls for double-entry books that span companies, branches and units."""

from ledgerspark.scope import Period, Scope
from ledgerspark.sources.books import Books
from ledgerspark.sources.tables import Layout, Store, Table

__all__ = ["Books", "Layout", "Period", "Scope", "Store", "Table"]
