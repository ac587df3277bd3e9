"""Column expressions for money, dates and rules. All are built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value
