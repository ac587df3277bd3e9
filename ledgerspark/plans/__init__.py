"""Jobs: functions of `(spark, data_dir)` that load the books, run operators and write the results.

Jobs that write tables take an `output` folder, which defaults to a new folder under `spark.checkpoint.dir`.
Every job returns its main result as a DataFrame.

If a job's result can be expressed in plain SQL, a reference query sits next to it in `<job>.sql`, written for
DuckDB and the job's default arguments. The tests compare each job's result with its reference query.
"""

import inspect
from collections.abc import Callable
from importlib import resources


def sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    package = inspect.getmodule(job).__package__
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
