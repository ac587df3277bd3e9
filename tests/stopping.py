"""Fault injection: crash a job after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from ledgerspark.sources.filesystem import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping() -> Iterator[set[str]]:
    """Yield a mutable set of path prefixes. The first commit under each prefix raises `SimulatedCrash`."""
    prefixes: set[str] = set()
    original_create = Folder.create

    def create_or_crash(folder: Folder, name: str, text: str = "") -> None:
        for prefix in list(prefixes):
            if (folder / name).startswith(prefix):
                prefixes.discard(prefix)
                raise SimulatedCrash(f"stopped at {prefix}")
        original_create(folder, name, text)

    with patch.object(Folder, "create", create_or_crash):
        yield prefixes
