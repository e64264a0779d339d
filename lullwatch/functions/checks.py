"""Validation expressions that fail the query on rows that would otherwise be silently miscounted."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_non_null(column_names: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that raises an error if any of ``column_names`` contains a null."""
    return {
        name: F.coalesce(name, F.raise_error(f"a row has no {name}"))
        for name in column_names
    }
