"""Intermediate tables in the shared folder, and names that clash with nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinlake.sources.staging import staged

__all__ = ["fresh", "staged"]


def fresh(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``frame`` has it (in any case)."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
