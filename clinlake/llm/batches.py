"""Arrow batches in short parts, for results that are much larger than their input."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def short_arrays(batches: Iterator[pa.Array], length: int) -> Iterator[pa.Array]:
    """The values of ``batches`` in arrays of at most ``length``, so that a worker never holds a whole batch's results."""
    for values in batches:
        for start in range(0, len(values), length):
            yield values[start:start + length]
