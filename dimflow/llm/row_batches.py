"""Arrow batches as rows and back, for functions that take sorted rows one after the other."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

OUT_ROWS = 10_000
OUT_BYTES = 16 << 20

_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def arrow_schema(ddl: str, **types: pa.DataType) -> pa.Schema:
    """The Arrow schema of ``"name type, ..."``, with further ``types`` by name put before it."""
    return pa.schema([*types.items(), *((n, _TYPES[t]) for n, t in (x.split() for x in ddl.split(", ")))])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size; the last column counts for it."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += len(row[-1]) if isinstance(row[-1], (str, bytes)) else 0
        if len(held) == OUT_ROWS or size > OUT_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()
