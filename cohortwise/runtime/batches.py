"""Buffering of a task's input Arrow record batches."""

from collections.abc import Iterator

import pyarrow as pa


def buffers(batches: Iterator[pa.RecordBatch], target_bytes: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly `target_bytes` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
