"""Rebatch a sorted stream of Arrow batches so NumPy can vectorize across many small groups."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield columns in chunks of about `min_rows` rows, split only where the ascending `key` changes."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        split_index = np.searchsorted(keys, keys[-1])
        is_group_boundary = split_index > 0 or (
            pending and pending[-1][key][-1].as_py() != keys[0]
        )
        if is_group_boundary and sum(map(len, pending)) + split_index >= min_rows:
            yield _batches_to_numpy([*pending, batch[:split_index]])
            pending, batch = [], batch[split_index:]
        pending.append(batch)
    if pending:
        yield _batches_to_numpy(pending)


def _batches_to_numpy(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}
