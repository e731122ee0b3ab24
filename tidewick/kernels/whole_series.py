"""Row positions and medians over Arrow batches in which the rows of each series are contiguous and sorted."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tidewick.kernels.ewm import series_starts


def append_numbers(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], position: str, length: str
) -> Iterator[pa.RecordBatch]:
    """Append each row's zero-based position in its series and the row count of that series."""
    for batch, offsets in _align_batches_to_series(batches, by):
        sizes = np.diff(offsets)
        positions = np.arange(batch.num_rows) - offsets[:-1].repeat(sizes)
        yield batch.append_column(position, pa.array(positions)).append_column(
            length, pa.array(sizes.repeat(sizes))
        )


def to_medians(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``names`` columns with per-series medians. As in Spark, nulls are ignored and NaN sorts last."""
    for batch, offsets in _align_batches_to_series(batches, by):
        values = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in names]
        )
        is_valid = np.array(
            [batch[name].is_valid().to_numpy(zero_copy_only=False) for name in names]
        )
        for start, end in itertools.pairwise(offsets):
            values[:, start:end].sort()
        counts = np.add.reduceat(is_valid, offsets[:-1], axis=1, dtype=int)
        low, high = (
            np.take_along_axis(values, offsets[:-1] + rank // 2, axis=1)
            for rank in (counts - 1, counts)
        )
        series_indices = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
        for name, medians, count in zip(
            names, np.where(low == high, low, low / 2 + high / 2), counts
        ):
            column = pa.array(medians, mask=count == 0).take(series_indices)
            batch = batch.set_column(batch.schema.get_field_index(name), name, column)
        yield batch


def _align_batches_to_series(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete series, each with its series' start offsets followed by the batch's end offset."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            (rows,) = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
            offsets = np.flatnonzero(series_starts(rows, by, None))
            pending = [rows.slice(offsets[-1])]
            if len(offsets) > 1:
                yield rows.slice(0, offsets[-1]), offsets
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])
