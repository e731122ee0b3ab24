"""Single-pass duplicate detection over line occurrences sorted by line hash, document and position."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_repeated_occurrences(
    batches: Iterable[pa.RecordBatch],
    min_documents: int,
    first_doc_by_hash: dict[bytes, int | None],
) -> Iterator[pa.RecordBatch]:
    """For each hash found in at least ``min_documents`` documents, yield the occurrences outside its first document.

    ``first_doc_by_hash`` supplies the first document for repeated hashes that span partitions. Only the first
    ``min_documents`` documents of the last hash are carried over between batches, regardless of its run length,
    so some occurrences in those documents are emitted more than once.
    """
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        is_new_hash = _run_start_mask(rows["line_hash"])
        run_ids = np.cumsum(is_new_hash) - 1
        doc_group_ids = np.cumsum(is_new_hash | _run_start_mask(rows["doc_id"]))
        run_starts = np.flatnonzero(is_new_hash)
        doc_rank = doc_group_ids - doc_group_ids[run_starts][run_ids]
        is_duplicate = (doc_rank > 0) & (
            np.maximum.reduceat(doc_rank, run_starts)[run_ids] + 1 >= min_documents
        )
        for boundary_run in {0, len(run_starts) - 1}:
            line_hash = rows["line_hash"][run_starts[boundary_run]].as_py()
            if line_hash in first_doc_by_hash:
                is_other_doc = _null_safe_not_equal(
                    rows["doc_id"], pa.scalar(first_doc_by_hash[line_hash], pa.int64())
                )
                is_duplicate = np.where(
                    run_ids == boundary_run, is_other_doc, is_duplicate
                )
        yield rows.filter(is_duplicate).drop_columns("line_hash")
        carryover = [rows.filter((run_ids == run_ids[-1]) & (doc_rank < min_documents))]


def _run_start_mask(values: pa.Array) -> np.ndarray:
    return np.concatenate([[True], _null_safe_not_equal(values[1:], values[:-1])])


def _null_safe_not_equal(left: pa.Array, right: pa.Array | pa.Scalar) -> np.ndarray:
    """Compare element-wise for inequality, treating null as a regular value (SQL ``IS DISTINCT FROM``)."""
    differs = pc.coalesce(
        pc.not_equal(left, right), pc.xor(pc.is_null(left), pc.is_null(right))
    )
    return differs.to_numpy(zero_copy_only=False)
