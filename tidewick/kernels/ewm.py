"""Exponentially weighted means over sorted Arrow batches.

An observation ``x`` that comes ``g`` rows after the previous one updates the mean ``y`` to ``(w*y + a*x) / (w + a)``,
where ``a = 2 / (span + 1)`` and ``w = (1 - a)**g``. A null carries the mean forward. Each step is an affine map of
``y``, and affine maps compose, so a whole batch is computed by a prefix scan with no loop over rows or series
(Blelloch, "Prefix Sums and Their Applications", 1990).

Arrays have shape ``(n_means, n_rows)``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

INFORMATIVE_COLUMN = "_telling"
CARRY_COLUMNS = ("incoming", "incoming_age", "shift")

# Optional list column holding all means, followed by their ages (rows since the last observation). A series resumes
# from the state in its first row, if any. A row with an empty list is populated with its current state.
STATE_COLUMN = "_state"


@dataclass(frozen=True)
class Ewm:
    """Specification of output column ``name``: the exponentially weighted mean of ``column`` with the given span."""

    name: str
    column: str
    span: float

    @property
    def alpha(self) -> float:
        return 2.0 / (self.span + 1.0)


def append_means(
    batches: Iterator[pa.RecordBatch],
    by: Sequence[str],
    means: Sequence[Ewm],
    traced: bool,
) -> Iterator[pa.RecordBatch]:
    """Append the means to batches sorted by series and time, carrying only one row of state between batches.

    When ``traced``, each mean also gets ``<name>_age`` (rows since the last observation) and ``<name>_weight`` (the
    remaining weight of the series' first observation), so that a cold-started run can be corrected afterwards.
    ``INFORMATIVE_COLUMN`` flags the few rows the correction needs: possible series boundaries and first observations.
    """
    alphas = np.array([[spec.alpha] for spec in means])
    last_key = None
    last_mean, last_age, last_weight = (
        np.full(alphas.shape, initial) for initial in (np.nan, 0.0, 0.0)
    )
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.array(
            [batch[spec.column].to_numpy(zero_copy_only=False) for spec in means],
            dtype=float,
        )
        initial_ages = np.zeros_like(values)
        if STATE_COLUMN in batch.column_names:
            has_state = (
                pc.list_value_length(batch[STATE_COLUMN]).fill_null(0).to_numpy() > 0
            )
            states = (
                batch[STATE_COLUMN]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, 2, len(means))
            )
            values[:, has_state], initial_ages[:, has_state] = states.transpose(1, 2, 0)
        is_start = np.append(True, series_starts(batch, by, last_key))
        latest, age, coeffs = _compute_recurrence_terms(
            np.hstack([last_mean, values]),
            is_start,
            alphas,
            np.hstack([last_age, initial_ages]),
        )

        # Scan the deviation from the latest observation so the mean of a constant series stays exact.
        smoothed = latest + _prefix_scan(
            coeffs, np.nan_to_num(coeffs * (np.roll(latest, 1, axis=1) - latest))
        )
        results = {"": smoothed}
        if traced:
            is_cold_start = np.isnan(np.roll(latest, 1, axis=1)) | is_start
            results |= {
                "_age": age,
                "_weight": _prefix_scan(
                    coeffs, np.hstack([last_weight, is_cold_start[:, 1:]])
                ),
            }
            is_informative = (
                is_start
                | np.roll(is_start, -1)
                | (is_cold_start & ~np.isnan(latest)).any(axis=0)
            )
            last_weight = results["_weight"][:, -1:]
        last_key = [batch[name][-1] for name in by]
        last_mean = smoothed[:, -1:]
        last_age = age[:, -1:]

        if STATE_COLUMN in batch.column_names:
            batch = _with_states(batch, np.vstack([smoothed, age])[:, 1:])
        for suffix, result in results.items():
            for spec, column in zip(means, result):
                batch = batch.append_column(
                    spec.name + suffix, pa.array(column[1:], from_pandas=True)
                )
        yield (
            batch.append_column(INFORMATIVE_COLUMN, pa.array(is_informative[1:]))
            if traced
            else batch
        )


def propagate_segment_states(
    segments: pa.Table, keys: Sequence[str], means: Sequence[Ewm]
) -> pa.Table:
    """Compute the state carried into each cold-started segment of one series from the preceding segments.

    Each input row summarizes a segment, with one list entry per mean: the number of leading nulls (``lead``), the
    ``first`` observation, and the ``mean``, ``age`` and ``weight`` of its last row. The result contains the
    ``incoming`` mean, its ``incoming_age``, and ``shift``, the true mean minus the cold-start mean at the first
    observation. Segments are ordered by the last column in ``keys``.
    """
    segments = segments.sort_by(keys[-1])
    alphas = np.array([spec.alpha for spec in means])
    summaries = (
        np.array(segments[name].to_pylist(), dtype=float)
        for name in ("lead", "first", "mean", "age", "weight")
    )
    mean = np.full(len(means), np.nan)
    age = np.zeros(len(means))
    carry_states = []
    for leading_nulls, first_value, local_mean, local_age, weight in zip(*summaries):
        decay = (1 - alphas) ** (age + leading_nulls + 1)
        shift = np.nan_to_num(decay / (decay + alphas) * (mean - first_value))
        carry_states.append((mean.tolist(), age.tolist(), shift.tolist()))
        mean = np.where(np.isnan(first_value), mean, local_mean + shift * weight)
        age = np.where(np.isnan(first_value), age + leading_nulls, local_age)
    columns = (
        pa.array(column, pa.list_(pa.float64()), from_pandas=True)
        for column in zip(*carry_states)
    )
    return pa.table(
        [*segments.select(list(keys)).columns, *columns], names=[*keys, *CARRY_COLUMNS]
    )


def _with_states(batch: pa.RecordBatch, states: np.ndarray) -> pa.RecordBatch:
    """Write the current state to every row where ``STATE_COLUMN`` is not null."""
    needs_state = batch[STATE_COLUMN].is_valid().to_numpy(zero_copy_only=False)
    offsets = np.append(0, np.cumsum(needs_state)) * len(states)
    values = states[:, needs_state].T.ravel()
    state_array = pa.ListArray.from_arrays(
        offsets, pa.array(values, from_pandas=True), mask=batch[STATE_COLUMN].is_null()
    )
    return batch.set_column(
        batch.column_names.index(STATE_COLUMN), STATE_COLUMN, state_array
    )


def series_starts(
    batch: pa.RecordBatch, by: Sequence[str], last_key: list | None
) -> np.ndarray:
    is_start = np.zeros(batch.num_rows, dtype=bool)
    is_start[0] = [batch[name][0] for name in by] != last_key
    for name in by:
        codes = pc.dictionary_encode(
            batch[name], null_encoding="encode"
        ).indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start


def _compute_recurrence_terms(
    values: np.ndarray,
    is_start: np.ndarray,
    alphas: np.ndarray,
    initial_ages: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return, for each row, the latest observation, its age in rows, and the coefficient on the previous mean.

    ``initial_ages`` is nonzero where a value is a carried-over mean that was last updated some rows earlier.
    """
    indices = np.arange(values.shape[1])
    is_observed = np.isfinite(values)
    latest_index = np.maximum.accumulate(
        np.where(is_observed | is_start, indices, 0), axis=1
    )
    latest = np.take_along_axis(
        np.where(is_observed, values, np.nan), latest_index, axis=1
    )
    age = (
        indices - latest_index + np.take_along_axis(initial_ages, latest_index, axis=1)
    )
    decay = (1 - alphas) ** (np.roll(age, 1, axis=1) + 1)
    coeffs = np.where(is_observed, decay / (decay + alphas), 1.0)
    coeffs[np.isnan(np.roll(latest, 1, axis=1)) | is_start] = 0.0
    return latest, age, coeffs


def _prefix_scan(coeffs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = coeffs[i] * y[i-1] + offsets[i]`` by doubling the stride until no earlier term contributes."""
    coeffs = coeffs.copy()
    result = offsets.copy()
    stride = 1
    while stride < coeffs.shape[1] and coeffs.any():
        result[:, stride:] += coeffs[:, stride:] * result[:, :-stride]
        coeffs[:, stride:] = coeffs[:, stride:] * coeffs[:, :-stride]
        stride *= 2
    return result
