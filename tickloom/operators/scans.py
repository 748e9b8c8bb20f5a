"""Stateful scans over series slices, for recurrences that window functions cannot express.

A *step* function takes the current state (None at the start of a series) and the next rows as an
Arrow batch, and returns the new state and its output rows. Batches are streamed, so memory use does
not grow with series length. States must be small and round-trip through JSON.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from tickloom.operators.series import SLICE_COLUMN, Series

State = Any
Step = Callable[[State, pa.RecordBatch], tuple[State, pa.RecordBatch]]

_KEY, _FIRST = "_key", "_first"


def scan(
    series: Series,
    step: Step,
    schema: StructType | str,
    initial_states: Mapping[int, State],
) -> DataFrame:
    """Apply ``step`` to every series, starting each slice from its state in ``initial_states``."""

    def emit_outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_results in _scan_batches(batches, step, initial_states):
            yield pa.concat_batches([output for _, _, output in slice_results])

    return _partition_and_sort(series).mapInArrow(emit_outputs, schema)


def compute_exit_states(
    series: Series, step: Step, initial_states: Mapping[int, State]
) -> list[dict[int, State]]:
    """Return each slice's final state after applying ``step``, per hot key and in slice order."""
    if not series.hot:
        return []

    def emit_exit_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest_states = {}
        for slice_results in _scan_batches(batches, step, initial_states):
            for rows, state, _ in slice_results:
                latest_states[rows[_KEY][0].as_py(), rows[SLICE_COLUMN][0].as_py()] = (
                    state
                )
        for (key, slice_id), state in latest_states.items():
            yield pa.record_batch(
                {"key": [key], "number": [slice_id], "state": [json.dumps(state)]}
            )

    sorted_hot_rows = _partition_and_sort(series.where(series.hot.is_hot))
    state_rows = sorted(
        sorted_hot_rows.mapInArrow(
            emit_exit_states, "key BIGINT, number BIGINT, state STRING"
        ).collect()
    )
    return [
        {row.number: json.loads(row.state) for row in rows}
        for _, rows in groupby(state_rows, lambda row: row.key)
    ]


def _partition_and_sort(series: Series) -> DataFrame:
    marker_columns = {
        _KEY: series.hot.key_hash,
        _FIRST: row_number().over(series.window) == 1,
    }
    with_markers = series.sliced.withColumns(marker_columns)
    return with_markers.sortWithinPartitions(
        *series.hot.keys, SLICE_COLUMN, *series.order
    )


def _scan_batches(
    batches: Iterable[pa.RecordBatch], step: Step, initial_states: Mapping[int, State]
) -> Iterator[list[tuple[pa.RecordBatch, State, pa.RecordBatch]]]:
    """Yield one list per batch, with (input rows, new state, output) for each slice in it."""
    state = None
    for batch in batches:
        is_slice_start = batch[_FIRST].to_numpy(zero_copy_only=False)
        values = batch.drop_columns([SLICE_COLUMN, _KEY, _FIRST])
        slice_results = []
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_slice_start[1:]) + 1), len(batch)]
        ):
            if is_slice_start[start]:
                state = initial_states.get(batch[SLICE_COLUMN][start].as_py())
            state, output = step(state, values[start:end])
            slice_results.append((batch[start:end], state, output))
        yield slice_results
