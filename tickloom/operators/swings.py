"""Swing detection: find the alternating peaks and troughs of a price series."""

from collections.abc import Iterable
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.feeds import TICK_KEY
from tickloom.operators.scans import compute_exit_states, scan
from tickloom.operators.series import SLICE_COLUMN, Series
from tickloom.operators.skew import isin_integers

# A tick as (event time in microseconds, seq, price).
Point = tuple[int, int, float]
_price = itemgetter(2)

_SCHEMA = (
    "seq BIGINT, symbol STRING, event_time TIMESTAMP_NTZ, price DOUBLE, swing STRING,"
    " confirmed_seq BIGINT"
)


def find_peaks_and_troughs(prices: DataFrame, reversal: float = 0.01) -> DataFrame:
    """Find each symbol's peaks and troughs, confirmed by a relative retracement above ``reversal``.

    Each series starts in an uptrend, with its first tick as the candidate peak.
    """
    series = Series.of(prices.select("seq", *TICK_KEY, "price"))
    step = _SwingStep(reversal)
    return scan(series, step, _SCHEMA, _resolve_entry_states(series, step))


class _SwingStep:
    """Stateful scan step that detects swings.

    The state holds the trend direction, the candidate swing point, and the first occurrences of
    the lowest and highest prices.
    """

    def __init__(self, reversal: float):
        self.down, self.up = 1 - reversal, 1 + reversal

    def __call__(
        self, state: list | None, rows: pa.RecordBatch
    ) -> tuple[list, pa.RecordBatch]:
        columns = (rows["event_time"].cast(pa.int64()), rows["seq"], rows["price"])
        points = list(zip(*(column.to_numpy().tolist() for column in columns)))
        rising, candidate, *extremes = state or (True, points[0])
        rising, candidate, swings = self.follow(rising, candidate, points)
        micros, seqs, prices, swing_types, confirmed_seqs = (
            zip(*swings) if swings else [()] * 5
        )
        output = {
            "seq": pa.array(seqs, pa.int64()),
            "symbol": rows["symbol"][: len(swings)],
            "event_time": pa.array(micros, pa.timestamp("us")),
            "price": pa.array(prices, pa.float64()),
            "swing": pa.array(swing_types, pa.string()),
            "confirmed_seq": pa.array(confirmed_seqs, pa.int64()),
        }
        low = min(extremes + points, key=_price)
        high = max(extremes + points, key=_price)
        return [rising, candidate, low, high], pa.record_batch(output)

    def follow(
        self, rising: bool, candidate: Point, points: Iterable[Point]
    ) -> tuple[bool, Point, list[tuple]]:
        """Process ``points`` and return the new direction, candidate and confirmed swings."""
        swings = []
        for point in points:
            (_, seq, price), candidate_price = point, _price(candidate)
            if price > candidate_price if rising else price < candidate_price:
                candidate = point
            elif (
                price < candidate_price * self.down
                if rising
                else price > candidate_price * self.up
            ):
                swings.append((*candidate, "peak" if rising else "trough", seq))
                rising, candidate = not rising, point
        return rising, candidate, swings

    def is_calm(self, low: Point, high: Point) -> bool:
        """Return whether a range is too narrow for a reversal, so only its low and high matter."""
        return (
            _price(low) >= _price(high) * self.down
            and _price(high) <= _price(low) * self.up
        )


def _resolve_entry_states(
    series: Series, step: _SwingStep
) -> dict[int, tuple[bool, Point]]:
    """Compute the exact entry state (direction and candidate) for each slice of a hot key.

    All slices run speculatively in parallel and are rerun if the preceding slice's exit state
    differs from the assumed entry state. A reversal resets the state, so the second pass almost
    always confirms the first. Slices too narrow for a reversal do not reset it, but their exit
    state can be computed exactly from their low and high.
    """
    states_per_key = compute_exit_states(series, step, {})
    evaluated_entry_states = {}
    while True:
        entry_states, pending_ids = {}, []
        for slice_states in states_per_key:
            state = None
            for slice_id, (rising, candidate, low, high) in slice_states.items():
                if state is not None:
                    entry_states[slice_id] = state
                    if step.is_calm(low, high):
                        rising, candidate, _ = step.follow(*state, sorted([low, high]))
                    elif evaluated_entry_states.get(slice_id) != state:
                        pending_ids.append(slice_id)
                state = (rising, candidate)
        if not pending_ids:
            return entry_states
        recomputed = compute_exit_states(
            series.where(isin_integers(SLICE_COLUMN, pending_ids)), step, entry_states
        )
        exit_states = {
            slice_id: state
            for slice_states in recomputed
            for slice_id, state in slice_states.items()
        }
        states_per_key = [
            {i: exit_states.get(i, state) for i, state in slice_states.items()}
            for slice_states in states_per_key
        ]
        evaluated_entry_states |= {
            slice_id: entry_states[slice_id] for slice_id in pending_ids
        }
