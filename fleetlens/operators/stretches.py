"""Moments of one thing over time, kept as stretches without a long silence, and alerts for the silences between.

This module imports only pandas so its functions can be shipped to Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

MICROS_PER_MS = 1_000


def join_stretches(stretches: Iterable[tuple[int, int]], limit: int) -> list[tuple[int, int]]:
    """Stretches (first, last) in order; those at most ``limit`` apart become one."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(stretches):
        if joined and first - joined[-1][1] <= limit:
            joined[-1] = joined[-1][0], max(joined[-1][1], last)
        else:
            joined.append((first, last))
    return joined


def silences(stretches: list[tuple[int, int]], still_silent: bool) -> dict[int, int]:
    """When each silence began and ended; one that has not ended yet "ends" when it began."""
    found = {before[1]: after[0] for before, after in zip(stretches, stretches[1:])}
    if still_silent:
        found[stretches[-1][1]] = stretches[-1][1]
    return found


def silence_alerts(key: tuple, frames: Iterator[pd.DataFrame], state, limit: int) -> Iterator[pd.DataFrame]:
    """Stateful body for one bus: alerts that are new, changed or withdrawn.

    ``frames`` hold stretches (first_at, last_at) in microseconds.  The state keeps the joined ones, which a late record
    can only extend or bridge, so its size grows with the silences and not with the records.  A timer runs out when the
    stream's time passes ``limit`` after the last moment, with no new record of the bus needed.
    """
    if key[0] is None:
        return
    flat, alerted = state.get if state.exists else ([], False)
    stretches = list(zip(flat[::2], flat[1::2]))
    before = silences(stretches, alerted)
    for frame in frames:
        stretches = join_stretches([*stretches, *zip(frame["first_at"].tolist(), frame["last_at"].tolist())], limit)
    due = (stretches[-1][1] + limit) // MICROS_PER_MS
    alerted = state.hasTimedOut or due <= state.getCurrentWatermarkMs()
    after = silences(stretches, alerted)

    state.update(([moment for stretch in stretches for moment in stretch], alerted))
    if not alerted:
        state.setTimeoutTimestamp(due)
    changed = [(at, after.get(at, at), at not in after) for at in before.keys() | after.keys() if before.get(at) != after.get(at)]
    if changed:
        yield pd.DataFrame(changed, columns=["silent_from", "resumed", "withdrawn"]).assign(fleet_id=key[0])
