"""A plain Python reading of trips, for tests."""

from __future__ import annotations

from itertools import groupby


def trips_of(rows):
    """{(container, trip number): readings in order} from raw readings (rows with the column names as attributes)."""
    last = lambda v: (v is None, v or "")
    known = [r for r in rows if None not in (r.container_id, r.commodity, r.event_timestamp)]
    order = lambda r: (r.container_id.upper(), r.event_timestamp, r.commodity, last(r.origin), last(r.destination))
    trips = {}
    for container, readings in groupby(sorted(known, key=order), key=lambda r: r.container_id.upper()):
        runs = groupby(readings, key=lambda r: (r.commodity, r.origin, r.destination))
        trips.update({(container, n): list(run) for n, (_, run) in enumerate(runs, 1)})
    return trips
