"""Single-node reference implementations for results that can't be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from datetime import timedelta


def compute_reference_batches(
    rows: Iterable[tuple], max_rows: int, max_age: timedelta
) -> Iterator[tuple]:
    """Batch (key, order, timestamp) rows per key by count and age, and yield batch summaries."""
    batches_by_key = defaultdict(list)
    for key, order, timestamp in sorted(rows, key=lambda row: row[1]):
        batches = batches_by_key[key]
        if (
            not batches
            or len(batches[-1]) == max_rows
            or timestamp - batches[-1][0][1] >= max_age
        ):
            batches.append([])
        batches[-1].append((order, timestamp))
    for key, batches in batches_by_key.items():
        for batch_number, batch in enumerate(batches, 1):
            partial_reason = "end" if batch_number == len(batches) else "time"
            closed_by = "count" if len(batch) == max_rows else partial_reason
            yield key, batch_number, batch[0][0], batch[-1][0], len(batch), closed_by


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = set()
    while neighbours:
        visited = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - visited
        components.add(frozenset(visited))
    return components
