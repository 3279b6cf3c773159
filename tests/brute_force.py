"""Brute-force reference implementations used to compute expected results in tests."""

import itertools
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def runs(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield runs of equal values in (key, time, value) rows. Timestamp ties use the max value."""
    values_by_key_time = group_by_key(((key, time), value) for key, time, value in rows)
    timelines = group_by_key(
        (key, (time, max(filter(None, values_by_key_time[key, time]), default=None)))
        for key, time in sorted(values_by_key_time)
    )
    for key, timeline in timelines.items():
        key_runs = [
            list(run)
            for _, run in itertools.groupby(timeline, key=lambda entry: entry[1])
        ]
        starts = [(None, None), *(run[0] for run in key_runs), (None, None)]
        for n, run in enumerate(key_runs, start=1):
            yield key, n, starts[n][1], starts[n - 1][1], starts[n][0], starts[n + 1][
                0
            ], len(run)


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    components, visited = [], set()
    for start in neighbours:
        component, stack = set(), [start]
        while stack:
            node = stack.pop()
            if node not in visited:
                visited.add(node)
                component.add(node)
                stack += neighbours[node]
        if component:
            components.append(component)
    return components


def nearest(memberships: list[tuple], sources: Mapping) -> dict:
    """Run multi-source BFS on (node, group) rows, mapping reachable nodes to (hops, min label)."""
    groups_by_node = group_by_key(memberships)
    nodes_by_group = group_by_key((group, node) for node, group in memberships)
    visited = {node: (0, label) for node, label in sources.items()}
    frontier = dict(sources)
    for hops in itertools.count(1):
        labels_by_group = group_by_key(
            (g, label) for node, label in frontier.items() for g in groups_by_node[node]
        )
        min_labels = {group: min(labels) for group, labels in labels_by_group.items()}
        candidates = group_by_key(
            (n, min_labels[g])
            for g in min_labels
            for n in nodes_by_group[g]
            if n not in visited
        )
        if not candidates:
            return visited
        frontier = {node: min(labels) for node, labels in candidates.items()}
        visited |= {node: (hops, label) for node, label in frontier.items()}


def similarity(a: str, b: str) -> float:
    left, right = ({text[n : n + 3] for n in range(len(text) - 2)} for text in (a, b))
    return len(left & right) / max(len(left | right), 1)
