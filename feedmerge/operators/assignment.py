"""The best one-to-one pairing of two small sets of rows that agree in some of their values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def agreement(a: Sequence[str | None], b: Sequence[str | None]) -> int:
    """In how many places both hold the same known value."""
    return sum(x is not None and x == y for x, y in zip(a, b))


def best_pairs(sources: Sequence[Sequence[str | None]], targets: Sequence[Sequence[str | None]]) -> list[tuple[int, int, int]]:
    """Pairs (source, target, agreement), each row in one at most, whose agreements add up to the greatest total.

    Only rows that agree somewhere pair. Rows with equal values are interchangeable, so the
    search works on classes of them. Rows that agree everywhere are paired first: no other
    pairing of theirs gains more. For the rest, the pairing grows along the path of new and
    dissolved pairs that gains most, until none gains anything.
    """
    left, right = defaultdict(list), defaultdict(list)
    for rows, classes in ((sources, left), (targets, right)):
        for number, row in enumerate(rows):
            classes[tuple(row)].append(number)
    pairs = []
    for values in left.keys() & right.keys():
        while None not in values and left[values] and right[values]:
            pairs.append((left[values].pop(), right[values].pop(), len(values)))
    holders = defaultdict(list)
    for values, rows in right.items():
        for place, value in enumerate(values):
            if rows and value is not None:
                holders[place, value].append(values)
    partners = {
        values: {other: agreement(values, other) for place, value in enumerate(values) for other in holders.get((place, value), ())}
        for values, rows in left.items()
        if rows
    }
    free = {values: len(left[values]) for values in partners}
    room = {values: len(rows) for values, rows in right.items()}
    paired: dict[tuple, dict[tuple, int]] = {values: {} for values in room}
    while True:
        # The greatest gain with which each class can be reached, and from where.
        gain = {("source", values): 0 for values, count in free.items() if count}
        came_from: dict[tuple, tuple] = {}
        waiting = list(gain)
        while waiting:
            later = []
            for node in waiting:
                side, values = node
                if side == "source":
                    steps = [(("target", other), score) for other, score in partners[values].items()]
                else:
                    steps = [(("source", other), -partners[other][values]) for other, count in paired[values].items() if count]
                for reached, score in steps:
                    if gain[node] + score > gain.get(reached, 0 if reached[0] == "target" else float("-inf")):
                        gain[reached] = gain[node] + score
                        came_from[reached] = node
                        later.append(reached)
            waiting = list(dict.fromkeys(later))
        ends = [(total, node) for node, total in gain.items() if node[0] == "target" and room[node[1]] and total > 0]
        if not ends:
            break
        path = [max(ends, key=lambda end: end[0])[1]]
        while path[-1] in came_from:
            path.append(came_from[path[-1]])
        steps = list(zip(path[1:], path))
        dissolved = [paired[a[1]][b[1]] for a, b in steps if a[0] == "target"]
        count = min([free[path[-1][1]], room[path[0][1]], *dissolved])
        for a, b in steps:
            source, target, change = (a[1], b[1], count) if a[0] == "source" else (b[1], a[1], -count)
            paired[target][source] = paired[target].get(source, 0) + change
        free[path[-1][1]] -= count
        room[path[0][1]] -= count
    for target, by_source in paired.items():
        for source, count in by_source.items():
            pairs += [(left[source].pop(), right[target].pop(), partners[source][target]) for _ in range(count)]
    return pairs
