"""A grouping genetic algorithm for bin packing, for one bounded block of items.

Genes are whole bins.  A crossover injects well-filled bins of one parent into
the other, drops the bins that now hold an item twice, and best-fits the items
this displaces.
"""

from __future__ import annotations

import random

Packing = list[list[int]]


def best_fit(items: list[int], lengths: list[int], capacity: int, bins: Packing) -> Packing:
    """Put the items, longest first, each into the fullest bin that has room, opening bins as needed."""
    room: dict[int, list[int]] = {}
    mask = 0  # bit r is set while some bin has exactly r free
    for b, held in enumerate(bins):
        free = capacity - sum(lengths[i] for i in held)
        room.setdefault(free, []).append(b)
        mask |= 1 << free
    for i in sorted(items, key=lambda i: -lengths[i]):
        fits = mask >> lengths[i]
        if fits:
            free = lengths[i] + (fits & -fits).bit_length() - 1
            b = room[free].pop()
            if not room[free]:
                mask ^= 1 << free
        else:
            b, free = len(bins), capacity
            bins.append([])
        bins[b].append(i)
        room.setdefault(free - lengths[i], []).append(b)
        mask |= 1 << free - lengths[i]
    return bins


def crossover(into: Packing, source: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """A child of ``into`` that holds some of the fullest bins of ``source`` whole."""
    ranked = sorted(source, key=lambda held: sum(lengths[i] for i in held), reverse=True)
    injected = rng.sample(ranked[: max(1, len(ranked) // 2)], max(1, len(ranked) // 6))
    placed = {i for held in injected for i in held}
    kept = [held for held in into if placed.isdisjoint(held)]
    displaced = {i for held in into if not placed.isdisjoint(held) for i in held} - placed
    return best_fit(sorted(displaced), lengths, capacity, [list(held) for held in injected + kept])


def cost(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better, then a more uneven fill, which leaves room in one piece."""
    return len(packing), -sum(sum(lengths[i] for i in held) ** 2 for held in packing)


def evolve(lengths: list[int], capacity: int, elites: list[Packing], seed: int,
           population: int = 6, generations: int = 12) -> list[Packing]:
    """The two best packings after some generations that start from the elites.

    Stops at once when a packing needs no more bins than the summed lengths do.
    """
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    pool = elites or [best_fit(list(range(len(lengths))), lengths, capacity, [])]
    while len(pool) < population and len(pool[0]) > least:
        # Further parents come from a packing that is partly broken up.
        kept = [held for held in pool[0] if rng.random() < 0.5]
        loose = set(range(len(lengths))) - {i for held in kept for i in held}
        first = rng.sample(sorted(loose), len(loose) // 3)
        mixed = best_fit(first, lengths, capacity, [list(held) for held in kept])
        pool.append(best_fit(sorted(loose - set(first)), lengths, capacity, mixed))
    pool.sort(key=lambda p: cost(p, lengths))
    for _ in range(generations):
        if len(pool[0]) <= least:
            break
        children = [crossover(*rng.sample(pool, 2), lengths, capacity, rng) for _ in range(population // 2)]
        pool = sorted(pool + children, key=lambda p: cost(p, lengths))[:population]
    return pool[:2]
