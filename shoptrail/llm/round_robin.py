"""Deficit round-robin scheduling (Shreedhar and Varghese, 1996), filling one window per round.

Each queue in turn is credited with a share of the free slots, proportional to its weight among the
remaining queues. It emits whole tokens and carries the fraction to the next window as its deficit.
The last queue receives all remaining slots, so windows are always full, and an exhausted queue's
unused capacity is redistributed to the others by weight.

Credits are integers over a fixed denominator, so the deficits after any number of windows can be
computed with one division per queue. This lets a task resume exactly where another one ends.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate


def order_by_exhaustion(weights: Sequence[float], sizes: Sequence[int]) -> list[int]:
    """Return queue indices in order of exhaustion, as required by :class:`RoundRobin`.

    Ties are broken by descending weight so that no single queue absorbs all the rounding error.
    """
    return sorted(
        range(len(sizes)), key=lambda q: (sizes[q] / Fraction(weights[q]), -weights[q])
    )


class RoundRobin:
    """Scheduler for queues with positive ``weights`` and token counts ``sizes``.

    Both sequences must be ordered by :func:`order_by_exhaustion`.
    """

    def __init__(self, weights: Sequence[float], sizes: Sequence[int]):
        scale = math.lcm(*(Fraction(weight).denominator for weight in weights))
        quanta = [int(Fraction(weight) * scale) for weight in weights]
        suffix_sums = list(accumulate(reversed(quanta)))[::-1]
        self._queues = list(zip(quanta, suffix_sums, sizes, strict=True))
        self.total = sum(sizes)

    def state(self, slots: int) -> tuple[list[int], list[int]]:
        """Return per-queue tokens served and deficits after filling windows totaling ``slots``."""
        served, deficits = [], []
        for quantum, denominator, size in self._queues:
            credit, deficit = divmod(slots * quantum, denominator)
            served.append(min(credit, size))
            deficits.append(deficit)
            slots -= served[-1]
        return served, deficits

    def rounds(
        self, first_slot: int, last_slot: int, window_size: int
    ) -> list[list[int]]:
        """Return per-queue token counts for each window in ``[first_slot, last_slot)``."""
        served, deficits = self.state(first_slot)
        rounds = []
        for start in range(first_slot, last_slot, window_size):
            free_slots = min(window_size, last_slot - start)
            allocations = []
            for queue_index, (quantum, denominator, size) in enumerate(self._queues):
                credit, deficits[queue_index] = divmod(
                    deficits[queue_index] + free_slots * quantum, denominator
                )
                allocated = min(credit, size - served[queue_index])
                served[queue_index] += allocated
                free_slots -= allocated
                allocations.append(allocated)
            rounds.append(allocations)
        return rounds

    def slots_until(self, queue_index: int, n_tokens: int) -> int:
        """Return the minimum total slots for a queue to serve ``n_tokens`` (at least 1) tokens."""
        quantum, denominator, _ = self._queues[queue_index]
        slots = -(-n_tokens * denominator // quantum)
        for quantum, denominator, size in reversed(self._queues[:queue_index]):
            slots = min(
                slots + size, (slots - 1) * denominator // (denominator - quantum) + 1
            )
        return slots
