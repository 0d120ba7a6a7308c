"""Double-array tries that many lookups walk at once.

A state is a slot of two arrays: ``base`` says where a state's followers begin,
``check`` to which state a slot belongs.  One step of any number of lookups is
two gathers and a comparison in numpy, whatever the size of the trie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SYMBOLS = 256


@dataclass
class Trie:
    """Byte strings as paths from state 0; ``value`` numbers the states where one ends, else -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The state after one more byte each, -1 where no string goes on like that."""
        after = self.base[states] + symbols
        return np.where(self.check[after] == states, after, -1)

    def walk(self, states: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The state after reading ``data`` from each start to its end, beginning in ``states``; -1 if none."""
        states = states.copy()
        alive = np.flatnonzero((states >= 0) & (starts < ends))
        at, last = starts[alive], ends[alive]
        now = states[alive]
        while len(alive):
            now = self.step(now, data[at])
            at = at + 1
            over = (now < 0) | (at == last)
            states[alive[over]] = now[over]
            on = ~over
            alive, at, last, now = alive[on], at[on], last[on], now[on]
        return states


def _nodes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent and symbol of every node but the root (number 0), by parent, and each key's last node."""
    lengths = np.diff(bounds)
    keys = len(lengths)
    own = np.zeros(keys, np.int32)
    same = np.ones(keys, bool)
    same[:1] = False
    parents, symbols, count = [], [], 1
    for depth in range(int(lengths.max(initial=0))):
        deep = np.flatnonzero(lengths > depth)
        symbol = data[bounds[deep] + depth]
        # Sorted keys share a node with the key before as long as their bytes agree.
        before = np.maximum(deep - 1, 0)
        like = same[deep] & (lengths[before] > depth)
        like &= symbol == data[np.where(like, bounds[before] + depth, 0)]
        same[:] = False
        same[deep] = like
        fresh = ~like
        parents.append(own[deep[fresh]])
        symbols.append(symbol[fresh])
        own[deep] = count - 1 + np.cumsum(fresh)
        count += int(fresh.sum())
    return np.concatenate([np.zeros(0, np.int32), *parents]), np.concatenate([np.zeros(0, np.uint8), *symbols]), own


def build(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> Trie:
    """A trie of the byte strings between ``bounds``, which are sorted and all different.

    Families of followers look for free slots at random places, all at once and
    the largest first; those that collide try again, in a longer array once few succeed.
    """
    parent, symbol, last = _nodes(data, bounds)
    first = np.flatnonzero(np.diff(parent, prepend=-1))
    family, size = parent[first], np.diff(first, append=len(parent))
    length = _SYMBOLS + int(1.3 * len(parent)) + 1
    taken = np.zeros(length, bool)
    taken[0] = True
    base_of = np.zeros(len(parent) + 1, np.int32)
    slot_of = np.zeros(len(parent) + 1, np.int32)
    rng = np.random.default_rng(0)
    for low, high in ((33, _SYMBOLS), (9, 32), (3, 8), (2, 2)):
        left = np.flatnonzero((size >= low) & (size <= high))
        while len(left):
            base = rng.integers(1, len(taken) - _SYMBOLS, len(left)) if low < 33 else len(taken) - _SYMBOLS + _SYMBOLS * np.arange(len(left))
            taken = np.concatenate((taken, np.zeros(max(0, int(base.max()) + _SYMBOLS - len(taken)), bool)))
            member = np.repeat(np.arange(len(left)), size[left])
            child = np.repeat(first[left] - np.cumsum(size[left]) + size[left], size[left]) + np.arange(len(member))
            slot = base[member] + symbol[child]
            claims, index = np.unique(slot, return_index=True)
            won = np.zeros(len(slot), bool)
            won[index] = ~taken[claims]
            good = np.bincount(member, ~won, len(left)) == 0
            kept = good[member]
            taken[slot[kept]] = True
            slot_of[child[kept] + 1] = slot[kept]
            base_of[family[left[good]]] = base[good]
            left = left[~good]
            if good.mean() < 0.05:
                taken = np.concatenate((taken, np.zeros(len(taken) // 16, bool)))
    single = np.flatnonzero(size == 1)
    child = first[single]
    free = np.flatnonzero(~taken[_SYMBOLS:])[:len(single)] + _SYMBOLS
    if len(free) < len(single):
        free = np.concatenate((free, len(taken) + np.arange(len(single) - len(free))))
    slot_of[child + 1] = free
    base_of[family[single]] = free - symbol[child]
    slots = max(len(taken), int(free.max(initial=0)) + 1) + _SYMBOLS
    base, check, value = np.zeros(slots, np.int32), np.full(slots, -1, np.int32), np.full(slots, -1, np.int32)
    base[slot_of] = base_of
    check[slot_of[1:]] = slot_of[parent]
    value[slot_of[last]] = values
    return Trie(base, check, value)
