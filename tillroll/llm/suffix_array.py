"""Suffix arrays of byte strings in NumPy, and what neighbours in them share."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    words = np.concatenate((data, np.zeros(7, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    return words


def suffix_order(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of ``data`` sorted by the bytes from each on to the end of its text.

    ``starts`` cuts ``data`` into texts.  Equal suffixes come in the order of
    their texts.  Larsson and Sadakane's refinement: once suffixes are sorted by their
    first h bytes, the ranks of the suffixes h bytes further on sort them by
    2h.  Only groups that are still tied are sorted again.
    """
    here, sizes = np.arange(len(data)), np.diff(np.append(starts, len(data)))
    text, end = np.repeat(np.arange(len(starts)), sizes), np.repeat(starts + sizes, sizes)
    beyond = (8 * np.maximum(8 - (end - here), 0)).astype(np.uint64)
    words = eight_bytes(data) >> beyond << beyond
    order = np.argsort(words)
    opens = np.ones(len(data) + 1, bool)  # whether a group of ties starts at this place
    opens[1:-1] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(len(data), np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens[:-1], here, 0))
    known = 8
    while len(places := np.flatnonzero(~(opens[:-1] & opens[1:]))):
        tied = order[places]
        further = tied + known
        # A text that has ended comes first, the one that ended earlier before others.
        past = (further - end[tied] + 1) * len(starts) - text[tied]
        after = np.where(past > 0, -past, rank[np.minimum(further, len(data) - 1)])
        keys = rank[tied] * (len(data) + (known + 1) * len(starts)) + after
        by_key = np.argsort(keys)
        order[places], keys = tied[by_key], keys[by_key]
        opens[places] = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[order[places]] = np.maximum.accumulate(np.where(opens[places], places, 0))
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, up to ``most``.

    Kasai's rule: the next position of a text shares at least one byte less
    than this one, so no byte is compared twice.  All texts are read side by
    side.
    """
    sizes = np.diff(np.append(starts, len(data)))
    end = np.repeat(starts + sizes, sizes)
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(data), np.int64)
    by_size = np.argsort(-sizes)
    position, sizes, length = starts[by_size], sizes[by_size], np.zeros(len(starts), np.int64)
    for step in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes, -step, side="left"))  # texts longer than this
        here, length = position[:live] + step, np.maximum(length[:live] - 1, 0)
        other = before[here]
        length[other < 0] = 0
        room = np.where(other < 0, 0, np.minimum(most, np.minimum(end[here] - here, end[other] - other)))
        growing = np.flatnonzero(length < room)
        while len(growing):
            at = length[growing]
            growing = growing[data[here[growing] + at] == data[other[growing] + at]]
            length[growing] += 1
            growing = growing[length[growing] < room[growing]]
        shared[here] = length
    return shared[order]


class EarlierStrings:
    """Strings of ``size`` bytes met so far, sorted, each with the first document that holds it."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.strings = np.empty(0, f"S{size}")
        self.holders = np.empty(0, np.int64)

    def merge(self, data: np.ndarray, positions: np.ndarray, holders: np.ndarray) -> np.ndarray:
        """Add the different strings at ``positions``, given in sorted order; returns each one's first holder.

        Later calls must not bring smaller holders.
        """
        if not len(positions):
            return holders
        strings = np.lib.stride_tricks.sliding_window_view(data, self.size)[positions].copy().view(f"S{self.size}")[:, 0]
        places = np.searchsorted(self.strings, strings)
        known = np.zeros(len(strings), bool)
        inside = places < len(self.strings)
        known[inside] = self.strings[places[inside]] == strings[inside]
        first = holders.copy()
        first[known] = self.holders[places[known]]
        self.strings = np.insert(self.strings, places[~known], strings[~known])
        self.holders = np.insert(self.holders, places[~known], holders[~known])
        return first


def repeated_windows(
    pieces: list[bytes], documents: np.ndarray, size: int, earlier: EarlierStrings
) -> tuple[np.ndarray, np.ndarray]:
    """(piece, offset) of every string of ``size`` bytes that a smaller document holds too.

    Pieces come in ascending order of their documents, over all calls with
    the same ``earlier``.
    """
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    whole = np.arange(len(data)) + size <= (starts + sizes)[owner]
    order = suffix_order(data, starts)
    new = common_prefixes(data, order, starts, size) < size
    group = np.cumsum(new) - 1
    # Suffixes shorter than the searched strings are in the order too.
    real = whole[order]
    order, group = order[real], group[real]
    heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else group
    holder = documents[owner[order]]
    first = earlier.merge(data, order[heads], np.minimum.reduceat(holder, heads) if len(heads) else holder)
    repeated = order[holder > np.repeat(first, np.diff(np.append(heads, len(group))))]
    repeated.sort()
    return owner[repeated], repeated - starts[owner[repeated]]
