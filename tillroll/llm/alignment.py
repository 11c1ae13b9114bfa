"""Edit distance of two word sequences within a band around the diagonal."""

from __future__ import annotations

from collections.abc import Sequence


def edits_within(a: Sequence[int], b: Sequence[int], most: int) -> int | None:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; None if over ``most``.

    Only cells at most ``most`` off the diagonal are looked at.  A column of
    that band is a pair of Python integers whose bits say where the distance
    rises and falls from row to row, so one word of ``b`` costs a dozen
    integer operations.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > most:
        return None
    # Equal ends cost nothing.
    start, stop = 0, len(a)
    while start < stop and a[start] == b[start]:
        start += 1
    gap = len(b) - len(a)
    while stop > start and a[stop - 1] == b[stop - 1 + gap]:
        stop -= 1
    a, b = a[start:stop], b[start : stop + gap]
    if not a:
        return len(b)

    # Bit i of a column stands for row (column - most + i) of the shorter sequence.
    width = 2 * most + 1
    full = (1 << width) - 1
    places: dict[int, int] = {}
    for row, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << (row + most)
    rises, falls = full & ~((1 << most) - 1), 0
    # The distance is followed along the lower edge of the band, then along the last row.
    distance, last = min(most, len(a)), len(a) - 1
    for column, word in enumerate(b):
        equal = places.get(word, 0) >> column & full
        diagonal = ((equal & rises) + rises ^ rises | equal | falls) & full
        up = falls | full & ~(diagonal | rises)
        down = diagonal & rises
        edge = last - column + most
        if edge >= width - 1:
            distance += not diagonal >> (width - 1) & 1
        else:
            distance += (up >> edge & 1) - (down >> edge & 1)
        slid = diagonal >> 1
        rises = down | full & ~(slid | up)
        falls = slid & up
    return distance if distance <= most else None
