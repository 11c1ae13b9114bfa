"""Finding licence notices with a suffix automaton of their words.

The automaton accepts every run of words that occurs in any notice.  Reading
a text through it gives, at each word, the longest run ending there that
some notice contains.  Long runs of one notice that follow each other in both
texts are chained into a span, and the share of the notice that the chain
covers says how surely the text carries that licence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.license_texts import NOTICES

#: ASCII capitals become small letters; ASCII that is neither letter nor digit separates words.
_FOLD = bytes(
    i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256)
)

#: Notices of up to this many words must occur whole.
PHRASE_WORDS = 4
#: Shortest run of a longer notice's words that joins a chain, and words a chain may skip between runs.
LEAST_RUN, MOST_GAP = 5, 12
#: Share of a notice that a chain must cover.
LEAST_COVER = 0.6


def notice_words(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text: letters and digits, and anything beyond ASCII."""
    return text.translate(_FOLD).split()


class NoticeIndex:
    """A generalised suffix automaton over the words of all notices."""

    def __init__(self, notices: Sequence[tuple[str, str]]) -> None:
        self.labels = [label for label, _ in notices]
        texts = [notice_words(text.encode()) for _, text in notices]
        self.sizes = [len(words) for words in texts]
        self.ids = {word: n + 1 for n, word in enumerate(dict.fromkeys(w for words in texts for w in words))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Where each state's longest run ends in the notices: {notice: last position}.
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(texts):
            state = 0
            for position, word in enumerate(words):
                state = self._extend(state, self.ids[word])
                self.ends[state][number] = position
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for number, position in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, position)
        # Whole phrases that every run of a state ends with, longest included.
        self.phrases: list[tuple[int, ...]] = [()] * len(self.link)
        whole: dict[int, list[int]] = {}
        for number, words in enumerate(texts):
            if len(words) <= PHRASE_WORDS:
                state = 0
                for word in words:
                    state = self.next[state][self.ids[word]]
                whole.setdefault(state, []).append(number)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[self.link[state]] + tuple(whole.get(state, ()))

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` that holds only the runs reached through ``state``."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """The state of the runs that ``word`` ends after ``last``."""
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._add(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            whole = self.length[target] == self.length[state] + 1
            self.link[new] = target if whole else self._split(state, word, target)
        return new

    def matches(self, known: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, run length) after each word of a text; unknown words are 0."""
        state = size = 0
        for position, word in enumerate(known):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            target = self.next[state].get(word)
            state, size = (target, size + 1) if target is not None else (0, 0)
            yield position, state, size


def _chains(runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, end, covered) of chains of one notice's (start, end, start in notice) runs, by start."""
    chain: list[int] | None = None
    for start, end, place in runs:
        if chain and 0 <= start - chain[1] <= MOST_GAP and 0 <= place - chain[3] <= MOST_GAP:
            chain = [chain[0], end, chain[2] + end - start, place + end - start]
            continue
        if chain:
            yield chain[0], chain[1], chain[2]
        chain = [start, end, end - start, place + end - start]
    if chain:
        yield chain[0], chain[1], chain[2]


def find_notices(index: NoticeIndex, words: Sequence[bytes]) -> list[tuple[int, int, int, float]]:
    """(notice, first word, end word, share covered) of every notice found, ends exclusive."""
    ids = np.fromiter((index.ids.get(w, 0) for w in words), np.int64, len(words))
    # Only stretches of two or more known words can hold a notice.
    edges = np.flatnonzero(np.diff(np.concatenate(([0], ids != 0, [0])).astype(np.int8)))
    found, runs = [], {}
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if last - first < 2:
            continue
        held: tuple[int, int, int] | None = None
        for position, state, size in index.matches(ids[first:last].tolist()):
            for number in index.phrases[state]:
                if size >= index.sizes[number]:
                    end = first + position + 1
                    found.append((number, end - index.sizes[number], end, 1.0))
            # A run is complete when the next word does not lengthen it.
            if held and size <= held[2]:
                _note(index, runs, *held)
            held = (first + position + 1, state, size)
        if held:
            _note(index, runs, *held)
    for number, pieces in runs.items():
        for start, end, covered in _chains(pieces):
            if covered >= LEAST_COVER * index.sizes[number]:
                found.append((number, start, end, min(1.0, covered / index.sizes[number])))
    return sorted(found, key=lambda f: (f[1], f[2], f[0]))


def _note(index: NoticeIndex, runs: dict[int, list[tuple[int, int, int]]], end: int, state: int, size: int) -> None:
    if size >= LEAST_RUN:
        for number, last in index.ends[state].items():
            if index.sizes[number] > PHRASE_WORDS:
                pieces = runs.setdefault(number, [])
                start = max(end - size, pieces[-1][1]) if pieces else end - size
                if start < end:
                    pieces.append((start, end, last + 1 - (end - start)))


_SPANS = "array<struct<label: string, phrase: boolean, start: bigint, end: bigint, cover: double>>"


def scan_licenses(
    docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``notices``.

    ``notices`` is an array of (label, phrase, start, end, cover): the licence,
    whether a short phrase names it, the word span (from 0, end exclusive) and
    the share of the notice found there.  Whole texts are read.  Null and
    empty texts have no words and no notices; other columns are ignored.
    """
    index = NoticeIndex(notices)
    span = pa.struct(
        [("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())]
    )

    @F.arrow_udf(f"n_words bigint, notices {_SPANS}")
    def read(texts: pa.Array) -> pa.Array:
        sizes, found = [], []
        for value in texts.cast(pa.binary()):
            words = notice_words(value.as_py() or b"")
            sizes.append(len(words))
            found.append([
                {"label": index.labels[n], "phrase": index.sizes[n] <= PHRASE_WORDS, "start": a, "end": b, "cover": c}
                for n, a, b, c in find_notices(index, words)
            ])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(found, pa.list_(span))], names=["n_words", "notices"]
        )

    return docs.select(F.col(key).alias("doc_id"), read(F.col(text)).alias("found")).select("doc_id", "found.*")
