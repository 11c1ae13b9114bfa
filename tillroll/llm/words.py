"""Words of a column of texts as flat arrays of 64-bit hashes.

Operators that compare word sequences work on these arrays inside a task: a
batch of texts becomes one NumPy array plus the position where each text
starts, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_ODD_A, _ODD_B, _STEP = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


def scatter(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit integers, so that nearby inputs land far apart."""
    values = (values ^ (values >> np.uint64(30))) * _ODD_A
    values = (values ^ (values >> np.uint64(27))) * _ODD_B
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and n + 1 offsets: text i holds words offsets[i] to offsets[i + 1].

    Null and blank texts hold no words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = split.flatten()
    filled = np.asarray(pc.greater(pc.binary_length(flat), 0))
    before = np.concatenate(([0], np.cumsum(filled)))
    ends = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(split)))))
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), dtype=object)
    hashed = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, np.uint64)
    return hashed[np.asarray(coded.indices)], before[ends]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = scatter(out * _STEP + words[i : i + len(out)] + np.uint64(i + 1))
    return out


def in_slices(measure: Callable[[pa.Array], pa.Array], texts: pa.Array, rows: int = 1000) -> pa.Array:
    """``measure`` of a column, taken some rows at a time to bound a task's working memory."""
    parts = [measure(texts.slice(start, rows)) for start in range(0, len(texts), rows)]
    # Workers are used again; what Arrow keeps for later would add to the memory of the next job.
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(parts) if parts else measure(texts)
