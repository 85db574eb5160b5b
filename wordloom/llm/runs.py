"""Cut sequences into runs of windows at places that depend on content alone.

To find equal windows in different texts it is not necessary to move every
window. Each window is assigned to the smallest fingerprint (anchor) of the short
grams in it; consecutive windows with the same anchor form a run. Equal windows
have equal anchors, so windows need comparing only within an anchor, and a
passage that two texts share is cut into the same runs except at its two ends.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wordloom.llm import words


class Runs(NamedTuple):
    """Runs of consecutive windows in one pack."""

    start: np.ndarray  # first window of the run
    count: np.ndarray  # windows in the run, at most window - gram + 1
    anchor: np.ndarray  # fingerprint that all its windows share
    key: np.ndarray  # fingerprint of everything the run covers
    grams: np.ndarray  # fingerprint of the gram at every place
    place: np.ndarray  # where the anchor's gram starts


def window_at(grams: np.ndarray, at: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Fingerprint of the windows that start at the given places."""
    out = grams[at]
    for offset in [*range(gram, window - gram, gram), window - gram]:
        out = words.mix(out * np.uint64(0x9E3779B97F4A7C15) + grams[at + offset])
    return out


def anchored_runs(keys: np.ndarray, text: np.ndarray, window: int, gram: int) -> Runs:
    """Runs of all windows of ``window`` entries that lie within one text.

    ``keys`` are fingerprints of the entries and ``text`` says which text each
    belongs to; negative entries belong to none.
    """
    grams = words.window_keys(keys, gram)
    at = words.sliding_argmin(grams, window - gram + 1)
    if not len(at):
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), grams, none)
    inside = (text[: len(at)] == text[window - 1 :]) & (text[: len(at)] >= 0)
    change = np.ones(len(at), dtype=bool)
    change[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1]) | (text[1 : len(at)] != text[: len(at) - 1])
    start = np.flatnonzero(change)
    count = np.diff(np.append(start, len(at)))
    keep = inside[start]
    start, count = start[keep], count[keep]
    ends = window_at(grams, start + count - 1, window, gram)
    key = words.mix(window_at(grams, start, window, gram) + ends * np.uint64(0xD6E8FEB86659FD93) + count.astype(np.uint64))
    return Runs(start, count, grams[at[start]], key, grams, at[start])
