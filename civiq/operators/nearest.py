"""The most similar name of a list by Jaro-Winkler similarity, without scoring the whole list.

An inverted index from characters to names gives the number of characters that a value shares with
every name. That number bounds the similarity from above, so names are scored in order of their bound
until no bound reaches the best score found. The result is that of scoring every name.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np

from civiq.functions.similarity import jaro_winkler_score

# Decimals kept on scores before ranking, so that ties are exact.
SCORE_DECIMALS = 12
# Room for rounding when a bound is compared with a score.
_SLACK = 1e-9


class NameIndex:
    """An index over a list of names; earlier names win ties."""

    def __init__(self, names: Sequence[str]):
        self.names = list(names)
        self.lengths = np.array([len(n) for n in self.names])
        postings: dict[str, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
        heads = defaultdict(list)
        for i, name in enumerate(self.names):
            for char, count in Counter(name).items():
                postings[char][0].append(i)
                postings[char][1].append(count)
            heads[name[:1]].append(i)
        self.postings = {c: (np.array(ids), np.array(counts)) for c, (ids, counts) in postings.items()}
        self.heads = {c: np.array(ids) for c, ids in heads.items()}

    def bounds(self, value: str) -> np.ndarray:
        """No name's similarity to ``value`` exceeds its bound; 0 means that it is 0."""
        shared = np.zeros(len(self.names))
        for char, count in Counter(value).items():
            if char in self.postings:
                ids, counts = self.postings[char]
                shared[ids] += np.minimum(counts, count)
        jaro = np.where(shared > 0, (shared / max(len(value), 1) + shared / np.maximum(self.lengths, 1) + 1) / 3, 0.0)
        # Only names that start alike gain from a common start, which is at most four characters long.
        alike = self.heads.get(value[:1])
        if alike is not None:
            jaro[alike] += 0.4 * (1 - jaro[alike]) * (jaro[alike] > 0)
        return jaro

    def best(self, value: str) -> tuple[int, float]:
        """Position and score of the most similar name, the first one if none is similar at all."""
        bounds = self.bounds(value)
        position, score = 0, 0.0
        first = int(bounds.argmax())
        floor = jaro_winkler_score(value, self.names[first]) - _SLACK
        open_names = np.flatnonzero((bounds >= floor) & (bounds > 0))
        for i in open_names[np.argsort(-bounds[open_names], kind="stable")].tolist():
            if bounds[i] + _SLACK < score:
                break
            found = round(jaro_winkler_score(value, self.names[i]), SCORE_DECIMALS)
            if found > score or (found == score and i < position):
                position, score = i, found
        return position, score
