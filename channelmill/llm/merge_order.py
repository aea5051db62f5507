"""Byte-pair encoding as a rule on neighbours (Berglund and van der Merwe, NCMA 2023).

Greedy merging gives a sequence of pieces exactly if it would give every two neighbours in it for
their own text. So a search from left to right can find that sequence without merging the word.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

CACHE_SIZE = 2**18

# The score of the next merge, and the first and the last symbol before it is made.
_Stage = tuple[float, str, str]


class MergeOrder:
    """The pair that makes the piece with the highest score merges first, of equals the leftmost."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.may_follow = lru_cache(CACHE_SIZE)(self._may_follow)
        self._stages = lru_cache(CACHE_SIZE)(self._merge)

    def __reduce__(self) -> tuple:
        """What is remembered stays behind when the order is sent to a task."""
        return MergeOrder, (self.scores,)

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging builds `right` and leaves it apart from `left`, which may be empty.

        Both are built as they would be alone, until a merge across their border is the best.
        """
        _, built, _ = self._stages(right)[-1]
        if built != right or not left:
            return built == right
        before = iter(self._stages(left))
        after = iter(self._stages(right))
        (left_score, _, last), (right_score, first, _) = next(before), next(after)
        while True:
            across = self.scores.get(last + first, -inf)
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, last = next(before)
            else:
                right_score, first, _ = next(after)

    def _merge(self, text: str) -> list[_Stage]:
        symbols, stages = list(text), []
        while True:
            scores = [self.scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            best = max(scores, default=-inf)
            stages.append((best, symbols[0], symbols[-1]))
            if best == -inf:
                return stages
            place = scores.index(best)
            symbols[place] += symbols.pop(place + 1)
