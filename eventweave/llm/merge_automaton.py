"""A tokenization automaton for byte-pair encoding.

The automaton reads tokens and accepts exactly the sequences that the merges
produce.  It starts as one state with an arc for each symbol back to itself.  Each
merge of ``left`` and ``right`` adds one gadget:

- wherever a ``left`` arc leaves, an arc for the merged token leaves too and
  enters the state that ``right`` enters;
- ``left`` arcs now enter a copy of their state that has no ``right`` arc.

All arcs of one token enter the same state, so a state is named by the token
that enters it and the number of merges done by then.  Copies share all arcs but
the one they lost: only the losses are stored, and the table of arcs is filled as
they are asked for.

Any text has one accepted path, and so has each of its beginnings.  Encoding
follows arcs from the start of a word, longest label first, and steps back where
none goes on.  It enters each place in the word at most once, since no second
path leads there, so its time grows with the length of the word.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

KNOWN_ARCS = 2_000_000


class MergeAutomaton:
    """Encodes words of symbols; ``suffix`` marks the last symbol of a word."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Iterable[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        merges = list(merges)
        merged = {left + right for left, right in merges}
        if len(merged) < len(merges):
            raise ValueError("two merges make the same token")
        #: Tokens on arcs, by their text.
        self.ids = {token: i for token, i in vocabulary.items() if token not in merged}
        self.born = dict.fromkeys(self.ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.lost: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        for number, (left, right) in enumerate(merges):
            self._add_gadget(number, left, right, vocabulary)
        self.arcs.clear()  # some were asked for before all losses were known
        #: Tokens and their beginnings; a beginning that is no token has -1.
        self.beginnings = {token[:end]: -1 for token in self.ids for end in range(1, len(token))} | self.ids

    def _add_gadget(self, number: int, left: str, right: str, vocabulary: Mapping[str, int]) -> None:
        first, second = self.ids.get(left), self.ids.get(right)
        # Without a path over both tokens the merge never happens.
        if first is None or second is None or not self._follows(first, second):
            return
        token = vocabulary[left + right]
        self.ids[left + right] = token
        self.born[token] = number
        self.parts[token] = (first, second)
        self.lost[first, second] = number

    def _follows(self, state: int, token: int) -> bool:
        """Whether the state that ``state`` enters has an arc for ``token``."""
        born, lost = self.born, self.lost
        # The state as it was after this many half merges: a gadget first adds arcs, then copies.
        time = 2 * len(lost) + 2 * len(born)
        while True:
            gone = lost.get((state, token))
            if gone is not None and 2 * gone < time:
                return False
            if born[token] >= born[state]:
                if born[token] < 0:
                    return True
                # The arc was added beside that of the token's left part.
                time = 2 * born[token] + 1
                token = self.parts[token][0]
            else:
                # The token that enters the state took it over from its right part.
                time = 2 * born[state]
                state = self.parts[state][1]

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, by following the only accepted path over its symbols."""
        size, known, arcs, end_of_word = len(word), self.beginnings, self.arcs, word + self.suffix
        if len(arcs) > KNOWN_ARCS:
            arcs.clear()
        out: list[int] = []
        left: list[list[tuple[int, int]]] = []
        begin = 0
        while begin < size:
            labels = []
            for end in range(begin + 1, size + 1):
                token = known.get(word[begin:end] if end < size else end_of_word[begin:])
                if token is None:
                    break
                if token >= 0:
                    labels.append((token, end))
            left.append(labels)
            while True:
                while not left[-1]:
                    left.pop()
                    if not out:
                        raise ValueError(f"{word!r} has a character without a symbol")
                    out.pop()
                token, begin = left[-1].pop()
                if not out:
                    break
                arc = (out[-1], token)
                follows = arcs.get(arc)
                if follows is None:
                    follows = arcs[arc] = self._follows(*arc)
                if follows:
                    break
            out.append(token)
        return out
