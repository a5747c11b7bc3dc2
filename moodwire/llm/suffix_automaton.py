"""A generalised suffix automaton that matches any word n-gram of its input sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton over sequences of word ids, with fewer than two states per word.

    A state represents the n-grams with the same end positions. The longest has ``lengths[state]``
    words. The suffix link ``links[state]`` points to the state of their longest suffix that also
    ends at other positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            last = ROOT
            for word in sequence:
                last = self._extend(last, word)

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, ROOT)
            length = length + 1 if state else 0
            yield state, length

    def suffix_state(self, state: int, length: int) -> int:
        """Follow suffix links from ``state`` to the state of its ``length``-word suffix."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state(self.lengths[last] + 1, ROOT, {})
        state = last
        while state >= ROOT and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the transition target, cloning it unless its length is ``lengths[state] + 1``."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
