"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches any contiguous word sequence of any item, using at most two states per item word.

    A window is ``window_size`` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window_size: int
    ):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # For each state, record the length and item ids of every window that is a suffix of its longest sequence.
        windows_by_state: dict[int, dict[int, set]] = {}
        for item_id, words in items:
            for state in self._window_states(words, min(window_size, len(words))):
                windows_by_state.setdefault(state, {}).setdefault(
                    min(window_size, len(words)), set()
                ).add(item_id)
        self._windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            new_windows = tuple(
                (length, frozenset(ids))
                for length, ids in windows_by_state.get(state, {}).items()
            )
            self._windows[state] = self._windows[self._links[state]] + new_windows

    def occurrences(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, frozenset, int]]:
        """Scan the words, tracking the longest match against any item that ends at each position.

        Yields ``(start, end, item ids, longest match length)`` for every window found.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        windows = self._windows
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
                for length, item_ids in windows[state]:
                    if length <= match_length:
                        yield end - length, end, item_ids, match_length

    def _window_states(self, words: Sequence[bytes], length: int) -> Iterator[int]:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= length:
                state = self._links[state]
            if end >= length:
                yield state

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._new_state({}, 0, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _new_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
