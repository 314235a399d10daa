"""A generalised suffix automaton over the words of multiple benchmark items (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator, Sequence

from filmstrata.llm.spans import Span

Item = tuple[str | None, Sequence[bytes]]

_ROOT, _NOWHERE = 0, -1


class SuffixAutomaton:
    """Recognises every word-level substring of the given sequences, using at most two states per word."""

    def __init__(self, sequences: Iterable[Sequence[bytes]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self.links = [_NOWHERE]
        self.longest = [0]
        for words in sequences:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.links) - 1

    def _follow_exactly(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self._moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.links[target], dict(self._moves[target])
        )
        self.links[target] = clone
        while state != _NOWHERE and self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._follow_exactly(state, word)
        new_state = self._add_state(self.longest[state] + 1, _ROOT, {})
        while state != _NOWHERE and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self.links[state]
        if state != _NOWHERE:
            self.links[new_state] = self._follow_exactly(state, word)
        return new_state

    def matches(
        self, words: Iterable[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) at each position where the longest match has at least `min_length` words."""
        transitions = self._moves
        links = self.links
        longest = self.longest
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                length = longest[state]
            if state := transitions[state].get(word, _ROOT):
                length += 1
                if length >= min_length:
                    yield end, length, state


class WindowFinder:
    """Finds windows (word n-grams) of benchmark items in documents. An item shorter than a window is matched whole."""

    def __init__(self, items: Sequence[Item], window: int):
        items = [(item_id, words) for item_id, words in items if words]
        self._automaton = automaton = SuffixAutomaton(words for _, words in items)
        self._shortest = min([window, *(len(words) for _, words in items)])
        links = automaton.links
        longest = automaton.longest
        states_by_length = sorted(range(1, len(links)), key=longest.__getitem__)

        window_state = list(range(len(links)))
        for state in states_by_length:
            if longest[links[state]] >= window:
                window_state[state] = window_state[links[state]]

        # Each state represents at most one window, stored as (length, ids of the items containing it).
        self._windows: dict[int, tuple[int, set[str | None]]] = {}
        for item_id, words in items:
            size = min(window, len(words))
            for _, _, state in automaton.matches(words, size):
                self._windows.setdefault(window_state[state], (size, set()))[1].add(
                    item_id
                )

        self._nearest_window = [_ROOT] * len(links)
        for state in states_by_length:
            self._nearest_window[state] = (
                state if state in self._windows else self._nearest_window[links[state]]
            )

    def find(self, words: Iterable[bytes]) -> tuple[list[Span], set[str]]:
        """Return the spans of all matching windows and the ids of the items that contain them."""
        spans, matched_states = [], set()
        for end, length, state in self._automaton.matches(words, self._shortest):
            while state := self._nearest_window[state]:
                size, _ = self._windows[state]
                if size <= length:
                    spans.append((end - size, end))
                    matched_states.add(state)
                state = self._automaton.links[state]
        return spans, {
            item_id
            for state in matched_states
            for item_id in self._windows[state][1]
            if item_id is not None
        }
