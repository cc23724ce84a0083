"""Generalized suffix automaton (Blumer et al., 1987) that indexes all substrings of a set of sequences."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """A suffix automaton with at most two states per input symbol.

    Each state represents the substrings that share a set of end positions. ``lengths`` holds the length of each
    state's longest substring. ``links`` holds its suffix link: the state of its longest suffix with more end
    positions. State 0 represents the empty string.
    """

    def __init__(self) -> None:
        self.edges: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def add(self, symbols: Iterable[Hashable]) -> list[int]:
        """Add a sequence and return the length of the longest previously seen substring ending at each position."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        last, match_lengths = 0, []
        for symbol in symbols:
            if symbol in edges[last]:
                last = match_state = self._exact_successor(last, symbol)
            else:
                state, last = last, len(edges)
                edges.append({})
                lengths.append(lengths[state] + 1)
                links.append(0)
                while state >= 0 and symbol not in edges[state]:
                    edges[state][symbol] = last
                    state = links[state]
                links[last] = match_state = (
                    self._exact_successor(state, symbol) if state >= 0 else 0
                )
            match_lengths.append(lengths[match_state])
        return match_lengths

    def walk(self, symbols: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield matching statistics: the state and length of the longest match ending at each position."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def _exact_successor(self, state: int, symbol: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning a state if needed."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        target = edges[state][symbol]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        links[target] = clone
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = links[state]
        return clone
