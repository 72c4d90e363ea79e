"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of its own
bytes. Every prefix of a word therefore has exactly one valid last token: among the tokens ending there, the
one compatible with the last token of the preceding prefix. An automaton enumerates the tokens ending at
each position, and the encoding is recovered by backtracking through the table of last tokens.

Token ids are assigned in creation order: the base symbols first, then one per merge.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

# Below this many remaining words, a vectorized NumPy step is slower than a plain Python loop.
_MIN_WORDS_PER_STEP = 48
_PAIR_CACHE_SIZE = 2**17


class SuffixAutomaton:
    """Aho-Corasick automaton that tracks which tokens are suffixes of the input consumed so far.

    ``longest[state]`` is the longest matching token, and ``shorter[token]`` links to the next longest.
    """

    def __init__(self, token_symbols: Sequence[tuple[int, ...]], symbols: int):
        prefixes = sorted(
            {
                sequence[:end]
                for sequence in token_symbols
                for end in range(len(sequence) + 1)
            },
            key=len,
        )
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}
        token_ids = {sequence: token for token, sequence in enumerate(token_symbols)}
        self._symbols = symbols
        self._children = {
            state_ids[prefix[:-1]] * symbols + prefix[-1]: state_ids[prefix]
            for prefix in prefixes[1:]
        }
        self._fallback, longest = [0], [-1]
        for prefix in prefixes[1:]:
            fallback = (
                self.advance(self._fallback[state_ids[prefix[:-1]]], prefix[-1])
                if len(prefix) > 1
                else 0
            )
            self._fallback.append(fallback)
            longest.append(token_ids.get(prefix, longest[fallback]))
        self.longest = np.array(longest)
        self.shorter = self.longest[
            [self._fallback[state_ids[sequence]] for sequence in token_symbols]
        ]

    def advance(self, state: int, symbol: int) -> int:
        """Return the next state after consuming ``symbol``. The initial state is 0."""
        while (child := self._children.get(state * self._symbols + symbol)) is None:
            state = self._fallback[state]
        return child


class MergeTable:
    """BPE vocabulary built from an alphabet and a list of merges. ``names`` holds the token strings."""

    def __init__(self, alphabet: Sequence[str], merges: Iterable[Sequence[str]]):
        self.names = list(alphabet)
        self._symbols = len(alphabet)
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        token_symbols = [(symbol,) for symbol in range(self._symbols)]
        token_ids: dict[str, int | None] = {
            name: token for token, name in enumerate(alphabet)
        }
        for first, second in merges:
            if first not in token_ids or second not in token_ids:
                raise ValueError(
                    f"the merge of {first!r} and {second!r} comes before the merges that make them"
                )
            pair = left, right = token_ids[first], token_ids[second]
            if left is None or right is None or not self.compatible(left, right):
                # This merge is unreachable: earlier merges always take precedence over it.
                token_ids.setdefault(first + second, None)
                continue
            token = token_ids[first + second] = self._merged[pair] = len(self.names)
            self._halves[token] = pair
            self.names.append(first + second)
            token_symbols.append(token_symbols[left] + token_symbols[right])
        self._sizes = np.array([len(sequence) for sequence in token_symbols])
        self._automaton = SuffixAutomaton(token_symbols, self._symbols)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the two tokens' concatenated bytes yields the same two tokens.

        Their merges are undone in reverse order. The tokens conflict if the subtokens at their boundary would
        have merged before either was consumed by another merge. Ties go to the leftmost merge.
        """
        rank_limit = len(self.names)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < self._symbols and right < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words into a flat token array and per-word offsets. All words must be non-empty."""
        last_tokens = self._last_tokens(symbols, offsets[:-1], offsets[1:])
        is_token_end = np.zeros(len(symbols), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            in_bounds = positions >= starts
            starts = starts[in_bounds]
            positions = positions[in_bounds]
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], np.searchsorted(token_ends, offsets)

    @cached_property
    def _fits(self) -> Callable[[int, int], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(self.compatible)

    def _last_tokens(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the last token of every prefix. Vectorized across words; the longest few finish in a scalar loop."""
        last_tokens = np.empty(len(symbols), np.int32)
        states, depth = np.zeros(len(starts), np.int64), 0
        while len(starts) >= _MIN_WORDS_PER_STEP:
            positions = starts + depth
            states = _map_distinct_pairs(
                self._automaton.advance, states, symbols[positions]
            )
            tokens = self._automaton.longest[states]
            while len(positions):
                last_tokens[positions] = tokens
                has_predecessor = self._sizes[tokens] <= depth
                positions = positions[has_predecessor]
                tokens = tokens[has_predecessor]
                incompatible = (
                    _map_distinct_pairs(
                        self._fits, last_tokens[positions - self._sizes[tokens]], tokens
                    )
                    == 0
                )
                positions = positions[incompatible]
                tokens = self._automaton.shorter[tokens[incompatible]]
            depth += 1
            unfinished = starts + depth < ends
            starts = starts[unfinished]
            ends = ends[unfinished]
            states = states[unfinished]

        for start, end, state in zip(
            starts.tolist(), ends.tolist(), states.tolist(), strict=True
        ):
            for pos in range(start + depth, end):
                state = self._automaton.advance(state, symbols.item(pos))
                token = self._automaton.longest.item(state)
                while (
                    prev_pos := pos - self._sizes.item(token)
                ) >= start and not self._fits(last_tokens.item(prev_pos), token):
                    token = self._automaton.shorter.item(token)
                last_tokens[pos] = token
        return last_tokens


def _map_distinct_pairs(
    func: Callable[[int, int], int], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to every pair, evaluating each distinct pair only once."""
    encoded = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
    pairs = encoded.dictionary.to_numpy()
    values = np.fromiter(
        map(func, (pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()),
        np.int64,
        len(pairs),
    )
    return values[encoded.indices.to_numpy()]
