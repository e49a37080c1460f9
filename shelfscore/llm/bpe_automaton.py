"""Byte-pair encoding as a deterministic automaton (Berglund, Martens and van der Merwe, CIAA 2024).

Transitions are labelled with tokens, and the automaton accepts exactly the token sequences produced by
applying the merges in order. Only one segmentation of a word is therefore accepted, and finding its path
encodes the word in linear time without performing any merges.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd

from shelfscore.llm.batches import RaggedArray

Merge = tuple[int, int, int]

# Words up to this many bytes are encoded in a vectorized batch. Longer words are rare and are encoded individually.
_LOCKSTEP_BYTES = 128
_NO_TOKEN = -1


class TokenAutomaton:
    """A BPE automaton built from ``merges``, given as ``(left, right, merged)`` token ids in priority order.

    ``labels`` holds the bytes of each token id. All transitions on a token lead to the same state, and a state has
    a transition for nearly every token, so the tables store one target per token and the ranges of missing
    transitions per state. A state is identified by its row offset in the transition table; the start state is 0.
    """

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]):
        self._length = np.array([len(label) for label in labels], np.int32)
        alphabet = [token for token, label in enumerate(labels) if len(label) == 1]
        if len(alphabet) != 256:
            raise ValueError("the vocabulary must have one token for each byte")
        reachable_tokens = self._apply_gadgets(alphabet, merges)
        self._index_labels({labels[token]: token for token in reachable_tokens})

    def _apply_gadgets(
        self, alphabet: Sequence[int], merges: Sequence[Merge]
    ) -> list[int]:
        """Build the transition tables one merge at a time, starting from a single state that loops on every byte.

        The gadget for a merge adds a ``merged`` transition alongside each ``left, right`` path, then redirects
        ``left`` to a copy of its target without the ``right`` transition. Each token is assigned a range of table
        columns. The range of ``merged`` is allocated from that of ``left``, so it has a transition wherever ``left``
        does at no extra cost. Returns the tokens that label at least one transition.
        """
        width = [1] * len(self._length)
        for left, _, merged in reversed(merges):
            width[left] += width[merged]
        ends = np.cumsum([width[token] for token in alphabet]).tolist()
        columns = {
            token: (end - width[token], end) for token, end in zip(alphabet, ends)
        }
        # A state is represented as a tuple of the column ranges in which it has no transitions.
        targets: dict[int, tuple[tuple[int, int], ...]] = dict.fromkeys(alphabet, ())
        for left, right, merged in merges:
            if left not in columns or right not in columns or merged in columns:
                raise ValueError(
                    f"token {merged} must come from exactly one merge, after those of its parts"
                )
            excluded_range, (start, end) = columns[right], columns[left]
            columns[merged], columns[left] = (start, start + width[merged]), (
                start + width[merged],
                end,
            )
            has_path = left in targets and right in targets
            if has_path and not any(
                low <= excluded_range[0] < high for low, high in targets[left]
            ):
                targets[merged] = targets[right]
                targets[left] = (*targets[left], excluded_range)

        row_offsets = {
            state: index * ends[-1]
            for index, state in enumerate(dict.fromkeys([(), *targets.values()]))
        }
        self._target = np.zeros(len(width), np.int64)
        self._column = np.zeros(len(width), np.int64)
        for token, state in targets.items():
            self._target[token], self._column[token] = (
                row_offsets[state],
                columns[token][0],
            )
        gaps = np.fromiter(
            chain.from_iterable(chain.from_iterable(row_offsets)), np.int64
        ).reshape(-1, 2)
        gaps += np.repeat(
            list(row_offsets.values()), [len(state) for state in row_offsets]
        )[:, None]
        gaps = gaps[np.argsort(gaps[:, 0])]
        self._gap_start = np.append(0, gaps[:, 0])
        self._gap_end = np.append(0, np.maximum.accumulate(gaps[:, 1]))
        return list(targets)

    def _index_labels(self, token_ids: dict[bytes, int]) -> None:
        """Build a trie of the reversed labels, and link each token to its longest proper suffix that is a token."""
        nodes, edges = {b"": 0}, [-1]
        self._shorter = np.full(len(self._length), _NO_TOKEN, np.int32)
        for label, token in token_ids.items():
            for start in reversed(range(len(label))):
                suffix = label[start:]
                if suffix not in nodes:
                    nodes[suffix] = len(edges)
                    edges.append(256 * nodes[suffix[1:]] + suffix[0])
                if start and suffix in token_ids:
                    self._shorter[token] = token_ids[suffix]
        self._edges = pd.Index(edges)
        self._token_at = np.array(
            [token_ids.get(suffix, _NO_TOKEN) for suffix in nodes], np.int32
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the tokens are the BPE encoding of their concatenation. Each must label a transition."""
        return not self._lacks_arc(
            self._target[list(tokens[:-1])], np.array(tokens[1:], np.int64)
        ).any()

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Return the token ids of each word. Words are given as bytes and must be non-empty.

        Every prefix of a word has exactly one path. Scanning left to right, the last transition of that path is
        found by trying the tokens that end there, longest first, each from the state at its start position.
        """
        last_tokens = self._longest_tokens(words)
        on_path = np.zeros(len(last_tokens), bool)
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        is_short = ends - starts <= _LOCKSTEP_BYTES
        self._walk_together(last_tokens, on_path, starts[is_short], ends[is_short])
        for start, end in zip(starts[~is_short], ends[~is_short]):
            self._walk_alone(
                memoryview(last_tokens[start:end]), memoryview(on_path[start:end])
            )
        token_ends = np.flatnonzero(on_path)
        return RaggedArray(
            last_tokens[token_ends], np.searchsorted(token_ends, words.offsets)
        )

    def _longest_tokens(self, words: RaggedArray) -> np.ndarray:
        """Return the longest token ending at each byte, without crossing word boundaries."""
        longest = np.empty(len(words.values), np.int32)
        has_previous = np.ones(len(longest), bool)
        has_previous[words.offsets[:-1]] = False
        positions = np.arange(len(longest))
        nodes = np.zeros(len(longest), np.int64)
        depth = 0
        while len(positions):
            nodes = self._edges.get_indexer(256 * nodes + words.values[positions])
            tokens = self._token_at.take(nodes, mode="clip")
            matched = np.flatnonzero(tokens != _NO_TOKEN)
            longest[positions[matched] + depth] = tokens[matched]
            active = np.flatnonzero((nodes > 0) & has_previous[positions])
            positions = positions[active] - 1
            nodes = nodes[active]
            depth = depth + 1
        return longest

    def _lacks_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        cells = states + self._column[tokens]
        return (
            cells < self._gap_end[np.searchsorted(self._gap_start, cells, "right") - 1]
        )

    def _walk_together(
        self,
        last_tokens: np.ndarray,
        on_path: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Resolve the last token of every word prefix in place, then backtrack to mark each word's path."""
        state_before = np.zeros(len(last_tokens), np.int64)
        positions, limits = starts, ends
        while len(positions):
            pending = positions
            while len(pending):
                tokens = last_tokens[pending]
                pending = pending[
                    self._lacks_arc(
                        state_before[pending + 1 - self._length[tokens]], tokens
                    )
                ]
                last_tokens[pending] = self._shorter[last_tokens[pending]]
            active = positions + 1 < limits
            positions = positions[active] + 1
            limits = limits[active]
            state_before[positions] = self._target[last_tokens[positions - 1]]
        positions, limits = ends - 1, starts
        while len(positions):
            on_path[positions] = True
            positions = positions - self._length[last_tokens[positions]]
            positions, limits = (
                positions[positions >= limits],
                limits[positions >= limits],
            )

    def _walk_alone(self, last_tokens: memoryview, on_path: memoryview) -> None:
        """Scalar version of :meth:`_walk_together` for one word, where vectorization is not worth the overhead."""
        tables = (
            self._length,
            self._column,
            self._target,
            self._shorter,
            self._gap_start,
            self._gap_end,
        )
        length, column, target, suffix_link, gap_start, gap_end = map(
            memoryview, tables
        )
        for position, token in enumerate(last_tokens):
            while length[token] <= position:
                cell = target[last_tokens[position - length[token]]] + column[token]
                if cell >= gap_end[bisect_right(gap_start, cell) - 1]:
                    break
                token = suffix_link[token]
            last_tokens[position] = token
        position = len(last_tokens) - 1
        while position >= 0:
            on_path[position] = True
            position -= length[last_tokens[position]]
