"""A deterministic transducer that counts BPE tokens, and a prefix scan that runs it on chunks in parallel.

A token sequence is the byte-pair encoding of its text if and only if every adjacent token pair is the encoding of its
own text (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). This gives a
nondeterministic automaton over token boundaries, which is determinized by subset construction with delayed output.
"""

from __future__ import annotations

import math
import mmap
import sys
from collections.abc import Mapping, Sequence

import numpy as np

from askedbefore.llm.arrays import sizes_to_offsets, expand_runs

CHUNK_SYMBOLS = 128
MAX_STATES = 300_000

# Symbol 0 pads a chunk. Symbols 1 to 4 are characters that never merge; the symbol value is their token count.
PADDING, FIRST_LETTER = 0, 5
# A table entry is the next state, shifted by these bits, plus the number of tokens that the transition emits.
COUNT_BITS = 6
MAX_PIECE_LETTERS = 2**COUNT_BITS - FIRST_LETTER
START_STATE = 1

# A candidate for the current token: (previous token, prefix read so far, count of completed tokens not yet emitted).
Guess = tuple[str, str, int]


class CountingTransducer:
    """Counts BPE tokens given the merge ``scores`` of all pieces. Out-of-vocabulary characters use byte fallback.

    The full transition table would be far too large, so transitions are compiled lazily on first use. The table is
    reset once it exceeds ``max_states``, which costs time but does not affect the counts.
    """

    def __init__(self, scores: Mapping[str, float], max_states: int = MAX_STATES):
        self.scores, self.max_states = scores, max_states
        self.prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self.neighbours = {
            piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)
        }
        self.letters = sorted(set("".join(self.neighbours)))
        # The bin edges are the first code points that need two, three and four bytes in UTF-8.
        self.symbol_of = (
            1 + np.digitize(np.arange(sys.maxunicode + 1), [0x80, 0x800, 0x10000])
        ).astype(np.uint16)
        self.symbol_of[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        self.symbol_of[[ord(char) for char in self.letters]] = FIRST_LETTER + np.arange(
            len(self.letters)
        )
        self._reset()

    def _reset(self) -> None:
        self.states: list[tuple[Guess, ...]] = [(), (("", "", 0),)]
        self.numbers = {self.states[START_STATE]: START_STATE}
        self.guesses: dict[Guess, Guess] = {}
        self.stable: dict[tuple[str, str], bool] = {}
        # Indexed by symbol, then state, so memory pages for unused symbols are never touched. Zero means "not compiled".
        shape = (
            FIRST_LETTER + len(self.letters),
            self.max_states + self.max_states // 4,
        )
        self.table = np.ndarray(shape, np.int32, mmap.mmap(-1, 4 * math.prod(shape)))

    def count(
        self, texts: Sequence[str], chunk_symbols: int = CHUNK_SYMBOLS
    ) -> np.ndarray:
        """Return the token count of each text."""
        if len(self.states) > self.max_states:
            self._reset()
        chunk_counts = np.array([len(text) // chunk_symbols + 1 for text in texts])
        chunk_offsets = sizes_to_offsets(chunk_counts)
        chunks = np.full((chunk_offsets[-1], chunk_symbols), PADDING, np.uint16)
        for text, start in zip(texts, chunk_offsets * chunk_symbols):
            chunks.reshape(-1)[start : start + len(text)] = self.symbol_of[
                np.frombuffer(text.encode("utf-32-le"), "<u4")
            ]
        _, chunk_positions = expand_runs(chunk_counts)
        exit_states, successors, emitted = self._state_maps(chunks, chunk_positions)
        last_chunk_idx = chunk_offsets[1:] - 1
        pending_counts = [
            self.states[state][-1][2] if state else 0
            for state in exit_states[last_chunk_idx].flat
        ]
        emitted[last_chunk_idx] += np.reshape(pending_counts, (len(texts), -1))
        return prefix_scan(successors, emitted, chunk_positions)[last_chunk_idx, 0]

    def _state_maps(
        self, chunks: np.ndarray, chunk_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run each chunk from the start state and from every possible exit state of the previous chunk.

        Returns the exit states, their column indices in the next chunk, and the emitted token counts. Column k
        corresponds to a chunk's k-th entry state. Word boundaries synchronize the transducer, so there are usually
        only two columns.
        """
        entry_states, exit_states, emitted = [], [], []
        entry_state = np.full(len(chunks), START_STATE, np.int32)
        while entry_state.any():
            active = np.flatnonzero(entry_state)
            exit_state, token_counts = np.zeros_like(entry_state), np.zeros(
                len(chunks), np.int64
            )
            exit_state[active], token_counts[active] = self._run(
                entry_state[active], chunks[active]
            )
            entry_states.append(entry_state)
            exit_states.append(exit_state)
            emitted.append(token_counts)
            entry_state = np.roll(exit_state, 1)
            entry_state[
                (chunk_positions == 0)
                | (np.array(entry_states) == entry_state).any(axis=0)
            ] = 0
        next_entry_states = np.roll(np.column_stack(entry_states), -1, axis=0)
        successors = [
            (next_entry_states == exit_state[:, None]).argmax(axis=1)
            for exit_state in exit_states
        ]
        return (
            np.column_stack(exit_states),
            np.column_stack(successors),
            np.column_stack(emitted),
        )

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer over all chunks in lockstep and return their exit states and token counts."""
        token_counts = np.zeros(len(states), np.int32)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = self.table[symbols, states]
            missing = np.flatnonzero(transitions == 0)
            for state, symbol in set(
                zip(states[missing].tolist(), symbols[missing].tolist())
            ):
                self._compile(state, symbol)
            transitions[missing] = self.table[symbols[missing], states[missing]]
            states = transitions >> COUNT_BITS
            token_counts += transitions & (2**COUNT_BITS - 1)
        return states, token_counts

    def _compile(self, state: int, symbol: int) -> None:
        if symbol == PADDING:
            next_state, emitted = state, 0
        elif symbol < FIRST_LETTER:
            next_state, emitted = START_STATE, self.states[state][-1][2] + symbol
        else:
            candidates = self._advance(
                self.states[state], self.letters[symbol - FIRST_LETTER]
            )
            emitted = min(pending for _, _, pending in candidates)
            next_state = self._number(
                [
                    (prev_token, prefix, pending - emitted)
                    for prev_token, prefix, pending in candidates
                ]
            )
        self.table[symbol, state] = next_state << COUNT_BITS | emitted

    def _advance(self, candidates: Sequence[Guess], char: str) -> list[Guess]:
        """Return the candidates still viable after ``char``, followed by the one in which ``char`` ends a token."""
        viable, completed = [], None
        for prev_token, prefix, pending in candidates:
            if not prefix and prev_token[-1:] + char not in self.neighbours:
                prev_token = ""
            prefix += char
            if prefix in self.prefixes:
                viable.append((prev_token, sys.intern(prefix), pending))
            if (
                not completed
                and prefix in self.scores
                and (len(prefix) == 1 or self._is_stable(prev_token, prefix))
            ):
                completed = (sys.intern(prefix), "", pending + 1)
        return [*viable, completed]

    def _number(self, candidates: list[Guess]) -> int:
        state = tuple(
            self.guesses.setdefault(candidate, candidate) for candidate in candidates
        )
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            if len(self.states) > self.table.shape[1]:
                self.table = np.pad(
                    self.table, ((0, 0), (0, len(self.states) // 4 + 1))
                )
        return self.numbers[state]

    def _is_stable(self, prev_token: str, token: str) -> bool:
        """Check whether BPE on the concatenated tokens (highest score first, then leftmost) ends with ``token``."""
        if (prev_token, token) not in self.stable:
            parts = list(prev_token + token)
            while len(parts) > 1:
                merge_scores = [
                    self.scores.get(left + right, -math.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                if (best_score := max(merge_scores)) == -math.inf:
                    break
                i = merge_scores.index(best_score)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.stable[prev_token, sys.intern(token)] = parts[-1] == token
        return self.stable[prev_token, token]


def prefix_scan(
    successors: np.ndarray, emitted: np.ndarray, chunk_positions: np.ndarray
) -> np.ndarray:
    """Compose each chunk's state map with all earlier maps of the same text, doubling the stride at each step."""
    stride = 1
    while len(active := np.flatnonzero(chunk_positions >= stride)):
        entry_cols = successors[active - stride]
        emitted[active] = emitted[active - stride] + np.take_along_axis(
            emitted[active], entry_cols, axis=1
        )
        successors[active] = np.take_along_axis(successors[active], entry_cols, axis=1)
        stride *= 2
    return emitted
