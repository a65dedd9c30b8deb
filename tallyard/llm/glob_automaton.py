"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern occupies a contiguous bit range in a vector of 64-bit words: one bit for its initial
state and one for each byte it must match. Each input byte advances all patterns with a shift and
two masks,

    state = (state << 1) & advances[byte] | state & stays[byte]

where a star is a self-loop. NumPy vectorizes this step over a batch of inputs.
"""

import re
from collections.abc import Sequence

import numpy as np

_WORD_BITS = 64
_STATE_WORDS_PER_BATCH = 2**16

_BYTES = np.arange(256)
_EMPTY_BYTE_MASK = _BYTES < 0
_NON_SLASH_MASK = _BYTES != ord("/")
_UTF8_CONTINUATION_MASK = _BYTES >> 6 == 0b10
_GLOB_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the result matches only ``literal``."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """Finds the first pattern in ``globs`` that matches an entire input.

    ``?`` matches one non-slash character and ``*`` matches zero or more. ``**`` matches anything.
    A backslash escapes the next character. The masks use 64 bytes of memory per pattern byte.
    """

    def __init__(self, globs: Sequence[str]):
        advance_masks = []
        self_loop_masks = []
        state_to_glob = []
        for glob_idx, glob in enumerate(globs):
            glob_advances, glob_self_loops = _build_transitions(glob)
            advance_masks += glob_advances
            self_loop_masks += glob_self_loops
            state_to_glob += [glob_idx] * len(glob_advances)
        self._owners = np.array(state_to_glob, np.int32)
        self._advances = _pack_bits(np.array(advance_masks, bool).reshape(-1, 256).T)
        self._stays = _pack_bits(np.array(self_loop_masks, bool).reshape(-1, 256).T)
        self._initial = _pack_bits([np.diff(self._owners, prepend=-1) != 0])
        self._accepting = _pack_bits([np.diff(self._owners, append=-1) != 0])

    def first_matches(self, inputs: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching glob for each UTF-8 input, or -1 if none match."""
        matches = np.full(len(inputs), -1, np.int32)
        if not len(self._owners):
            return matches
        longest_first = np.argsort([-len(item) for item in inputs])
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self._initial.size)
        for start in range(0, len(inputs), batch_size):
            indices = longest_first[start : start + batch_size]
            matches[indices] = self._first_accepted(
                self._run([inputs[idx] for idx in indices])
            )
        return matches

    def _run(self, inputs_longest_first: list[bytes]) -> np.ndarray:
        lengths = np.array([len(item) for item in inputs_longest_first])
        starts = np.cumsum(lengths) - lengths
        input_bytes = np.frombuffer(b"".join(inputs_longest_first), np.uint8)
        states = np.repeat(self._initial, len(lengths), axis=0)
        for offset, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            byte = input_bytes[starts[:num_active] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (_WORD_BITS - 1)
            state[:] = shifted & self._advances[byte] | state & self._stays[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = np.unpackbits(
            (states & self._accepting).view(np.uint8), 1, bitorder="little"
        )
        return np.where(accepted.any(axis=1), self._owners[accepted.argmax(axis=1)], -1)


def _build_transitions(glob: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Build the byte masks for the incoming transition and self-loop of each state of ``glob``."""
    advance_masks = [_EMPTY_BYTE_MASK]
    self_loop_masks = [_EMPTY_BYTE_MASK]
    for token in _GLOB_TOKEN.findall(glob):
        if token == "**":
            self_loop_masks[-1] = ~_EMPTY_BYTE_MASK
        elif token == "*":
            self_loop_masks[-1] = self_loop_masks[-1] | _NON_SLASH_MASK
        elif token == "?":
            advance_masks.append(_NON_SLASH_MASK & ~_UTF8_CONTINUATION_MASK)
            self_loop_masks.append(_UTF8_CONTINUATION_MASK)
        else:
            for byte in token[-1].encode():
                advance_masks.append(_BYTES == byte)
                self_loop_masks.append(_EMPTY_BYTE_MASK)
    return advance_masks, self_loop_masks


def _pack_bits(bit_matrix) -> np.ndarray:
    """Pack each row of booleans into 64-bit words, least significant bit first."""
    bits = np.asarray(bit_matrix)
    padded = np.pad(bits, [(0, 0), (0, -bits.shape[1] % _WORD_BITS)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )
