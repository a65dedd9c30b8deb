"""Bit masks for 64-bit fingerprints."""

import itertools
from collections.abc import Iterable, Sequence

BITS = 64


def bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with only the given ``bits`` set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def bit_flip_masks(bits: Sequence[int], max_distance: int) -> list[int]:
    """Return all XOR masks that flip at most ``max_distance`` of the given ``bits``."""
    return [
        bit_mask(flipped_bits)
        for num_flips in range(max_distance + 1)
        for flipped_bits in itertools.combinations(bits, num_flips)
    ]
