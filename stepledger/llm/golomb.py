"""Golomb coding of ascending integers, vectorized across messages.

The divisor is ``2 ** width``. A message stores the remainders of its deltas, ``width`` bits each,
followed by their quotients in unary, and is padded to a byte boundary. With a divisor near the
mean delta, each number takes about ``width + 1.6`` bits.
"""

from __future__ import annotations

import numpy as np

from stepledger.llm.ragged import Ragged, prefix_sums


def optimal_remainder_width(count: int, universe_size: int) -> int:
    """Return the remainder width for ``count`` numbers spread uniformly below ``universe_size``."""
    return max((universe_size // max(count, 1)).bit_length() - 1, 0)


def encode(numbers: Ragged, width: int) -> Ragged:
    """Encode each row of ascending numbers as one message. Rows must not be empty."""
    message_ids = numbers.row_of_values()
    row_starts = numbers.offsets[:-1]
    deltas = np.diff(numbers.values, prepend=0)
    deltas[row_starts] = numbers.values[row_starts]
    unary_offsets = prefix_sums((deltas >> width) + 1)
    offsets = prefix_sums(
        (numbers.sizes * width + np.diff(unary_offsets[numbers.offsets]) + 7) // 8
    )

    bits = np.zeros(8 * offsets[-1], np.uint8)
    remainder_starts = (8 * offsets[:-1] - row_starts * width)[message_ids] + np.arange(
        len(deltas)
    ) * width
    for bit in range(width):
        bits[remainder_starts + bit] = (deltas >> bit) & 1
    unary_starts = 8 * offsets[:-1] + numbers.sizes * width
    bits[
        (unary_starts - unary_offsets[row_starts])[message_ids] + unary_offsets[1:] - 1
    ] = 1
    return Ragged(np.packbits(bits), offsets)


def decode(messages: Ragged, counts: np.ndarray, widths: np.ndarray) -> Ragged:
    """Decode each message, given its value count and remainder width."""
    offsets = prefix_sums(counts)
    message_ids = np.repeat(np.arange(len(counts)), counts)
    ranks = np.arange(offsets[-1]) - offsets[message_ids]
    value_widths = widths.astype(np.int64)[message_ids]
    message_starts = 8 * messages.offsets[message_ids]

    bits = np.unpackbits(messages.values)
    remainders = np.zeros(offsets[-1], np.int64)
    for width in np.unique(widths):
        indices = np.flatnonzero(value_widths == width)
        positions = message_starts[indices] + ranks[indices] * width
        decoded = np.zeros(len(indices), np.int64)
        for bit in range(width):
            decoded |= bits[positions].astype(np.int64) << bit
            bits[positions] = 0
            positions += 1
        remainders[indices] = decoded
    # With the remainders cleared, every remaining set bit terminates a unary quotient.
    quotients = (
        np.flatnonzero(bits)
        - message_starts
        - counts[message_ids] * value_widths
        - ranks
    )
    remainder_sums = prefix_sums(remainders)
    return Ragged(
        (quotients << value_widths)
        + remainder_sums[1:]
        - remainder_sums[offsets[message_ids]],
        offsets,
    )
