"""SQL expressions for sets of sequence numbers stored as one 64-bit bitmap per row.

Bit ``i`` of the row for ``word_idx`` represents ``64 * word_idx + i``. Arguments and results are SQL strings.
"""

from __future__ import annotations


def word_index(seq_num: str) -> str:
    return f"shiftright({seq_num}, 6)"


def bit_mask(seq_num: str) -> str:
    """Return a mask with only the bit for ``seq_num`` set."""
    return f"shiftleft(1L, int({seq_num} & 63))"


def bit_mask_from(seq_num: str) -> str:
    """Return a mask with the bit for ``seq_num`` and all higher bits in its word set."""
    return f"shiftleft(-1L, int({seq_num} & 63))"


def lowest_set_bit(word_idx: str, bitmap: str) -> str:
    """Return the lowest sequence number in a bitmap, or null if it is empty."""
    return f"(shiftleft({word_idx}, 6) + (instr(reverse(bin(nullif({bitmap}, 0))), '1') - 1))"


def highest_set_bit(word_idx: str, bitmap: str) -> str:
    """Return the highest sequence number in a bitmap, or null if it is empty."""
    return f"(shiftleft({word_idx}, 6) + (length(bin(nullif({bitmap}, 0))) - 1))"


def bit_run_starts(word_idx: str, bitmap: str) -> str:
    """Return an array of the sequence numbers that start a run of consecutive set bits within a bitmap."""
    positions = f"filter(sequence(0, 63), place -> getbit({bitmap} & ~shiftleft({bitmap}, 1), place) = 1)"
    return f"transform({positions}, place -> shiftleft({word_idx}, 6) + place)"
