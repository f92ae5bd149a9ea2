"""Pre-tokenization: split text into the pieces that byte-level BPE encodes independently.

Pieces are the matches of ``SPLIT_PATTERN``. Whether a piece starts at a character depends only on
the neighboring characters, so all start offsets in a batch can be found with a few vectorized
operations, which is much faster than regex matching.
"""

import sys

import numpy as np
import regex

# Split pattern used with the public 50,256-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A piece ends wherever whitespace follows non-whitespace; splitting there affects no other piece.
END_OF_PIECE = regex.compile(r"\S(?=\s)")

OTHER, SPACE, LETTER, NUMBER = range(4)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = (
        np.arange(len(class_table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (SPACE, r"\s+"),
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def find_piece_starts(
    joined_text: str, text_starts: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return each piece's character offset in ``joined_text``, given each text's start offset."""
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    classes = class_table.take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_starts] = is_text_boundary[-1] = True

    # The last whitespace character before non-whitespace is split from its run. If it is a literal
    # space, it becomes the prefix of the next piece.
    is_last_whitespace = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
    )
    is_piece_start = is_text_boundary.copy()
    is_piece_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_piece_start[:-2] |= is_last_whitespace

    apostrophes = ((code_points == ord("'")) & is_piece_start[:-1]).nonzero()[0]
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True
    return is_piece_start[:-1].nonzero()[0]
