r"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

Word boundaries match the standard GPT-2 regex below, but are computed for a whole block at once
from the class of each character and its neighbours::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from functools import cache

import numpy as np

from vereda.llm import arrays

# Contraction suffixes that, together with the preceding apostrophe, form a separate word.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SPACE: "\t"}


@cache
def _classify_char(spelling: int) -> int:
    """Return the class of the character whose UTF-8 bytes are packed little-endian into ``spelling``.

    Classes vary between Unicode versions, so they are derived from ``tokenizers``, which defines the
    tokenizer file format: a character belongs to a class if it is not split from that class's example.
    The library is imported lazily so that the other operators work without it.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    character = spelling.to_bytes(4, "little").decode()[0]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class, example in _CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + character)) == 1
        ),
        _OTHER,
    )


def _classify_chars(
    data: np.ndarray, char_starts: np.ndarray, lead_bytes: np.ndarray
) -> np.ndarray:
    classes = np.array([_classify_char(byte) for byte in range(128)], np.uint8).take(
        lead_bytes, mode="clip"
    )
    multibyte = np.flatnonzero(lead_bytes >= 128)
    masks = (1 << 8 * (char_starts[multibyte + 1] - char_starts[multibyte])) - 1
    unique_chars, inverse = np.unique(
        arrays.octets(data)[char_starts[multibyte]].view(np.int64) & masks,
        return_inverse=True,
    )
    classes[multibyte] = np.array(
        [_classify_char(packed_char) for packed_char in unique_chars.tolist()], np.uint8
    )[inverse]
    return classes


def find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all words in the valid UTF-8 texts delimited by ``text_offsets``."""
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    lead_bytes = data[char_starts[:-1]]
    classes = _classify_chars(data, char_starts, lead_bytes)
    is_text_start = np.zeros(len(char_starts) + 2, bool)
    is_text_start[np.searchsorted(char_starts, text_offsets)] = True

    is_word_start = is_text_start.copy()
    is_word_start[1 : len(lead_bytes)] |= (classes[1:] != classes[:-1]) & (
        lead_bytes[:-1] != ord(" ")
    )
    # Split the last whitespace character before a word from its run. A plain space was attached to that word above.
    is_space = classes == _SPACE
    is_word_start[
        np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1 : len(lead_bytes)]
        )
    ] = True

    apostrophes = np.flatnonzero(
        (lead_bytes == ord("'")) & is_word_start[: len(lead_bytes)]
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[lead_bytes[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return char_starts[is_word_start[: len(char_starts)]]
