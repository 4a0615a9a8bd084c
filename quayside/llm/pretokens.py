r"""Find word boundaries for byte-level pre-tokenization, using only a few bytes of context.

The result matches the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but the rule is local, so it can be applied to any window of a stream with NumPy. Bytes from
:data:`FIRST_MARK` up never occur in UTF-8 and act as sentinels: each is a separate word and
terminates the preceding text.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

FIRST_MARK = 0xF5
CONTEXT_BYTES = 8
"""The maximum number of bytes on either side that determine whether a byte starts a word."""

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE, _MARK = range(6)

_char_class_cache = np.full(0x110000, _UNKNOWN, np.uint8)


def word_starts(window: bytes) -> np.ndarray:
    """Return a mask of the bytes that start a word, treating the window as a complete text."""
    padding = bytes([FIRST_MARK]) * CONTEXT_BYTES
    padded = padding + window + padding
    data = np.frombuffer(padded, np.uint8)
    classes = _classify_bytes(padded)
    in_word = classes < _SPACE
    is_start = classes == _MARK
    is_start[1:] |= (classes[1:] != classes[:-1]) & ~(
        (data[:-1] == ord(" ")) & in_word[1:]
    )

    last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & in_word[1:])
    for _ in range(3):
        last_spaces -= data[last_spaces] >> 6 == 0b10
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        candidates = data[apostrophes[:, None] + np.arange(len(contraction))]
        matches = apostrophes[(candidates == list(contraction)).all(axis=1)]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return is_start[CONTEXT_BYTES:-CONTEXT_BYTES]


def _classify_bytes(padded: bytes) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    table = np.full(256, _OTHER, np.uint8)
    table[:128], table[FIRST_MARK:] = _classify_code_points(np.arange(128)), _MARK
    classes = np.frombuffer(bytearray(padded).translate(table), np.uint8)
    data = np.frombuffer(padded, np.uint8)
    lead_offsets = np.flatnonzero((data >= 0xC0) & (data < FIRST_MARK))
    sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for size in (2, 3, 4):
        char_starts = lead_offsets[sizes == size]
        code_points = data[char_starts].astype(np.int64) & (0x7F >> size)
        for offset in range(1, size):
            code_points = code_points << 6 | data[char_starts + offset] & 0x3F
        char_classes = _classify_code_points(
            np.minimum(code_points, len(_char_class_cache) - 1)
        )
        for offset in range(size):
            classes[char_starts + offset] = char_classes
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == _UNKNOWN]
    ):
        _char_class_cache[code_point] = _probe_char_class(chr(code_point))
    return _char_class_cache[code_points]


def _probe_char_class(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    if "\ud800" <= character <= "\udfff":
        return _OTHER
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE
