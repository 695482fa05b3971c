"""The normalization and pre-tokenization steps of a ``tokenizer.json``, run before BPE merges."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import tokenizers

from dockledger.llm.batches import pack_binary

# The word pattern for tokenizers that drop whitespace, and the contractions common to both styles.
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")

# Maps each character class used by the patterns to a representative character of that class.
_CHAR_CLASS_MARKERS = {
    r"[^\s\p{L}\p{N}]": "#",
    r"\s": " ",
    r"\p{L}": "a",
    r"\p{N}": "0",
}
_SPACE, _NUMBER = b" 0"

_BYTE_LEVEL_STEP = {"type": "ByteLevel", "add_prefix_space": False}
_SPACED_STEPS = [_BYTE_LEVEL_STEP | {"use_regex": True}]
_BARE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": BARE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL_STEP | {"use_regex": False},
]


class Pretokenizer:
    """Splits text into words, in one of the two styles that byte-level vocabularies use.

    The *spaced* style leaves words unchanged and keeps their leading space. The *bare* style
    applies NFC normalization, lowercases, drops whitespace and treats each digit as a word.
    """

    def __init__(self, spec: Mapping):
        steps = [*_get_steps(spec["normalizer"]), *_get_steps(spec["pre_tokenizer"])]
        self._is_bare = _matches(steps, _BARE_STEPS)
        if not self._is_bare and not _matches(steps, _SPACED_STEPS):
            raise ValueError(
                f"This way to normalise and split text is not supported: {steps}"
            )

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 encoded words and the offsets of the texts in that array."""
        if self._is_bare:
            texts = list(map(_normalize_nfc_lowercase, texts))
        joined_text = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds_of(code_points)
        split_offsets = self._cuts(joined_text, code_points, char_classes, text_offsets)

        utf8_bytes = np.frombuffer(joined_text.encode(), np.uint8)
        char_byte_offsets = np.flatnonzero(np.append(utf8_bytes & 0xC0 != 0x80, True))
        words = pack_binary(utf8_bytes, char_byte_offsets[split_offsets])
        starts = split_offsets[:-1]
        if self._is_bare:
            is_word = char_classes[starts] != _SPACE
            words = words.filter(is_word)
            starts = starts[is_word]
        return words, np.searchsorted(starts, text_offsets)

    def _cuts(
        self,
        text: str,
        code_points: np.ndarray,
        char_classes: np.ndarray,
        text_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the character offset of each word or whitespace run, followed by the end offset."""
        is_text_boundary = np.zeros(len(text) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self._is_bare:
            is_split[:-1] |= char_classes == _NUMBER
        else:
            # Split off the last whitespace character before a word; if it is " ", attach it to the word.
            is_last_space = (
                (char_classes[:-1] == _SPACE)
                & (char_classes[1:] != _SPACE)
                & ~is_text_boundary[1:-1]
            )
            is_split[:-2] |= is_last_space
            is_split[1:-1] &= ~(is_last_space & (code_points[:-1] == _SPACE))

        contraction_spans = np.array(
            [match.span() for match in _CONTRACTION.finditer(text)], int
        )
        starts, ends = contraction_spans.reshape(-1, 2).T
        is_standalone = (
            is_split[starts]
            & ~is_text_boundary[starts + 1]
            & ~is_text_boundary[ends - 1]
        )
        is_split[starts[is_standalone] + 1] = False
        is_split[ends[is_standalone]] = True
        return np.flatnonzero(is_split)

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.zeros(0x110000, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Cache misses are classified by the tokenizers library to match its Unicode version.
        """
        char_classes = self._known_kinds.take(code_points)
        if char_classes.all():
            return char_classes
        uncached_code_points = np.flatnonzero(
            np.bincount(code_points[char_classes == 0])
        )
        markers = "".join(map(chr, uncached_code_points))
        for pattern, marker in _CHAR_CLASS_MARKERS.items():
            normalizer = tokenizers.normalizers.Replace(
                tokenizers.Regex(pattern), marker
            )
            markers = normalizer.normalize_str(markers)
        self._known_kinds[uncached_code_points] = np.frombuffer(
            markers.encode(), np.uint8
        )
        return self._known_kinds.take(code_points)


def _normalize_nfc_lowercase(text: str) -> str:
    """Apply NFC normalization and lowercasing, using Python's built-ins where it is safe.

    Python is much faster than the tokenizers library, but differs on final sigmas and on characters
    newer than its Unicode version.
    """
    is_fast_path_safe = "Σ" not in text and text.replace("\n", " ").isprintable()
    if is_fast_path_safe and unicodedata.is_normalized("NFC", text):
        return text.lower()
    nfc_text = tokenizers.normalizers.NFC().normalize_str(text)
    return tokenizers.normalizers.Lowercase().normalize_str(nfc_text)


def _get_steps(stage: Mapping | None) -> list[Mapping]:
    if not stage:
        return []
    return stage.get("normalizers", stage.get("pretokenizers", [stage]))


def _matches(steps: Sequence[Mapping], expected_steps: Sequence[Mapping]) -> bool:
    pairs = zip(steps, expected_steps, strict=True)
    return len(steps) == len(expected_steps) and all(
        step | expected == step for step, expected in pairs
    )
