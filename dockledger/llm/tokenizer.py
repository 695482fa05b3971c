"""A byte-level BPE tokenizer read from a ``tokenizer.json`` file, for use inside tasks."""

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from dockledger.llm.batches import (
    BATCH_BYTES,
    pack_binary,
    slice_by_size,
    unpack_binary,
)
from dockledger.llm.pretokenizer import Pretokenizer
from dockledger.llm.transducer import MergeTransducer

ID_TYPE = np.dtype("<u4")

# The file names of a vocabulary of bare words and of one that keeps every byte.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# No word, and no composed character, reaches across the place before such a space.
_SAFE_SPLIT_PATTERN = re.compile(r" (?=\S)")
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Tokenizer:
    """Encodes and decodes as the tokenizers library does, adding and skipping no special token.

    The string of a special token in a text becomes that token. Truncation and padding are ignored.
    """

    def __init__(self, spec: Mapping):
        _validate_spec(spec)
        model, alphabet = spec["model"], byte_alphabet()
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            [ids[character] for character in alphabet],
            [ids[character + suffix] for character in alphabet],
        )
        self._pretokenizer = Pretokenizer(spec)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Without a decoder, the tokens are written as the vocabulary has them, with spaces between.
        self._separator = b"" if spec["decoder"] else b" "
        self._spellings = _spellings(ids | self._special, self._separator)

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(
        self, texts: Sequence[str], block_size: int = BATCH_BYTES
    ) -> list[bytes]:
        """The ids of each text as `ID_TYPE`, worked out about `block_size` characters at a time."""
        parts = [
            (row, *part)
            for row, text in enumerate(texts)
            for part in self._parts(text, block_size)
        ]
        encoded = [[] for _ in texts]
        for block in slice_by_size(
            np.array([len(part[1]) for part in parts], int), block_size
        ):
            rows, passages, special_ids = zip(*parts[block], strict=True)
            for row, ids, special in zip(
                rows, self._encode(passages), special_ids, strict=True
            ):
                encoded[row] += ids, special
        return list(map(b"".join, encoded))

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield text as ids arrive. Unknown ids are skipped, and broken UTF-8 becomes U+FFFD.

        The whole state is whether a token has been seen, and at most three bytes of a character
        that the next token may complete.
        """
        unfinished, to_skip = b"", len(self._separator)
        for ids in chunks:
            data, _ = unpack_binary(
                self._spellings.take(ids[ids < len(self._spellings)])
            )
            if len(data):
                pending = unfinished + data[to_skip:].tobytes()
                to_skip = 0
                text, n_used = codecs.utf_8_decode(pending, "replace", False)
                unfinished = pending[n_used:]
                yield text
        yield unfinished.decode(errors="replace")

    def _parts(self, text: str, block_size: int) -> Iterator[tuple[str, bytes]]:
        """Passages that encode independently, each with the id of any special token after it."""
        pieces = self._special_pattern.split(text)
        special_ids = [
            np.array(self._special[token], ID_TYPE).tobytes() for token in pieces[1::2]
        ]
        for passage, special in zip(pieces[::2], [*special_ids, b""], strict=True):
            start = 0
            while cut := _SAFE_SPLIT_PATTERN.search(passage, start + block_size):
                yield passage[start : cut.start()], b""
                start = cut.start()
            yield passage[start:], special

    def _encode(self, passages: Sequence[str]) -> list[bytes]:
        """Merge each distinct word once, and put the ids together again per passage."""
        words, borders = self._pretokenizer.split(passages)
        words = words.dictionary_encode()
        ids, offsets = self.transducer.encode(*unpack_binary(words.dictionary))
        per_word = pack_binary(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize)
        data, offsets = unpack_binary(per_word.take(words.indices))
        return pack_binary(data, offsets[borders]).to_pylist()


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """A file in `tokenizer_dir`, which defaults to the environment variable ``TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def byte_alphabet() -> list[str]:
    """The character for each byte in a vocabulary: itself if visible, else the next from U+0100."""
    spare = iter(range(0x100, 0x200))
    visible = {byte for byte in range(0x21, 0x100) if chr(byte).isprintable()}
    return [chr(byte if byte in visible else next(spare)) for byte in range(0x100)]


def _spellings(ids: Mapping[str, int], separator: bytes) -> pa.Array:
    """The bytes that each id decodes to."""
    byte_of = {character: byte for byte, character in enumerate(byte_alphabet())}
    spellings = [b""] * (max(ids.values()) + 1)
    for token, number in ids.items():
        if separator or not byte_of.keys() >= set(token):
            spellings[number] = separator + token.encode()
        else:
            spellings[number] = bytes(map(byte_of.get, token))
    return pa.array(spellings, pa.large_binary())


def _validate_spec(spec: Mapping) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    used = {name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)}
    for token in spec["added_tokens"]:
        used |= {name for name in _UNSUPPORTED_TOKEN_OPTIONS if token.get(name)}
    if model["type"] != "BPE":
        used.add(f"the {model['type']} model")
    if decoder["type"] != "ByteLevel":
        used.add(f"the {decoder['type']} decoder")
    if used:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(sorted(used))}."
        )
