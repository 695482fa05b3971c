"""Test that the streaming tokenizer's encoding and decoding match the tokenizers library."""

import json
import random
from functools import cache
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockledger.llm import bpe
from dockledger.llm.tokenizer import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    Tokenizer,
    tokenizer_path,
)
from dockledger.llm.transducer import MergeTransducer
from tests.llm import corpus
from tests.llm.brute_force import library_tokenizer, pack_token_ids
from tests.support.tables import assert_rows_equal, create_df

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)

EDGE_CASE_FRAGMENTS = [
    *[
        "'",
        "s",
        "t",
        "re",
        "ll",
        "l",
        "D",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\x1c",
        "\x85",
        ".",
    ],
    *[
        "7",
        "²",
        "Σ",
        "İ",
        "e",
        "\u0301",
        "榆",
        "🙂",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ],
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@cache
def own_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def encode_with_reference(name, texts):
    encodings = library_tokenizer(name).encode_batch(texts, add_special_tokens=False)
    return [pack_token_ids(encoding.ids) for encoding in encodings]


@parametrize_tokenizers
@given(
    texts=st.lists(edge_case_texts, max_size=6),
    block_size=st.sampled_from([1, 7, 1000]),
)
@settings(deadline=None, database=None)
def test_encode_matches_reference_for_any_block_size(name, texts, block_size):
    assert own_tokenizer(name).encode(texts, block_size) == encode_with_reference(
        name, texts
    )


@parametrize_tokenizers
def test_encodes_words_longer_than_window(name):
    rng = random.Random(1)
    word_length = 3 * own_tokenizer(name).transducer.window
    alphabets = ["a", "-=", "acgt", "etaoinshrdlu", "榆树é"]
    texts = ["".join(rng.choices(alphabet, k=word_length)) for alphabet in alphabets]
    assert own_tokenizer(name).encode(texts) == encode_with_reference(name, texts)


@parametrize_tokenizers
def test_encodes_text_with_skewed_word_lengths(name):
    rng = random.Random(3)
    words = [
        "".join(rng.choices(ascii_lowercase, k=length))
        for length in [*range(1, 200), 100_000]
    ]
    texts = [" ".join(rng.sample(words, len(words)))]
    assert own_tokenizer(name).encode(texts) == encode_with_reference(name, texts)


def test_lookahead_covers_right_to_left_merge_chain():
    # Each pair has priority over the one to its left, so the last byte affects all earlier merges.
    merges = [(left, left + 1, 300 + left) for left in reversed(range(8))]
    narrow, wide = (
        MergeTransducer(merges, range(256), range(256), stride) for stride in (1, 999)
    )
    assert (narrow.lookahead, narrow.window) == (8, 10)

    rng = random.Random(2)
    word = np.concatenate(
        [np.arange(rng.randint(7, 9), dtype=np.uint8) for _ in range(200)]
    )
    offsets = np.array([0, len(word)])
    assert np.array_equal(
        narrow.encode(word, offsets)[0], wide.encode(word, offsets)[0]
    )
    token_counts = [
        len(tokens) for _, tokens in narrow.stream(word, offsets[:1], offsets[1:])
    ]
    assert 1 <= min(token_counts) <= max(token_counts) <= narrow.window


@parametrize_tokenizers
@given(
    chunks=st.lists(st.lists(st.integers(90, 300) | st.integers(0, 50_300), max_size=3))
)
@settings(deadline=None, database=None)
def test_decode_matches_reference_for_any_chunking(name, chunks):
    decoded = own_tokenizer(name).decode(np.array(chunk, np.uint32) for chunk in chunks)
    expected = library_tokenizer(name).decode(
        sum(chunks, []), skip_special_tokens=False
    )
    assert "".join(decoded) == expected


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    rows = corpus.make_edge_case_rows()
    null_ids_df = create_df(spark, [(7, None)], "doc_id long, ids binary")
    encoded_df = bpe.encode(corpus.create_documents_df(spark, rows), path).union(
        null_ids_df
    )
    expected = [(doc_id, text or "") for doc_id, text in [*rows, (7, None)]]
    assert_rows_equal(bpe.decode(encoded_df, path), expected)


@pytest.mark.parametrize(
    ("part", "change", "message"),
    [
        ("model", {"dropout": 0.1}, "dropout"),
        ("model", {"merges": [["th", "e"], ["t", "h"]]}, "made before"),
        ("pre_tokenizer", {"add_prefix_space": True}, "not supported"),
    ],
)
def test_rejects_unsupported_tokenizer_config(part, change, message):
    spec = json.loads(tokenizer_path(BYTE_TOKENIZER).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match=message):
        Tokenizer(spec | {part: spec[part] | change})
