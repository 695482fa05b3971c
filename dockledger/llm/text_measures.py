"""Word, character and repetition metrics, computed per row without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from dockledger.llm.documents import WHITESPACE_CLASS, split_words

SYMBOL_CLASS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 3


def with_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the following counts.

    - ``n_words``: words.
    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_letters``, ``n_capitals``: symbols, letters and uppercase letters.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once.
    """
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters(SYMBOL_CLASS),
        "n_letters": _count_characters(r"\p{L}"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size("repeat_words"),
    }
    tokenized = _with_repeat_words(
        texts.withColumns({"words": split_words("text"), "lines": lines})
    )
    passthrough_cols = [name for name in texts.columns if name != "text"]
    return tokenized.select(
        *passthrough_cols,
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
    )


def _count_characters(character_class: str) -> Column:
    return length(regexp_replace("text", f"[^{character_class}]+", ""))


def _with_repeat_words(texts: DataFrame) -> DataFrame:
    """Add ``repeat_words``, the positions of all ``words`` covered by a repeated n-gram.

    Sorting makes duplicate n-grams adjacent. Integers sort much faster than strings, so n-grams are
    first sorted as longs, with the hash in the high bits and the position in the low bits. Only
    those with matching hashes are then sorted by their words. N-grams truncated by the end of the
    text never match another, so they need no special handling.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [
            get("words", position + offset) for offset in range(REPEAT_WINDOW_WORDS)
        ]

    def pack_sort_key(_: Column, position: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(position)).cast("long"), 32) + position

    def resolve_ngram(sort_key: Column) -> Column:
        position = sort_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("words"), position.alias("place")
        )

    candidates = _filter_adjacent_duplicates(
        col("by_hash"), lambda sort_key: shiftright(sort_key, 32)
    )
    starts = _filter_adjacent_duplicates(col("by_words"), lambda ngram: ngram["words"])[
        "place"
    ]
    positions = transform(
        starts, lambda start: sequence(start, start + (REPEAT_WINDOW_WORDS - 1))
    )
    return (
        texts.withColumn("by_hash", sort_array(transform("words", pack_sort_key)))
        .withColumn("by_words", sort_array(transform(candidates, resolve_ngram)))
        .withColumn("repeat_words", array_distinct(flatten(positions)))
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same `key` as an adjacent element."""
    return F.filter(
        sorted_array,
        lambda item, i: key(item).isin(
            key(get(sorted_array, i - 1)), key(get(sorted_array, i + 1))
        ),
    )
