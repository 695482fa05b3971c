"""Document keys, and helpers for applying filters and text edits to the caller's rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from dockledger.runtime.files import child

# ASCII whitespace that delimits words, as literal characters and as a regex character class body.
WHITESPACE = "\t\n\x0b\x0c\r "
WHITESPACE_CLASS = r"\x09-\x0D\x20"

# Composite document key that sorts by id. Unlike the id alone, it is never null or ambiguous.
DOC_KEY = ["doc_rank", "doc_hash"]
DOC_KEY_SCHEMA = "doc_rank long, doc_hash long"

_MAX_RANK = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def select_keyed_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `DOC_KEY`, ``doc_id``, ``text`` (empty if null) and any `extra_columns`."""
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        coalesce(doc_id, lit(_MAX_RANK)).alias("doc_rank"),
        xxhash64(text, doc_id.isNull()).alias("doc_hash"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        *extra_columns,
    )


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`, whose lambdas would otherwise recompute or copy it per element."""
    return transform(array(value), func)[0]


def filter_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, for each matching `DOC_KEY` in `keys_df`."""
    return (
        _deduplicate_rows(docs)
        .join(keys_df.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi")
        .select("row.*")
    )


def rewrite_text(
    docs: DataFrame, changes: DataFrame, edit_text: Callable[[Column], Column]
) -> DataFrame:
    """Deduplicate documents and apply `edit_text` to each. A null result keeps the original text.

    `edit_text` can reference the columns of `changes`, which has at most one row per `DOC_KEY`.
    Documents left blank by an edit are dropped. ``n_chars``, if present, is updated for edited rows.
    """
    row = col("row")
    edited_text = col("kept_text")
    updated_row = row.withField("text", edited_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(edited_text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        _deduplicate_rows(docs)
        .join(changes, DOC_KEY, "left")
        # explode() blocks predicate pushdown, so the following filter does not recompute the edit.
        .select(row, explode(array(edit_text(row["text"]))).alias("kept_text"))
        .filter(edited_text.isNull() | edited_text.rlike(f"[^{WHITESPACE_CLASS}]"))
        .select(when(edited_text.isNull(), row).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Return one ``row`` struct per document, using the non-text columns to break ties."""
    canonical_row = min_by("row", to_json(col("row").dropFields("text")))
    return (
        select_keyed_text(docs, struct("*").alias("row"))
        .groupBy(*DOC_KEY)
        .agg(canonical_row.alias("row"))
    )
