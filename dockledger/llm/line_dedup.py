"""Exact and near-duplicate line removal using a join on deletion variants.

Two lines are within edit distance k only if deleting at most k characters from each makes them
equal. Each deletion variant is hashed into a join key, and candidate pairs are then verified by
edit distance. See Bocek et al., "Fast Similarity Search in Large Dictionaries" (2007).
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    right,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from dockledger.llm.documents import (
    WHITESPACE_CLASS,
    DOC_KEY,
    evaluate_once,
    select_keyed_text,
)
from dockledger.operators.relational import join_lookup
from dockledger.runtime.workspace import Materializer, materialize, working_tables

_LINE_KEY = [*DOC_KEY, "line_no"]


def deduplicate_lines(
    docs_df: DataFrame, max_edits: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Remove each line that is within `max_edits` character edits of an earlier line.

    Returns the document key, ``doc_id, n_lines, n_removed`` and the remaining ``text``. Lines are
    split on "\\n" and ordered by document id, then text hash (for texts that share an id), then
    line number. Comparisons use the original input, so a removed line still counts as an earlier
    line. Blank lines are kept to preserve formatting. A null or empty text is one blank line.

    Exact duplicates are removed at any length. Near-duplicate matching only applies to lines of at
    least `min_chars` code points. The default is `max_edits` + 1, because shorter lines would match
    without sharing any characters.

    The cost per near-duplicate candidate grows with its length to the power of `max_edits`.
    """
    if min_chars is None:
        min_chars = max_edits + 1
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars.")

    def is_non_blank(line: Column) -> Column:
        return line.rlike(f"[^{WHITESPACE_CLASS}]")

    texts_df = select_keyed_text(docs_df)
    lines_df = texts_df.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    with working_tables(docs_df.sparkSession) as materialize_temp:
        first_occurrences_df = materialize_temp(
            _find_first_occurrences(
                lines_df.filter(is_non_blank(col("line"))), max_edits, min_chars
            )
        )
        retained_keys_df = first_occurrences_df.select(*_LINE_KEY)
        if max_edits:
            candidates_df = _with_line_ids(
                materialize_temp(
                    _lookup_lines(texts_df, _find_candidate_lines(first_occurrences_df))
                ),
                materialize_temp,
            )
            retained_keys_df = retained_keys_df.join(
                _find_near_duplicate_lines(candidates_df, max_edits, materialize_temp),
                _LINE_KEY,
                "anti",
            )
        retained_by_doc_df = materialize(_collect_line_numbers(retained_keys_df))

    blank_line_nos = transform(
        "lines", lambda line, line_no: when(~is_non_blank(line), line_no)
    )
    retained_line_nos = concat(
        array_compact(blank_line_nos), coalesce("line_nos", array())
    )
    retained_lines = transform("numbers", lambda line_no: get("lines", line_no))
    return (
        texts_df.join(retained_by_doc_df, DOC_KEY, "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn("numbers", sort_array(retained_line_nos))
        .select(
            *DOC_KEY,
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("numbers")).cast("long").alias("n_removed"),
            array_join(retained_lines, "\n").alias("text"),
        )
    )


def _find_first_occurrences(
    lines_df: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the line key and ``segments`` of each first occurrence, without shuffling any text.

    Lines shorter than `min_chars` have no segments, so near-duplicate matching skips them.
    """
    segments = when(
        F.length("line") >= min_chars, _hash_segments(col("line"), max_edits)
    )
    return (
        lines_df.select(
            unhex(sha2("line", 256)).alias("digest"),
            struct(*_LINE_KEY, segments.alias("segments")).alias("copy"),
        )
        .groupBy("digest")
        .agg(F.min("copy").alias("first"))
        .select("first.*")
    )


def _hash_segments(line: Column, max_edits: int) -> Column:
    """Return segment hashes as blocking keys: any two lines within `max_edits` share at least one.

    Split the shorter line into `max_edits` + 1 segments. For some i, segment i is unedited and has
    i edits before it, so it either shifts by at most i positions or is a suffix of both lines.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        shorter_length = F.length(line) - length_diff
        segment_length = (shorter_length / (max_edits + 1)).cast("int")
        hashes.append(xxhash64(shorter_length, right(line, segment_length)))
        for segment_index in range(max_edits):
            for shift in range(-segment_index, segment_index + 1):
                segment = substring(
                    line, segment_length * segment_index + shift + 1, segment_length
                )
                hashes.append(xxhash64(shorter_length, lit(segment_index), segment))
    return array(*hashes)


def _find_candidate_lines(first_occurrences_df: DataFrame) -> DataFrame:
    """Return the keys of lines with a repeated segment hash. Only these need deletion variants."""
    segments_df = first_occurrences_df.select(
        *_LINE_KEY, explode("segments").alias("segment")
    )
    shared_segments_df = segments_df.groupBy("segment").count().filter(col("count") > 1)
    return join_lookup(segments_df, shared_segments_df, "segment", "left_semi")


def _collect_line_numbers(line_keys_df: DataFrame) -> DataFrame:
    return line_keys_df.groupBy(*DOC_KEY).agg(collect_set("line_no").alias("line_nos"))


def _lookup_lines(texts_df: DataFrame, line_keys_df: DataFrame) -> DataFrame:
    def select_lines(lines: Column) -> Column:
        return transform(
            "line_nos", lambda line_no: struct(line_no, get(lines, line_no))
        )

    selected_lines = inline(evaluate_once(split("text", "\n"), select_lines)).alias(
        "line_no", "line"
    )
    return (
        join_lookup(texts_df, _collect_line_numbers(line_keys_df), DOC_KEY)
        .select(*DOC_KEY, selected_lines)
        .distinct()
    )


def _with_line_ids(lines_df: DataFrame, materialize_temp: Materializer) -> DataFrame:
    """Add an ``id`` column that increases monotonically in line key order."""
    return materialize_temp(
        lines_df.orderBy(*_LINE_KEY).withColumn("id", monotonically_increasing_id())
    )


def _generate_deletion_variants(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Return a ``variant`` hash for each way to delete up to `max_edits` characters from a line.

    ``gap_0``, ``gap_1``, etc. hold the deletion positions within the variant, or null if unused.
    The hash is an XOR over (position, character) hashes, so the variants for the last deletion are
    computed from a cumulative XOR without building their strings.
    """
    position = col("at")
    line = col("line")
    char = col("char")
    *earlier_gap_cols, last_gap_col = _gap_column_names(max_edits)
    # Deletions are applied left to right. A position just past the end means no deletion.
    variants_df = lines_df.select("id", "line", lit(0).alias("floor")).repartition("id")
    for gap_col in earlier_gap_cols:
        variants_df = variants_df.withColumn(
            "at", explode(sequence("floor", F.length(line)))
        )
        shortened_line = overlay(line, lit(""), position + 1, 1)
        variants_df = variants_df.withColumn(
            gap_col, when(position < F.length(line), position)
        )
        variants_df = variants_df.withColumns(
            {"line": shortened_line, "floor": position}
        ).drop("at")

    characters = posexplode(array_append(split(line, ""), lit(None).cast("string")))
    has_char = F.length(char) > 0
    char_hash = when(has_char, xxhash64(position, char)).otherwise(0)
    shifted_char_hash = when(has_char, xxhash64(position - 1, char)).otherwise(0)
    line_window = Window.partitionBy("id", *earlier_gap_cols).orderBy("at")
    cumulative_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    variant_hash = (
        bit_xor(shifted_char_hash)
        .over(full_window)
        .bitwiseXOR(
            bit_xor(char_hash.bitwiseXOR(shifted_char_hash)).over(cumulative_window)
        )
        .bitwiseXOR(char_hash)
    )
    return (
        variants_df.select(
            "id", "floor", *earlier_gap_cols, characters.alias("at", "char")
        )
        .withColumn("variant", variant_hash)
        .filter(position >= col("floor"))
        .select(
            "variant",
            "id",
            *earlier_gap_cols,
            when(has_char, position).alias(last_gap_col),
        )
    )


def _gap_column_names(max_edits: int) -> list[str]:
    return [f"gap_{index}" for index in range(max_edits)]


def _expand_gap_assignments(variants_df: DataFrame, max_edits: int) -> DataFrame:
    """Enumerate the splits of gaps into substitutions (``replaced``) and insertions (``extra``).

    Two lines with the same variant and substitution positions differ by those substitutions plus
    the insertions of both lines.
    """
    gap_cols = _gap_column_names(max_edits)
    subsets = [
        subset
        for size in range(max_edits + 1)
        for subset in combinations(gap_cols, size)
    ]
    assignments = [
        array_compact(array(*subset).cast("array<int>")) for subset in subsets
    ]
    return (
        variants_df.withColumn("replaced", explode(array_distinct(array(*assignments))))
        .withColumn("extra", F.size(assignments[-1]) - F.size("replaced"))
        .drop(*gap_cols)
    )


def _find_near_duplicate_lines(
    lines_df: DataFrame, max_edits: int, materialize_temp: Materializer
) -> DataFrame:
    """Return the keys of lines that are within `max_edits` of a line with a smaller ``id``.

    Lines with the same variant and gap assignment are equivalent matches, so each line is joined
    only to the earliest of them. This limits join fan-out to `max_edits` + 1 rows per assignment.
    """
    variants_df = materialize_temp(_generate_deletion_variants(lines_df, max_edits))
    variant_flags_df = variants_df.groupBy("variant").agg(
        (F.min("id") < F.max("id")).alias("is_shared")
    )
    shared_variants_df = join_lookup(
        variants_df, variant_flags_df.filter("is_shared"), "variant", "left_semi"
    )
    assignments_df = _expand_gap_assignments(
        materialize_temp(shared_variants_df), max_edits
    )
    earliest_df = assignments_df.groupBy(
        "variant", "replaced", col("extra").alias("other_extra")
    ).agg(F.min("id").alias("other_id"))
    n_edits = F.size("replaced") + col("extra") + col("other_extra")
    other_lines_df = lines_df.select(
        col("id").alias("other_id"), col("line").alias("other_line")
    )
    return (
        assignments_df.join(earliest_df, ["variant", "replaced"])
        .filter((col("other_id") < col("id")) & (n_edits <= max_edits))
        .select("id", "other_id")
        .distinct()
        .join(other_lines_df, "other_id")
        .join(lines_df, "id")
        .filter(_is_within_edit_distance(col("line"), col("other_line"), max_edits))
        .select(*_LINE_KEY)
    )


def _is_within_edit_distance(
    line: Column, other_line: Column, max_edits: int
) -> Column:
    """Return whether the Levenshtein distance is at most `max_edits`.

    Spark's ``levenshtein`` takes quadratic time even with a threshold. The common prefix and suffix
    do not affect the distance, so they are found by binary search and stripped first.
    """
    steps = lit([1 << bit for bit in reversed(range(31))])

    def common_affix_length(
        get_affix: Callable[[Column, Column], Column], limit: Column
    ) -> Column:
        def extend_match(matched_length: Column, step: Column) -> Column:
            length = matched_length + step
            is_match = (length <= limit) & (
                get_affix(line, length) == get_affix(other_line, length)
            )
            return when(is_match, length).otherwise(matched_length)

        return aggregate(steps, lit(0), extend_match)

    def is_within_threshold(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed_lines = (
            text.substr(prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (line, other_line)
        )
        return levenshtein(*trimmed_lines, max_edits) >= 0

    def trim_and_compare(shorter_length: Column) -> Column:
        return evaluate_once(
            common_affix_length(left, shorter_length),
            lambda prefix_len: evaluate_once(
                common_affix_length(right, shorter_length - prefix_len),
                lambda suffix_len: is_within_threshold(prefix_len, suffix_len),
            ),
        )

    return evaluate_once(least(F.length(line), F.length(other_line)), trim_and_compare)
