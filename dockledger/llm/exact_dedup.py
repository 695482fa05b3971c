"""Exact deduplication using an extendible hash index on shared storage.

The *directory* maps a hash prefix to a bucket, which is a range of hashes. While any bucket exceeds
its capacity, the directory doubles and only the overflowing buckets split. Each task then writes the
*entries* for a range of buckets, resolving hash collisions by chaining. A lookup finds a document's
bucket in the directory, its chain by hash, and its entry by comparing bytes.
See Fagin et al., "Extendible Hashing" (1979).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from dockledger.llm.documents import WHITESPACE, DOC_KEY, select_keyed_text
from dockledger.operators.relational import join_lookup
from dockledger.runtime.files import child
from dockledger.runtime.workspace import Materializer, materialize, working_tables


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_capacity: int = 1024,
    hash_bits: int = 62,
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns the key, ``doc_id, keep_id, group_size, kept, text_sha256``. The row with the most code
    points is kept, with ties broken by smallest id. Null, empty and blank texts form one group.
    Every duplicate row counts toward ``group_size``, and only one row per group is ``kept``.

    The index is written to `index_dir` if given. If an index already exists there, the call fails
    instead of overwriting it. `bucket_capacity` counts distinct hashes. Neither it nor `hash_bits`
    affects the result, because matches are confirmed by comparing bytes.
    """
    if bucket_capacity < 1 or not 1 <= hash_bits <= 62:
        raise ValueError(
            "bucket_capacity must be positive, and hash_bits between 1 and 62."
        )
    texts = select_keyed_text(docs).select(
        *DOC_KEY,
        "doc_id",
        length("text").alias("length"),
        _remove_whitespace("text").alias("content"),
    )
    texts = texts.withColumn(
        "hash", shiftrightunsigned(xxhash64("content"), 64 - hash_bits)
    )

    with working_tables(docs.sparkSession) as materialize_temp:
        hash_counts = materialize_temp(texts.groupBy("hash").count())
        directory = Directory.grown_for(
            hash_counts, bucket_capacity, hash_bits, materialize_temp
        )
        records = materialize_temp(_build_records(texts, hash_counts))
        entries = _chained_entries(records, directory)
        entries = (
            _write_and_reload(entries, directory, index_dir)
            if index_dir
            else materialize_temp(entries)
        )
        matched_records = directory.with_bucket(records).join(
            entries, ["bucket", "hash", "content"]
        )
        return materialize(
            matched_records.select(
                *DOC_KEY,
                "doc_id",
                "keep_id",
                "group_size",
                (col("record") == col("keep_record")).alias("kept"),
                "text_sha256",
            )
        )


@dataclass(frozen=True)
class Directory:
    """Hash directory with one ``slot`` per `depth`-bit prefix and its bucket's ``local_depth``."""

    slots: DataFrame
    depth: int
    hash_bits: int

    @classmethod
    def grown_for(
        cls,
        hashes: DataFrame,
        capacity: int,
        hash_bits: int,
        materialize_temp: Materializer,
    ) -> "Directory":
        """Build a directory in which no bucket has more than `capacity` of the distinct `hashes`."""
        # Any smaller directory would exceed capacity on average, so start at this depth.
        depth = max((hashes.count() // capacity).bit_length() - 1, 0)
        slots = hashes.sparkSession.range(1 << depth).toDF("slot")
        directory = cls(slots.withColumn("local_depth", lit(depth)), depth, hash_bits)
        while True:
            # Counting per slot is enough: buckets spanning several slots already passed this check.
            slot_counts = hashes.groupBy(directory.slot()).count()
            overflowing_slots = materialize_temp(
                slot_counts.filter(col("count") > capacity)
            )
            if overflowing_slots.isEmpty():
                return directory
            directory = cls(
                materialize_temp(directory.doubled(overflowing_slots)),
                directory.depth + 1,
                hash_bits,
            )

    def slot(self) -> Column:
        return shiftright("hash", self.hash_bits - self.depth).alias("slot")

    def doubled(self, overflowing_slots: DataFrame) -> DataFrame:
        """Split each slot in two. Both share a bucket unless the slot is in `overflowing_slots`."""
        return self.slots.join(overflowing_slots, "slot", "left").select(
            explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot"),
            (col("local_depth") + col("count").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )

    def buckets(self) -> DataFrame:
        """Return the slots with their ``bucket``, identified by the first hash in its range."""
        local_depth = col("local_depth")
        prefix = call_function("shiftright", col("slot"), self.depth - local_depth)
        first_hash = call_function("shiftleft", prefix, self.hash_bits - local_depth)
        return self.slots.withColumn("bucket", first_hash)

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add a ``bucket`` column to `rows` by looking up the slot of each ``hash``."""
        bucket_lookup = self.buckets().select("slot", "bucket")
        return join_lookup(rows.select("*", self.slot()), bucket_lookup, "slot").drop(
            "slot"
        )


def _remove_whitespace(text: Column | str) -> Column:
    for char in WHITESPACE:
        text = replace(text, lit(char))
    return text.cast("binary")


def _build_records(texts: DataFrame, hash_counts: DataFrame) -> DataFrame:
    """Assign each row a record id, retaining its content only if another row has the same hash."""
    return texts.join(hash_counts.filter(col("count") > 1), "hash", "left").select(
        monotonically_increasing_id().alias("record"),
        *DOC_KEY,
        "doc_id",
        "length",
        "hash",
        sha2("content", 256).alias("text_sha256"),
        when(col("count").isNull(), lit(b""))
        .otherwise(col("content"))
        .alias("content"),
    )


def _chained_entries(records: DataFrame, directory: Directory) -> DataFrame:
    """Build one index entry per distinct text, deduplicating before the shuffle by bucket."""
    canonical_record = F.min(struct(-col("length"), *DOC_KEY, "record", "doc_id"))
    chain_window = Window.partitionBy("bucket", "hash").orderBy("content")
    return (
        records.groupBy("hash", "content")
        .agg(
            canonical_record["doc_id"].alias("keep_id"),
            canonical_record["record"].alias("keep_record"),
            count("*").alias("group_size"),
        )
        .transform(directory.with_bucket)
        .repartitionByRange("bucket")
        .withColumn("link", row_number().over(chain_window))
    )


def _write_and_reload(
    entries: DataFrame, directory: Directory, index_dir: str
) -> DataFrame:
    directory.buckets().write.parquet(child(index_dir, "directory"))
    entries.write.parquet(path := child(index_dir, "entries"))
    return entries.sparkSession.read.schema(entries.schema).parquet(path)
