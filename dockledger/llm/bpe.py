"""Encode documents to token ids and decode them, in a single pass without a shuffle.

Ids are stored in a binary column as little-endian unsigned 32-bit integers, the format training
data loaders read. The tokenizer is loaded on the driver and serialized with the tasks.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from dockledger.llm import batches
from dockledger.llm.batches import Batches
from dockledger.llm.documents import select_keyed_text
from dockledger.llm.tokenizer import ID_TYPE, Tokenizer

_IDS_PER_CHUNK = 1 << 16


def encode(
    docs: DataFrame, tokenizer_path: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids``. Null or empty text produces no ids.

    `with_decoded` also decodes the ids into a ``decoded`` column in the same pass.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)

    def encode_batches(incoming: Batches) -> Batches:
        for batch in batches.split_by_size(incoming):
            texts = [
                text.decode(errors="replace")
                for text in batches.as_bytes(batch["text"])
            ]
            ids = tokenizer.encode(texts)
            extra_columns = (
                {"decoded": _decode_all(tokenizer, ids)} if with_decoded else {}
            )
            yield batches.replace_column(
                batch, "text", ids=pa.array(ids, pa.binary()), **extra_columns
            )

    schema = "doc_id long, ids binary" + (", decoded string" if with_decoded else "")
    return (
        select_keyed_text(docs)
        .select("doc_id", "text")
        .mapInArrow(encode_batches, schema)
    )


def decode(encoded: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null ids produce empty text."""
    tokenizer = Tokenizer.from_file(tokenizer_path)

    def decode_batches(incoming: Batches) -> Batches:
        for batch in batches.split_by_size(incoming, "ids"):
            texts = _decode_all(tokenizer, batch["ids"].to_pylist())
            yield batches.replace_column(batch, "ids", text=texts)

    ids_df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def count_ids(ids: Column | str) -> Column:
    return (length(ids) / ID_TYPE.itemsize).cast("long")


def _decode_all(tokenizer: Tokenizer, encoded: list[bytes]) -> pa.Array:
    def decode_document(packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, ID_TYPE)
        chunks = (
            ids[start : start + _IDS_PER_CHUNK]
            for start in range(0, len(ids), _IDS_PER_CHUNK)
        )
        return "".join(tokenizer.decode(chunks))

    return pa.array(list(map(decode_document, encoded)), pa.string())
