"""Synthetic test documents: generated prose, low-quality text, duplicates and edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_df

SYLLABLES = ["ka", "lo", "mi", "ten", "ru", "sa", "vé", "do", "nis", "ba", "or", "ël"]

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = [
    *[
        "doc_rank",
        "doc_hash",
        "row",
        "hash",
        "count",
        "kept",
        "kept_text",
        "spans",
        "words",
    ],
    *[
        "stratum",
        "fingerprint",
        "ids",
        "length",
        "offset",
        "score",
        "quality",
        "with.a dot",
    ],
]

EDGE_CASE_TEXTS = [
    *[
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "two\tWORDS\n",
        "twowords",
        "a a a a",
    ],
    "no\u00a0break\u2003wide\x1cfield\x85next\x00nul",
    "ΟΔΟΣ İstanbul e\u0301 榆树 🙂🙂 it's 'tis we'LL 2024 <|endoftext|> <|startoftext|>x",
]


def prose(seed: int, n_words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )
    return "\n".join(line.capitalize() for line in lines)


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by inserting symbols into prose or converting it to uppercase."""
    text = prose(seed, n_words)
    return text.replace(" ", "### ") if seed % 2 else text.upper()


def make_edge_case_rows() -> list[tuple]:
    shared = prose(1, 90)
    long_text = prose(2, 20_000)
    long_line = prose(3, 3000, per_line=3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(seed, 70) for seed in range(10, 20)],
        *[
            f"{prose(seed, 30)} {shared} {prose(-seed - 99, seed)}"
            for seed in range(20, 32)
        ],
        *[
            shared,
            shared,
            shared.replace(" ", "  "),
            shared[:450],
            shared[60:],
            shared * 2,
        ],
        *[
            long_text,
            long_text.replace("ka ", "ko ", 3),
            long_line,
            long_line[:98] + long_line[99:],
        ],
        *["x" * 5000, "x" * 5001, "la la " * 400, "ab" * 202, junk(5, 80), junk(6, 80)],
    ]
    duplicate_rows = [(500, prose(40, 90))] * 3
    same_id_rows = [(501, prose(41, 60)), (501, prose(42, 60))]
    null_id_rows = [(None, prose(43, 60)), (None, prose(10, 70)), (None, None)]
    return [*enumerate(texts, start=-3), *duplicate_rows, *same_id_rows, *null_id_rows]


def make_labelled_rows(n_docs: int, first: int = 0) -> tuple[list[tuple], list[tuple]]:
    """Return documents and their quality labels. Every seventh document is low quality."""
    labels = [(doc_id, int(doc_id % 7 > 0)) for doc_id in range(first, first + n_docs)]
    return [
        (doc_id, (prose if quality else junk)(doc_id, 60)) for doc_id, quality in labels
    ], labels


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def write_corpus(folder: Path, rows: list[tuple], labels: Iterable[tuple] = ()) -> str:
    """Write documents (with nullable fields and `CLASHING_COLUMNS`) and labels to `folder`."""
    ids, texts = ([row[i] for row in rows] for i in range(2))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array([text and "xx" for text in texts], pa.string()),
        "source": pa.array(
            [
                f"site-{row_index}" if row_index % 2 else None
                for row_index in range(len(rows))
            ],
            "string",
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **dict.fromkeys(CLASHING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())),
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels]
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "labels.parquet")
    return str(folder)


def read_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
