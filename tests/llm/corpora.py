"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row row_id row_key size kept score spans token_ids n_tokens matches fingerprint held_out ids round "
    "weight target vertex _0 _input count a.b"
).split()


def generate_text(
    seed: object,
    num_words: int = 120,
    syllables: str = "ka lo mi né ru sta ven or ti pa",
) -> str:
    rng = random.Random(str(seed))
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "two words",
    "12 34 -- !!",
    "\x00 nul\x00   ▁mark <s> </s> <0x41> \U0001f9ff ﬁ İß 日本語 �",
    "line\nline\r\nline\n \n \nline",
    "a b c " * 60,
    "x" * 3000,
    generate_text("long", 12_000),
]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = (
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    )
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case and duplicate texts, nulls in every column, a duplicate row and a duplicate id."""
    rows = [(n, text, "en", f"s{n % 3}") for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_text = generate_text("copied")
    duplicate_row = (40, generate_text("twice"), "fr", "s0")
    rows += [
        (-5, duplicate_text, None, None),
        (2**62, duplicate_text, "fr", "Z"),
        (30, apply_random_edits(duplicate_text, 1, 1), "fr", "é"),
    ]
    rows += [
        duplicate_row,
        duplicate_row,
        (41, generate_text("first"), "en", "s1"),
        (41, generate_text("second"), "en", "s1"),
    ]
    return rows + [
        (None, generate_text("no id"), "fr", "s2"),
        (None, duplicate_text, "en", "s2"),
        (None, None, None, None),
    ]


def write_corpus(
    folder, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> str:
    corpus = table(rows)
    for name in extra_columns:
        corpus = corpus.append_column(
            name, pa.array(["extra"] * corpus.num_rows, pa.string())
        )
    pq.write_table(corpus, folder / "documents.parquet")
    return str(folder)


def read_texts_by_id(source: str) -> dict[int, str | None]:
    corpus = pq.read_table(f"{source}/documents.parquet").sort_by("doc_id")
    return dict(zip(corpus["doc_id"].to_pylist(), corpus["text"].to_pylist()))


def to_binary_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())
