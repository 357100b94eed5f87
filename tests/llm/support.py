"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallydock.llm.queries import END_ID
from tallydock.llm.tokenizing import resolve_tokenizer_path

_SYLLABLES = "ka lo mi ne su tra ver é ñu ßi on the".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key id row block class shard slot start length spans ids kept words n_words original digest score".split()


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, duplicate rows and ids, boundary ids, and empty, unusual and very long texts."""
    passage = generate_text("passage", 60)
    return [
        (5, None),
        (6, ""),
        (7, " \t\n\x0b\x0c\r "),
        (8, "One"),
        (9, "one  TWO"),
        (None, generate_text(1, 80)),
        (None, None),
        (10, generate_text(2, 90)),
        (10, generate_text(2, 90)),
        (10, generate_text(3, 70)),
        (-(2**63), f"{generate_text(4, 70)} {passage}"),
        (2**63 - 1, f"{passage}\n{generate_text(5, 70)}\n{passage}"),
        (0, generate_text(6, 25_000)),
        (11, "a" * 3000),
        (12, "la la " * 200),
        (
            13,
            " lead   x ▁ \x00 ﬁ İ ΣΑΣ é 日本語 \U0001f9d0\U0010ffff it's <|endoftext|> <s> \r\n\r\n end ",
        ),
        (14, "### $$$ <b> a | b\n\nsame line\nsame line\nsame line\r\n"),
        (15, apply_random_edits(generate_text(2, 90), 1, 0)),
    ]


def to_arrow_table(rows: list[tuple], column_names=("doc_id", "text")) -> pa.Table:
    """Build an Arrow table of ids and texts, plus extra columns whose names collide with internal ones."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    columns = dict(zip(column_names, (ids, texts)))
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def to_dataframe(
    spark: SparkSession, rows: list[tuple], column_names=("doc_id", "text")
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, column_names)).coalesce(3)


def write_corpus(folder: Path, rows: list[tuple]) -> str:
    """Write the rows as documents and pages tables, label every document as high quality, and return the folder path."""
    documents = to_arrow_table(rows)
    pages = to_arrow_table(rows, ("page_id", "html"))
    edge_case_urls = (
        None,
        "",
        "https://www.example.org/a b\r\nWARC-Type: x",
        "http://example.com/é",
    )
    urls = [edge_case_urls[i % 4] for i in range(len(rows))]
    tables = {
        "documents": documents.append_column(
            "n_chars", pa.nulls(len(rows), pa.int64())
        ),
        "pages": pages.append_column("url", pa.array(urls, pa.string())),
        "labels": pa.table(
            {
                "doc_id": documents["doc_id"],
                "quality": pa.array([1] * len(rows), pa.int32()),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def sort_documents(rows) -> list[tuple]:
    """Sort (id, text) rows in the order the operators use, replacing null texts with empty strings."""
    return sorted(
        ((id_, text or "") for id_, text in rows),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )


def documents_in(folder: str) -> list[tuple]:
    return sort_documents(
        zip(
            *pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def get_reference_token_ids(tokenizer_name: str, texts: list[str]) -> list[list[int]]:
    """Encode each text directly with the tokenizers library and append ``END_ID``."""
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(texts, add_special_tokens=False)
    return [[*encoding.ids, END_ID] for encoding in encodings]


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, columns in {
            "documents": "doc_id, text",
            "pages": "page_id, html",
        }.items():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {columns} FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(
            (files("tallydock.llm") / "sql" / f"{query_name}.sql").read_text()
        ).to_arrow_table()
