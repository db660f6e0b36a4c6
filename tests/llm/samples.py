"""Sample data and helpers for the corpus tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators.sizing import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  ÉCOLE Straße İ no break \x1c 😀 \x00 end\r\n",
    "a b\n\na b\n a b\n \n \na b",
    "again " * 40,
    "x" * 5_000,
    " ".join(f"w{i % 9_973}" for i in range(30_000)),
    " ".join(f"w{i % 9_973}" for i in range(30_400)),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "https://WWW.Example.COM/en/Page?x=1",
    "https://example.com/en/",
    "https://notexample.com/en/a",
    "https://example.com",
    "https://a.net?q=/es/",
    "https://a.net:8080/es/b",
    "://com/#top",
    "https://ÉCOLE.org/fr/é\nx?u=http://b.net/es/",
    "https://long.example.org/" + "ab/" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row label score kept count report verdict fingerprint root node rate copies word feature "
    "id_key text_key _salt length piece position offset digest lines host path rule vector part"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(
    seed: int, num_sentences: int = 12, syllables: str = "ka lo mi ne su ta re vo di pa"
) -> str:
    """Generate sentences of random synthetic words, three sentences per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()

    def generate_sentence(index: int) -> str:
        words = (
            "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
            for _ in range(rng.randint(6, 14))
        )
        return " ".join(words).capitalize() + (".\n" if index % 3 == 2 else ". ")

    return "".join(map(generate_sentence, range(num_sentences))).strip()


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return with_conflicting_columns(
        local_table(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_edge_case_corpus(source: Path, target: Path) -> None:
    edge_case_rows = {
        "documents": [
            {"doc_id": 10**6 + n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "pages": [
            {"page_id": 10**6 + n, "url": url} for n, url in enumerate(EDGE_CASE_URLS)
        ],
        "labels": [{"doc_id": 10**6}, {"doc_id": 10**6 + 1, "quality": 0, "toxic": 0}],
        "embeddings": [{"vec_id": 10**6}],
        "conversations": [{"conv_id": 10**6}],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(source / f"{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, target / f"{name}.parquet")


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).fetchall()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components with a simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = parent[edge[0]] = parent[edge[1]] = min_root
    return {node: find_root(node) for node in parent}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
