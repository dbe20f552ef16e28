"""Helpers for generating synthetic corpora and reading the test datasets in the LLM tests."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic texts covering whitespace variants, non-Latin scripts, a NUL character and symbols.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "  two  spaces \n and a break ",
    "no break space\x85stays\x1fwhole",
    "ÉCOLE École école ﬁn İ ß",
    "漢字とかな 한글 Привет 😀😀 \U0010ffff",
    "a\x00b ### $$$ <|> 12345",
    "line\r\nline\r\nline\nline\n \n \n",
]
VOCABULARY = [f"w{i}" for i in range(5000)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def shingles(words, width):
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def documents(spark, texts):
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.arange(0, len(texts)), "text": pa.array(texts, pa.string())}
        )
    )


def collect_sorted(df, key="doc_id"):
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[key])


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.execute(sql).fetchall()
