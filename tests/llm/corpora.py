"""Small test corpora. All texts, names and numbers used by the tests in this directory are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
SYLLABLES = {
    "en": "th er an ing ou wh ly ea sh ble".split(),
    "fr": "eau oi è ment aux ç é ier que ê".split(),
    "ru": "ко ни ст ра ель ов щи на ть ый".split(),
}


def generate_text(seed, n_words, lang="en"):
    """Generate one line of synthetic sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).rstrip(".") + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 ... !!!",
    "a\0b \0 \0\0 c\0",
    "Ünïcödé İstanbul ẞ 日本語 😀😀 e\u0301 no\xa0break\u2028line\x85next\x1c\x1f",
    "same line.\nsame line.\n\n \n \nsame line.\r\nSame line.",
    "la " * 400,
    "a" * 5000,
    "'s'll 'd''re <|endoftext|>   \n\n  x  ",
]


def make_edge_case_documents():
    """Build documents with edge-case texts, a very long text, duplicates, and nulls in every column except the ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *(generate_text(seed % 25, 80) for seed in range(30)),
    ]
    return [
        {"doc_id": doc_id, "text": text, "lang": None if doc_id % 7 == 6 else "en"}
        for doc_id, text in enumerate(texts)
    ]


def create_dataframe(spark, table, rows):
    """Create a DataFrame with the given table's schema. Missing fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def documents(spark, texts):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_dataframe(
        spark,
        "documents",
        ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
    )


def write_corpus(corpus_dir, **tables):
    """Write a corpus directory. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(table, ())), schema),
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir, table="documents"):
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def collect_column(df, column, key="doc_id"):
    """Collect a DataFrame column as a list, ordered by ``key``."""
    return df.select(key, column).toArrow().sort_by(key)[column].to_pylist()
