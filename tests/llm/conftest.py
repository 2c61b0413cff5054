"""Corpus directory fixtures for testing the built-in reports."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/1#a://b/",
    "http://wwwexample.com/en/",
    "http://a.example.com/en/" + "deep/" * 300,
    "http://example.com:80/en/",
    "http://É.example.NET/es/\n?q",
    "ftp://net/fr/://x",
]


@pytest.fixture(scope="session")
def corpus_dirs(tmp_path_factory, sample_dir):
    pages = [
        {
            "page_id": page_id,
            "url": url,
            "html": EDGE_CASE_TEXTS[page_id % len(EDGE_CASE_TEXTS)],
        }
        for page_id, url in enumerate(EDGE_CASE_URLS * 2)
    ]
    items = [
        None,
        "",
        "Yes.",
        generate_text(3, 80)[100:300],
        generate_text("unseen", 30),
    ]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_documents(),
        pages=pages,
        benchmark=[
            {"item_id": item_id, "text": text} for item_id, text in enumerate(items)
        ],
    )
    return {
        "sample": sample_dir,
        "odd": edge_case_dir,
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus")),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request, corpus_dirs):
    return corpus_dirs[request.param]


@pytest.fixture(scope="session")
def report(spark, corpus_dirs):
    """Get a report's rows for a directory. The report runs on all directories concurrently (barely slower than on one)."""

    @cache
    def run_query(query):
        def collect_rows(directory):
            return query(spark, directory).toArrow().to_pylist()

        with ThreadPoolExecutor() as pool:
            return {
                directory: pool.submit(collect_rows, directory)
                for directory in corpus_dirs.values()
            }

    return lambda query, directory: run_query(query)[directory].result()
