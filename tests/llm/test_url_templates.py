"""Tests for explicit URL allow/block rules and learned path templates."""

import pytest

from larderwatch.llm import queries
from larderwatch.llm.url_templates import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    learn_templates,
)
from tests.llm.statements import run_duckdb_query
from tests.support.compare import assert_same_rows, select_fields
from tests.support.sessions import as_if_large


@pytest.fixture(scope="module")
def judged(spark):
    labels = {
        **{f"shop.test/en/item/{n}": n % 10 == 0 for n in range(60)},
        **{f"shop.test/en/promo/{n}": True for n in range(20)},
        **{f"shop.test/fr/item/{n}": False for n in range(6)},
        **{f"shop.test/fr/promo/{n}": True if n == 0 else None for n in range(4)},
        **{f"shop.test/tag/{name}/feed": True for name in "abcdefghijkl"},
        **{f"shop.test/new/{n}": None for n in range(5)},
        **{f"shop.test/help/{n:016x}f": False for n in range(40)},
        **{f"other.test/en/promo/{n}": False for n in range(9)},
        "tiny.test/only": True,
    }
    pages = spark.createDataFrame(
        [(f"http://{url}", is_bad) for url, is_bad in labels.items()],
        "url string, is_bad boolean",
    )
    unseen_pages = spark.createDataFrame(
        [("http://shop.test/en/promo/777", None), ("http://new.test/", None)],
        pages.schema,
    )
    rules = [
        UrlRule("shop.test", "/en/promo/19", ALLOW),
        UrlRule("test", "/en/item/1", BLOCK),
    ]
    with as_if_large(spark):
        rows = classify_urls(
            pages.union(unseen_pages), learn_templates(pages), rules
        ).collect()
    return {row.url.removeprefix("http://"): row for row in rows}


def test_hosts_paths_and_rules_match_reference_sql(report, corpus_dir):
    rows = report(queries.url_verdicts, corpus_dir)

    assert {row["verdict"] for row in rows} <= {ALLOW, BLOCK}
    rule_verdict_rows = [
        row | {"verdict": row["rule"] and row["verdict"]} for row in rows
    ]
    assert_same_rows(
        select_fields(rule_verdict_rows, "page_id", "host", "path", "rule", "verdict"),
        run_duckdb_query("listed_url_rules", corpus_dir),
    )


def test_numbers_identifiers_and_rare_segments_become_wildcards(judged):
    urls = [
        "shop.test/new/3",
        "shop.test/help/0000000000000001f",
        "shop.test/tag/c/feed",
    ]

    assert [judged[url].template for url in urls] == [
        "/new/{n}",
        "/help/{id}",
        "/tag/*/feed",
    ]


def test_similar_branches_pool_their_labels(judged):
    assert (
        judged["shop.test/fr/promo/2"].template
        == judged["shop.test/en/promo/2"].template
        == "/~en/promo/{n}"
    )
    assert judged["shop.test/fr/promo/2"].verdict == BLOCK
    assert judged["shop.test/fr/item/2"].verdict == ALLOW


def test_purity_is_smoothed_towards_host_prior(judged):
    host_prior = (39 + 2 * 40 / 149) / (139 + 2)

    assert judged["shop.test/tag/c/feed"].purity == pytest.approx(
        (12 + 2 * host_prior) / (12 + 2)
    )
    assert judged["shop.test/new/3"].purity == pytest.approx(host_prior)


def test_classifies_urls_using_rules_and_templates(judged):
    expected_verdicts = {
        "shop.test/tag/c/feed": BLOCK,
        "shop.test/en/promo/777": BLOCK,
        "shop.test/en/promo/19": ALLOW,
        "shop.test/en/item/12": BLOCK,
        "other.test/en/promo/2": ALLOW,
        "tiny.test/only": ALLOW,
        "new.test/": ALLOW,
    }

    assert {url: judged[url].verdict for url in expected_verdicts} == expected_verdicts


def test_merges_similar_siblings_that_differ_from_most_labelled_sibling(spark):
    labels = {
        **{f"news/{n}": False for n in range(400)},
        **{f"forum/{n}": n < 10 for n in range(50)},
        **{f"{name}/{n}": True for name in ("ads", "bets", "pills") for n in range(3)},
    }
    rows = [(f"http://site.test/{path}", is_bad) for path, is_bad in labels.items()]

    templates = learn_templates(
        spark.createDataFrame(rows, "url string, is_bad boolean")
    ).collect()

    assert {(row.template, row.rejected) for row in templates} == {
        ("/~news/{n}", False),
        ("/forum/{n}", False),
        ("/~pills/{n}", True),
    }
