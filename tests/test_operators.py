"""Test the generic operators against reference computations on input with hot keys."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from larderwatch.operators import (
    as_of,
    graphs,
    groups,
    histogram,
    ids,
    kmeans,
    least_squares,
    quantiles,
    runs,
)
from tests.support.builders import make_timestamp
from tests.support.compare import assert_same_rows, collect_records


@pytest.fixture
def draw():
    return random.Random(3)


def test_top_per_key_ranks_null_lowest(table):
    df = table(
        "key first second",
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("b", None, 1), ("b", None, 2)],
    )
    assert sorted(groups.top_per_key(df, ["key"], ["first", "second"]).collect()) == [
        ("a", 1, 2),
        ("b", None, 2),
    ]


def test_new_ids_are_unique_and_independent_of_partitioning(table):
    input_rows = [("hot", None)] * (3 * ids.BLOCK_ROWS + 5) + [
        (str(i), i) for i in range(3000)
    ] * 2
    df = table("key value", input_rows)

    rows_with_ids = sorted(ids.with_new_ids(df, "id", F.lit(100)).collect())

    assert (
        len({row.id for row in rows_with_ids}) == len(input_rows)
        and rows_with_ids[0].id >= 100
    )
    assert Counter(row[1:] for row in rows_with_ids) == Counter(input_rows)
    assert (
        len({row.id % ids.NUM_ID_BUCKETS for row in rows_with_ids if row.key == "hot"})
        == 4
    )
    assert (
        sorted(ids.with_new_ids(df.repartition(7), "id", F.lit(100)).collect())
        == rows_with_ids
    )


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_runs_are_independent_of_slice_count(table, draw, slices):
    events = [
        (
            draw.choice("hhhab"),
            make_timestamp(draw.randrange(40)),
            i,
            draw.choice(["x", "x", "x", "y", None]),
        )
        for i in range(200)
    ]
    expected = []
    for key, key_events in groupby(sorted(events), lambda event: event[0]):
        key_runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        for run_no, (run, next_run) in enumerate(pairwise([*key_runs, None]), 1):
            validity = dict(valid_from=run[0][1], valid_to=next_run and next_run[0][1])
            expected.append(
                dict(
                    key=key,
                    run_no=run_no,
                    value=run[0][3],
                    **validity,
                    row_count=len(run),
                )
            )

    result_df = runs.runs_of_equal_values(
        table("key time no value", events), "key", ["value"], "time", "no", slices
    )

    assert_same_rows(result_df, expected)


def test_next_event(table, draw):
    rows, events = (
        [
            (draw.choice(keys), make_timestamp(draw.randrange(200) / 8))
            for _ in range(90)
        ]
        for keys in ("hhhab", "hhhac")
    )
    expected = [
        dict(
            key=key,
            time=time,
            next=min(
                (ts for event_key, ts in events if event_key == key and ts >= time),
                default=None,
            ),
        )
        for key, time in rows
    ]
    assert_same_rows(
        as_of.with_next_event(
            table("key time", rows), table("key next", events), "key", "time", "next"
        ),
        expected,
    )


def test_exact_quantiles(table, draw):
    samples = {
        "dense": [draw.uniform(100, 101) for _ in range(3000)],
        "wide": [
            draw.choice([-1, 1]) * 10 ** draw.uniform(-9, 200) for _ in range(300)
        ],
        "ties": [float(draw.randrange(3)) for _ in range(100)],
        None: [4.0],
    }
    df = table(
        "key value",
        [(key, value) for key, values in samples.items() for value in [*values, None]],
    )
    probabilities = {"low": 0.0, "median": 0.5, "high": 0.95, "top": 1.0}
    expected = [
        dict(
            zip(
                probabilities,
                np.quantile(values, list(probabilities.values())).tolist(),
            ),
            key=key,
        )
        for key, values in samples.items()
    ]

    assert_same_rows(
        quantiles.exact_quantiles(df, ["key"], "value", probabilities), expected
    )


@pytest.mark.parametrize("method", ["hazen", "linear"])
def test_box_summary(table, method):
    totals = {"one": [5], "many": [-90, 10, 11, 12, 12, 15, 19, 300]}
    df = table(
        "box label total",
        [
            (box, str(value), value)
            for box, values in totals.items()
            for value in values
        ],
    )

    boxes = {
        row.box: row
        for row in quantiles.box_summary(df, "box", "label", "total", method).collect()
    }

    for name, box in boxes.items():
        quartiles = np.quantile(totals[name], [0.25, 0.5, 0.75], method=method)
        assert [box.q1, box.median, box.q3] == pytest.approx(quartiles)
    assert (boxes["many"][-3:], boxes["one"][-3:]) == (
        (10, 19, ["-90", "300"]),
        (5, 5, []),
    )


def test_bin_edges():
    assert histogram.bin_edges(0, 29.9, 30) == list(range(31))
    assert histogram.bin_edges(0, 30, 30) == list(range(0, 33, 2))
    assert histogram.bin_edges(-0.5, -0.5, 30) == [-1, 0]
    assert histogram.bin_edges(-120, 260, 5) == [-200, -100, 0, 100, 200, 300]


def test_connected_components_of_long_chain_star_and_pair(table):
    chain = [f"c{i:03}" for i in range(200)]
    star = [f"s{i}" for i in range(100)]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        ("p", "q"),
        ("q", "p"),
        ("alone", "alone"),
    ]

    labels = dict(graphs.connected_components(table("node neighbour", edges)).collect())

    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {frozenset(chain), frozenset(star), frozenset("pq")}


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 3), ("b", "a", 1), ("c", "a", 2), ("c", "d", 5), ("e", "f", 1)],
        [("hub", f"leaf{i}", i + 1) for i in range(20)],
    ],
    ids=["cycle", "dead ends"],
)
def test_page_rank_matches_closed_form_solution(table, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    scores = dict(graphs.page_rank(table("source target weight", edges)).collect())

    assert scores == pytest.approx(dict(zip(nodes, expected)), abs=1e-9)


def test_k_means_cluster_count_does_not_exceed_distinct_points(spark):
    profiles = [{"x": 1 / 3, "y": 2 / 3}] * 3 + [{"z": 1.0}]
    points_df = spark.createDataFrame(
        list(zip("abcd", profiles)), "name string, profile map<string, double>"
    )

    assignments = collect_records(
        kmeans.k_means(
            points_df.withColumn("weight", F.lit(1)), 5, "name", "weight"
        ).orderBy("name")
    )

    assert [row["cluster"] for row in assignments] == [0, 0, 0, 1]
    assert max(row["distance"] for row in assignments) < 1e-12


def test_ols_returns_none_for_collinear_predictors_or_too_few_rows(table):
    collinear_df = table(
        "y a b", [(float(i * i), i * 0.1, i * 0.3) for i in range(1, 9)]
    )
    shifted_df = collinear_df.withColumn("b", F.col("b") + 7)

    assert least_squares.fit_ordinary(collinear_df, "y", "ab") is None
    assert least_squares.fit_ordinary(shifted_df, "y", "ab") is not None
    assert least_squares.fit_ordinary(shifted_df, "y", "ab", intercept=True) is None
    assert (
        least_squares.fit_ordinary(
            shifted_df.withColumn("b", F.lit(0.1)), "y", "ab", intercept=True
        )
        is None
    )
    assert least_squares.fit_ordinary(shifted_df.limit(2), "y", "ab") is None


def test_huber_fit_is_robust_to_outliers_with_poor_initial_estimate(table, draw):
    points = [(draw.uniform(1, 9), draw.uniform(100, 900)) for _ in range(60)]
    df = table(
        "y a b",
        [
            (2 * a + 3 * b + (1e6 if i < 4 else draw.gauss(0, 0.1)), a, b)
            for i, (a, b) in enumerate(points)
        ],
    )

    fit = least_squares.fit_huber(
        df, least_squares.fit_ordinary(df, "y", "ab"), threshold=0.2
    )

    assert fit.coefficients == pytest.approx([2, 3], abs=0.02)
