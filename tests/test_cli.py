"""End-to-end CLI tests, from store creation to reporting."""

import pytest

from larderwatch import cli
from tests.support.builders import (
    make_download_row,
    make_listing_page_row,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*arguments, status=0):
        assert cli.main([str(argument) for argument in arguments]) == status
        return "".join(capsys.readouterr())

    return run


def test_store_lifecycle_end_to_end(run, spark, store, tmp_path):
    tables = dict(
        listing_pages=[make_listing_page_row(1, "1/2/2021", ["AA"])],
        alert_documents=[make_download_row(1, "AA")],
    )
    landing_dir = write_tables(tmp_path / "landing", **tables)

    run("create", store.location)
    assert "inserted" in run(
        "load-between", store.location, landing_dir, "2021-01-01", "2021-03-01"
    )
    run("facts", store.location)
    run(
        "dashboard",
        store.location,
        store.location,
        "--dimension",
        "reported_by",
        "--years",
        2020,
        2021,
    )
    assert "Arland" in run("show", store.location, "panel_country")
    run(
        "stream",
        "fetch-health",
        store.location,
        nested_landing_dir(spark, landing_dir, tmp_path),
    )
    assert store.snapshot().count("fetch_health") == 1
    run("query", "store_status", store.location, "--save", tmp_path / "status")
    assert spark.read.parquet(str(tmp_path / "status")).first().max_reference == "AA"
    assert "Arland" in run(
        "drilldown", store.location, "--dimension", "reported_by", "--years", 2020, 2021
    )
    assert "prune staging" in run("prune", store.location)
    assert "repair" in run("repair", store.location)
    assert "only_old" in run(
        "reconcile", tmp_path / "comparison", store.location, landing_dir
    )
    assert "tables/notifications/" in run("clear", store.location)
    assert "clear tables: all" in run("history", store.location)
    assert "no table 'notifications'" in run(
        "show", store.location, "notifications", status=1
    )


def nested_landing_dir(spark, landing_dir, tmp_path):
    spark.read.parquet(f"{landing_dir}/alert_documents.parquet").write.parquet(
        f"{tmp_path}/feed/alert_documents.parquet"
    )
    return tmp_path / "feed"


def test_strict_publish_reports_error_on_conflicting_versions(run, store, awkward_dir):
    run(
        "import",
        store.location,
        awkward_dir,
        "--link",
        "--tables",
        "staged_notifications",
    )
    assert "conflicting versions" in run(
        "publish", store.location, "--strict", status=1
    )


def test_query_writes_tables_to_output_store(run, store, awkward_dir):
    run("query", "document_quarantine", awkward_dir, "--output", store.location)
    assert store.snapshot().count("rejected_documents") > 0
    assert "--save" in run(
        "query", "store_status", awkward_dir, "--output", store.location, status=1
    )


def test_regression_prints_summary(run, store, awkward_dir):
    output = run("regression", store.location, awkward_dir)
    assert all(
        word in output
        for word in ("perc_smoke", "std_error", "durbin_watson", "f_p_value")
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["load-between", "s", "l", "1/1/2021", "2021-02-01"],
        ["clear", "s", "--action", "wipe"],
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
