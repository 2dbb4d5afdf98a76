"""End-to-end tests for the CLI, from setup to export."""

import json

import pytest

from tickerloom import cli


@pytest.fixture
def run(spark, data_root, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path_args = [
        "--landing",
        str(data_root / "sf0.001"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]

    def run_command(*args) -> str:
        cli.main([*path_args, "--run-date", "2025-11-04", *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_warehouse_setup_import_update_and_query(spark, run, data_root, tmp_path):
    assert "daily_price_history" in run("setup")
    run("import", data_root / "sf0.001")
    counts = json.loads(run("run", "apply_polls"))
    assert counts["inserted"] >= counts["updated_tickers"] > 0
    assert "2025-11-04" in run("sql", "SELECT max(date) FROM raw.daily_price_history")
    assert "cash_indirect" in run("status")
    run(
        "sql",
        "INSERT INTO raw.ic_quarter (ticker, year, quarter) VALUES ('NOBODY', 2024, 1)",
    )
    assert json.loads(run("run", "review_sql_inserts")) == {"quarantined_rows": 1}

    ticker = spark.table("raw.daily_price_history").first().ticker
    run("query", "latest_prices", "--ticker", ticker, "--output", tmp_path / "latest")
    assert {
        row.ticker for row in spark.read.parquet(str(tmp_path / "latest")).collect()
    } == {ticker}


def test_ask_command_queries_stored_documents(spark, run, tmp_path):
    run("run", "store_price_documents")
    filter_args = ["--where", "totalVolume", ">=", "5e4", "--where", "date"]
    run("ask", "prices", "totalVolume", *filter_args, "--output", tmp_path / "a")
    assert (
        spark.read.parquet(str(tmp_path / "a"))
        .selectExpr("min(number_value)")
        .first()[0]
        >= 50_000
    )


def test_publish_requires_jdbc_url(run):
    with pytest.raises(SystemExit, match="jdbc.url"):
        run("publish")


@pytest.mark.parametrize("command", ["run", "query", "stream", "learn"])
def test_help_describes_available_choices(run, capsys, command):
    with pytest.raises(SystemExit):
        run(command, "--help")
    assert "one of those below" in capsys.readouterr().out
