"""End-to-end CLI tests, from recorded API responses to reports."""

from dataclasses import replace

from quotemill.cli import main
from tests.samples import poll, write_tables


def test_end_to_end_from_recording_to_reports_and_analyses(spark, tmp_path, capsys):
    def run_cli(command, *extra_args):
        assert main([*command.format(tmp_path).split(), *extra_args]) == 0
        return capsys.readouterr().out

    coin = {"id": "a", "name": "Alpha", "market_cap_rank": 1, "tags": ["x"]}
    responses = [
        *poll(1, [coin | {"current_price": 4}], "a"),
        *poll(2, [coin | {"current_price": 3}], "a"),
        poll(3)[0],
    ]
    write_tables(tmp_path / "given", api_responses=responses)

    run_cli(
        "record --landing {0}/given/api_responses.parquet --recording {0}/recording"
    )
    run_cli("replay --recording {0}/recording --landing {0}/landing")
    path_args = "--landing {0}/landing --warehouse {0}/warehouse"
    assert "missing" in run_cli(f"validate {path_args}")
    assert "merge" in run_cli(f"load {path_args}")
    assert "total_coins" in run_cli(f"refresh {path_args}")
    assert "market_data__tags" in run_cli(f"flatten {path_args}")
    assert "Alpha" in run_cli("report --tables {0}/warehouse")
    query = "SELECT market_tier FROM crypto_market_summary"
    assert "Top 10" in run_cli("sql --tables {0}/warehouse", query)
    query = "SELECT value, explode(sequence(1, 50)) FROM crypto_flat.market_data__tags"
    run_cli("sql --tables {0}/warehouse --output {0}/tags --format csv", query)
    assert (
        spark.read.csv(f"{tmp_path}/tags", header=True).filter("value = 'x'").count()
        == 100
    )
    assert run_cli("superseded --warehouse {0}/warehouse") == ""
    write_tables(tmp_path / "later", api_responses=poll(4, [coin | {"score": 1}]))
    run_cli(
        "load --landing {0}/later/api_responses.parquet --warehouse {0}/warehouse --output {0}/new"
    )
    assert spark.read.parquet(f"{tmp_path}/new").filter("load_id = 4").count() == 3
    superseded_paths = run_cli("superseded --warehouse {0}/warehouse").split()
    assert ["market_data__tags" in path for path in superseded_paths] == [
        False,
        False,
        True,
        True,
    ]

    run_cli(f"extract {path_args}")
    run_cli("run max_drawdown --tables {0}/warehouse --output {0}/falls")
    assert spark.read.parquet(f"{tmp_path}/falls").first().drawdown_pct == 25
    assert "Top 10" in run_cli(
        "stream market_state --tables {0}/warehouse --state {0}/state --once"
    )


def test_report_skips_views_that_depend_on_missing_table(spark, tmp_path, capsys):
    coin = {"id": "a", "name": "Alpha", "market_cap_rank": 1, "current_price": 1}
    write_tables(tmp_path, market_data=[coin])
    (tmp_path / "global_stats.parquet").unlink()
    assert main(["report", "--tables", str(tmp_path)]) == 0
    output = capsys.readouterr().out
    assert [output.count(f"|{status}") for status in ("ok", "empty", "error")] == [
        3,
        1,
        1,
    ]
    assert "Alpha" in output


def test_failed_refresh_exits_with_error_and_writes_nothing(spark, tmp_path):
    command = f"refresh --landing {tmp_path}/absent --warehouse {tmp_path}/warehouse"
    assert main(command.split()) == 1
    assert not list(tmp_path.iterdir())


def test_poll_records_failed_requests_and_exits_with_error(spark, tmp_path):
    command = (
        f"poll --service {tmp_path.as_uri()}/absent --landing {tmp_path}/landing --once"
    )
    assert main([*command.split(), "--retries", "1", "--pause", "0"]) == 1
    assert (
        spark.read.parquet(f"{tmp_path}/landing").filter("http_status IS NULL").count()
        == 3
    )
