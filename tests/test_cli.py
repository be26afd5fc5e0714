"""Tests for the command-line interface."""

from datetime import date

import pytest

from afterbell.cli import discover_jobs, main
from afterbell.sinks.history import STOCKS
from afterbell.sinks.store import TableStore


def test_every_job_is_listed_in_help_and_has_a_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_passes_options_to_job_and_prints_table_paths(
    spark, unruly_dir, tmp_path, capsys
):
    options = ["--state", str(tmp_path), "--universe-size", "3", "--lengths", "2", "9"]
    main(["backfill_stock_table", unruly_dir, *options])
    store = TableStore(spark, tmp_path)
    table = STOCKS.read(store)
    assert table.columns[-2:] == ["ma_2", "ma_9"]
    assert table.select("symbol").distinct().count() == 3
    assert store.folders(STOCKS.table)[0] in capsys.readouterr().out


def test_exports_report_as_of_earlier_date(spark, sample_dir, tmp_path):
    main(
        [
            "stock_returns",
            sample_dir,
            "--as-of",
            "2024-12-08",
            "--export",
            str(tmp_path),
        ]
    )
    trade_dates = (
        TableStore(spark, tmp_path)
        .read("stock_returns")
        .select("trade_date")
        .distinct()
    )
    assert trade_dates.collect() == [(date(2024, 12, 6),)]
