import pytest

from lendhouse.cli import main
from lendhouse.model.tables import JOB_CATEGORIES
from tests.support.frames import collect_sorted_rows
from tests.support.small_bank import AS_OF, CLIENTS_MART_ROWS, NEXT_LOAD_TIME, NIGHT


def test_layers_can_be_run_separately_and_queried(
    spark, source_with, warehouse, tmp_path
):
    commands = [
        ["stage", "--source", source_with().folder, "--load-time", NIGHT.isoformat()],
        ["merge"],
        ["marts", "--as-of", AS_OF.isoformat()],
        [
            "sql",
            "SELECT * FROM dm.dm_clients_monthly",
            "--output",
            str(tmp_path / "result"),
        ],
    ]
    assert [
        main([*command, "--warehouse", warehouse.path]) for command in commands
    ] == [0, 0, 0, 0]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")))
        == CLIENTS_MART_ROWS
    )


def test_catch_up_merges_one_or_all_archived_batches(source_with, warehouse):
    source = source_with(
        stage_job_categories=[(1, "A", NIGHT), (1, "B", NEXT_LOAD_TIME)]
    )
    command = ["catch-up", "--source", source.folder, "--warehouse", warehouse.path]
    main([*command, "--batch", NIGHT.isoformat()])
    assert warehouse.detail(JOB_CATEGORIES).merged_loads() == [NIGHT]
    main(command)
    assert warehouse.detail(JOB_CATEGORIES).merged_loads() == [NIGHT, NEXT_LOAD_TIME]


def test_catch_up_merges_all_batches_for_date_and_rejects_unknown_batch(
    source_with, warehouse
):
    later_load_time = NIGHT.replace(hour=23)
    source = source_with(
        stage_job_categories=[
            (1, "A", NIGHT),
            (1, "B", later_load_time),
            (1, "C", NEXT_LOAD_TIME),
        ]
    )
    command = ["catch-up", "--source", source.folder, "--warehouse", warehouse.path]
    assert [
        main([*command, option, "2025-02-20"])
        for option in ("--batch", "--date", "--date")
    ] == [1, 0, 0]
    assert warehouse.detail(JOB_CATEGORIES).merged_loads() == [NIGHT, later_load_time]


def test_nightly_load_exits_with_error_when_source_not_ready(
    source_with, warehouse, caplog
):
    source = source_with(data_load_status=[("Loans", NIGHT, "FAILED", 0)])
    assert (
        main(
            [
                "night",
                "--source",
                source.folder,
                "--warehouse",
                warehouse.path,
                "--load-time",
                str(NIGHT),
            ]
        )
        == 1
    )
    assert "not ready on 2025-02-20: Loans" in caplog.text


def test_report_command_prints_named_report(source_with, capsys):
    assert main(["report", "product_funnel", "--data", source_with().folder]) == 0
    assert "Express" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "dm_loans_monthly" in capsys.readouterr().out
