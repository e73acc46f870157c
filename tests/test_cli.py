"""End-to-end tests for the command-line interface."""

from tacitrec.cli import main
from tacitrec.sources.versions import read_latest_version


def run(command_line):
    main(command_line.split())


def test_load_test_runs_without_input_data(spark, folder, capsys):
    run(
        f"load-test --size 30 20 2 --model-folder {folder} --epochs 1 --batch-size 50 --factors 2 --layers 4,2"
    )
    assert "exp_per_second" in capsys.readouterr().out


def test_runs_query_by_name(spark, small_data_dir, folder):
    run(f"query events.app_event_preview --data-dir {small_data_dir} --output {folder}")
    assert "tickets" in [
        row["app_name"] for row in read_latest_version(spark, folder).collect()
    ]
