import pytest

from comeback.cli import build_parser, find_jobs, main
from comeback.plans.labels import retention_horizons
from tests.support import rows


def test_runs_job_with_cli_options(spark, tmp_path, small_data):
    main(
        [
            "retention_horizons",
            "--data-dir",
            small_data,
            "--horizons",
            "1",
            "5",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == rows(
        retention_horizons(spark, small_data, [1, 5])
    )


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in find_jobs())


def test_error_lists_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        main(["merge_labels", "--data-dir", "somewhere"])
    assert "--output-dir, --run-id" in capsys.readouterr().err
