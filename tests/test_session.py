import sys

from stratus import __main__ as cli
from stratus.session import new_run_dir, shared_dir


def test_shared_dir_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/") + "/stratus/job-")


def test_command_line_runner_writes_a_job_result(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    monkeypatch.setattr(sys, "argv", ["stratus", "missing_data_check", sf0001, "--out", out])
    cli.main()
    row = spark.read.parquet(out).first()
    assert row.total_records >= row.valid_temperature > 0
