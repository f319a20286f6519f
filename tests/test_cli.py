"""The command-line runner lists exactly the registered job functions."""

from __future__ import annotations

from civic_metrics.__main__ import job_names


def test_job_names():
    names = job_names()
    assert "kpi_days_to_first_inspection" in names and "stream_initial_hearings" in names
    assert "read_table" not in names and "window" not in names
    assert len(names) == 79


def test_runner_saves_a_job_result(data_dir, tmp_path):
    import os
    import subprocess
    import sys

    import pyarrow.parquet as pq

    target = tmp_path / "saved"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(
        [sys.executable, "-m", "civic_metrics", "kpi_units_demolished",
         os.path.join(data_dir, "sf0.001"), "--master", "local[2]",
         "--output-dir", str(tmp_path / "out"), "--save", str(target)],
        check=True, cwd=repo, capture_output=True, timeout=600)
    table = pq.read_table(str(target))
    assert table.column_names == ["yearqtr", "value", "kpi_name"] and table.num_rows > 0
