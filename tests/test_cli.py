import json
import os
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.cli import build_parser, main
from tallyhouse.jobs import JOBS
from tests.support.tables import assert_rows_equal


@pytest.mark.parametrize("name", JOBS)
def test_job_help_includes_docstring_summary(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert JOBS[name].__doc__.splitlines()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, small_source, tmp_path):
    tariff_path = tmp_path / "tariff.json"
    output_path = str(tmp_path / "income")
    tariff_path.write_text(
        json.dumps([{"modes": ["Web"], "price": 0.35, "first_year": 2022}])
    )
    main(
        [
            "income_by_viewer_county",
            small_source,
            "--years",
            "2022",
            "--tariff",
            str(tariff_path),
            "--output",
            output_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_path), [("Galway", 2022, "Web", Decimal("0.35"))]
    )


def test_streaming_job_runs_to_completion_and_prints_result(
    spark, small_source, store_dir, capsys
):
    main(
        [
            "stream_leaderboard",
            small_source,
            "--store-dir",
            store_dir,
            "--places",
            "1",
            "--batch-bytes",
            "1000",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Ann" in stdout and "Bo" not in stdout


def test_workers_import_package_from_any_working_directory(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(tallyhouse.__file__).parents[1])!r})
from tallyhouse.operators.claims import refused_claimants
from tallyhouse.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
chain = spark.range(4).selectExpr("id", "explode(array(id, id + 1)) key")
assert sorted(refused_claimants(chain, "id", ["key"]).collect()) == [(1,), (3,)]
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
    )
