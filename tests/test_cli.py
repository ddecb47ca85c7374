"""End-to-end tests of the CLI commands, from input files to output tables."""

import pandas as pd
import pytest

from clumpwise.cli import main
from tests.support import brute_force
from tests.support.compare import assert_rows


@pytest.fixture
def song_files(data_root, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    lines = pd.read_parquet(data_root / "sf0.001" / "song_lines.parquet").sort_values(
        "line_id"
    )
    for file_name, file_lines in lines.dropna().groupby("file_name"):
        (csv_dir / file_name).write_text(
            "\n".join(file_lines.raw_line), encoding="utf-8"
        )
    return str(csv_dir)


def test_individual_steps_match_full_pipeline(spark, song_files, tmp_path):
    steps_dir = tmp_path / "steps"
    pipeline_dir = tmp_path / "whole"
    dbscan_args = ["--epsilon=2.5", "--min-pts=5"]
    main(["clean", song_files, str(steps_dir)])
    main(["prepare", f"{steps_dir}/clean_songs.parquet", str(steps_dir)])
    main(
        ["cluster-points", f"{steps_dir}/points.parquet", str(steps_dir), *dbscan_args]
    )
    main(["cluster-songs", song_files, str(pipeline_dir), "--fraction=1", *dbscan_args])

    ids, vectors = brute_force.valid_points(steps_dir)
    expected = list(zip(ids, *brute_force.dbscan(ids, vectors, 2.5, 5)))
    assert {role for _, _, role in expected} == {"core", "border", "noise"}
    for output_dir in (steps_dir, pipeline_dir):
        assignments_df = spark.read.parquet(f"{output_dir}/assignments.parquet")
        assert_rows(assignments_df.select("id", "cluster_id", "role"), expected)


def test_scaling_report_reads_timed_run_log(spark, song_files, tmp_path):
    main(
        [
            "timed-run",
            song_files,
            "--fraction=0.1",
            f"--log={tmp_path}/logs/sizeup_all.csv",
        ]
    )
    main(["scaling-report", f"{tmp_path}/logs", f"{tmp_path}/report"])
    curves_df = spark.read.parquet(f"{tmp_path}/report/scaling_curves.parquet")
    assert_rows(
        curves_df.select("log_name", "percentage", "ratio"), [("sizeup", 0.1, 1.0)]
    )


def test_rejects_zero_epsilon_before_writing_output(spark, data_root, tmp_path):
    points_path = f"{data_root}/sf0.001/points.parquet"
    with pytest.raises(ValueError, match="radius"):
        main(["cluster-points", points_path, str(tmp_path), "--epsilon=0"])
    assert not list(tmp_path.iterdir())
