"""Job folders live under the session's checkpoint folder and follow the input files."""

from __future__ import annotations

import os

from carelens.workspace import commit_time, committed, output_dir, shared_root, state_dir, stored_bytes


def test_folders_follow_input_files(spark, scratch):
    tables = os.path.join(scratch, "tables")
    folder = os.path.join(tables, "provider_services.parquet", "data_year=2020")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.parquet"), "w") as fh:
        fh.write("x")
    first = output_dir(spark, "job", tables, "out")
    assert first.startswith(shared_root(spark))
    assert output_dir(spark, "job", tables, "out") == first
    assert output_dir(spark, "other", tables, "out") != first
    state = state_dir(spark, "job", tables)
    with open(os.path.join(folder, "b.parquet"), "w") as fh:
        fh.write("yy")
    assert output_dir(spark, "job", tables, "out") != first
    assert state_dir(spark, "job", tables) == state


def test_commit_markers(spark, scratch):
    path = os.path.join(scratch, "t")
    assert not committed(spark, path) and commit_time(spark, path) is None
    spark.range(10).write.parquet(path)
    assert committed(spark, path) and commit_time(spark, path) > 0
    assert stored_bytes(spark, path) > 0
