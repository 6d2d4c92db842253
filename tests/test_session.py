"""Jobs keep their own files below the session's checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from citylayers.session import checkpoint_root, cut_lineage, new_work_dir


def test_work_dirs_live_below_the_checkpoint_folder_and_are_fresh(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a.startswith(root + "/citylayers/job-") and b.startswith(root + "/citylayers/job-") and a != b


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark, capsys):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").filter("id % 3 = 0")
    cut = cut_lineage(df)
    assert sorted(cut.collect()) == sorted(df.collect())
    capsys.readouterr()
    cut.explain()
    assert "Filter" not in capsys.readouterr().out
