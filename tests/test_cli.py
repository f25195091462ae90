"""The command-line entry."""

from __future__ import annotations

import os

from threadhouse import cli


def test_list(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "score_density" in names and "active_subreddit" in names


def test_run_writes_parquet(spark, data_root, tmp_path):
    from threadhouse.session import CLUSTER_SETTINGS

    saved = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    out = str(tmp_path / "density")
    try:
        assert cli.main(["run", "score_density", os.path.join(data_root, "sf0.001"), out]) == 0
        assert spark.read.parquet(out).count() > 0
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_cluster_settings_keep_explicit_values(spark):
    from threadhouse.session import CLUSTER_SETTINGS, apply_cluster_settings

    saved = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    try:
        apply_cluster_settings(spark)
        assert spark.conf.get("spark.sql.shuffle.partitions") == saved["spark.sql.shuffle.partitions"]
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "512m"
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
