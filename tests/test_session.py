"""Session helpers keep cluster settings and put scratch output under the checkpoint folder."""

from __future__ import annotations

from rillet.session import build_session, materialize, new_run_dir, scratch_root


def test_scratch_folders_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert scratch_root(spark) == root.rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/")


def test_build_session_keeps_existing_settings(spark):
    from rillet.session import DEFAULT_CONF
    before = {k: spark.conf.get(k, None) for k in DEFAULT_CONF}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        same = build_session()
        assert same.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false"
        assert same.conf.get("spark.sql.adaptive.enabled") == "true"
    finally:
        for k, v in before.items():
            if spark.conf.get(k, None) == v:
                continue
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_materialize_round_trips(spark):
    df = spark.range(5).withColumnRenamed("id", "n")
    assert sorted(r.n for r in materialize(df, "test-materialize").collect()) == [0, 1, 2, 3, 4]
