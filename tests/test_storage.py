"""Tests for table storage across reruns, session restarts, failures and interruptions."""

import logging
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmetrics import Warehouse
from starmetrics.scratch import LOCAL_WORK_DIR_ENV_VAR, materialize, get_scratch_dir
from starmetrics.sources.warehouse import BuildError
from tests.helpers import assert_rows, frame, simulate_restart

SCHEMA = "k int, day date, n bigint"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_store_overwrites_all_partitions_even_after_restart(spark, target, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    target.store("t", frame(spark, "v int, p int", [(1, 1), (2, 2)]), ["p"])
    assert_rows(
        target.store("t", frame(spark, "v int, p int", [(3, 2), (4, 4)]), ["p"]),
        [(3, 2), (4, 4)],
    )
    assert_rows(
        simulate_restart(target).store(
            "t", frame(spark, "v int, p int", [(5, 5)]), ["p"]
        ),
        [(5, 5)],
    )
    assert_rows(spark.read.parquet(str(target.path("t"))), [(5, 5)])


def test_warehouse_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "fact_sales.parquet").write_text("somebody else's")
    with pytest.raises(ValueError, match="holds other files"):
        Warehouse(spark, "intruder", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["fact_sales.parquet"]


def test_store_does_not_overwrite_same_name_table_in_another_location(
    spark, target, tmp_path
):
    target.store("t", spark.range(3))
    with pytest.raises(ValueError, match="already exists outside"):
        Warehouse(spark, target.namespace, str(tmp_path / "elsewhere")).store(
            "t", spark.range(1)
        )
    assert target["t"].count() == 3


@pytest.mark.parametrize("name", ["../outside", "", "a b", "_hidden"])
def test_store_rejects_path_traversal_and_invalid_table_names(spark, target, name):
    with pytest.raises(ValueError):
        target.store(name, spark.range(1))


def test_build_reports_every_table_status_and_skips_stages_after_failure(
    spark, target, caplog
):
    valid_df = spark.range(3)
    failing_df = spark.range(3).selectExpr("int(raise_error('on purpose')) AS id")
    with caplog.at_level(logging.INFO, "starmetrics"), pytest.raises(
        BuildError
    ) as exc_info:
        target.build({"a": valid_df, "b": failing_df}, {"c": valid_df})
    statuses = [(outcome.table, outcome.status) for outcome in exc_info.value.outcomes]
    assert statuses == [("a", "stored"), ("b", "failed"), ("c", "skipped")]
    assert all(
        f"{target.namespace}.{table} {status}" in caplog.messages
        for table, status in statuses
    )
    assert not target.path("c").exists()


def test_materialize_writes_to_scratch_dir(spark):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    assert all(
        str(scratch_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_cleans_up_shuffles_and_preserves_spark_conf(spark):
    def get_shuffle_ids():
        shuffle_statuses = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .mapOutputTracker()
            .shuffleStatuses()
        )
        return set(shuffle_statuses.keySet().mkString(" ").split())

    initial_shuffle_ids = get_shuffle_ids()
    initial_conf = spark.conf.getAll
    materialized_df = materialize(spark.range(100).repartition(3))
    assert (
        get_shuffle_ids() <= initial_shuffle_ids and spark.conf.getAll == initial_conf
    )
    assert materialized_df.count() == 100


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_scratch_dir_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_dir(configured_session) == "hdfs:///shared/starmetrics-app"


def test_local_scratch_dir_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    context = SimpleNamespace(
        master="local[2]", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/catalog"}
    )
    monkeypatch.delenv(LOCAL_WORK_DIR_ENV_VAR, raising=False)
    assert get_scratch_dir(session) == "/catalog/starmetrics-app"
    monkeypatch.setenv(LOCAL_WORK_DIR_ENV_VAR, "/chosen")
    assert get_scratch_dir(session) == "/chosen/starmetrics-app"
