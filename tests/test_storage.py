"""Test input tables, versioned outputs, keyed tables and the shared folder."""

import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from crashgauge.schema import TABLE_SCHEMAS, SchemaError
from crashgauge.session import (
    settings,
    get_shared_folder,
    create_small_dataframe,
    run_concurrently,
)
from crashgauge.sources import keyed_table
from crashgauge.sources.folders import (
    new_version,
    read_text,
    resolve,
    create_scratch_folder,
    write_text,
)
from crashgauge.sources.keyed_table import KeyedTable
from crashgauge.sources.tables import read_table
from tests.comparing import assert_rows
from tests.invented import make_accident, make_dataframe


def test_read_table_casts_bigint_and_timestamp_ntz_to_declared_schema(spark, tmp_path):
    column_overrides = {
        "severity": F.lit(3).cast("bigint"),
        "received_at": F.expr("timestamp_ntz '2021-03-14 02:30:00.25'"),
    }
    make_dataframe(spark, "accidents", [make_accident(1)]).withColumns(
        column_overrides | {"more": F.lit(0)}
    ).write.parquet(f"{tmp_path}/t")
    df = read_table(spark, f"{tmp_path}/t", "accidents")
    assert dict(df.dtypes) == TABLE_SCHEMAS["accidents"]
    assert_rows(
        df.select(*column_overrides), [(3, datetime(2021, 3, 14, 2, 30, 0, 250_000))]
    )


def test_read_table_rejects_schema_mismatch(spark, small_dir):
    with pytest.raises(SchemaError, match="severity is absent"):
        read_table(spark, f"{small_dir}/new_accidents.parquet", "accidents")


def test_only_committed_version_becomes_current_and_previous_versions_are_retained(
    spark, tmp_path
):
    def publish(text, fail=False):
        with new_version(spark, str(tmp_path)) as folder:
            write_text(spark, f"{folder}/note", text)
            if fail:
                raise InterruptedError
        return folder

    with pytest.raises(FileNotFoundError):
        resolve(spark, f"{tmp_path}/@current/note")
    first_version_path = publish("first")
    with pytest.raises(InterruptedError):
        publish("half", fail=True)
    assert read_text(spark, resolve(spark, f"{tmp_path}/@current/note")) == "first"
    publish("sécond")
    assert read_text(spark, resolve(spark, f"{tmp_path}/@current/note")) == "sécond"
    assert read_text(spark, f"{first_version_path}/note") == "first"


@pytest.mark.parametrize(
    ("rewrite_share", "snapshots", "folders_read"), [(0, 3, 2), (100, 1, 3)]
)
def test_keyed_table_upserts_are_idempotent_and_survive_compaction(
    spark, tmp_path, monkeypatch, rewrite_share, snapshots, folders_read
):
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", rewrite_share)
    schema = StructType.fromDDL("key int, value string")
    table = KeyedTable(spark, f"{tmp_path}/it's here", schema, ["key"], compact_after=2)
    assert table.read().isEmpty()
    expected = dict.fromkeys(range(-20, 2), "start")
    table.create(create_small_dataframe(spark, expected.items(), table.schema))

    for batch_id, batch in enumerate(
        [{1: "a", 2: "a"}, {2: None, 3: "b"}, {}, {1: "d"}, {3: "e"}], start=1
    ):
        assert table.next_batch() == batch_id
        for _ in range(2):
            table.upsert(
                create_small_dataframe(spark, batch.items(), table.schema), batch_id
            )
        assert_rows(table.read(before=batch_id), list(expected.items()))
        expected |= batch
    assert_rows(table.read(), list(expected.items()))
    keys_df = create_small_dataframe(spark, [(-7,), (2,), (3,), (9,)], "key int")
    assert_rows(table.read(keys=keys_df), [(-7, "start"), (2, None), (3, "e")])
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) == folders_read
    )
    assert len(list(tmp_path.glob("*/snapshots/*/rows"))) == snapshots


@pytest.mark.parametrize(
    "named", [True, False], ids=["named folder", "temporary folder"]
)
def test_checkpoints_and_scratch_tables_are_deleted_on_application_exit(
    tmp_path, named
):
    script = f"""
from pyspark.sql import SparkSession
from crashgauge.session import checkpoint
from crashgauge.sources.tables import scratch_table
options = {{"spark.ui.enabled": "false"}} | {({"spark.checkpoint.dir": str(tmp_path)} if named else {})}
spark = SparkSession.builder.master("local[1]").config(map=options).getOrCreate()
assert scratch_table(checkpoint(spark.range(5))).count() == 5
"""
    (tmp_path / "not ours").write_text("stays")
    env = os.environ | {"TMPDIR": str(tmp_path)}
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=repo_root,
        env=env,
        check=True,
        capture_output=True,
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["not ours"]


def test_scratch_folders_are_created_under_configured_shared_folder(spark):
    assert create_scratch_folder(spark, "test").startswith(get_shared_folder(spark))


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_configured_shared_folder():
    assert (
        get_shared_folder(make_session("yarn", "/shared/checkpoints"))
        == "/shared/checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", None))


def test_local_session_defaults_to_temporary_shared_folder():
    assert Path(get_shared_folder(make_session("local[2]", None))).is_dir()


def test_settings_are_restored_after_an_error(spark):
    conf_overrides = {"spark.sql.shuffle.partitions": "3", "crashgauge.test": "on"}
    with pytest.raises(InterruptedError), settings(spark, conf_overrides):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in conf_overrides] == ["8", None]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
