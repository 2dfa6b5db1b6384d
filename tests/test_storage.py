import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import make_dataframe, to_sorted_tuples
from touchledger.storage import folders
from touchledger.storage.tables import AppendTable, KeyedTable

SCHEMA = "key string, value int"


def test_upserts_overwrite_by_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_loads=2)
    assert to_sorted_tuples(table.read()) == []
    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), (None, 2)],
        [("b", None)],
        [("c", 4)],
    ):
        table.upsert(make_dataframe(spark, SCHEMA, rows))
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert to_sorted_tuples(reopened.read()) == [
        (None, 2),
        ("a", 2),
        ("b", None),
        ("c", 4),
    ]
    assert to_sorted_tuples(
        reopened.read(
            matching=make_dataframe(spark, "key string", [("a",), ("a",), ("z",)])
        )
    ) == [("a", 2)]
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_dataframe(spark, SCHEMA, [("1", 1)]))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(9).selectExpr(
                "id as key", "if(id = 8, raise_error('stop'), 0) as value"
            ),
            "broken",
        )
    assert to_sorted_tuples(table.read()) == [("1", 1)] and not table.has_load("broken")


def test_load_lookup_matches_exact_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for i, load_name in enumerate(["batch-1", "1", "2024/01 a", "1"]):
        table.append(spark.range(i, i + 1), load_name, note=i)
    assert to_sorted_tuples(table.read("1")) == [(1,), (3,)]
    assert [load.notes for load in table.loads("2024/01 a")] == [{"note": 2}]
    table.compact(lambda df: df.distinct(), max_loads=3)
    assert (len(table.loads()), table.read().count(), table.read("1").count()) == (
        1,
        4,
        2,
    )


def test_opening_table_avoids_full_commit_log_scan(spark, tmp_path, monkeypatch):
    AppendTable(spark, str(tmp_path)).append(spark.range(3), "first")
    first_commit = json.loads((tmp_path / "_versions" / f"{0:012d}.json").read_text())
    for version in range(1, 10_000):
        compaction = first_commit | {"name": "_compaction", "version": version}
        (tmp_path / "_versions" / f"{version:012d}.json").write_text(
            json.dumps(compaction)
        )
    accessed_paths = []
    original_locate = folders._locate
    monkeypatch.setattr(
        folders,
        "_locate",
        lambda session, path: accessed_paths.append(path)
        or original_locate(session, path),
    )
    table = AppendTable(spark, str(tmp_path))
    assert (table.next_version(), table.read().count(), len(table.loads("first"))) == (
        10_000,
        3,
        1,
    )
    assert len(accessed_paths) < 60 and f"{tmp_path}/_versions" not in accessed_paths


def test_compaction_skips_large_old_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), lookup_key="id")
    for i in range(7):
        table.append(spark.range(i, i + 1))
        table.compact(lambda df: df, max_loads=4 if i < 5 else 2)
    assert [(load.first_version, load.version) for load in table.loads()] == [
        (0, 5),
        (6, 8),
    ]
    assert to_sorted_tuples(table.matching(spark.range(4, 2000))) == [(4,), (5,), (6,)]


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "summary.json")
    folders.write_json_atomically(spark, path, {"é": 1})
    with pytest.raises(FileExistsError):
        folders.write_json_atomically(spark, path, {})
    assert folders.read_json(spark, path) == {"é": 1}


def test_checkpoints_use_configured_directory(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert folders.checkpointed(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert folders.generate_folder_path(spark, "run").startswith(
        f"file:{tmp_path}/run-"
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
