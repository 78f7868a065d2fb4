"""Written tables stay readable through failures and never lose what they did not write."""

from collections import Counter
from functools import reduce
from operator import or_
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, lit

from quotemill import runtime
from quotemill.operators.skew import KeySet
from quotemill.sinks import keyed, tables
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.tables import AppendTable, ProcessedKeyLog, SnapshotTable


def ids(rows):
    return sorted(row.id for row in rows.collect())


def test_a_failed_write_leaves_the_previous_version_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).filter("id < 90 OR raise_error('disk full') IS NULL")
        )
    assert ids(SnapshotTable(spark, str(tmp_path), "id bigint").read()) == [0, 1, 2]


def test_a_table_can_be_replaced_from_itself_while_it_is_read(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    reader = table.read()
    for _ in range(6):
        table.replace(table.read().selectExpr("id + 10 AS id"))
    assert ids(reader) == [0, 1]
    reopened = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert ids(spark.read.parquet(*reopened.locations)) == [60, 61]


def test_of_two_overlapping_writers_the_later_one_fails(spark, tmp_path):
    rival = SnapshotTable(spark, str(tmp_path), "id bigint")

    class Overtaken(SnapshotTable):
        def _write(self, rows):
            rival.replace(spark.range(1))
            return super()._write(rows)

    with pytest.raises(FileExistsError):
        Overtaken(spark, str(tmp_path), "id bigint").replace(spark.range(5))
    assert ids(rival.read()) == [0]


def test_a_run_removes_only_the_old_versions_that_it_wrote_itself(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    earlier_run = SnapshotTable(spark, str(tmp_path), "id bigint")
    earlier_run.replace(spark.range(1))
    locations = earlier_run.locations
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for size in range(2, 6):
        table.replace(spark.range(size))
        locations += table.locations
    assert set(table.superseded()) == {locations[0], locations[-2]}


def test_a_revision_rewrites_only_its_partitions_and_can_empty_one(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    first = spark.range(0, 30, 5)
    tens = expr("id div 10")
    table.revise(first, tens, [0, 1, 2])
    untouched = table.read([0]).inputFiles()
    table.revise(spark.range(30).filter("id IN (21, 22, 25)"), tens, [1, 2])
    assert ids(table.read()) == [0, 5, 21, 22, 25]
    assert table.partitions() == [0, 2]
    assert table.read([0]).inputFiles() == untouched
    with pytest.raises(ValueError, match="not named"):
        table.revise(first, tens, [2])
    assert ids(table.read()) == [0, 5, 21, 22, 25]


def test_all_folders_of_an_extended_table_are_found_by_path_and_by_sql(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.extend(spark.range(2))
    table.extend(spark.range(2, 3).withColumn("new", lit("x")))
    assert ids(spark.read.parquet(*table.locations)) == [0, 1, 2]
    assert sorted(spark.sql(table.as_sql()).collect()) == [
        (0, None),
        (1, None),
        (2, "x"),
    ]


@pytest.mark.parametrize("partition", [None, "half"])
def test_a_keyed_table_reads_the_same_before_and_after_its_changes_are_folded(
    spark, tmp_path, partition, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SETS", 4)
    schema = "id bigint, value string, half bigint"
    state = {}

    def update(values, withdrawn=()):
        table = KeyedTable(spark, str(tmp_path / "table"), schema, ["id"], partition)
        rows = [(key, value, (key or 0) % 2) for key, value in values.items()]
        named = reduce(
            or_, (col("id").eqNullSafe(key) for key in (*values, *withdrawn))
        )
        table.update(
            table.read().filter(named),
            runtime.create_small_dataframe(spark, rows, schema),
        )
        state.update(values)
        for key in withdrawn:
            del state[key]
        readers = (
            [table.read()] if partition else [table.read(), spark.sql(table.as_sql())]
        )
        for reader in readers:
            assert Counter(row[:2] for row in reader.collect()) == Counter(
                state.items()
            )
        return {Path(file).parent for file in table.read().inputFiles()}

    first = update(dict.fromkeys(range(40), "old"))
    assert update({2: "old"}) == first
    assert len(update({2: None, None: "nameless"}, withdrawn=[4]) - first) == 1
    assert len(update({4: "back", None: "renamed"}, withdrawn=[2]) - first) == 2
    assert update({}, withdrawn=[None]) > first
    folded = update({6: "new"})
    assert (len(folded), len(folded & first)) == ((2, 1) if partition else (1, 0))
    assert len(update({6: "newer"}) - folded) == 1
    assert not update(dict.fromkeys(range(30), "many")) & folded


def test_a_ledger_lets_late_keys_through_and_skips_files_of_finished_ones(
    spark, tmp_path, capsys
):
    spark.range(10).write.parquet(f"{tmp_path}/input")
    rows = spark.read.parquet(f"{tmp_path}/input")
    ledger = ProcessedKeyLog(spark, f"{tmp_path}/done", "id long")
    ledger.note(ledger.pending(rows).filter("id NOT IN (2, 5)"))
    assert ids(ledger.pending(rows)) == [2, 5]
    ledger.pending(rows).explain("formatted")
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,5)" in capsys.readouterr().out


def test_a_large_key_set_widens_to_its_range_at_any_extreme(spark, tiny_tasks):
    rows = spark.range(-(2**63), -(2**63) + 100)
    widened = KeySet(rows.filter(f"id % 2 = 0 AND id < {-(2**63) + 61}"), "id").or_all()
    assert (widened.within(rows).count(), widened.outside(rows).count()) == (61, 39)


@pytest.mark.parametrize("partition", [None, "tens"])
def test_appending_again_adds_only_what_is_missing(spark, tmp_path, partition):
    table = AppendTable(
        spark, str(tmp_path / "log"), "id bigint, tens bigint", partition
    )
    rows = spark.range(25).withColumn("tens", expr("id div 10"))
    table.append_new(rows.filter("id % 2 = 0 AND id < 15"), ["id"])
    table.append_new(rows, ["id"])
    files = sorted(table.read().inputFiles())
    table.append_new(rows, ["id"])
    assert ids(table.read()) == list(range(25))
    assert sorted(table.read().inputFiles()) == files


def test_the_unfinished_output_of_a_killed_append_never_joins_the_table(
    spark, tmp_path
):
    # This is where a task's file waits for its job's commit; the leftover is made up for the test.
    leftover = tmp_path / "_temporary" / "0" / "task_202403010000_0001_m_000000"
    spark.range(3).write.parquet(str(leftover))
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append_new(spark.range(3), ["id"])
    assert ids(table.read()) == [0, 1, 2]


def test_intermediate_results_go_to_the_shared_folder(spark):
    shared = Path(runtime.get_shared_dir(spark).removeprefix("file:"))
    checkpoints = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(checkpoints.iterdir())
    kept = runtime.materialize(spark.range(3))
    assert checkpoints.is_relative_to(shared) and set(checkpoints.iterdir()) - before
    with runtime.staged(kept) as rows:
        file = Path(rows.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(shared) and ids(rows) == [0, 1, 2]
    assert not file.parent.exists()


def test_only_a_local_session_may_do_without_a_shared_folder():
    def session(master):
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf={})

    assert Path(runtime.get_shared_dir(session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_dir(session(master))
