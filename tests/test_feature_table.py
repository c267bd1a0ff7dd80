"""Appends to the feature table and its upkeep, on rows made up for the tests."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from beatline.plans.ingest import new_workspace
from beatline.schemas import FEATURE_TABLE_SCHEMA
from beatline.sinks import feature_table
from beatline.sinks.files import SharedFiles


@pytest.fixture
def table(spark):
    ws = new_workspace(spark, "t-table")
    ws.ensure_table(spark)
    return ws.table


def feature_rows(spark, *labels):
    """One row per label."""
    return spark.createDataFrame([("t", label, -0.0, float("nan")) + (0.5,) * 52 for label in labels], FEATURE_TABLE_SCHEMA)


def labels(spark, table):
    return sorted(str(r.label) for r in spark.table(table).collect())


def failing(rows):
    """The rows, with an error halfway through computing them."""
    def stop(batches):
        yield next(batches)
        raise RuntimeError("made-up failure")
    return rows.repartition(1).mapInArrow(stop, rows.schema)


def test_repeated_and_failed_appends_leave_the_table_as_it_was(spark, table):
    with pytest.raises(PythonException):
        feature_table.append_features(spark, failing(feature_rows(spark, "V")), table, "p", 1)
    assert labels(spark, table) == []
    assert feature_table.append_features(spark, feature_rows(spark, "N"), table, "p", 1)
    assert not feature_table.append_features(spark, feature_rows(spark, "N"), table, "p", 1)
    assert not feature_table.append_features(spark, failing(feature_rows(spark, "N")), table, "p", 1)
    with pytest.raises(PythonException):
        feature_table.append_features(spark, failing(feature_rows(spark, "V")), table, "p", 2)
    assert labels(spark, table) == ["N"]
    assert feature_table.append_features(spark, feature_rows(spark, "V"), table, "p", 2)
    assert spark.table(table).columns == FEATURE_TABLE_SCHEMA.names and labels(spark, table) == ["N", "V"]


def test_dedupe_keeps_one_copy_and_remembers_the_batches(spark, table):
    feature_table.append_features(spark, feature_rows(spark, "N", "N", None, None, "V"), table, "p", 0)
    groups = feature_table.dedupe_table(spark, table)
    assert {(r.label, r.copies) for r in groups.collect()} == {("N", 2), (None, 2), ("V", 1)}
    assert not feature_table.append_features(spark, feature_rows(spark, "N"), table, "p", 0)
    assert labels(spark, table) == ["N", "None", "V"]
    assert feature_table.append_features(spark, feature_rows(spark, "A"), table, "p", 1)
    assert feature_table.append_features(spark, feature_rows(spark, "A"), table, "q", 0)
    assert labels(spark, table) == ["A", "A", "N", "None", "V"]


def test_failed_upkeep_changes_nothing(spark, table):
    feature_table.append_features(spark, feature_rows(spark, "N", "N"), table, "p", 0)
    with pytest.raises(PythonException):
        feature_table.replace_content(spark, table, lambda rows, folder: failing(rows).write.parquet(folder))
    assert labels(spark, table) == ["N", "N"]


def test_rows_appended_during_upkeep_stay(spark, table):
    feature_table.append_features(spark, feature_rows(spark, "N"), table, "p", 0)

    def write(rows, folder):
        feature_table.append_features(spark, feature_rows(spark, "late"), table, "p", 1)
        rows.write.parquet(folder)
    feature_table.replace_content(spark, table, write)
    assert labels(spark, table) == ["N", "late"]
    for batch in (0, 1):
        assert not feature_table.append_features(spark, feature_rows(spark, "N"), table, "p", batch)
    assert [r.label for r in feature_table.appended_features(spark, table, "p", 0).collect()] == ["N"]
    assert feature_table.appended_features(spark, table, "p").count() == 2


@pytest.mark.parametrize("target", [128 << 20, 40_000])
def test_compaction_merges_files_and_keeps_every_bit(spark, table, target):
    for batch in range(12):
        feature_table.append_features(spark, feature_rows(spark, "N", None, str(batch)), table, "p", batch)
    exact = [F.hex(F.col(c).cast("string").cast("binary")) for c in FEATURE_TABLE_SCHEMA.names]
    before = sorted(map(str, spark.table(table).select(*exact).collect()))
    assert feature_table.compact_table(spark, table, target)
    assert sorted(map(str, spark.table(table).select(*exact).collect())) == before
    location = feature_table.table_location(spark, table)
    sizes = SharedFiles(spark, location).sizes(location)
    assert len(sizes) <= -(-sum(sizes) // target) + 1
    assert not feature_table.compact_table(spark, table, target)
    assert feature_table.table_location(spark, table) == location
    assert feature_table.compact_table(spark, table, 1) is False


def test_merged_batches_are_kept_as_ranges():
    merged = feature_table.with_batches({"p": [[0, 3]], "q": [[5, 5]]}, {("p", 4), ("p", 9), ("p", 7), ("r", 1), ("p", 8)})
    assert merged == {"p": [[0, 4], [7, 9]], "q": [[5, 5]], "r": [[1, 1]]}
