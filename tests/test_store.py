from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from feedcheck.plans.maintenance import shallow_clone_tables, compact_tables
from feedcheck.sources import scratch
from feedcheck.sources.files import Location
from feedcheck.sources.folder import Folder
from feedcheck.sources.store import ConcurrentWriteError, Store
from feedcheck.tables import (
    DELIVERIES,
    DQ_METRICS,
    RAW_RECORDS,
    RETIRED_BATCHES,
    SchemaError,
)
from tests.builders import day, populate_store, make_df, write_table
from tests.support import collect_sorted_tuples


def make_metrics_df(spark, *ids_and_days):
    rows = [
        {"metric_id": row_id, "batch_date": day(offset)}
        for row_id, offset in ids_and_days
    ]
    return make_df(spark, DQ_METRICS, rows)


def read_metric_ids(source, dates=None):
    return [
        row_id
        for (row_id,) in collect_sorted_tuples(
            source.read(DQ_METRICS, dates), "metric_id"
        )
    ]


def list_files_recursively(root) -> set[Path]:
    return {path for path in Path(root).rglob("*") if path.is_file()}


def test_unwritten_table_reads_as_empty_with_expected_schema(spark, store):
    assert store.read(DQ_METRICS).dtypes == list(DQ_METRICS.types.items())
    assert store.read(DQ_METRICS).isEmpty() and not store.exists()


def test_replacing_dates_preserves_other_dates_and_earlier_versions(spark, store):
    populate_store(
        store, {DQ_METRICS: [{"batch_date": day(offset)} for offset in range(3)]}
    )
    initial_files = list_files_recursively(store.root)
    with store.transaction() as txn:
        txn.replace(DQ_METRICS, make_metrics_df(spark, (10, 0)), [day(0), day(1)])
    assert read_metric_ids(store) == [3, 10]
    with store.transaction() as txn:
        txn.replace(DQ_METRICS, make_metrics_df(spark, (20, 0)), [day(0)])
        txn.append(DQ_METRICS, make_metrics_df(spark, (21, 1)), [day(1)])
    assert read_metric_ids(store) == [3, 20, 21]
    assert read_metric_ids(store, [day(1), day(2)]) == [3, 21]
    assert read_metric_ids(store.snapshot(1)) == [1, 2, 3]
    assert initial_files < list_files_recursively(store.root)


def test_reading_by_date_prunes_files_for_other_dates(spark, store):
    with store.transaction() as txn:
        for offset in range(3):
            txn.replace(
                DQ_METRICS, make_metrics_df(spark, (offset, offset)), [day(offset)]
            )
    assert len(store.read(DQ_METRICS, [day(1)]).inputFiles()) == 1


def test_failed_write_commits_nothing(spark, store):
    populate_store(store, {DQ_METRICS: [{}]})
    failing_expr = expr("if(batch_id < 4, batch_id, raise_error('disk lost'))")
    failing_df = (
        make_df(spark, RETIRED_BATCHES, [{}] * 4)
        .repartition(4)
        .withColumn("batch_id", failing_expr)
    )
    with pytest.raises(PySparkException, match="disk lost"), store.transaction() as txn:
        txn.replace(DQ_METRICS, make_metrics_df(spark, (2, 0)))
        txn.append(RETIRED_BATCHES, failing_df)
    assert read_metric_ids(Store(spark, store.root)) == [1]


def test_commit_is_rejected_after_concurrent_write(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_txn:
        stale_txn.append(DQ_METRICS, make_metrics_df(spark, (7, 0)))
        populate_store(store, {DQ_METRICS: [{}]})
    assert read_metric_ids(store) == [1]


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.notes["written_by"] = version
        assert (store.snapshot().version, store.snapshot().notes["written_by"]) == (
            version,
            version,
        )


def test_compaction_preserves_rows_and_drops_shallow_clone_references(
    spark, store, tmp_path
):
    write_table(tmp_path, RAW_RECORDS, [{"batch_id": 1}, {"batch_id": 2}])
    shallow_clone_tables(store, Folder(spark, str(tmp_path)), [RAW_RECORDS])
    with store.transaction() as txn:
        txn.append(
            RAW_RECORDS, make_df(spark, RAW_RECORDS, [{"record_pk": 3, "batch_id": 3}])
        )
        txn.append(RETIRED_BATCHES, make_df(spark, RETIRED_BATCHES, [{"batch_id": 2}]))
    before = collect_sorted_tuples(store.read(RAW_RECORDS))
    compact_tables(store, [RETIRED_BATCHES, RAW_RECORDS])
    assert collect_sorted_tuples(store.read(RAW_RECORDS)) == before
    assert collect_sorted_tuples(store.read(RAW_RECORDS), "batch_id", "batch_date") == [
        (1, None),
        (3, day(0)),
    ]
    assert all(store.root in path for path in store.read(RAW_RECORDS).inputFiles())
    assert store.read(RETIRED_BATCHES).isEmpty()


def test_only_superseded_folders_are_listed_as_unused(spark, store):
    superseded_file = (
        populate_store(store, {DQ_METRICS: [{}]}).read(DQ_METRICS).inputFiles()[0]
    )
    populate_store(store, {DQ_METRICS: [{}]})
    with store.transaction() as open_txn:
        open_txn.append(DQ_METRICS, make_metrics_df(spark, (2, 0)))
        (unused_folder,) = store.unused_folders()
    assert unused_folder in superseded_file


def test_shallow_clone_into_existing_store_is_rejected(spark, store, sample_dir):
    populate_store(store, {DQ_METRICS: [{}]})
    with pytest.raises(FileExistsError):
        shallow_clone_tables(store, Folder(spark, sample_dir))


def test_input_with_mismatched_schema_is_rejected(spark, tmp_path):
    reader = Folder(spark, str(tmp_path))
    make_df(spark, DELIVERIES, [{}]).withColumnRenamed(
        "job_status", "state"
    ).write.parquet(reader.path(DELIVERIES))
    with pytest.raises(
        SchemaError,
        match=r"missing columns \['job_status'\] and extra columns \['state'\]",
    ):
        reader.read(DELIVERIES)


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_temp_tables(spark):
    assert scratch.create_scratch_dir(spark, "trial").startswith(
        scratch.get_checkpoint_dir(spark)
    )
    with scratch.short_lived_tables(spark) as materialize:
        (temp_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Location(spark, temp_file).exists()
    assert not Location(spark, temp_file).exists()


def test_cluster_requires_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


@pytest.mark.parametrize("width", [2, 4])
def test_patches_upsert_by_key_and_compaction_bounds_part_count(spark, store, width):
    populate_store(
        store,
        {
            DQ_METRICS: [
                {"source_id": source_id, "total_records": 0} for source_id in range(4)
            ]
        },
    )
    expected = dict.fromkeys(range(4), 0)
    for step in range(1, 8):
        expected[step % 3] = step
        update_df = make_df(
            spark, DQ_METRICS, [{"source_id": step % 3, "total_records": step}]
        )
        with store.transaction() as txn:
            txn.patch(DQ_METRICS, update_df, [day(0)])
            txn.fold(width)
        assert len(txn.parts[DQ_METRICS.name]) == 1 + step % (width - 1)
        assert collect_sorted_tuples(
            store.read(DQ_METRICS, [day(0)]), "source_id", "total_records"
        ) == list(expected.items())
    with store.transaction() as txn:
        txn.replace(
            DQ_METRICS, make_df(spark, DQ_METRICS, [{"total_records": 99}]), [day(0)]
        )
    assert collect_sorted_tuples(store.read(DQ_METRICS), "total_records") == [(99,)]


def test_patches_are_versioned_and_preserve_duplicates_of_other_keys(
    spark, store, tmp_path
):
    populate_store(
        store,
        {
            DQ_METRICS: [
                {"source_id": source_id, "total_records": 0} for source_id in (1, 1, 2)
            ]
        },
    )
    with store.transaction() as txn:
        for total in (5, 6):
            txn.patch(
                DQ_METRICS,
                make_df(spark, DQ_METRICS, [{"source_id": 2, "total_records": total}]),
            )
    latest_part = spark.read.parquet(
        f"{store.root}/{DQ_METRICS.name}/{txn.parts[DQ_METRICS.name][-1].path}"
    )
    assert collect_sorted_tuples(latest_part, "version") == [(2,)]
    with Store(spark, str(tmp_path / "copy")).transaction() as clone_txn:
        clone_txn.borrow(DQ_METRICS, store.snapshot())
    patched_snapshot = store.snapshot()
    compact_tables(store, [DQ_METRICS])
    for source in (patched_snapshot, clone_txn, store):
        assert collect_sorted_tuples(
            source.read(DQ_METRICS), "source_id", "total_records"
        ) == [(1, 0), (1, 0), (2, 6)]


def test_legacy_manifest_is_readable_unless_it_has_patches(spark, store):
    manifest = '{"tables": {"dq_metrics": [{"path": "a", "is_patch": %s, "tier": 1}]}, "notes": {}}'
    for version, is_patch in enumerate(["false", "true"], 1):
        Location(spark, f"{store.root}/_versions/{version}.json").create_text(
            manifest % is_patch
        )
    assert [part.path for part in store.snapshot(1).parts[DQ_METRICS.name]] == ["a"]
    with pytest.raises(ValueError, match="compact"):
        store.snapshot(2)
