"""Tests for landing files, versioned tables, database tables, topics and intermediate storage."""

import math
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from podiumflow.domain import BIO_TABLE
from podiumflow.session import java_class
from podiumflow.sources.dataset import CSV_LINES, read_table
from podiumflow.sources.landing import RFC_4180_CSV, infer_types, read_landed, write_csv
from podiumflow.sources.replay import write_landing_files, scratch_table
from podiumflow.sources.topics import MESSAGE_TYPES, FolderTopic, KafkaTopic, sasl_plain
from podiumflow.sources.versioned import BatchLog, KeyedTable, VersionedTable
from podiumflow.workspace import IterationMaterializer, materialize, shared_folder
from tests.builders import parse_utc, table
from tests.compare import assert_rows, collect_tuples


def test_infers_narrowest_type_regardless_of_row_order(spark):
    expected_types = {
        ("1", None): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("NaN", "1.5e3"): "double",
        ("2019-05-03", None): "date",
        ("2019-05-03T10:11:12Z", "2019-05-03T10:11:12.5+02:00"): "timestamp",
        ("True", "FALSE"): "boolean",
        ("2019-05-03", "2019"): "string",
        ("2019", "2019-05-03"): "string",
        ("true", "1"): "string",
        ("70", "70-75"): "string",
        (None, None): "string",
    }
    schema = {f"column.{i}": "string" for i in range(len(expected_types))}
    assert infer_types(table(spark, schema, zip(*expected_types))) == dict(
        zip(schema, expected_types.values())
    )


def test_empty_or_missing_landing_directory_raises(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    for landing_dir in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError):
            read_landed(spark, str(landing_dir))


def test_large_landing_files_are_split_with_headers(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, CSV_LINES[BIO_TABLE])
    write_landing_files(lines_df, f"{tmp_path}/whole")
    write_landing_files(lines_df, f"{tmp_path}/cut", lines_per_file=20)
    parts = [path.read_text().splitlines() for path in tmp_path.glob("cut/**/part-*")]
    assert len(parts) > 5
    assert all(part[0].startswith("athlete_id,") and len(part) <= 21 for part in parts)
    unsplit_df = read_landed(spark, f"{tmp_path}/whole")
    assert_rows(read_landed(spark, f"{tmp_path}/cut"), collect_tuples(unsplit_df))


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(' ,"\\\r\n\t#aЯ', max_size=6)] * 2), min_size=40
    )
)
def test_rfc_4180_csv_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    schema = {"a": "string", "b": "string"}
    csv_dir = f"{tmp_path_factory.mktemp('csv')}/files"
    write_csv(table(spark, schema, rows), csv_dir, RFC_4180_CSV)
    expected = [(a or None, b or None) for a, b in rows]
    assert_rows(read_landed(spark, csv_dir, RFC_4180_CSV, schema), expected)


def test_failed_write_preserves_last_version_and_can_be_retried(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    assert_rows(versioned_table.read(), [])
    versioned_table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        versioned_table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id")
        )
    assert_rows(versioned_table.read(), [(0,)])
    versioned_table.replace(spark.range(5, 6))
    assert versioned_table.versions() == [0, 1]
    assert_rows(versioned_table.read(), [(5,)])
    assert_rows(versioned_table.read(before=1), [(0,)])


def test_writes_commit_when_session_disables_success_markers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    versioned_table = VersionedTable(session, str(tmp_path), {"id": "bigint"})
    versioned_table.replace(session.range(1))
    assert_rows(versioned_table.read(), [(0,)])


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), {"id": "bigint"})
    for batch_id in (0, 1, 1):
        log.append_once(spark.range(batch_id + 1), batch_id)
    assert_rows(log.read(), [(0,), (0,), (1,)])


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    schema = {"key": "string", "v": "int"}
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    batches = [[("a", 9), (None, 9)], [(None, 5)], [("b", 2), ("a", None)]]
    for batch_id, rows in enumerate(batches):
        keyed_table.upsert(table(spark, schema, rows), batch_id)
    keyed_table.upsert(table(spark, schema, batches[0]), 0)
    assert_rows(keyed_table.read(), [("a", None), (None, 5), ("b", 2)])
    assert_rows(keyed_table.read(before=1), batches[0])
    assert_rows(keyed_table.read(only=table(spark, schema, [(None, 0)])), [(None, 5)])
    assert not any(
        "upserts/version-000000000" in path for path in keyed_table.read().inputFiles()
    )


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    for n_writes in (1, 4):
        versioned_table = VersionedTable(spark, str(tmp_path), {"id": "bigint"}, keep=2)
        for _ in range(n_writes):
            versioned_table.replace(spark.range(1))
    assert versioned_table.versions() == [0, 3, 4]


def test_batch_log_compacts_batches_and_prunes_partitions(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), {"id": "bigint"}, "id % 3", compact_every=4)
    for batch_id in range(20):
        log.append_once(spark.range(3 * batch_id, 3 * batch_id + 3), batch_id)
        assert (
            len(list(tmp_path.glob("*/piece=*"))) <= 3 * (4 + 2)
            and len(log.versions()) <= 5
        )
    assert_rows(log.read(), [(n,) for n in range(60)])
    assert_rows(log.read(before=19), [(n,) for n in range(57)])
    pruned_df = log.read(near=spark.range(1, 2))
    assert (
        all("/piece=1_" in path for path in pruned_df.inputFiles())
        and pruned_df.count() == 20
    )
    with pytest.raises(LookupError, match="merged"):
        log.read(before=2)


def test_database_round_trips_timestamps_in_dst_overlap(spark):
    rows = [
        (parse_utc("2021-10-31T00:30"),),
        (parse_utc("2021-10-31T01:30:00.000001"),),
        (None,),
    ]
    timezone_class = java_class(spark, "java.util.TimeZone")
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Europe/Berlin"))
    try:
        db_table = scratch_table(spark, "instants")
        db_table.append(table(spark, "held_at timestamp", rows))
        assert_rows(db_table.read(), rows)
    finally:
        timezone_class.setDefault(original_timezone)


def test_partitioned_scan_reads_all_rows_regardless_of_bounds(spark):
    rows = [
        (None, None),
        (-5, ""),
        (7, " Я "),
        (7, " Я "),
        *((2**40 + n, "a") for n in range(8)),
    ]
    db_table = scratch_table(spark, "ranges")
    db_table.append(table(spark, "id bigint, text string", rows))
    assert_rows(db_table.scan("id", 4), rows)
    assert_rows(db_table.scan("id", 3, bounds=(1, 100)), rows)
    balanced_df = db_table.scan_between("id", [7, 7, 2**40 + 3])
    assert_rows(balanced_df, rows)
    assert_rows(
        balanced_df.groupBy(spark_partition_id()).count(), [(0, 4), (1, 4), (2, 4)]
    )


def test_outlier_id_does_not_skew_balanced_scan(spark):
    db_table = scratch_table(spark, "ranges")
    db_table.create_if_missing({"id": "bigint"})
    assert_rows(db_table.scan_evenly("id", 4), [])
    db_table.append(table(spark, "id bigint", [(2**62,), *((n,) for n in range(99))]))
    partition_sizes_df = (
        db_table.scan_evenly("id", 4).groupBy(spark_partition_id()).count()
    )
    assert_rows(partition_sizes_df, [(partition_id, 25) for partition_id in range(4)])
    assert db_table.scan_evenly("id", 1).count() == 100


def test_database_round_trips_nan_and_infinity(spark):
    rows = [(math.nan,), (math.inf,), (-math.inf,), (None,), (1.5,)]
    db_table = scratch_table(spark, "means")
    db_table.append(table(spark, "mean double", rows))
    assert_rows(db_table.read(), rows)


def test_published_messages_get_unique_partition_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(
            spark.range(10).selectExpr("string(NULL) AS key", "string(id) AS value")
        )
    assert topic.read().dtypes == list(MESSAGE_TYPES.items())
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 20


def test_kafka_reads_from_earliest_offset_with_client_credentials(spark):
    # No broker is available, so check the options passed to Spark. The credentials are fake.
    client_config = {"bootstrap.servers": "broker.example.com:9093"} | sasl_plain(
        "reader", 'pa"ss'
    )
    session = mock.Mock()
    session.sparkContext.defaultParallelism = 400
    reader = session.readStream.option.return_value.format.return_value
    reader.load.return_value = table(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
        [(b"k", b"v", "results", 1, 2, parse_utc("2024-01-01"))],
    )
    topic = KafkaTopic(session, "results", client_config, max_per_batch=50)

    messages_df = topic.stream()
    assert messages_df.dtypes == list(MESSAGE_TYPES.items())
    assert_rows(messages_df, [(1, 2, parse_utc("2024-01-01"), b"k", b"v")])
    session.readStream.option.assert_called_once_with("maxOffsetsPerTrigger", 50)
    options = reader.load.call_args.kwargs
    assert options.pop("kafka.sasl.jaas.config").endswith(
        'username="reader" password="pa\\"ss";'
    )
    assert options == {
        "kafka.bootstrap.servers": "broker.example.com:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "minPartitions": 400,
        "subscribe": "results",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert "reader" not in repr(topic)


def test_kafka_writes_with_client_config(spark):
    messages_df = mock.Mock()
    KafkaTopic(spark, "features", {"bootstrap.servers": "broker.example.com"}).publish(
        messages_df
    )
    writer = messages_df.select.return_value.write
    options = {"kafka.bootstrap.servers": "broker.example.com", "topic": "features"}
    expected = mock.call.format("kafka").mode("append").options(**options).save()
    assert writer.mock_calls == expected.call_list()


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    assert files and all(
        shared_dir in Path(file.removeprefix("file://")).parents for file in files
    )


def test_iteration_materializer_deletes_previous_iteration(spark):
    materializer = IterationMaterializer("numbers")
    first_df = materializer.store(spark.range(3))
    stale_files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert materializer.store(first_df.filter("id > 0")).count() == 2
    assert stale_files and not any(file.exists() for file in stale_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(conf={"spark.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(cluster_session) == "hdfs:///shared"
