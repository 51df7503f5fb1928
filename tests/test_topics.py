"""Tests for topics. No broker is running, so Kafka is tested through its options, schemas and a fake connector."""

import json
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from riskflow.cli import main
from riskflow.cli.options import TOPICS, open_intermediate_topic, open_topic
from riskflow.jobs.publishing import publish_rows
from riskflow.operators.audits import find_offset_gaps
from riskflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    to_messages,
    from_kafka_records,
    to_kafka_records,
)
from riskflow.streaming.runner import StreamRun
from tests.support import (
    SCORABLE,
    AmountModel,
    at,
    create_df,
    make_message,
    messages,
    collect_sorted_tuples,
)


def test_kafka_defaults_start_at_latest_limit_batch_size_and_tolerate_data_loss():
    assert open_topic(TOPICS["events"]).stream_options() == {
        "kafka.bootstrap.servers": "localhost:9092",
        "subscribe": "raw-transactions",
        "maxRecordsPerPartition": "250000",
        "failOnDataLoss": "false",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_start_position_and_batch_limit_are_configurable():
    assert open_topic("kafka://a:1,b:2/t", "earliest", 5) == KafkaTopic(
        "a:1,b:2", "t", "earliest", 5
    )
    assert (
        open_topic("kafka://a:1/t", at(0)).stream_options()["startingTimestamp"]
        == "1722546000000"
    )
    assert open_topic("/archive", at(0), 2) == FolderTopic("/archive", at(0), 2)


def test_from_now_uses_fixed_timestamp_instead_of_latest_offsets():
    options = KafkaTopic("a:1", "t").from_now().stream_options()
    assert "startingTimestamp" in options and "startingOffsets" not in options


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    converted_df = from_kafka_records(
        create_df(spark, schema, [(None, b"{}", "t", 3, 9, at(5))])
    )
    assert converted_df.dtypes == messages(spark, []).dtypes
    assert collect_sorted_tuples(converted_df) == [
        make_message(9, 5, "{}", partition=3)
    ]


def test_outgoing_records_have_source_headers_and_no_key(spark):
    df = create_df(
        spark, "topic_partition bigint, topic_offset bigint, amt double", [(3, 9, 1.5)]
    )
    headers = [
        {"key": "source_topic_partition", "value": b"3"},
        {"key": "source_topic_offset", "value": b"9"},
    ]
    assert collect_sorted_tuples(to_kafka_records(to_messages(df, ["amt"]))) == [
        ('{"amt":1.5}', headers)
    ]
    assert to_kafka_records(to_messages(df.select("amt"), ["amt"])).columns == ["value"]


def test_connector_receives_messages_with_options_and_headers(
    spark, tmp_path, monkeypatch
):
    arrival_time = at(5)

    class FakeKafkaDataSource(DataSource, DataSourceReader, DataSourceWriter):
        """Fake connector that emits one record containing the topic name and writes to one file per topic."""

        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            yield self.options["subscribe"].encode(), 3, 9, arrival_time

        def write(self, records):
            for record in records:
                content = [
                    record.value.decode(),
                    [header.value.decode() for header in record.headers],
                ]
                Path(
                    self.options["kafka.bootstrap.servers"], self.options["topic"]
                ).write_text(json.dumps(content))
            return WriterCommitMessage()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "riskflow.sources.topics.KAFKA_CONNECTOR", FakeKafkaDataSource.name()
    )
    KafkaTopic(str(tmp_path), "out").append(KafkaTopic(str(tmp_path), "in").read(spark))
    assert json.loads((tmp_path / "out").read_text()) == ["in", ["3", "9"]]


def test_intermediate_topic_batch_limit_is_not_lower_than_source_limit():
    assert (
        open_intermediate_topic(
            "/decisions", FolderTopic("/events", files_per_batch=3)
        ).files_per_batch
        == 3
    )
    assert (
        open_intermediate_topic(
            "/decisions", KafkaTopic("a:1", "events")
        ).files_per_batch
        is None
    )
    assert (
        "maxOffsetsPerTrigger"
        not in open_intermediate_topic(
            "kafka://a:1/decisions", FolderTopic("/events")
        ).stream_options()
    )


def test_all_kafka_readers_use_batch_limit_and_metrics_deduplicate_decisions(
    spark, tmp_path, monkeypatch
):
    """Patch the stream reader and writer to use Parquet directories of synthetic records as Kafka topics."""
    headers_ddl = "headers array<struct<key: string, value: binary>>"
    record_schema = (
        f"value string, {headers_ddl}, partition int, offset long, timestamp timestamp"
    )
    subscriptions = []

    def fake_reader_options(reader, **options):
        if not options:
            return reader
        subscriptions.append(
            (
                options["subscribe"],
                options["maxOffsetsPerTrigger"],
                options.get("includeHeaders"),
            )
        )
        return reader.schema(record_schema).option(
            "path", f"{tmp_path}/{options['subscribe']}/*.parquet"
        )

    def fake_writer_options(writer, **options):
        return (
            writer.option("path", f"{tmp_path}/{options['topic']}")
            if options
            else writer
        )

    monkeypatch.setattr("riskflow.sources.topics.KAFKA_CONNECTOR", "parquet")
    monkeypatch.setattr(DataStreamReader, "options", fake_reader_options)
    monkeypatch.setattr(DataStreamWriter, "options", fake_writer_options)
    monkeypatch.setattr("riskflow.cli.build_session", lambda _: spark)
    monkeypatch.setattr("riskflow.cli.streams.chosen_model", lambda *_: AmountModel())

    def score(*arrivals):
        events = [
            (json.dumps(SCORABLE), None, 0, offset, at(seconds))
            for offset, seconds in arrivals
        ]
        create_df(spark, record_schema, events).write.parquet(
            f"{tmp_path}/events", mode="append"
        )
        topic_args = [
            f"--{name}=kafka://a:1/{name}"
            for name in ("events", "decisions", "metrics", "monitor")
        ]
        options = (
            "--catch-up",
            "--by-arrival",
            "--batch-limit=7000",
            f"--checkpoint={tmp_path}/progress",
        )
        assert main(["score", *options, *topic_args]) == 0

    score((0, 5), (1, 5))
    duplicates_df = spark.read.parquet(f"{tmp_path}/decisions").withColumns(
        {"partition": F.lit(3), "offset": F.lit(2**40)}
    )
    duplicates_df.write.parquet(f"{tmp_path}/decisions", mode="append")
    score((2, 900))
    assert set(subscriptions) == {
        ("events", "7000", None),
        ("decisions", "7000", "true"),
    }
    assert spark.read.parquet(f"{tmp_path}/monitor").count() == 5
    [(window_json,)] = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/metrics"))
    assert json.loads(window_json)["transaction_count"] == 2


def test_published_rows_get_unique_contiguous_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        publish_rows(create_df(spark, "amt double", [(1.0,)] * 20), topic)
    assert (
        len(
            set(
                collect_sorted_tuples(
                    topic.read(spark), "topic_partition", "topic_offset"
                )
            )
        )
        == 40
    )
    assert find_offset_gaps(topic.read(spark)).isEmpty()


def test_folder_topic_respects_start_time_and_batch_limit(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", start=at(10), files_per_batch=1)
    for offset, seconds in enumerate([9, 10, 11]):
        topic.append(messages(spark, [make_message(offset, seconds, "{}")]).coalesce(1))
    run = StreamRun(spark, f"{tmp_path}/progress")
    assert collect_sorted_tuples(
        run.append_to_folder("copy", topic.subscribe(spark), f"{tmp_path}/copy"),
        "topic_offset",
    ) == [
        (1,),
        (2,),
    ]
    assert len(list(tmp_path.glob("progress/copy/commits/[0-9]*"))) == 3
