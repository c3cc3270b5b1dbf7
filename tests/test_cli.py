"""End-to-end CLI tests, from a directory of input files to scores, reports and exports."""

import json

import pytest
from pyspark.sql import functions as F

from termtide import cli
from termtide.cli import main
from termtide.plans.inputs import OUTPUT_DIR
from termtide.sources.kafka import RECORDS
from termtide.streaming import runner
from tests.support import data_dir, read_files, collect_rows, write_files


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with the test's temporary directory."""
    write_files(
        tmp_path,
        {
            "store/b/1.txt": b"foo bar",
            "store/b/2.txt": b"baz baz qux",
            "store/b/3.bak": b"old",
        },
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_scores_plain_texts_from_local_files(spark, run, tmp_path):
    assert run("discover --path file://@/store/ --output @/uris") == 0
    for _ in range(2):
        assert run("load --input @/uris --allow-files @/store --output @/texts") == 0
        assert run("score --input @/texts --output @/scores") == 0
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/scores-most-important-term"), "term"
    ) == [("baz",), ("foo",), ("old",)]


def test_local_files_require_allow_files_and_scoring_stages_run_separately(
    spark, run, tmp_path
):
    assert run("discover --path file://@/store/ --output @/uris") == 0
    assert run("load --input @/uris --output @/texts") == 0
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/texts-errors"), "reason")
        == [("missing",)] * 3
    )
    assert (
        run("load --input @/uris --allow-files @/store --retry --output @/texts") == 0
    )
    assert run("count-terms --input @/texts --max-deliveries 5 --output @/scores") == 0
    assert run("score-terms --input @/scores-term-frequencies --output @/scores") == 0
    assert run("publish score --output @/scores") == 0
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/scores-most-important-term"), "term"
    ) == [("baz",), ("foo",), ("old",)]


def test_jobs_read_and_write_kafka_topics(spark, run, tmp_path, monkeypatch):
    # Fake the broker with one Parquet directory per topic.
    def fake_producer(records, brokers, topic):
        return records.writeStream.format("parquet").option(
            "path", f"{brokers}/{topic}"
        )

    def fake_subscribe(session, brokers, topics):
        (topic,) = topics
        return (
            session.readStream.schema(RECORDS)
            .parquet(f"{brokers}/{topic}")
            .withColumn("topic", F.lit(topic))
        )

    monkeypatch.setattr(runner, "producer", fake_producer)
    monkeypatch.setattr(cli, "subscribe", fake_subscribe)
    common_args = "--store-root @/store --brokers @/broker"
    offload_args = "--offload --payload-path s3://payloads/v1 --max-bytes 8"
    assert (
        run(f"discover --path s3://b --output @/uris --output-topic uris {common_args}")
        == 0
    )
    assert (
        run(
            f"load --input-topics uris --output @/texts --output-topic texts {offload_args} {common_args}"
        )
        == 0
    )
    assert (
        run(
            f"score --input-topics texts --offload --output @/scores --output-topic scores {common_args}"
        )
        == 0
    )
    produced_df = spark.read.parquet(f"{tmp_path}/broker/scores-most-important-term")
    assert [
        json.loads(value)["term"]
        for _, value in collect_rows(produced_df, "key", "value")
    ] == ["foo", "baz", "old"]


def test_measures_indexes_and_exports_offloaded_records(spark, run, tmp_path, capsys):
    store_args = "--store-root @/store"
    assert (
        run(rf"discover --path s3://b --filter \.txt$ --output @/uris {store_args}")
        == 0
    )
    offload_args = (
        "--as-document --offload --payload-path s3://payloads/v1 --max-bytes 20"
    )
    assert (
        run(f"load --input @/uris --output @/documents {offload_args} {store_args}")
        == 0
    )
    assert list(read_files(tmp_path / "store/payloads/v1/documents").values()) == [
        b'{"text":"baz baz qux"}'
    ]

    assert (
        run(f"measure --input @/documents --as-document --output @/report {store_args}")
        == 0
    )
    report = collect_rows(spark.read.text(f"{tmp_path}/report"), "value")
    assert report == [
        ("s3://b/1.txt has 7 characters",),
        ("s3://b/2.txt has 11 characters",),
    ]

    assert run(f"index --input @/documents --output @/index {store_args}") == 0
    assert run("export --index @/index --output @/export") == 0
    assert collect_rows(spark.read.json(capsys.readouterr().out.strip()), "text") == [
        ("baz baz qux",),
        ("foo bar",),
    ]


def test_index_bucket_runs_full_pipeline(spark, run, tmp_path):
    assert (
        run(
            "index-bucket --path s3://b/ --store-root @/store --max-bytes 0 --output @/out"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/index").count() == 3
    assert len(read_files(tmp_path / "out-payloads")) == 6


def test_score_bucket_and_system_read_objects_from_store_table(spark, run, tmp_path):
    objects_df = (
        spark.read.format("binaryFile")
        .load(f"{tmp_path}/store/b")
        .selectExpr(
            "concat('s3://b/', _metadata.file_name) AS uri",
            "length AS size_bytes",
            "modificationTime AS modified_at",
            "content",
        )
    )
    objects_df.write.parquet(f"{tmp_path}/packed")
    assert (
        run("score-bucket --path s3://b/ --store-table @/packed --output @/chain") == 0
    )
    assert (
        run("system --input @/chain/uris --store-table @/packed --output @/system") == 0
    )
    for output in ("chain", "system"):
        top_terms_df = spark.read.parquet(
            f"{tmp_path}/{output}/scores-most-important-term"
        )
        assert collect_rows(top_terms_df, "term") == [("baz",), ("foo",), ("old",)]


def test_filters_single_file_input_by_topic(spark, run, tmp_path):
    input_path = f"{data_dir('sf0.001')}/text_messages.parquet"
    assert (
        run(
            f"measure --input {input_path} --topic letters --no-offload --output @/report"
        )
        == 0
    )
    expected_df = spark.read.parquet(input_path).filter(
        "topic = 'letters' AND text IS NOT NULL"
    )
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/report-lengths"), "seq")
        == collect_rows(expected_df, "seq")
        != []
    )


def test_query_keep_tables_persists_tables_without_overwriting(
    spark, run, configure, tmp_path
):
    configure(OUTPUT_DIR, "")
    command = (
        f"query compact_envelopes --data-dir {data_dir('sf0.001')} --keep-tables @/kept"
    )
    assert run(f"{command} --output @/out") == 0
    result_df = spark.read.parquet(f"{tmp_path}/out")
    compacted_df = spark.read.parquet(f"{tmp_path}/kept/compacted")
    assert (
        collect_rows(result_df, "topic", "seq")
        == collect_rows(compacted_df, "topic", "seq")
        != []
    )
    assert run(command) == 1


def test_user_errors_exit_with_error_message(run, capsys):
    assert run("discover --path s3://b --store-root @/store --output @/uris") == 0
    for command, message in (
        ("discover --path b/docs --output @/other", "not a path"),
        ("score --input @/uris --output @/scores", "no column text"),
        (
            "load --input @/uris --store-root @/elsewhere --strict --output @/texts",
            "cannot read s3://b/1.txt",
        ),
        ("load --input @/absent --output @/none", "does not exist"),
        ("score --input-topics texts --output @/scores", "--brokers"),
        ("load --input @/uris --s3-path-style --output @/none", "needs an endpoint"),
        ("export --index @/absent --output @/export", "no index"),
    ):
        assert run(command) == 1
        assert message in capsys.readouterr().err
