"""Test that streaming jobs match batch results regardless of micro-batch boundaries or failures."""

import json
import os
import random
import shutil
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cartilha.jobs import batch, bronze
from cartilha.lake import Lake
from cartilha.plans.build import rebuild_integrated_without_events
from cartilha.plans.catalog import SourceViews
from cartilha.sources.names import (
    BRONZE_EVENTS,
    DAILY_ACTIVITY,
    DISTINCT_MESSAGES,
    INTEGRATED,
    LATEST_EVENTS,
    TARGET_ALERTS,
)
from cartilha.streaming import landing, live
from cartilha.streaming.queue import Queue
from tests import awkward
from tests.support import assert_rows_equal, collect_rows, run_reference_query, table


class StreamingJob(NamedTuple):
    run: Callable[..., None]
    read: Callable[[Lake], DataFrame]
    takes_tables: bool = False


def make_table_reader(table_name: str) -> Callable[[Lake], DataFrame]:
    return lambda lake: lake.read(table_name)


STREAMING_JOBS = {
    "consume_events": StreamingJob(
        landing.land_events, make_table_reader(BRONZE_EVENTS)
    ),
    "stream_distinct_messages": StreamingJob(
        landing.collapse_redeliveries, make_table_reader(DISTINCT_MESSAGES)
    ),
    "stream_validate_events": StreamingJob(
        landing.validate_events, landing.validated_events, True
    ),
    "stream_latest_events": StreamingJob(
        live.track_latest_events, make_table_reader(LATEST_EVENTS)
    ),
    "stream_merge_events": StreamingJob(
        live.merge_arriving_events, make_table_reader(INTEGRATED)
    ),
    "stream_target_alerts": StreamingJob(
        live.track_target_alerts, make_table_reader(TARGET_ALERTS), True
    ),
    "stream_daily_activity": StreamingJob(
        live.track_daily_activity, make_table_reader(DAILY_ACTIVITY), True
    ),
}


class FileQueue:
    """File-backed message queue for tests that writes one Parquet file per delivery."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.files = 0

    def deliver(self, messages: list[dict]) -> None:
        self.files += 1
        awkward.write_table(
            self.folder / f"{self.files}.parquet", "mensagens_indicador", messages
        )

    def deliver_update(self, rate: float | None, hour: int) -> None:
        event_time = datetime(2026, 6, 1, hour).isoformat()
        event = {"id_municipio": "1", "ano": 2024, "taxa_alfabetizacao": rate}
        payload = json.dumps(event | {"timestamp_evento": event_time})
        self.deliver(
            [{"id_mensagem": self.files, "entregue_em": awkward.JUNE, "dados": payload}]
        )

    def queue(self) -> Queue:
        return Queue.from_files(self.spark, str(self.folder), files_per_portion=1)


class CrashingLake(Lake):
    """Lake that simulates a crash after its first write, before the micro-batch is committed."""

    def _write(self, *args) -> None:
        super()._write(*args)
        raise OSError("power cut")


@pytest.fixture
def inbox(spark, tmp_path):
    return FileQueue(spark, tmp_path / "inbox")


@pytest.fixture
def messages():
    deliveries = awkward.make_tables(seed=1)["mensagens_indicador"]
    return random.Random(2).sample(deliveries, len(deliveries))


def test_alert_is_raised_retained_cleared_and_raised_again(
    spark, inbox, lake, tmp_path
):
    target = {"id_municipio": "1", "ano": 2023, "meta_alfabetizacao_2024": 60.0}
    tables = SourceViews(
        spark, awkward.write_folder(tmp_path / "in", {"meta_municipio": [target]})
    )
    steps = [
        (50.0, 10, [-10.0]),
        (90.0, 9, [-10.0]),
        (None, 11, []),
        (59.5, 12, [-0.5]),
    ]
    for rate, hour, expected_gaps in steps:
        inbox.deliver_update(rate, hour)
        live.track_target_alerts(inbox.queue(), lake, tables)
        assert [
            gap for (gap,) in collect_rows(lake.read(TARGET_ALERTS), "gap_pontos")
        ] == expected_gaps


def test_polling_job_merges_while_running(spark, inbox, lake):
    inbox.deliver_update(50.0, hour=1)
    queue = Queue.from_files(
        spark, str(inbox.folder), poll_every="1 second", merge_seconds=0.5
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(landing.collapse_redeliveries, queue, lake)
        deadline = time.monotonic() + 120
        while (
            not (merged := lake.exists(DISTINCT_MESSAGES))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert merged and lake.read(DISTINCT_MESSAGES).count() == 1


def delete_event_table(lake: Lake) -> None:
    shutil.rmtree(lake.path("tables", *BRONZE_EVENTS.split(".")))


@pytest.mark.parametrize(
    "steps",
    [
        "batch consume replay consume",
        "replay consume batch lose replay consume",
        "consume lose consume replay replay",
    ],
)
def test_jobs_sharing_a_lake_store_each_delivery_exactly_once(
    awkward_folder, inbox, lake, messages, steps
):
    def consume() -> None:
        inbox.deliver(messages[inbox.files :: 2])
        landing.land_events(inbox.queue(), lake)

    actions = {
        "batch": lambda: batch.run_monitored_pipeline(
            lake.spark, awkward_folder, lake.root
        ),
        "consume": consume,
        "lose": lambda: delete_event_table(lake),
        "replay": lambda: bronze.replay_events(lake),
    }
    for step in steps.split():
        actions[step]()
    expected_ids = [(message["id_mensagem"],) for message in messages]
    assert_rows_equal(lake.read(BRONZE_EVENTS).select("id_mensagem"), expected_ids)
    assert_rows_equal(lake.archive.read_events(), lake.read(BRONZE_EVENTS))


def test_uncommitted_micro_batch_is_not_duplicated_after_replay(spark, inbox, lake):
    def archive_and_crash(*args) -> None:
        lake.archive.write_events(*args)
        raise OSError("power cut")

    crashing_lake = Lake(spark, lake.root)
    crashing_lake.archive.write_events = archive_and_crash
    inbox.deliver_update(50.0, hour=1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        landing.land_events(inbox.queue(), crashing_lake)
    delete_event_table(lake)
    bronze.replay_events(lake)
    landing.land_events(inbox.queue(), lake)
    assert lake.read(BRONZE_EVENTS).count() == lake.archive.read_events().count() == 1


def test_empty_input_writes_no_data(inbox, lake):
    landing.land_events(inbox.queue(), lake)
    inbox.deliver([])
    landing.land_events(inbox.queue(), lake)
    assert [path.name for path in Path(lake.root).iterdir()] == ["checkpoints"]


def test_file_with_old_modification_time_is_still_consumed(inbox, lake):
    inbox.deliver_update(50.0, hour=1)
    landing.land_events(inbox.queue(), lake)
    inbox.deliver_update(51.0, hour=2)
    old_timestamp = datetime(2001, 1, 1, tzinfo=UTC).timestamp()
    os.utime(inbox.folder / "2.parquet", (old_timestamp, old_timestamp))
    landing.land_events(inbox.queue(), lake)
    assert lake.read(BRONZE_EVENTS).count() == 2


def test_archive_is_json_lines_partitioned_by_delivery_date(inbox, lake):
    # Deliberately malformed test payload.
    payload = 'não é "JSON"\r\n\N{LINE SEPARATOR}'
    delivered_at = datetime(2026, 6, 2, 0, 0, 0, 1, tzinfo=UTC)
    inbox.deliver(
        [{"id_mensagem": 2**63 - 1, "entregue_em": delivered_at, "dados": payload}]
    )
    landing.land_events(inbox.queue(), lake)
    (path,) = Path(lake.root, "bronze/eventos_indicador/dt=2026-06-02").rglob("*.json")
    (line,) = path.read_bytes().splitlines()
    event = json.loads(line)
    assert (event["id_mensagem"], event["dados_ilegiveis"], event["ano"]) == (
        2**63 - 1,
        payload,
        None,
    )
    assert datetime.fromisoformat(event["_consumido_ts"]) == delivered_at


def test_alternating_consumer_runs_and_rebuilds_produce_expected_gold_table(
    spark, awkward_folder, inbox, lake, messages
):
    tables = SourceViews(spark, awkward_folder)
    for message_batch in (messages[:100], messages[100:]):
        inbox.deliver(message_batch)
        gold_df = live.refresh_current_indicator(inbox.queue(), lake, tables)
    assert_rows_equal(
        gold_df, run_reference_query(awkward_folder, "gold_current_indicator")
    )
    assert lake.read(BRONZE_EVENTS).count() == len(messages)


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = table(
        spark, schema, (0, 7, awkward.JUNE, "é".encode()), (1, 7, awkward.JUNE, None)
    )
    assert collect_rows(
        Queue.from_kafka(kafka_df).messages, "id_mensagem", "dados"
    ) == [
        (7, "é"),
        (2**48 + 7, None),
    ]
