"""Tests for streaming failure recovery: each micro-batch is written, fails before commit and is retried."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from servocast.channels import TRAINING_INPUTS
from servocast.model.store import ModelStore, UnusableModelError
from servocast.operators.incidents import alert_episodes
from servocast.sources.catalog import SCHEMAS
from servocast.sources.topic import FolderStream, FolderTopic
from servocast.streaming.error_tracking import ErrorTracker
from servocast.streaming.intake import Archiver, Deduplicator, LogIngest
from servocast.streaming.live_tables import FrameAssembler, TrendWindows
from servocast.streaming.monitor import (
    AlertNotifier,
    EventTimeMonitor,
    Monitor,
    PerAssetMonitor,
    read_status,
)
from servocast.streaming.online_training import LearningMonitor
from servocast.streaming.replay import replay
from servocast.streaming.sessions import SessionTracker
from servocast.streaming.silences import SilenceDetector
from tests.support import brute_force as slow
from tests.support.builders import (
    RECURRENT_NETWORK,
    SPEED_TAG,
    timestamp_at,
    make_files_df,
    history,
    make_messages_df,
    make_payload,
    table,
    make_tiny_model,
    make_xml_log,
)
from tests.support.compare import assert_same_rows, collect_column, collect_rows


def run_with_failures(tmp_path, batches, make_job):
    source = FolderStream(
        batches[0].sparkSession, str(tmp_path / "source"), batches[0].schema.toDDL()
    )
    for input_df in batches:
        source.deliver(input_df)
        failing_job = make_job(str(tmp_path / "job"))

        def process_and_fail(batch_df, batch_id, process=failing_job.process):
            process(batch_df, batch_id)
            raise RuntimeError("lost before the commit")

        failing_job.process = process_and_fail
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            failing_job.catch_up(source)
        job = make_job(str(tmp_path / "job"))
        job.catch_up(source)
    return job


def make_message_batches(spark, *payload_lists):
    return [
        make_messages_df(spark, payloads, first_id=100 * index)
        for index, payloads in enumerate(payload_lists)
    ]


def make_speed_payloads(*speeds):
    return [make_payload(0, speed) for speed in speeds]


def test_ingest_publishes_files_exactly_once_and_orders_backlog_by_event_time(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    valid_log = make_xml_log((timestamp_at(0).isoformat(), SPEED_TAG, "1"))
    later_log = make_xml_log((timestamp_at(1).isoformat(), SPEED_TAG, "1"))
    batches = [
        make_files_df(spark, "tag_logs", [valid_log, None]),
        make_files_df(spark, "tag_logs", [later_log, valid_log], first_id=3),
    ]
    job = run_with_failures(
        tmp_path, batches, lambda folder: LogIngest(spark, folder, topic)
    )

    assert sorted(topic.read().select("message_id", "file_id").collect()) == [
        (1, 1),
        (2, 4),
        (3, 3),
    ]
    assert sorted(job.ledger.read().select("file_id", "messages").collect()) == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
    ]
    assert collect_column(
        spark.read.parquet(f"{job.folder}/quarantine"), "file_id"
    ) == [2]


def test_notifier_writes_exactly_once_with_bounded_state(spark, tmp_path):
    batches = make_message_batches(
        spark,
        [*make_speed_payloads(900, 1, 1, 500, 500), "heartbeat"],
        make_speed_payloads(500),
        make_speed_payloads(1, -201),
    )
    job = run_with_failures(
        tmp_path,
        batches,
        lambda folder: AlertNotifier(spark, folder, make_tiny_model(), archive=True),
    )

    assert collect_column(job.status.read().orderBy("seq"), "forecast") == [
        None,
        None,
        1,
        500,
        500,
        500,
        1,
        -201,
    ]
    notifications = (
        job.outbox.read().orderBy("seq").select("seq", "notice", "alerts").collect()
    )
    assert notifications == [
        (4, "raised", None),
        (7, "cleared", 3),
        (8, "raised", None),
    ]
    assert sorted(
        alert_episodes(job.log()).select("first_seq", "alerts").collect()
    ) == [(4, 3), (8, 1)]
    assert job.quarantine.read().select("payload", "reason").collect() == [
        ("heartbeat", "not_object")
    ]
    assert job.archive.read().count() == 8
    assert job.state.read().collect() == [(1, 8, [1, -201])]


def test_event_time_monitor_emits_frames_once_finalized(spark, tmp_path):
    event_times = [[103, 101, 120], [115, 109.9, 110, 120, 125]]
    batches = make_message_batches(
        spark,
        *[
            [make_payload(seconds, seconds) for seconds in batch]
            for batch in event_times
        ],
    )
    job = run_with_failures(
        tmp_path,
        batches,
        lambda folder: EventTimeMonitor(spark, folder, make_tiny_model()),
    )

    assert collect_column(job.status.read().orderBy("seq"), "total") == [101, 103, 110]
    assert collect_column(
        read_status(spark, job.folder).orderBy("seq"), "message_id"
    ) == [1, 0, 102, 100, 2, 104]
    assert job.late.read().select("message_id", "lateness_us").collect() == [
        (101, 10_100_000)
    ]


def test_last_alert_of_idle_asset_is_persisted_and_not_rewritten(spark):
    alerting_df = make_messages_df(
        spark,
        [make_payload(seconds, speed) for seconds, speed in enumerate([1, 1, 900])],
    )
    batches = [
        alerting_df,
        make_messages_df(spark, [make_payload(500)], first_id=10, asset_id=2),
    ]
    job = replay(
        batches, lambda folder: EventTimeMonitor(spark, folder, make_tiny_model())
    )

    def collect_alerts():
        return (
            read_status(spark, job.folder)
            .filter("status = 'alert'")
            .select("message_id", "provisional")
            .collect()
        )

    assert collect_alerts() == [(3, True)]
    assert collect_column(
        spark.read.parquet(f"{job.folder}/waiting/changes"), "asset_id"
    ) == [2]
    for _ in range(2):
        job.finish()
        assert (collect_alerts(), job.status.read().count()) == ([(3, False)], 4)
    with pytest.raises(ValueError, match="has ended"):
        job.catch_up(None)


def test_asset_without_usable_model_falls_back_to_fleet_model(spark, tmp_path):
    for asset_id, periods in [(1, 3), (2, 4), (3, 3)]:
        ModelStore(spark, f"{tmp_path}/asset_id={asset_id}").save(
            make_tiny_model(RECURRENT_NETWORK, periods)
        )
    next(tmp_path.glob("asset_id=3/*/*.parquet")).write_text("made-up damage")
    messages = [
        (3 * asset_id + n, asset_id, timestamp_at(0), make_payload(0, speed))
        for asset_id in range(1, 5)
        for n, speed in enumerate([4, 8, -4])
    ]
    job = replay(
        [table(spark, "sensor_messages", messages)],
        lambda folder: PerAssetMonitor(spark, folder, make_tiny_model(), str(tmp_path)),
    )
    actual = (
        job.status.read()
        .filter("seq = 3")
        .orderBy("asset_id")
        .select("model_source", "forecast")
        .collect()
    )
    assert actual == [("own", -3.25)] + [("fleet", -4.0)] * 3


def test_silence_is_reported_exactly_once_before_asset_resumes(spark, tmp_path):
    event_batches = [
        [(1, 1, 0), (2, 2, 30)],
        [(3, 2, 61), (4, 2, 50)],
        [(5, 2, 80), (6, 1, 75)],
    ]
    batches = [
        table(
            spark,
            "sensor_messages",
            [
                (n, asset_id, timestamp_at(seconds), make_payload(0))
                for n, asset_id, seconds in events
            ],
        )
        for events in event_batches
    ]
    job = run_with_failures(
        tmp_path, batches, lambda folder: SilenceDetector(spark, folder)
    )
    assert [
        collect_column(job.outbox.read_batches([batch_id]), "notice")
        for batch_id in range(3)
    ] == [[], ["silent"], ["resumed"]]
    assert [tuple(row.values()) for row in collect_rows(job.silences())] == [
        (1, 1, timestamp_at(0), timestamp_at(61), 6, 80_000_000)
    ]


def test_monitor_forecasts_match_reference_across_many_micro_batches(spark, tmp_path):
    """Asset 2 is idle during state compaction and resumes afterwards."""
    messages = [
        (n, 2 if n in (0, 1, 10) else 1, timestamp_at(0), make_payload(0, float(n * n)))
        for n in range(11)
    ]
    source = FolderStream(
        spark,
        str(tmp_path / "source"),
        SCHEMAS["sensor_messages"],
        max_files_per_batch=1,
    )
    for message in messages:
        source.deliver(table(spark, "sensor_messages", [message]))
    job = Monitor(spark, str(tmp_path / "job"), make_tiny_model(RECURRENT_NETWORK))
    job.catch_up(source)

    frames = [
        {"message_id": n, "asset_id": asset_id, "ts": ts, "speed": n * n}
        for n, asset_id, ts, _ in messages
    ]
    expected = slow.score_series(
        slow.build_series(frames, order=[], gate=None),
        slow.extract_weights(vars(RECURRENT_NETWORK)),
        periods=3,
    )
    columns = ["message_id", "seq", "forecast"]
    assert job.status.next_batch() == len(messages)
    assert_same_rows(
        job.status.read().select(*columns), slow.project_rows(expected, *columns)
    )


def test_warm_start_reads_history_only_once(spark):
    histories = iter([history(spark, [(1, n, 1.0) for n in range(5)]), None])

    def make_warm_started_monitor(folder):
        monitor = Monitor(spark, folder, make_tiny_model())
        monitor.warm_start(next(histories))
        return monitor

    job = replay(
        make_message_batches(spark, make_speed_payloads(2), make_speed_payloads(3)),
        make_warm_started_monitor,
    )
    assert sorted(job.status.read().select("seq", "forecast").collect()) == [
        (6, 2.0),
        (7, 3.0),
    ]


def test_monitor_rejects_restart_with_different_input_features(spark, tmp_path):
    Monitor(spark, str(tmp_path), make_tiny_model())
    with pytest.raises(ValueError, match="other features"):
        Monitor(spark, str(tmp_path), make_tiny_model(inputs=TRAINING_INPUTS))


def test_monitor_rejects_window_longer_than_stored_state(spark, tmp_path):
    Monitor(spark, str(tmp_path), make_tiny_model(periods=4))
    Monitor(spark, str(tmp_path), make_tiny_model(periods=3))
    with pytest.raises(ValueError, match="windows of 3, not 4"):
        Monitor(spark, str(tmp_path), make_tiny_model(periods=4))


def test_monitor_log_rejects_multi_step_forecast_horizon(spark, tmp_path):
    with pytest.raises(UnusableModelError, match="horizon"):
        Monitor(spark, str(tmp_path), replace(make_tiny_model(), horizon=10)).log()


def test_learning_monitor_trains_on_each_block_once_then_promotes_model(
    spark, tmp_path
):
    """Blocks 1, 5 and 9 are held out. Block 9 is out of distribution, so it prevents the last promotion."""
    totals = [*range(1, 29), -30, 30, -30]
    batches = make_message_batches(
        spark,
        make_speed_payloads(*totals[:7]),
        make_speed_payloads(*totals[7:8]),
        make_speed_payloads(*totals[8:19]),
        make_speed_payloads(*totals[19:]),
    )
    job = run_with_failures(
        tmp_path,
        batches,
        lambda folder: LearningMonitor(
            spark, folder, make_tiny_model(RECURRENT_NETWORK), updates_per_batch=1
        ),
    )

    rows = collect_rows(job.status.read().orderBy("seq"))
    assert [row["model_step"] for row in rows] == [100] * 7 + [101] * 12 + [102] * 12
    promotions = collect_rows(job.promotions.read().orderBy("step"))
    assert [(row["step"], row["blocks"]) for row in promotions] == [(101, 1), (102, 3)]
    assert all(row["mse"] < row["start_mse"] for row in promotions)
    networks_by_step = {
        100: RECURRENT_NETWORK,
        **{step: job.models.load(step).network for step in (101, 102)},
    }
    for row in rows[2:]:
        expected = slow.outputs(
            slow.extract_weights(vars(networks_by_step[row["model_step"]])),
            [totals[row["seq"] - 3 : row["seq"]]],
        )
        assert row["forecast"] == pytest.approx(expected[0, -1], abs=1e-12)


def test_deduplicator_forwards_first_occurrence_unchanged(spark, tmp_path):
    output_topic = FolderTopic(spark, str(tmp_path / "clean"))
    first_payload = f" {make_payload(0, file_name=None)} "
    batches = make_message_batches(
        spark,
        [first_payload, make_payload(0, 2, None)],
        [make_payload(0, 3, None), make_payload(-(10**6))],
    )
    run_with_failures(
        tmp_path, batches, lambda folder: Deduplicator(spark, folder, output_topic)
    )
    assert sorted(output_topic.read().select("message_id", "payload").collect()) == [
        (0, first_payload),
        (101, make_payload(-(10**6))),
    ]


def test_aggregation_counts_retried_batch_once_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    batches = make_message_batches(
        spark, make_speed_payloads(1, 2), make_speed_payloads(6)
    )
    job = run_with_failures(
        tmp_path, batches, lambda folder: TrendWindows(spark, folder)
    )
    assert job.table.read().select("frames", "mean").collect() == [(3, 3.0)] * 4
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_watermark_closes_old_windows_and_counts_late_frames_once(spark, tmp_path):
    batches = make_message_batches(
        spark,
        [make_payload(0), make_payload(9000)],
        [make_payload(9000)],
        [make_payload(0)],
    )
    job = run_with_failures(
        tmp_path,
        batches,
        lambda folder: TrendWindows(
            spark, folder, slide="60 seconds", lateness="1 hour"
        ),
    )
    assert collect_column(job.table.read().orderBy("window_start"), "frames") == [1, 2]
    assert collect_rows(job.late.read().drop("asset_id")) == [
        {"window_start": timestamp_at(0), "missed": 1}
    ]


def test_watermark_routes_late_messages_and_readings_to_late_table(spark, tmp_path):
    event_times = [[0, 9000], [9001], [1, 8000, 9000]]
    output_topic = FolderTopic(spark, str(tmp_path))
    batches = make_message_batches(
        spark,
        *[[make_payload(n, file_name=None) for n in batch] for batch in event_times],
    )
    job = replay(
        batches,
        lambda folder: Deduplicator(spark, folder, output_topic, lateness="1 hour"),
    )
    assert sorted(collect_column(output_topic.read(), "message_id")) == [0, 1, 100, 201]
    assert job.late.read().select("message_id", "payload").collect() == [
        (200, make_payload(1, file_name=None))
    ]

    records = [
        [(1, n, 1, timestamp_at(n).isoformat(), SPEED_TAG, str(n)) for n in batch]
        for batch in event_times
    ]
    batches = [table(spark, "tag_readings", batch) for batch in records]
    job = replay(
        batches, lambda folder: FrameAssembler(spark, folder, lateness="1 hour")
    )
    assert sorted(collect_column(job.table.read(), "speed")) == [0, 8000, 9000, 9001]
    assert collect_rows(job.late.read()) == [
        {"asset_id": 1, "ts": timestamp_at(1), "missed": 1}
    ]


def test_job_with_trigger_interval_waits_for_data_on_empty_topic(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = Archiver(spark, str(tmp_path / "job"))
    query = job.start(topic, interval="100 milliseconds")
    try:
        for batch_df in make_message_batches(
            spark, make_speed_payloads(1), make_speed_payloads(2)
        ):
            topic.forward(batch_df)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_column(job.archive.read(), "total")) == [1, 2]


def test_late_frame_merges_two_sessions(spark, tmp_path):
    batches = make_message_batches(
        spark,
        [make_payload(seconds) for seconds in (0, 60, 160, 400)],
        [make_payload(110), make_payload(390)],
    )
    job = run_with_failures(
        tmp_path, batches, lambda folder: SessionTracker(spark, folder)
    )
    sessions = [
        tuple(row.values())[1:]
        for row in collect_rows(job.sessions().orderBy("first_ts"))
    ]
    assert sessions == [
        (timestamp_at(0), timestamp_at(0), 1, None),
        (timestamp_at(60), timestamp_at(160), 3, 60e6),
        (timestamp_at(390), timestamp_at(400), 2, 230e6),
    ]


def test_error_tracker_joins_forecasts_to_out_of_order_actuals_exactly_once(
    spark, tmp_path
):
    asset_id = 2**62 + 1
    rows_by_seq = {
        seq: (1, seq, asset_id, timestamp_at(seq % 100), float(seq), 0.0)
        for seq in (4094, 4095, 4096, 9000, 13000)
    }
    batches = [
        table(spark, "monitor_log", map(rows_by_seq.get, seqs))
        for seqs in ([4096, 4095, 9000, 13000], rows_by_seq)
    ]
    job = run_with_failures(
        tmp_path, batches, lambda folder: ErrorTracker(spark, folder)
    )
    assert collect_rows(job.errors()) == [
        {
            "asset_id": asset_id,
            "window_start": timestamp_at(0),
            "n": 2,
            "mse": (4095**2 + 4096**2) / 2,
            "worst": 4096,
        }
    ]
