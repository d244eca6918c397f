"""Tests for training from a monitor's archive, using synthetic frames."""

from servocast.channels import CHANNELS
from servocast.jobs import train
from servocast.sources.archive import frame_archive


def test_training_parses_archive_once(spark, tmp_path, monkeypatch):
    archive = frame_archive(spark, str(tmp_path / "archive"))
    parsed_count = spark.sparkContext.accumulator(0)
    key_exprs = [
        "id AS message_id",
        "1L AS asset_id",
        "'log' AS file_name",
        "timestamp_seconds(id) AS ts",
    ]
    archive.append(
        spark.range(40).selectExpr(
            *key_exprs, *[f"1D AS {name}" for name in CHANNELS], "28D AS total"
        ),
        0,
    )

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    frames_df = archive.read()
    monkeypatch.setattr(
        archive, "read", lambda: frames_df.mapInArrow(count_rows, frames_df.schema)
    )
    monkeypatch.setattr(train, "frame_archive", lambda *_: archive)
    settings = train.TrainingSettings(hidden_sizes=(2,), periods=5, epochs=1)
    report = train.train_from_archive(
        spark, archive.folder.path, str(tmp_path / "models"), settings
    )
    assert parsed_count.value == report.points == 40
