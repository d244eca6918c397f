"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from servocast.plans.listing import all_plans
from servocast.sources.catalog import scan_table
from servocast.sources.csv_history import data_lines, is_valid_line, parse_lines
from servocast.sources.wire import valid_frames
from servocast.sources.xml_logs import check_logs, explode_frames, pivoted_frames


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_xml_frame_extraction_parses_once_without_shuffle(
    spark, awkward_dir, explained
):
    logs_df = check_logs(scan_table(spark, awkward_dir, "tag_logs")).withColumn(
        "pivoted", pivoted_frames()
    )
    plan = explained(explode_frames(logs_df, "pivoted"))
    assert (count_shuffles(plan), plan.count("from_xml(")) == (0, 1)


def test_csv_frame_extraction_does_not_shuffle(spark, awkward_dir, explained):
    lines_df = data_lines(scan_table(spark, awkward_dir, "history_files"))
    assert count_shuffles(explained(parse_lines(lines_df).filter(is_valid_line()))) == 0


def test_filtering_messages_does_not_reparse_json(spark, awkward_dir, explained):
    plan = explained(
        valid_frames(scan_table(spark, awkward_dir, "sensor_messages")).filter(
            "speed > 0"
        )
    )
    assert not re.search(r"Condition : .*from_json", plan)
    assert plan.count("from_json(") == 1


def test_python_udf_only_receives_text_rejected_by_jvm_parser(
    spark, awkward_dir, explained
):
    for df, jvm_parsed_column in [
        (
            valid_frames(scan_table(spark, awkward_dir, "sensor_messages")).filter(
                "speed > 0"
            ),
            "_regular",
        ),
        (
            check_logs(scan_table(spark, awkward_dir, "tag_logs")).filter(
                "verdict = 'ok'"
            ),
            "_ordinary",
        ),
    ]:
        (udf_call,) = re.findall(
            r"^\(\d+\) \w*Python.*\n.*\n(.*)", explained(df), re.MULTILINE
        )
        assert f"read(CASE WHEN isnull({jvm_parsed_column}" in udf_call


@pytest.mark.parametrize(
    "name",
    ["record_counts", "forecast_vs_actual", "channel_profile", "approx_band_limits"],
)
def test_simple_reports_shuffle_once(spark, awkward_dir, explained, name):
    assert count_shuffles(explained(all_plans()[name](spark, awkward_dir))) == 1


def test_next_forecast_prunes_scan_and_applies_window_limit_before_shuffle(
    spark, awkward_dir, explained
):
    plan = explained(all_plans()["next_forecast"](spark, awkward_dir))
    assert re.search(r"row_number\(\), 100, Partial", plan)
    assert "IsNotNull(ts)" in plan
    assert "torque_feedback" not in plan
