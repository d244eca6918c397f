"""Tests for splitting CSV files into records. The malformed exports are synthetic."""

import gzip

from pyspark.sql import functions as F

from servocast.sources.csv_history import split_fields
from servocast.sources.files import read_csv_lines
from tests.support.settings import setting


def test_small_exports_with_multiline_fields_use_single_scan(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text('note,n\n"a\nb",1\n\n"c",2\n')
    lines_df = read_csv_lines(spark, str(tmp_path), F.lit(1))
    lines_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("ExistingRDD"),
    ) == (1, 0, 0)
    assert lines_df.select("line_no", "line").collect() == [
        (2, '"a\nb",1'),
        (5, '"c",2'),
    ]


def test_whole_file_and_line_based_reads_return_same_records(spark, tmp_path):
    texts = [
        '\ufeff"a\nb",c\r\n"x\r\n\r\ny",1\r\n\r\n2,3',
        'a,b\n1,"open\n2,3\n',
        'a,b\n12",1\n2,3\n\n',
        "\na\n",
        "\n",
    ]
    for file_no, text in enumerate(texts):
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a,b\n1,2\n"))

    def read_records():
        return sorted(
            read_csv_lines(spark, str(tmp_path), F.lit(1), names="*.csv*").collect()
        )

    whole_file_records = read_records()
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16"):
        assert read_records() == whole_file_records
    assert len(whole_file_records) == 7


def test_split_fields_unquotes_only_properly_quoted_fields(spark):
    line = '"a,b","","""",c"","d"e,"f"",""g",,"h'
    fields = spark.range(1).select(split_fields(F.lit(line), F.lit(True))).first()[0]
    assert fields == ["a,b", "", '"', 'c""', '"d"e', 'f","g', "", '"h']
