"""Parse CSV exports of frames. Each file has its own header, so columns are resolved per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servocast.channels import CHANNELS, TAGS
from servocast.functions.arrays import bind_once
from servocast.functions.times import parse_time
from servocast.functions.values import (
    channel_index,
    is_bad_text,
    is_missing_text,
    is_integer_text,
    parse_number,
    row_total,
)
from servocast.operators.execution import evaluate_once, join_lookup
from servocast.sources.wire import TIME_FIELD

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column, quoting: Column) -> Column:
    """Split a CSV line into fields. If ``quoting`` is true, quoted fields may hold any text, with quotes doubled."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped
        ).otherwise(field)

    # The regex itself strips the enclosing quotes from fields with no embedded quotes.
    pattern = f'(?:"(?=[^"]*",))?+((?<=")[^"]*|{_QUOTED_FIELD}|[^,]*+)"?+,'
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(pattern))
    return F.when(quoting & line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _index_in(names: Column, name: Column | str) -> Column:
    return (F.array_position(names, name) - 1).cast("int")


def header_layout(header_line: Column, quoting: bool = False) -> Column:
    """Parse a header into its column ``names`` and the ``time`` and ``tags`` indexes (-1 if absent)."""

    def build_layout(names: Column) -> Column:
        return F.struct(
            names.alias("names"),
            _index_in(names, TIME_FIELD).alias("time"),
            F.transform(
                F.lit(list(TAGS.values())), lambda tag: _index_in(names, tag)
            ).alias("tags"),
            F.lit(quoting).alias("quoting"),
        )

    return bind_once(split_fields(header_line, F.lit(quoting)), build_layout)


def _split_line_fields() -> Column:
    return split_fields(F.col("line"), F.col("layout.quoting"))


def data_lines(files_df: DataFrame) -> DataFrame:
    """Explode each ``csv_text`` into its non-empty lines after the header, with ``line_no`` and ``layout``."""
    split_df = evaluate_once(files_df, _lines=F.split("csv_text", r"\r?\n"))
    return (
        evaluate_once(split_df, layout=header_layout(F.col("_lines")[0]))
        .select(
            "file_id",
            "asset_id",
            "layout",
            F.posexplode("_lines").alias("_index", "line"),
        )
        .filter((F.col("_index") > 0) & (F.col("line") != ""))
        .select(
            "file_id",
            (F.col("_index") + 1).cast("long").alias("line_no"),
            "asset_id",
            "layout",
            "line",
        )
    )


def parse_lines(
    lines_df: DataFrame,
    time_formats: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate data lines, adding a ``verdict`` and, for ``good`` lines, ``ts`` and the channels.

    The verdict is the first match among ``field_count``, ``bad_time``, ``bad_value`` and
    ``good``. The raw ``line`` is kept only for invalid rows. ``time_formats`` lists additional Spark
    datetime patterns to accept. Any ``extra_columns`` are returned as strings in the ``extra`` struct.
    """
    fields = F.col("_fields")
    cells = F.col("_cells")
    numbers = F.col("_numbers")
    df = evaluate_once(lines_df, _fields=_split_line_fields())
    extra = F.struct(
        *[
            F.get(fields, _index_in(F.col("layout.names"), name)).alias(name)
            for name in extra_columns
        ]
    )
    df = evaluate_once(
        df, _cells=F.transform("layout.tags", lambda index: F.get(fields, index))
    )
    df = evaluate_once(
        df,
        _ts=parse_time(F.get(fields, "layout.time"), time_formats),
        _numbers=F.transform(cells, parse_number),
    )
    verdict = (
        F.when(F.size(fields) != F.size("layout.names"), "field_count")
        .when(F.col("_ts").isNull(), "bad_time")
        .when(
            F.array_contains(F.zip_with(cells, numbers, is_bad_text), True), "bad_value"
        )
        .otherwise("good")
    )
    return (
        evaluate_once(df, verdict=verdict)
        .withColumn("extra", extra)
        .selectExpr(
            "file_id",
            "line_no",
            "asset_id",
            "verdict",
            "if(verdict = 'good', _ts, NULL) AS ts",
            *[
                f"if(verdict = 'good', _numbers[{index}], NULL) AS {name}"
                for index, name in enumerate(CHANNELS)
            ],
            "if(verdict = 'good', NULL, line) AS line",
            *(["extra"] if extra_columns else []),
        )
    )


def is_valid_line() -> Column:
    """Return a predicate for parsed lines that contain a valid frame."""
    return F.col("verdict") == "good"


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return the type that CSV schema inference would assign to each column of each file.

    ``left_out`` flags the sensor columns that a sum over "all floating-point columns" would miss:
    those with only integers and those with an unparseable value.
    """
    cell, fields = F.col("cell"), _split_line_fields()
    cells_df = lines_df.filter(F.size(fields) == F.size("layout.names")).select(
        "file_id", "layout.names", F.posexplode(fields).alias("index", "cell")
    )
    column_stats_df = cells_df.groupBy(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        F.get("names", "index").alias("column_name"),
    ).agg(
        F.count("*").alias("cells"),
        F.count(parse_number(cell)).alias("numbers"),
        F.count_if(is_missing_text(cell)).alias("missing"),
        F.every(is_integer_text(cell)).alias("whole"),
    )
    invalid_count = F.col("cells") - F.col("numbers") - F.col("missing")
    inferred_type = (
        F.when(invalid_count > 0, "string")
        .when(F.col("whole"), "integer")
        .otherwise("double")
    )
    return column_stats_df.select(
        "file_id",
        "column_no",
        "column_name",
        "numbers",
        "missing",
        invalid_count.alias("bad"),
        inferred_type.alias("inferred_type"),
        (F.col("column_name").isin(*TAGS.values()) & (inferred_type != "double")).alias(
            "left_out"
        ),
    )


def inferred_totals(lines_df: DataFrame) -> DataFrame:
    """Sum each valid line over all channels (``total``) and over those inferred as double (``inferred_total``)."""
    channel_bit = F.expr("shiftleft(1, channel)")
    exclusion_masks_df = (
        infer_column_types(lines_df)
        .groupBy("file_id", channel_index(F.col("column_name")).alias("channel"))
        .agg(F.min_by("left_out", "column_no").alias("left_out"))
        .filter("left_out")
        .groupBy("file_id")
        .agg(F.bit_or(channel_bit).alias("mask"))
    )
    masked_cols = {
        name: F.expr(f"if(getbit(mask, {index}) = 0, {name}, NULL)")
        for index, name in enumerate(CHANNELS)
    }
    return (
        join_lookup(
            parse_lines(lines_df).filter(is_valid_line()),
            exclusion_masks_df,
            ["file_id"],
            "left",
            salts=1,
        )
        .fillna(0, ["mask"])
        .withColumns({"left_out": F.bit_count("mask"), "total": row_total(CHANNELS)})
        .withColumns(masked_cols)
        .withColumn("inferred_total", row_total(CHANNELS))
        .select(
            "file_id",
            "line_no",
            "asset_id",
            "ts",
            "left_out",
            "total",
            "inferred_total",
        )
    )
