"""Read raw XML logs and CSV exports from a directory.

File contents don't identify the robot, so the caller supplies an ``asset_id`` expression, usually
:func:`asset_from_path`. Unless the caller also supplies ``file_id``, it increases with the file's
modification time.
"""

from __future__ import annotations

import codecs
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from servocast.functions.arrays import bind_once
from servocast.operators.execution import evaluate_once, join_lookup
from servocast.operators.ordering import SLICE, with_preceding_max
from servocast.sources.csv_history import header_layout
from servocast.storage.scratch import materialize

_PATH_HASH_BITS = 21
_LAYOUT_BYTES = 2000
_FILE_OPEN_COST = "16k"

# An export is read whole if this many files of its size fit in maxPartitionBytes: up to 4 MB by default.
_WHOLE_FILES_PER_TASK = 32
_COMPRESSED_NAME = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DECLARED_ENCODING = r"""\A<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)"""
# Leading bytes that identify an encoding: byte order marks, or "<" encoded as UTF-16.
_ENCODING_SIGNATURES = {
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}


def number_from_path(pattern: str, label: str) -> Column:
    """Extract a number from the file path using the first group of ``pattern``; fail if there is none."""
    path = F.col("_metadata.file_path")
    number = F.regexp_extract(path, pattern, 1).try_cast("long")
    return F.coalesce(
        number, F.raise_error(F.concat(F.lit(f"no {label} in the path "), path))
    )


def asset_from_path(pattern: str) -> Column:
    """Extract the asset ID from the file path using the first group of ``pattern``."""
    return number_from_path(pattern, "asset id")


def _file_metadata_columns(asset_id: Column, file_id: Column | None) -> list[Column]:
    path = F.col("_metadata.file_path")
    landed_at = F.col("_metadata.file_modification_time")
    if file_id is None:
        path_hash = F.pmod(F.xxhash64(path), F.lit(1 << _PATH_HASH_BITS))
        file_id = F.shiftleft(F.unix_millis(landed_at), _PATH_HASH_BITS) + path_hash
    return [
        file_id.alias("file_id"),
        asset_id.cast("long").alias("asset_id"),
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        landed_at.alias("landed_at"),
    ]


def _bin_packed_scan(
    spark: SparkSession, scan: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Build a scan that packs files into partitions by size rather than by count.

    Spark's default 4 MB file open cost limits a task to 32 small files. A scan takes that setting from
    the session that created it, so a cloned session is used to leave the caller's config unchanged.
    """
    scan_session = spark.newSession()
    view_name = f"files_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.openCostInBytes", _FILE_OPEN_COST)
    scan(scan_session.read).createGlobalTempView(view_name)
    files_df = spark.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return files_df


def _decode_document(content: bytes) -> bytes | None:
    """Transcode a document to UTF-8, or return None if its detected or declared encoding cannot decode it."""
    declared = re.match(_DECLARED_ENCODING.encode(), content)
    detected = (
        encoding
        for signature, encoding in _ENCODING_SIGNATURES.items()
        if content.startswith(signature)
    )
    try:
        return content.decode(
            next(detected, declared[1].decode() if declared else "utf-8")
        ).encode()
    except (UnicodeError, LookupError):
        return None


def _decode_documents(contents: pa.Array) -> pa.Array:
    return pa.array(
        [content and _decode_document(content) for content in contents.to_pylist()],
        pa.string(),
    )


def _decode_common_encodings(content: Column) -> Column:
    """Decode a UTF-8, Latin-1 or UTF-16 document in the JVM; return null unless decoding is known to be safe."""
    raw_text = content.cast("string")
    latin1_text = F.decode(content, "ISO-8859-1")
    declared = F.upper(
        F.regexp_extract(F.substring_index(raw_text, ">", 1), _DECLARED_ENCODING, 1)
    )
    has_utf16_bom = F.hex(F.substring(content, 1, 4)).rlike(r"\A(?:FEFF|FFFE(?!0000))")
    # A truncated code unit or an unpaired surrogate would make Spark's decoder fail the job.
    is_safe_utf16 = (F.octet_length(content) % 2 == 0) & latin1_text.rlike(
        r"\A(?>[^\xD8-\xDF]*)\z"
    )
    return (
        F.when(has_utf16_bom, F.when(is_safe_utf16, F.decode(content, "UTF-16")))
        .when(declared == "ISO-8859-1", latin1_text)
        .when(
            declared.isin("", "UTF-8") & ~raw_text.contains("\0"),
            F.try_validate_utf8(raw_text),
        )
    )


@dataclass(frozen=True, eq=False)
class XmlLogFolder:
    """Source for files under ``path`` matching the ``names`` glob, one row per file in the ``tag_logs`` schema.

    Files are decoded using their byte order mark or XML declaration; ``xml_text`` is null on failure.
    Move files into the directory only once fully written. Spark skips zero-byte files, so they
    produce no rows.
    """

    spark: SparkSession
    path: str
    asset_id: Column
    file_id: Column | None = None
    names: str = "*.xml"

    def read(self) -> DataFrame:
        """Read the existing files as a batch."""
        return _bin_packed_scan(self.spark, self._load)

    def read_stream(self) -> DataFrame:
        """Stream files as they arrive."""
        return self._load(self.spark.readStream)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        files_df = reader.load(
            self.path,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            pathGlobFilter=self.names,
            recursiveFileLookup=True,
        )
        files_df = files_df.select(
            *_file_metadata_columns(self.asset_id, self.file_id), "content"
        )
        files_df = evaluate_once(
            files_df, common=_decode_common_encodings(F.col("content"))
        )
        # Spark buffers rows while the Python UDF runs, so drop already decoded bytes first.
        files_df = evaluate_once(
            files_df, other=F.when(F.col("common").isNull(), F.col("content"))
        )
        fallback_text = F.arrow_udf(_decode_documents, "string")("other")
        return files_df.withColumn(
            "xml_text", F.coalesce("common", fallback_text)
        ).drop("content", "common", "other")


def _strip_carriage_return(column_name: str) -> Column:
    line = F.col(column_name)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _quote_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))


def _has_opening_quote(line: Column) -> Column:
    return line.startswith('"') | line.contains(',"')


def _merge_multiline_records(lines: Column) -> Column:
    """Merge a file's physical lines into an array of CSV records, each with ``line_no`` and ``line``."""

    def find_continuations(unbalanced: Column) -> Column:
        def get_quoted_range(line_no: Column, i: Column) -> Column:
            return F.when(
                i % 2 == 0,
                F.sequence(
                    line_no + 1, F.coalesce(F.get(unbalanced, i + 1), F.size(lines) + 1)
                ),
            )

        return F.flatten(F.array_compact(F.transform(unbalanced, get_quoted_range)))

    def split_records(starts: Column) -> Column:
        def build_record(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(lines) + 1)
            # Avoid slice: inside a lambda, it would copy all of the file's lines for every record.
            line = F.concat_ws(
                "\n",
                F.transform(
                    F.sequence(start, end - 1),
                    lambda line_no: F.get(lines, line_no - 1),
                ),
            )
            return F.struct(start.cast("long").alias("line_no"), line.alias("line"))

        return F.transform(starts, build_record)

    line_nos = F.sequence(F.lit(1), F.size(lines))
    unbalanced = F.filter(
        line_nos, lambda line_no: _quote_count(F.get(lines, line_no - 1)) % 2 == 1
    )
    starts = F.when(
        F.exists(lines, _has_opening_quote),
        F.array_except(line_nos, bind_once(unbalanced, find_continuations)),
    ).otherwise(line_nos)
    return bind_once(starts, split_records)


def _whole_file_records(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per record with the file's ``layout``, without a shuffle."""
    content = F.col("content")
    bom_length = F.when(
        F.startswith(content, F.lit(codecs.BOM_UTF8)), len(codecs.BOM_UTF8)
    ).otherwise(0)
    text_length = (
        F.octet_length(content)
        - bom_length
        - F.endswith(content, F.lit(b"\n")).cast("int")
    )
    lines = F.split(
        F.substring(content, bom_length + 1, text_length).cast("string"), "\n"
    )
    files_df = evaluate_once(
        files_df, records=bind_once(lines, _merge_multiline_records)
    ).withColumn("header", F.col("records")[0]["line"])
    files_df = evaluate_once(
        files_df, layout=header_layout(_strip_carriage_return("header"), quoting=True)
    )
    return files_df.select("file_id", "asset_id", "layout", F.inline("records"))


def _join_continued_lines(lines: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Merge lines into records with their file's ``layout``. A line after an odd quote count continues a field."""
    split_window = Window.partitionBy("file_name", SLICE).orderBy("line_no")
    quotes_before = (
        F.col("earlier_quotes") + F.sum("quotes").over(split_window) - F.col("quotes")
    )
    lines = materialize(
        lines.withColumn(
            "opens",
            F.when(~F.col("quoting") | (quotes_before % 2 == 0), F.col("line_no")),
        )
    )
    records_df = materialize(
        with_preceding_max(lines, ["file_name"], ["line_no"], opened=F.col("opens"))
        .groupBy(
            "file_name",
            "file_id",
            "asset_id",
            F.coalesce("opens", "opened").alias("first_line"),
        )
        .agg(
            F.concat_ws(
                "\n", F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
            ).alias("line"),
            F.min(SLICE).alias(SLICE),
        )
        .withColumnRenamed("first_line", "line_no")
    )
    layout = header_layout(_strip_carriage_return("line"), quoting=True)
    headers_df = records_df.filter("line_no = 1").select(
        "file_name", layout.alias("layout")
    )
    # Splits are bounded in size, so replicating the header per split avoids join skew on large files.
    layouts_df = headers_df.join(splits_df.select("file_name", SLICE), "file_name")
    return join_lookup(
        records_df, layouts_df, ["file_name", SLICE], salts=1, row_bytes=_LAYOUT_BYTES
    )


def _split_file_records(
    spark: SparkSession, read_lines: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read files in parallel splits and return one row per record with its file's ``layout``.

    The first pass finds each file's header and counts the lines and quotes per split. The second pass
    uses these counts to number each line and detect whether it starts inside a quoted field. Lines are
    shuffled only if there are multiline records.
    """
    lines = _bin_packed_scan(spark, read_lines)
    file_window = Window.partitionBy("file_name")
    split_keys = ["file_name", SLICE]
    cumulative_window = file_window.orderBy(SLICE)
    splits_df = materialize(
        lines.groupBy(*split_keys)
        .agg(
            F.count("*").alias("lines"),
            F.max("position").alias("last_position"),
            F.min_by("line", "position").alias("first_line"),
            F.sum("quotes").alias("all_quotes"),
            F.max(F.col("quotes") % 2 == 1).alias("unbalanced"),
            F.max(_has_opening_quote(F.col("line"))).alias("quoting"),
        )
        .select(
            *split_keys,
            F.first("first_line").over(cumulative_window).alias("header"),
            (F.sum("lines").over(cumulative_window) - F.col("last_position")).alias(
                "shift"
            ),
            (F.sum("all_quotes").over(cumulative_window) - F.col("all_quotes")).alias(
                "earlier_quotes"
            ),
            F.max("quoting").over(file_window).alias("quoting"),
            "unbalanced",
        )
    )
    line_no = F.col("position") + F.col("shift")
    if splits_df.filter("quoting AND unbalanced").isEmpty():
        layouts_df = splits_df.select(
            *split_keys,
            "shift",
            header_layout(_strip_carriage_return("header"), quoting=True).alias(
                "layout"
            ),
        )
        return join_lookup(
            lines, layouts_df, split_keys, salts=1, row_bytes=_LAYOUT_BYTES
        ).withColumn("line_no", line_no)
    numbered_df = join_lookup(
        lines, splits_df.drop("header"), split_keys, salts=1
    ).withColumn("line_no", line_no)
    return _join_continued_lines(numbered_df, splits_df)


def _max_bytes_per_task(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes`` as a number of bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def read_csv_lines(
    spark: SparkSession,
    path: str,
    asset_id: Column,
    file_id: Column | None = None,
    names: str = "*.csv",
) -> DataFrame:
    """Read data lines from files under ``path`` matching the ``names`` glob, as input for ``parse_lines``.

    A small file is split into records by the task that reads it. Large or compressed files are read
    line by line, in parallel splits where possible. A multiline record takes the number of its first line.
    """
    listing_options = {"pathGlobFilter": names, "recursiveFileLookup": True}
    is_small = (
        F.col("_metadata.file_size")
        <= _max_bytes_per_task(spark) // _WHOLE_FILES_PER_TASK
    )
    can_read_whole = is_small & ~F.col("_metadata.file_name").rlike(_COMPRESSED_NAME)

    def read_files(reader: DataFrameReader) -> DataFrame:
        files_df = reader.load(
            path, "binaryFile", _BINARY_FILE_SCHEMA, **listing_options
        )
        return files_df.select(
            *_file_metadata_columns(asset_id, file_id),
            can_read_whole.alias("is_whole"),
            "content",
        )

    def read_lines(reader: DataFrameReader) -> DataFrame:
        lines = reader.text(path, lineSep="\n", **listing_options).filter(
            ~can_read_whole
        )
        return lines.select(
            *_file_metadata_columns(asset_id, file_id),
            F.col("_metadata.file_block_start").alias(SLICE),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
            _quote_count(F.col("value")).alias("quotes"),
        )

    columns = [
        "file_id",
        "line_no",
        "asset_id",
        "layout",
        _strip_carriage_return("line").alias("line"),
    ]
    files_df = _bin_packed_scan(spark, read_files)
    records_df = _whole_file_records(files_df.filter("is_whole")).select(*columns)
    if not files_df.filter("NOT is_whole").isEmpty():
        records_df = records_df.union(
            _split_file_records(spark, read_lines).select(*columns)
        )
    return records_df.filter((F.col("line_no") > 1) & (F.col("line") != ""))
