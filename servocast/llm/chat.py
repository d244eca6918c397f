"""Apply a chat template to multimodal conversations for training, using only built-in Spark functions.

A turn is rendered as ``<turn><role>user</role>content</turn>`` followed by a newline. Its parts are separated by
newlines, and attachments become ``<image/>``, ``<audio/>`` or ``<document/>`` placeholders. If a text or role
contains one of these tags, a backslash is inserted after its ``<``, even if backslashes are already there. This
makes the escaping exactly reversible and leaves all other text unchanged.

Positions are zero-based UTF-8 byte offsets, matching what a byte-level tokenizer reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servocast.functions.arrays import array_sum, bind_once
from servocast.llm.shuffles import materialise, broadcast_if_small
from servocast.operators.ordering import number_rows

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 1024

_EXAMPLE_KEYS = ("conv_id", "segment", "n_segments")
_TAG_LOOKAHEAD = r"(?=\\*/?(?:turn|role|image|audio|document)/?>)"
_TURN_PATTERN = r"(?s)<turn><role>(.*?)</role>(.*?)</turn>\n"


def escape_tags(text: Column) -> Column:
    """Escape any template tags in the text."""
    return F.regexp_replace(text, "<" + _TAG_LOOKAHEAD, r"<\\")


def unescape_tags(text: Column) -> Column:
    """Reverse :func:`escape_tags`."""
    return F.regexp_replace(text, r"<\\" + _TAG_LOOKAHEAD, "<")


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Converts a content part to its ``kind``, rendered text (``surface``) and token count (``tokens``).

    The fields describe the model's encoders; override a ``visit_`` method to use a different rule. A missing
    or invalid size defaults to one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and unknown types are treated as text."""
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        return F.coalesce(
            *[
                F.when(part["type"] == kind, handler(part))
                for kind, handler in handlers.items()
            ],
            self.visit_text(part),
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text, treating null as empty. Counting its tokens is left to the tokenizer."""
        return self._flat(
            "text", escape_tags(F.coalesce(part["text"], F.lit(""))), F.lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per square patch."""
        patch_cols, patch_rows = (
            self._units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._flat("image", F.lit("<image/>"), patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting a fixed number of tokens per second with the duration rounded up."""
        return self._flat(
            "audio",
            F.lit("<audio/>"),
            self._units(part["seconds"]) * self.tokens_per_second,
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return self._flat(
            "document",
            F.lit("<document/>"),
            self._units(part["pages"]) * self.tokens_per_page,
        )

    @staticmethod
    def _units(amount: Column) -> Column:
        return F.when(amount.between(1, 2**31), F.ceil(amount)).otherwise(1)

    @staticmethod
    def _flat(kind: str, rendered_text: Column, token_count: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            rendered_text.alias("surface"),
            token_count.cast("long").alias("tokens"),
        )


def _assign_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``segment`` and its conversation's ``n_segments``. Only long conversations need sorting."""
    long_ids = materialise(
        turns.groupBy(F.col("conv_id").alias("long_id"))
        .count()
        .filter(F.col("count") > max_turns)
        .drop("count")
    )
    single_segment_cols = {
        "segment": F.lit(0).cast("long"),
        "n_segments": F.lit(1).cast("long"),
    }
    if long_ids.isEmpty():
        return turns.withColumns(single_segment_cols)
    long_ids = broadcast_if_small(long_ids)
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    # Wrap the nullable id in a struct so that the key is never null.
    numbered = number_rows(
        turns.join(long_ids, join_condition, "left_semi").withColumn(
            "key", F.struct("conv_id")
        ),
        ["key"],
        _turn_order(),
    )
    segmented = numbered.selectExpr(
        *turns.columns,
        f"(seq - 1) div {max_turns} AS segment",
        f"(last_seq - 1) div {max_turns} + 1 AS n_segments",
    )
    return (
        turns.join(long_ids, join_condition, "left_anti")
        .withColumns(single_segment_cols)
        .unionByName(segmented)
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("parts")]


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build one training example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    Each output row has ``conv_id``, the formatted ``text``, ``loss_spans`` (start and length of each assistant
    text part), ``attachments`` (kind, URI, start and tokens, in order) and ``attachment_tokens``. A conversation
    with more than ``segment_turns`` turns is distributed across the cluster and returned as ``n_segments``
    rows, indexed by ``segment`` from 0, whose texts concatenate to the full conversation.

    Turns are ordered by turn number (nulls last), then by role and parts. Duplicate rows are kept as separate turns.
    Null roles and null or empty parts are treated as empty text, and rows with a null id form one conversation.
    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts"
    )
    example_window = Window.partitionBy(*_EXAMPLE_KEYS)
    ranked_turns = _assign_segments(turns, segment_turns).withColumn(
        "rank", F.row_number().over(example_window.orderBy(*_turn_order()))
    )
    exploded_parts = (
        ranked_turns.select("*", F.size("parts").alias("count"))
        .select(
            *_EXAMPLE_KEYS,
            "rank",
            "role",
            "count",
            F.posexplode_outer("parts").alias("place", "part"),
        )
        .withColumn("flat", visitor.visit(F.col("part")))
    )
    header = F.concat(
        F.lit("<turn><role>"), escape_tags(F.col("role")), F.lit("</role>")
    )
    prefix = F.when(F.col("place") > 0, F.lit("\n")).otherwise(header)
    suffix = F.when(F.col("place") < F.col("count") - 1, F.lit("")).otherwise(
        F.lit("</turn>\n")
    )
    rendered_parts = exploded_parts.select(
        *_EXAMPLE_KEYS,
        "rank",
        "place",
        F.concat(prefix, "flat.surface", suffix).alias("written"),
        F.octet_length("flat.surface").cast("long").alias("length"),
        F.octet_length(suffix).alias("after"),
        ((F.col("role") == TRAINED_ROLE) & (F.col("flat.kind") == "text")).alias(
            "trained"
        ),
        "flat.kind",
        "part.uri",
        "flat.tokens",
    )
    end_offset = F.sum(F.octet_length("written")).over(
        example_window.orderBy("rank", "place")
    )
    parts = F.col("parts")
    loss_parts = F.filter(parts, lambda part: part["trained"])
    attachments = F.filter(parts, lambda part: part["kind"] != "text")

    def select_fields(structs: Column, *names: str) -> Column:
        return F.transform(
            structs, lambda part: F.struct(*[part[name].alias(name) for name in names])
        )

    return (
        rendered_parts.withColumn(
            "start", end_offset - F.col("after") - F.col("length")
        )
        .groupBy(*_EXAMPLE_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "start", "length", "written", "trained", "kind", "uri", "tokens"
                    )
                )
            ).alias("parts")
        )
        .select(
            *_EXAMPLE_KEYS,
            F.concat_ws("", parts["written"]).alias("text"),
            select_fields(loss_parts, "start", "length").alias("loss_spans"),
            select_fields(attachments, "kind", "uri", "start", "tokens").alias(
                "attachments"
            ),
            array_sum(parts["tokens"]).alias("attachment_tokens"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``content`` of each turn."""
    roles, contents = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        contents,
        lambda role, content: F.struct(
            unescape_tags(role).alias("role"), unescape_tags(content).alias("content")
        ),
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span from a formatted conversation."""

    def slice_spans(text_bytes: Column) -> Column:
        return F.transform(
            spans,
            lambda span: unescape_tags(
                F.substring(text_bytes, span["start"] + 1, span["length"]).cast(
                    "string"
                )
            ),
        )

    return bind_once(text.cast("binary"), slice_spans)
