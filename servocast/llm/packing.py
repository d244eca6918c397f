"""Pack tokenized documents into fixed-length training sequences, splitting only those that exceed the capacity.

Documents are tokenized and split into pieces without a shuffle. Only the piece length histogram is collected
to the driver, where it is used to plan which rank ranges of each length go to which sequences.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from servocast.llm.batches import (
    split_buffer,
    gather_token_ids,
    rebatch_by_bytes,
    limit_arrow_batch_size,
    chunk_ranges,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from servocast.llm.length_patterns import plan_sequences
from servocast.llm.shuffles import select_id_and_text, materialise
from servocast.operators.execution import create_local_dataframe
from servocast.operators.ordering import number_rows

SEQUENCE_TOKENS = 2048

_CHUNK_BYTES = 10 * 2**20
_OUTPUT_BYTES = 2**20
_CALL_BYTES = 2**11
_SPACE = 0x20
# Bytes that cannot start a whitespace character: everything above the ASCII space except four UTF-8 lead bytes.
_IS_WORD_START_BYTE = (np.arange(256) > _SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def _splits_at_spaces(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, which always splits before a word's leading space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in config["added_tokens"])
    )


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[start:stop]
        for start, stop in chunk_ranges(
            np.diff(get_bytes_and_offsets(texts)[1]), _OUTPUT_BYTES
        )
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark each word's leading space in a mask of offsets 0 to ``len(data)``. No token spans these boundaries."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == _SPACE) & _IS_WORD_START_BYTE[data[1:]]
    return mask


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's start offset into it, followed by the end offset."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = _word_start_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_buffer(data, boundaries).cast(pa.binary()), np.searchsorted(
        boundaries, offsets
    )


def _tokenize_words(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Return each word's token ids by tokenizing concatenated words and splitting the result by byte offset."""
    data, offsets = get_bytes_and_offsets(words)
    is_continuation = _word_start_mask(data)[offsets] & (
        np.diff(offsets // _CALL_BYTES, prepend=-1) == 0
    )
    ids = [np.zeros(0, np.uint32)]
    for text in split_buffer(data, offsets[~is_continuation]).cast(pa.large_string()):
        (encoding,) = tokenizer.encode_batch_fast(
            [text.as_py()], add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
    ids = np.concatenate(ids)
    return pa.ListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets).astype(
            np.int32
        ),
        ids,
    )


def _encode_by_word(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, texts: pa.Array
) -> Iterator[pa.ListArray]:
    """Yield token ids for consecutive chunks of texts, tokenizing each distinct word only once."""
    words, offsets_by_chunk = zip(*map(_split_words, _chunk_texts(texts)))
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    word_token_ids = _tokenize_words(tokenizer, token_byte_lengths, words.dictionary)
    word_offset = 0
    for text_offsets in offsets_by_chunk:
        yield gather_token_ids(
            word_token_ids, words.indices, word_offset + text_offsets
        )
        word_offset += text_offsets[-1]


def _encode_by_text(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[pa.ListArray]:
    for chunk in _chunk_texts(texts):
        encodings = tokenizer.encode_batch_fast(
            chunk.to_pylist(), add_special_tokens=False
        )
        yield pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, separator: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.flatten().to_numpy(), offsets[1:], separator).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    packed_ids = split_buffer(
        tokens, lengths_to_offsets(ends - starts) * tokens.itemsize
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": packed_ids,
        }
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    separator: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``separator`` and split it into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Output columns are ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32).
    Null or empty text yields only the separator, and special token strings are encoded as ordinary text.
    Rows are processed independently, even with null or duplicate ids. Other input columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    token_byte_lengths = None
    if _splits_at_spaces(config):
        vocabulary = config["model"]["vocab"]
        token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_byte_lengths[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, token_byte_lengths)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value[0])
        byte_lengths = tokenizer_broadcast.value[1]
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            texts, row_offset = batch["text"], 0
            for ids in (
                _encode_by_text(tokenizer, texts)
                if byte_lengths is None
                else _encode_by_word(tokenizer, byte_lengths, texts)
            ):
                yield _build_piece_batch(
                    batch["doc_id"].slice(row_offset, len(ids)),
                    ids,
                    capacity,
                    separator,
                )
                row_offset += len(ids)

    limit_arrow_batch_size(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and token ``offset`` to each piece from :func:`tokenize_and_split`.

    Pieces are contiguous within a sequence. Every row is assigned exactly once, including duplicates, and
    equal-length pieces are assigned in ``doc_id``, ``piece`` order. Existing ``sequence_id`` and ``offset``
    columns are replaced; all others are preserved. Empty input returns no rows.
    """
    indexed_df = materialise(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("item")
        )
    )
    metadata_df = indexed_df.select("row", "item.doc_id", "item.piece", "item.length")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(metadata_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    schema = "length long, first_rank long, pieces long, first_sequence long, per_sequence long"
    # Plan size depends on the capacity, not the piece count: a few thousand rows for 2,048 tokens.
    plan_df = create_local_dataframe(
        pieces.sparkSession, plan_sequences(histogram, capacity), schema
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "seq")
    assignments_df = (
        number_rows(metadata_df, ["length"], ["doc_id", "piece", "row"])
        .join(F.broadcast(plan_df), "length")
        .filter("seq - 1 - first_rank BETWEEN 0 AND pieces - 1")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (seq - 1 - first_rank) div per_sequence"),
        )
        .select(
            "row",
            "sequence_id",
            (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
        )
    )
    return indexed_df.join(assignments_df.hint("merge"), "row").select(
        "item.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``lengths`` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
