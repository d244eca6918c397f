"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Texts are split into words with a regex, and each distinct word is encoded once per batch.
No shuffle is needed, and the ids match tiktoken's for the same ranks and pattern.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.llm.batches import (
    split_buffer,
    gather_token_ids,
    rebatch_by_bytes,
    limit_arrow_batch_size,
    chunk_ranges,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from servocast.llm.shuffles import select_id_and_text

# The pre-tokenization pattern used to build the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query scans all rows of a word once per merge, so its cost is quadratic in word length.
MAX_RECURSIVE_WORD_LENGTH = 256
_CHUNK_BYTES = 16 * 2**20
_ROWS_PER_QUERY = 2**18

# Each row also holds the next token. The row at the merge position is dropped and its successor becomes the
# merged token. A word with no mergeable pair is emitted one last time, marked as done.
MERGE_SQL = f"""
WITH RECURSIVE state(word, pos, token, next, done) AS (
    SELECT word, pos, token, next, false FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged::BIGINT * {MAX_RECURSIVE_WORD_LENGTH} + pos) AS choice
            FROM state JOIN merges USING (token, next) WHERE NOT done GROUP BY word
        ), marked AS (
            SELECT word, pos, token, next, place, merged
            FROM state LEFT JOIN (
                SELECT word, (choice % {MAX_RECURSIVE_WORD_LENGTH})::INT AS place,
                    (choice // {MAX_RECURSIVE_WORD_LENGTH})::INT AS merged FROM best
            ) USING (word) WHERE NOT done
        )
        SELECT word, if(pos > place, pos - 1, pos), if(pos = place + 1, merged, token),
            if(pos = place - 1, merged, next), place IS NULL
        FROM marked WHERE pos IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

DECODE_SQL = """
SELECT text, list(bytes ORDER BY pos) AS parts FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


class _Database:
    """A per-task in-memory DuckDB database holding the vocabulary and the merge table."""

    def __init__(
        self, ranks: Mapping[bytes, int], merges: np.ndarray, pattern: str
    ) -> None:
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.vocabulary = pa.table(
            {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
        )
        self.connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tables = {
            "vocabulary": self.vocabulary,
            "merges": pa.table(dict(zip(("token", "next", "merged"), merges))),
        }
        for name, table in tables.items():
            self.connection.register("loaded", table)
            self.connection.execute(f"CREATE TABLE {name} AS FROM loaded")

    def close(self) -> None:
        self.connection.close()

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        tokens = self.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        self.connection.register(
            "letters",
            pa.table(
                {
                    "word": word_indices,
                    "pos": positions,
                    "token": tokens,
                    "next": next_tokens,
                }
            ),
        )
        merged = self.connection.sql(MERGE_SQL).to_arrow_table()
        token_offsets = lengths_to_offsets(
            np.bincount(merged["word"].to_numpy(), minlength=len(words))
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), merged["token"].combine_chunks()
        )

    def _merge_overlong(self, word: bytes) -> list[int]:
        """Apply merges in the same order as ``_merge``, using a heap so that a multi-megabyte word takes seconds."""
        ends = list(range(1, len(word) + 1))
        prev_starts = list(range(-1, len(word)))
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and ends[start] < len(word)
                and (pair := word[start : ends[ends[start]]]) in self.ranks
            ):
                heapq.heappush(candidates, (self.ranks[pair], start, start + len(pair)))

        for start in range(len(word)):
            push_candidate(start)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = ends[start]
            if 0 < middle < len(word) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. A word found in the vocabulary is encoded as that single token."""
        lengths = pc.binary_length(words).to_numpy()
        vocab_indices = pc.index_in(words, self.vocabulary["bytes"])
        in_vocab = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        use_heap = ~in_vocab & (lengths > MAX_RECURSIVE_WORD_LENGTH)
        use_sql = ~in_vocab & ~use_heap
        vocab_ids = (
            self.vocabulary["token"].take(vocab_indices.drop_null()).combine_chunks()
        )
        sql_words = words.filter(use_sql)
        parts = [
            pa.ListArray.from_arrays(
                np.arange(len(vocab_ids) + 1, dtype=np.int32), vocab_ids
            ),
            *(
                self._merge(sql_words[start:stop])
                for start, stop in chunk_ranges(lengths[use_sql], _ROWS_PER_QUERY)
            ),
            pa.array(
                map(self._merge_overlong, words.filter(use_heap).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        original_indices = np.concatenate(
            [np.flatnonzero(mask) for mask in (in_vocab, use_sql, use_heap)]
        )
        return pa.concat_arrays(parts).take(np.argsort(original_indices))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        split_texts = [
            pa.array(self.pattern.findall(text.as_py()), pa.binary()) for text in texts
        ]
        words = pa.concat_arrays(split_texts).dictionary_encode()
        text_offsets = lengths_to_offsets(
            [len(text_words) for text_words in split_texts]
        )
        del split_texts
        return gather_token_ids(
            self._encode_words(words.dictionary), words.indices, text_offsets
        )

    def _decode_portion(self, ids: pa.ListArray) -> pa.Array:
        counts = pc.list_value_length(ids).to_numpy()
        text_indices = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
        tokens = {
            "text": text_indices,
            "pos": np.arange(len(text_indices), dtype=np.int32),
            "token": ids.flatten(),
        }
        self.connection.register("tokens", pa.table(tokens))
        decoded = self.connection.sql(DECODE_SQL).to_arrow_table()
        parts = decoded["parts"].combine_chunks()
        matched_counts = np.zeros(len(ids), np.int64)
        matched_counts[decoded["text"].to_numpy()] = pc.list_value_length(
            parts
        ).to_numpy()
        data, offsets = get_bytes_and_offsets(parts.flatten())
        return pc.if_else(
            matched_counts == counts,
            split_buffer(data, offsets[lengths_to_offsets(matched_counts)]).cast(
                pa.binary()
            ),
            None,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        ranges = chunk_ranges(pc.list_value_length(ids).to_numpy(), _ROWS_PER_QUERY)
        decoded = [self._decode_portion(ids[start:stop]) for start, stop in ranges]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE tokenizer in which a token's rank is both its id and its merge priority.

    Encoding and decoding return one row per input row, including null and duplicate ids, and ignore other columns.
    A null text or id list is treated as empty, texts are never truncated, and special token strings
    are treated as ordinary text.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a file with one Base64 token and its rank per line. Executors do not need access to the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def _merges(self) -> np.ndarray:
        """Return every valid merge of two tokens as an array with three rows: left, right and merged token id."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        return np.array(merges, np.int32).reshape(-1, 3).T.copy()

    def _run(
        self, df: DataFrame, process_batches: Callable[..., Iterator[dict]], schema: str
    ) -> DataFrame:
        broadcast_tables = df.sparkSession.sparkContext.broadcast(
            (dict(self.ranks), self._merges(), self.pattern)
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(_Database(*broadcast_tables.value)) as database:
                yield from map(pa.record_batch, process_batches(database, batches))

        limit_arrow_batch_size(df.sparkSession)
        return df.mapInArrow(process_partition, schema)

    def encode(self, docs: DataFrame, decode_again: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` per document. ``decode_again`` adds round-trip bytes as ``decoded``."""

        def encode_batches(
            database: _Database, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[dict]:
            for batch in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
                ids = database.encode(batch["text"])
                yield {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    **({"decoded": database.decode(ids)} if decode_again else {}),
                }

        return self._run(
            select_id_and_text(docs),
            encode_batches,
            "doc_id long, ids array<int>" + ", decoded binary" * decode_again,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``decoded`` bytes of its ``ids`` (null if any id is null or unknown)."""

        def decode_batches(
            database: _Database, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[dict]:
            for batch in batches:
                yield {
                    "doc_id": batch["doc_id"],
                    "decoded": database.decode(batch["ids"]),
                }

        ids = F.coalesce(
            F.col("ids").try_cast("array<int>"), F.array().cast("array<int>")
        )
        return self._run(
            encoded.select(F.col("doc_id").cast("long"), ids.alias("ids")),
            decode_batches,
            "doc_id long, decoded binary",
        )
