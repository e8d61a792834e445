"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in a corpus only once.

1. Texts are pre-tokenized into words and grouped into blocks. Each block is dictionary-encoded:
   it stores its distinct words and, for each position, the word's dictionary index (slot).
2. The dictionaries are exploded and hash-partitioned by word into buckets, with one row per
   block and bucket. Even the most frequent word is shuffled only once per block. Each bucket
   encodes its distinct words once and returns the token ids for every input row.
3. The token ids are joined back to their blocks and reassembled by position. Blocks are stored
   in a bucketed table, so neither texts nor positions are ever shuffled.

Decoding looks up ids in a token-to-bytes table. The table is only as large as the vocabulary and
is embedded in the query plan as a literal, so decoding needs no shuffle, explode or Python UDF.
"""

import base64
import heapq
import math
import os
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    forall,
    get,
    isnotnull,
    transform,
    when,
)

from coldaisle.llm.arrays import to_list_array, sizes_to_offsets, batch_slices
from coldaisle.llm.frames import MIN_ROW_BYTES, nested_literal, utf8_bytes
from coldaisle.session import new_run_folder, register_pickle_by_value

# Pre-tokenization regex for the 50,000-token byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
WORDS_PER_BUCKET = 100_000
POSITIONS_PER_BATCH = 1 << 17

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_ROUTING_KEY_SCHEMA = "block long, bucket long"


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and the pre-tokenization pattern. A rank is both an id and a merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line.

        Defaults to ``DEFAULT_RANK_FILE`` in the directory set by ``TOKENIZER_DIR``.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize each row's text and return ``doc_id`` and token ``ids``, without special tokens.

    Null and empty texts produce an empty array, and invalid UTF-8 is replaced with U+FFFD. Texts
    and words are never truncated. Among pairs of equal rank, the leftmost merges first. Every
    input row produces an output row, even if its id is null or duplicated. Columns other than
    ``doc_id`` and ``text`` are ignored.

    ``block_bytes`` sets how much text a task holds in memory. It does not affect the result.
    """
    register_pickle_by_value()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Reserve the dtype's maximum value as an end-of-word sentinel.
    token_dtype = np.min_scalar_type(max(vocabulary.ranks.values()) + 1)
    blocks = _write_bucketed(
        docs.select("doc_id", utf8_bytes("text").alias("text")).mapInArrow(
            partial(_split_blocks, pattern=vocabulary.pattern, block_bytes=block_bytes),
            f"block long, doc_ids array<{id_type}>, sizes array<long>, slots binary,"
            " words binary, word_count long",
        )
    )
    total_words = blocks.agg(F.sum("word_count")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(total_words / WORDS_PER_BUCKET), 4 * parallelism)

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_word_buckets(batches, vocabulary.ranks, token_dtype)

    encoded_words = (
        blocks.select("block", "words")
        .mapInArrow(
            partial(_explode_words, buckets=buckets),
            f"{_ROUTING_KEY_SCHEMA}, words binary",
        )
        .groupBy("bucket")
        .applyInArrow(encode_bucket, f"{_ROUTING_KEY_SCHEMA}, ids binary")
    )
    cogrouped = blocks.groupBy("block").cogroup(encoded_words.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, encoded: _reassemble_documents(
            block, _gather_word_token_ids(block, encoded, buckets, token_dtype)
        ),
        f"doc_id {id_type}, ids array<int>",
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, or null if the array is null or has an unknown id."""
    return decode_token_ids(
        ids, {rank: token for token, rank in vocabulary.ranks.items()}
    )


def decode_token_ids(ids: Column | str, id_to_bytes: Mapping[int, bytes]) -> Column:
    """Look up the bytes of each token id and concatenate them in order.

    Ids are small and dense, so the lookup table is an array indexed by id.
    """
    tokens = (id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1))
    lookup = nested_literal(
        [token and base64.b64encode(token).decode() for token in tokens],
        "array<binary>",
    )
    decoded_tokens = transform(
        ids, lambda token_id: get(lookup.cast("array<string>"), token_id)
    )

    def concat_or_null(parts: Column) -> Column:
        return when(forall(parts, isnotnull), array_join(parts, ""))

    # Wrap in a single-element array so the lookup is evaluated once despite being used twice.
    return transform(array(decoded_tokens), concat_or_null)[0].cast("binary")


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging adjacent pairs, lowest rank first, until no pair forms a token."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # ends[i] is the end offset of the token starting at i, or 0 once merged into its predecessor.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pairs = (
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class _TextBlock:
    """A block of texts, each stored as indices (slots) into a shared dictionary of words."""

    def __init__(self, pattern: str):
        self.text_bytes = 0
        self._splitter = regex.compile(pattern)
        self._doc_ids, self._slots = [], []
        self._slot_of = defaultdict(count().__next__)

    def add(self, doc_id: pa.Array, text: bytes) -> None:
        words = self._splitter.findall(text.decode(errors="replace"), concurrent=False)
        self._slots.append(
            np.fromiter(map(self._slot_of.__getitem__, words), "<u4", len(words))
        )
        self._doc_ids.append(doc_id)
        self.text_bytes += max(len(text), MIN_ROW_BYTES)

    def as_row(self, block_id: int) -> pa.RecordBatch:
        # Store the slots as consecutive byte planes (byte stream split) for much better compression.
        byte_planes = np.concatenate(self._slots).view(np.uint8).reshape(-1, 4).T
        columns = {
            "block": pa.array([block_id], pa.int64()),
            "doc_ids": to_list_array(
                pa.concat_arrays(self._doc_ids), [len(self._doc_ids)]
            ),
            "sizes": pa.array([list(map(len, self._slots))], pa.list_(pa.int64())),
            "slots": pa.array([byte_planes.tobytes()], pa.binary()),
            "words": pa.array(
                [_WORD_SEPARATOR.join(map(str.encode, self._slot_of))], pa.binary()
            ),
            "word_count": pa.array([len(self._slot_of)], pa.int64()),
        }
        return pa.record_batch(columns)


def _split_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    block = _TextBlock(pattern)
    for batch in batches:
        doc_ids = batch["doc_id"].take(np.arange(len(batch)))
        for row, text in enumerate(batch["text"]):
            block.add(doc_ids[row : row + 1], text.as_py())
            if block.text_bytes >= block_bytes:
                yield block.as_row(next(block_ids))
                block = _TextBlock(pattern)
    if block.text_bytes:
        yield block.as_row(next(block_ids))


def _write_bucketed(blocks: DataFrame) -> DataFrame:
    """Write blocks to shared storage, bucketed by ``block`` so that joins on it avoid a shuffle.

    Bucketing requires a catalog entry, which can be dropped once the table has been resolved.
    """
    spark = blocks.sparkSession
    table_name = f"coldaisle_blocks_{uuid.uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    blocks.write.bucketBy(buckets, "block").saveAsTable(
        table_name, format="parquet", path=new_run_folder(spark), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _words_by_bucket(packed_words: pa.Scalar, buckets: int) -> pa.RecordBatch:
    """Return a block's words with their ``slot`` and ``bucket``, stably sorted by bucket."""
    words = (
        packed_words.as_py().split(_WORD_SEPARATOR)
        if packed_words.as_buffer().size
        else []
    )
    bucket_ids = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
    slots = np.argsort(bucket_ids, kind="stable")
    sorted_words = pa.array(words, pa.binary()).take(slots)
    return pa.record_batch(
        {"slot": slots, "bucket": bucket_ids[slots], "word": sorted_words}
    )


def _explode_words(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for block_id, packed_words in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        words = _words_by_bucket(packed_words, buckets)
        bucket_ids, sizes = np.unique(words["bucket"], return_counts=True)
        bucket_words = pc.binary_join(
            to_list_array(words["word"], sizes), _WORD_SEPARATOR
        )
        block_ids = np.full(len(bucket_ids), block_id.as_py())
        yield pa.record_batch(
            {"block": block_ids, "bucket": bucket_ids, "words": bucket_words}
        )


def _encode_word_buckets(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int], token_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    end_of_word = np.iinfo(token_dtype).max

    @cache
    def encode_and_pack(word: bytes) -> bytes:
        return np.array([*encode_word(word, ranks), end_of_word], token_dtype).tobytes()

    for batch in batches:
        word_lists = (words.as_py().split(_WORD_SEPARATOR) for words in batch["words"])
        ids = pa.array(
            [b"".join(map(encode_and_pack, words)) for words in word_lists], pa.binary()
        )
        yield batch.drop_columns("words").append_column("ids", ids)


def _gather_word_token_ids(
    block: pa.Table, encoded_words: pa.Table, buckets: int, token_dtype: np.dtype
) -> pa.Array:
    """Return the token ids of each word in a block's dictionary, in slot order."""
    flat_ids = np.frombuffer(
        b"".join(encoded_words.sort_by("bucket")["ids"].to_pylist()), token_dtype
    )
    is_sentinel = flat_ids == np.iinfo(token_dtype).max
    ids = to_list_array(
        flat_ids[~is_sentinel].astype(np.int32),
        np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1,
    )
    return ids.take(
        pc.sort_indices(_words_by_bucket(block["words"][0], buckets)["slot"])
    )


def _reassemble_documents(block: pa.Table, word_token_ids: pa.Array) -> pa.Table:
    byte_planes = np.frombuffer(block["slots"][0].as_buffer(), np.uint8).reshape(4, -1)
    doc_ids = block["doc_ids"][0].values
    doc_sizes = block["sizes"][0].values.to_numpy()
    word_sizes = word_token_ids.value_lengths().to_numpy()
    doc_offsets = sizes_to_offsets(doc_sizes)
    batches = []
    for doc_slice in batch_slices(doc_sizes, POSITIONS_PER_BATCH):
        offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
        slots = byte_planes[:, offsets[0] : offsets[-1]].T.flatten().view("<u4")
        token_counts = np.diff(
            sizes_to_offsets(word_sizes[slots])[offsets - offsets[0]]
        )
        ids = to_list_array(word_token_ids.take(slots).flatten(), token_counts)
        batches.append(pa.record_batch({"doc_id": doc_ids[doc_slice], "ids": ids}))
    return pa.Table.from_batches(batches)
