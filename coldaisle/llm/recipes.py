"""Exact duplicate detection using content-defined chunking.

Texts are split wherever a rolling hash of the last 32 bytes falls below a threshold (Xia et
al., "FastCDC", USENIX ATC 2016), so a passage yields the same chunks regardless of its offset.
A text's recipe is the ordered list of its chunk ids. Each task's distinct chunks are shuffled
once to check for id collisions. After that only the recipes are shuffled, and they are about
1% of the size of the text.
"""

import hashlib
import re
from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sha2, substring, unhex

from coldaisle.llm.arrays import mix_hash
from coldaisle.llm.frames import map_texts, materialize
from coldaisle.operators.frames import join_skewed

MIN_CHUNK_BYTES = 512
MEAN_GAP_BYTES = 1024
MAX_CHUNK_BYTES = 8192
SHA256_BYTES = 32

_GEAR_TABLE = mix_hash(np.arange(256)).astype(np.uint32)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MULTI_SPACE_RE = re.compile(rb"  +")
_RECIPE_ARROW_TYPE = pa.struct(
    [("recipe", pa.list_(pa.binary())), ("text_sha256", pa.string())]
)


def find_exact_duplicates(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's lowest id),
    ``group_size``, ``kept`` and ``text_sha256`` (the digest of the normalised text).

    Null texts are treated as empty, and all empty texts form one group. Texts are never
    truncated. Duplicate rows are each counted and get the same result. A null id is kept only
    if its group has no non-null id. Columns other than ``doc_id`` and ``text`` are ignored.

    Chunk ids start at ``id_bytes`` bytes and double in width if a collision is detected.
    """
    while not _chunk_ids_are_unique(build_chunk_store(docs, id_bytes)):
        if id_bytes >= SHA256_BYTES:
            raise ValueError("Two different chunks have the same SHA-256 digest")
        id_bytes *= 2
    recipes = materialize(build_chunk_recipes(docs, id_bytes))
    groups = recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id"))
    return join_skewed(recipes, groups, ["recipe"]).select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
    )


def build_chunk_store(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Return each ``chunk`` of the normalised texts with its id, deduplicated by content."""

    def chunk_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            split_chunks(list(map(normalise, texts))), pa.list_(pa.binary())
        )

    chunks = docs.select(
        explode(map_texts(chunk_texts, "array<binary>")).alias("chunk")
    ).distinct()
    chunk_id = substring(unhex(sha2("chunk", 256)), 1, id_bytes)
    return chunks.select(chunk_id.alias("chunk_id"), "chunk")


def build_chunk_recipes(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Return each document's ``recipe``: the chunk ids that reconstruct its normalised text."""
    recipe_struct = map_texts(
        partial(_compute_recipes, id_bytes=id_bytes),
        "recipe array<binary>, text_sha256 string",
    )
    return docs.select("doc_id", recipe_struct.alias("described")).select(
        "doc_id", "described.*"
    )


def normalise(text: bytes) -> bytes:
    return _MULTI_SPACE_RE.sub(b" ", text.translate(_WHITESPACE_TO_SPACE))


def split_chunks(texts: list[bytes]) -> list[list[bytes]]:
    """Split each text into content-defined chunks.

    The rolling hash is computed over the concatenated texts. The minimum chunk size exceeds
    the hash window, so no boundary depends on the preceding text.
    """
    rolling_hash = _GEAR_TABLE.take(np.frombuffer(b"".join(texts), np.uint8))
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    boundaries = (np.flatnonzero(rolling_hash < 2**32 // MEAN_GAP_BYTES) + 1).tolist()
    boundaries.append(len(rolling_hash) + MAX_CHUNK_BYTES)
    chunks_by_text, offset = [], 0
    for text in texts:
        chunks, start = [], 0
        while start < len(text):
            next_boundary = (
                boundaries[bisect_left(boundaries, offset + start + MIN_CHUNK_BYTES)]
                - offset
            )
            end = min(next_boundary, start + MAX_CHUNK_BYTES)
            chunks.append(text[start:end])
            start = end
        chunks_by_text.append(chunks)
        offset += len(text)
    return chunks_by_text


def _compute_recipes(texts: list[bytes], id_bytes: int) -> pa.Array:
    texts = list(map(normalise, texts))
    recipes = (
        [hashlib.sha256(chunk).digest()[:id_bytes] for chunk in chunks]
        for chunks in split_chunks(texts)
    )
    digests = (hashlib.sha256(text).hexdigest() for text in texts)
    return pa.array(list(zip(recipes, digests)), _RECIPE_ARROW_TYPE)


def _chunk_ids_are_unique(chunk_store: DataFrame) -> bool:
    return chunk_store.groupBy("chunk_id").count().filter(col("count") > 1).count() == 0
