"""Benchmark contamination detection using approximate string matching.

A passage is a sliding window that starts at any character of a benchmark item. By the q-gram
lemma, a passage of m characters and a match with k edits share at least m + 1 - (k + 1) q of
their q-grams, on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted in
overlapping bands of diagonals, and only bands that reach this threshold are aligned (Rasmussen,
Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length",
2006). The filter has no false negatives, and the alignment removes all false positives.

Documents are searched without a shuffle. Benchmark items are shipped to the executors in blocks
of bounded size.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from coldaisle.llm.arrays import sizes_to_offsets, concat_ranges, batch_slices
from coldaisle.llm.frames import DOCUMENT_KEY, map_texts, materialize, text_hash
from coldaisle.operators.frames import join_null_safe

CHARACTERS_AT_ONCE = 1 << 17
HITS_PER_BATCH = 1 << 20
BANDS_PER_BATCH = 1 << 11
PASSAGES_PER_SECTION = 1 << 12

_MatchSpan = tuple[int, int, int, int | None]
_MATCHES_SCHEMA = "array<struct<item_id long, start long, end long, edits int>>"
_MATCH_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()}
)
_SPACE = ord(" ")
_LOW_32_BITS_MASK = 0xFFFFFFFF
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document against benchmark text.

    Matching is case-insensitive, and each run of non-alphanumeric characters collapses to one
    space. A match may differ from a passage by up to ``error_rate`` edits per character.
    Passages are ``passage_chars`` long and start at any offset; a shorter item is a single
    passage. Items shorter than ``min_chars`` must match exactly and on word boundaries, because
    fuzzy matching would flag clean texts by chance.
    """

    passage_chars: int = 80
    min_chars: int = 30
    error_rate: float = 0.1
    max_gram_chars: int = 8

    def __post_init__(self):
        if not (0 <= self.error_rate < 1 and 2 <= self.min_chars <= self.passage_chars):
            raise ValueError(
                "Need 0 <= error_rate < 1 and 2 <= min_chars <= passage_chars"
            )

    def sections(self, item: bytes, stride: int = PASSAGES_PER_SECTION) -> list[str]:
        """Normalize an item and split it into overlapping sections so every passage fits in one."""
        text = (
            normalize_code_points(_to_code_points(item))[0]
            .tobytes()
            .decode("utf-32-le")
            .strip()
        )
        if not text:
            return []
        starts = range(0, max(len(text) - self.passage_chars, 0) + 1, stride)
        return [
            text[start : start + stride + self.passage_chars - 1] for start in starts
        ]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Return one row for each document span that matches a benchmark item.

    ``benchmark`` must have an integer ``item_id`` and ``text``. The result has ``doc_id``,
    ``item_id``, the span's ``start`` and ``end`` as zero-based character offsets into the
    original text, the ``edits`` of its best-matching passage, and the document's ``text_hash``.
    Overlapping matches of the same item are merged into one span.

    Null and empty texts on either side never match. Texts are never truncated. Ties between
    alignments go to the earliest one. Duplicate items and documents are deduplicated, null ids
    are preserved, and other columns are ignored. Items with no alphanumeric characters are
    skipped, and their count is logged as a warning.

    The documents are scanned once per benchmark block of about
    ``block_passages * rule.passage_chars`` characters. Block size does not affect the result.
    """
    block_chars = block_passages * rule.passage_chars
    # Sections are hash-partitioned into blocks, so each block needs several to avoid skew.
    section_passages = min(PASSAGES_PER_SECTION, math.ceil(block_chars / 8))

    def split_sections(items: list[bytes]) -> pa.Array:
        item_sections = [rule.sections(item, section_passages) for item in items]
        return pa.array(item_sections, pa.list_(pa.string()))

    items = materialize(
        benchmark.select(
            col("item_id").cast("long"),
            map_texts(split_sections, "array<string>").alias("sections"),
        )
    )
    if num_skipped := items.filter(size("sections") == 0).count():
        _LOG.warning(
            "%d benchmark items hold no letter or digit and are not searched",
            num_skipped,
        )
    sections = materialize(
        items.select("item_id", explode("sections").alias("section")).distinct()
    )
    total_chars = sections.agg(F.sum(length("section"))).first()[0]
    num_blocks = math.ceil((total_chars or 1) / block_chars)

    def search_block(block_id: int) -> DataFrame:
        block_sections = sections.filter(
            pmod(xxhash64("item_id", "section"), num_blocks) == block_id
        )
        matches_col = map_texts(
            PassageIndex(block_sections.collect(), rule).search, _MATCHES_SCHEMA
        )
        doc_matches = docs.select("doc_id", text_hash(), matches_col.alias("found"))
        return materialize(doc_matches.select(*DOCUMENT_KEY, inline("found")))

    return _merge_overlapping_spans(
        reduce(DataFrame.union, map(search_block, range(num_blocks)))
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the list of ``matches`` for every row of ``docs``.

    The join key includes the text hash, so each row gets its own result even if its id is null
    or duplicated. Null and empty texts are clean, and empty input produces empty output.
    """
    spans = sort_array(collect_list(struct("start", "end", "item_id", "edits")))
    doc_matches = matches.groupBy(DOCUMENT_KEY).agg(spans.alias("matches"))
    return join_null_safe(
        docs.select("doc_id", text_hash()), doc_matches, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", F.array()).alias("matches"),
    )


def normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and collapse non-alphanumerics, returning code points and their source offsets."""
    distinct = np.flatnonzero(np.bincount(code_points, minlength=1))
    lookup = np.zeros(code_points.max(initial=0) + 1, "<u4")
    lookup[distinct] = [
        ord(c.lower()[0]) if c.isalnum() else _SPACE
        for c in map(chr, distinct.tolist())
    ]
    normalized = lookup.take(code_points)
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= normalized[:-1] != _SPACE
    source_offsets = np.flatnonzero(keep_mask)
    return normalized.take(source_offsets), source_offsets


class PassageIndex:
    """Search index over the passages in one block of ``(item_id, section)`` pairs.

    Short items are padded with a space on each side to match on word boundaries. They are
    indexed separately, grouped by q-gram length, so they do not reduce q for the other items.
    """

    def __init__(self, sections: list[tuple[int | None, str]], rule: MatchRule):
        long_sections = []
        short_sections_by_q = defaultdict(list)
        for item_id, text in sections:
            if len(text) >= rule.min_chars:
                long_sections.append((item_id, text))
            else:
                short_sections_by_q[min(len(text) + 2, rule.max_gram_chars)].append(
                    (item_id, f" {text} ")
                )
        exact_rule = replace(rule, passage_chars=rule.min_chars + 1, error_rate=0)
        self.grams = _QGramIndex(long_sections, rule)
        self.exact_grams = [
            _QGramIndex(items, exact_rule) for items in short_sections_by_q.values()
        ]

    def search(self, texts: list[bytes]) -> pa.Array:
        """Return the list of matching spans for each text."""
        code_points = [_to_code_points(text + b" ") for text in texts]
        text_offsets = sizes_to_offsets(list(map(len, code_points)))
        normalized, source_offsets = normalize_code_points(np.concatenate(code_points))
        bounds = np.searchsorted(source_offsets, text_offsets)
        # Concatenate the texts, with gaps wide enough that no band holds matches from two texts.
        gap = np.array([0] * self.grams.band_width + [_SPACE], normalized.dtype)
        segments = np.split(normalized, bounds[1:-1])
        haystack = np.concatenate(
            [gap, *(part for segment in segments for part in (segment, gap))]
        )
        shifts = len(gap) * np.arange(1, len(bounds) + 1)
        gap_starts = bounds + shifts - len(gap)

        spans = [[] for _ in texts]
        last_spans = {}
        for start, end, edits, item_id in sorted(
            self._copies(haystack), key=lambda match: match[:3]
        ):
            row = np.searchsorted(gap_starts, start, side="right") - 1
            first = max(start - shifts[row], bounds[row])
            last = min(end - shifts[row], bounds[row + 1] - 1) - 1
            start = source_offsets[first] - text_offsets[row]
            end = source_offsets[last] + 1 - text_offsets[row]
            prev_span = last_spans.get((row, item_id))
            if prev_span and start <= prev_span["end"]:
                prev_span.update(
                    end=max(end, prev_span["end"]), edits=min(edits, prev_span["edits"])
                )
            else:
                span = {"item_id": item_id, "start": start, "end": end, "edits": edits}
                last_spans[row, item_id] = span
                spans[row].append(span)
        return pa.array(spans, pa.list_(_MATCH_ARROW_TYPE))

    def _copies(self, haystack: np.ndarray) -> Iterator[_MatchSpan]:
        yield from self.grams.copies(haystack)
        for index in self.exact_grams:
            yield from index.copies(haystack, padding=1)


class _QGramIndex:
    """Hash index with one entry per q-gram occurrence. Collisions only add extra candidates.

    Sections are concatenated, and a passage is identified by its start offset. Adjacent passages
    form a group, whose core is the substring they all share. A match of any passage in the group
    also matches the core with no more edits, so a single alignment can prune the whole group.
    """

    def __init__(self, sections: list[tuple[int | None, str]], rule: MatchRule):
        self.item_ids = [item_id for item_id, _ in sections]
        self.points = _to_code_points("".join(text for _, text in sections).encode())
        sizes = np.array([len(text) for _, text in sections], np.int64)
        self.starts = sizes_to_offsets(sizes)[:-1]
        self.lengths = np.minimum(sizes, rule.passage_chars)
        self.last_passages = self.starts + sizes - self.lengths
        self.budgets = (self.lengths * rule.error_rate + 1e-9).astype(np.int64)
        self.q = int(
            (self.lengths // (self.budgets + 1)).min(initial=rule.max_gram_chars)
        )
        self.needed = self.lengths + 1 - (self.budgets + 1) * self.q
        # A band starts every 2**band_bits diagonals and extends ``overlap`` diagonals into the next.
        self.overlap = int(rule.passage_chars * rule.error_rate + 1e-9)
        self.band_bits = (2 * self.overlap).bit_length()
        self.band_width = (1 << self.band_bits) + self.overlap
        self.reach = rule.passage_chars + self.band_width

        passages = concat_ranges(self.starts, sizes - self.lengths + 1)
        relative_offsets = passages - self.starts[self._section_of(passages)]
        group_offsets = np.flatnonzero(
            relative_offsets % (rule.passage_chars // 2) == 0
        )
        self.group_starts = passages[group_offsets]
        self.group_sizes = np.diff(group_offsets, append=len(passages))

        gram_offsets = concat_ranges(self.starts, sizes - self.q + 1)
        self.slot_bits = min(len(gram_offsets).bit_length() + 4, 22)
        slots = self._slots(self.points)[gram_offsets]
        self.place_of = gram_offsets[np.argsort(slots)].astype(np.int32)
        slot_counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.occupied = slot_counts > 0
        self.first_entry = sizes_to_offsets(slot_counts).astype(np.int32)

    def copies(self, haystack: np.ndarray, padding: int = 0) -> Iterator[_MatchSpan]:
        """Merge overlapping matches per section into ``(start, end, min edits, item_id)`` spans."""
        passages, starts, ends, edits = self._verified(haystack)
        starts, ends = starts + padding, ends - padding
        sections = self._section_of(passages)
        order = np.lexsort((starts, sections))
        sections, starts, ends, edits = (
            array[order] for array in (sections, starts, ends, edits)
        )
        running_max_end = np.maximum.accumulate((sections << 32) + ends)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (sections[1:] << 32) + starts[1:] >= running_max_end[:-1]
        first_indices = np.flatnonzero(is_new_span)
        return zip(
            starts[first_indices].tolist(),
            np.maximum.reduceat(ends, first_indices).tolist(),
            np.minimum.reduceat(edits, first_indices).tolist(),
            (self.item_ids[section] for section in sections[first_indices]),
        )

    def _verified(self, haystack: np.ndarray) -> np.ndarray:
        """Return verified matches as passages, starts, ends and edits.

        Duplicates found by overlapping bands are reduced to the one with the fewest edits.
        """
        candidates = np.unique(
            np.concatenate(list(self._dense_bands(haystack, 0, len(haystack))))
        )
        aligned = (
            batch
            for start in range(0, len(candidates), BANDS_PER_BATCH)
            for batch in self._align_groups(
                haystack, candidates[start : start + BANDS_PER_BATCH]
            )
        )
        matches = np.concatenate([np.zeros((4, 0), np.int64), *aligned], axis=1)
        passages, starts, _, edits = matches = matches[:, np.lexsort(matches[::-1])]
        has_gap = np.diff(starts, prepend=0) > 2 * self.overlap
        is_new = has_gap | (np.diff(passages, prepend=-1) > 0)
        return matches[:, np.lexsort((edits, np.cumsum(is_new)))[is_new]]

    def _section_of(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, offsets, side="right") - 1

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _GRAM_MULTIPLIER
        return hashes >> (32 - self.slot_bits)

    def _dense_bands(
        self, haystack: np.ndarray, start: int, end: int
    ) -> Iterator[np.ndarray]:
        """Yield the bands with enough shared q-grams for a match starting in ``[start, end)``.

        Each candidate packs a band and its passage group into one integer. A range with too many
        characters or hits for one batch is split in half recursively.
        """
        if end - start <= CHARACTERS_AT_ONCE:
            slots = self._slots(haystack[start : end + self.reach])
            positions = np.flatnonzero(self.occupied.take(slots))
            slots = slots.take(positions)
            entry_starts = self.first_entry.take(slots)
            hit_counts = self.first_entry.take(slots + 1) - entry_starts
            if hit_counts.sum() <= HITS_PER_BATCH or end - start <= self.reach:
                yield self._count(
                    np.repeat(positions + start, hit_counts),
                    concat_ranges(entry_starts, hit_counts),
                )
                return
        middle = (start + end) // 2
        yield from self._dense_bands(haystack, start, middle)
        yield from self._dense_bands(haystack, middle, end)

    def _count(self, positions: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the packed (band, group) pairs in which some passage meets the hit threshold."""
        offsets = self.place_of.take(entries)
        diagonals = positions - offsets
        hits = (diagonals >> self.band_bits << 32) + offsets
        in_previous_band = (diagonals & ((1 << self.band_bits) - 1)) < self.overlap
        hits = np.sort(np.concatenate([hits, hits[in_previous_band] - (1 << 32)]))
        lookahead = hits[int(self.needed.min(initial=len(hits) + 1)) - 1 :]
        first_indices = np.flatnonzero(lookahead - hits[: len(lookahead)] < self.reach)
        bands = hits[first_indices] >> 32 << 32
        offsets = hits[first_indices] & _LOW_32_BITS_MASK
        sections = self._section_of(offsets)
        last_indices = first_indices + self.needed[sections] - 1
        ends = hits.take(last_indices, mode="clip") - bands + self.q
        min_starts = np.maximum(ends - self.lengths[sections], self.starts[sections])
        max_starts = np.minimum(offsets, self.last_passages[sections])
        is_dense = (last_indices < len(hits)) & (min_starts <= max_starts)
        low, high = np.searchsorted(
            self.group_starts, [min_starts[is_dense], max_starts[is_dense]], "right"
        )
        return np.unique(concat_ranges(bands[is_dense] + low - 1, high - low + 1))

    def _align_groups(
        self, haystack: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Align candidate groups, yielding passages, starts, ends and edits within the edit budget."""
        groups = candidates & _LOW_32_BITS_MASK
        min_diagonals = candidates >> 32 << self.band_bits
        starts = self.group_starts[groups]
        sizes = self.group_sizes[groups]
        sections = self._section_of(starts)
        lengths = self.lengths[sections]
        budgets = self.budgets[sections]
        core_alignments = self._align(
            haystack, min_diagonals, starts + sizes - 1, lengths - sizes + 1
        )
        within_budget = np.flatnonzero(core_alignments[3] <= budgets)
        for batch_slice in batch_slices(sizes[within_budget], BANDS_PER_BATCH):
            batch = within_budget[batch_slice]
            candidate_ids = np.repeat(batch, sizes[batch])
            passages = concat_ranges(starts[batch], sizes[batch])
            alignments = self._align(
                haystack, min_diagonals[candidate_ids], passages, lengths[candidate_ids]
            )
            yield alignments[:, alignments[3] <= budgets[candidate_ids]]

    def _align(
        self,
        haystack: np.ndarray,
        band_starts: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the passage offset, start, end and edits of the best alignment in each band.

        ``band_starts`` gives each band's lowest diagonal. The banded edit distance is vectorized
        across bands, one passage character per step. Each cell stores its edit count times the
        band width, plus the diagonal on which its alignment started.
        """
        cell_dtype = np.min_scalar_type(self.reach * self.band_width)
        edit_cost = cell_dtype.type(self.band_width)
        band_starts = band_starts + offsets
        steps = np.arange(lengths.max() + self.band_width)[:, None]
        texts = haystack.take(band_starts + steps, mode="clip")
        passages = self.points.take(offsets + steps[: lengths.max()], mode="clip")
        diagonals = np.arange(self.band_width, dtype=cell_dtype)[:, None]
        cells = np.repeat(diagonals, len(offsets), axis=1)
        final_cells = np.empty_like(cells)
        for step, passage_chars in enumerate(passages):
            deletion_costs = cells[1:] + edit_cost
            cells += (texts[step : step + self.band_width] != passage_chars) * edit_cost
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            for shift in (1 << power for power in range(self.overlap.bit_length())):
                np.minimum(
                    cells[shift:], cells[:-shift] + shift * edit_cost, out=cells[shift:]
                )
            finished = np.flatnonzero(lengths == step + 1)
            final_cells[:, finished] = cells[:, finished]
        edits, start_diagonals = np.divmod(final_cells.min(axis=0), edit_cost)
        return np.stack(
            [
                offsets,
                band_starts + start_diagonals,
                band_starts + final_cells.argmin(axis=0) + lengths,
                edits,
            ]
        )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans that different blocks found for the same document and item."""
    keys = [*DOCUMENT_KEY, "item_id"]
    window = Window.partitionBy(keys).orderBy("start", "end", "edits")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy(*keys, "stretch")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "edits")),
            F.max("end").alias("end"),
        )
        .select("doc_id", "item_id", "start", "end", "edits", "text_hash")
    )


def _to_code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), "<u4")
