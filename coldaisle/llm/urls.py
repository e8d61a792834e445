"""URL filtering against rule sets and blocklists of any size, using only Spark built-ins.

Each URL expands to a few lookup keys: its canonical form, and each host suffix combined with each
directory prefix of its path. A blocked Bloom filter of the listed keys (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007) discards nearly all of them before the
shuffle. The remaining candidates are hash-joined with the lookup table to remove false positives.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    inline,
    least,
    length,
    lit,
    nullif,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from coldaisle.llm.frames import materialize
from coldaisle.operators.frames import join_skewed

ALLOW, BLOCK = "allow", "block"
WORDS_PER_BLOCK = 8
# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter that needs only one lookup per probe.

    Each key sets one bit in each word of a single 512-bit block.
    """

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: float, max_blocks: int
    ) -> "BlockedBloomFilter":
        """Build a filter on ``key``. Hitting ``max_blocks`` only raises the false positive rate."""
        required_blocks = math.ceil(
            keys.count() * bits_per_key / (64 * WORDS_PER_BLOCK)
        )
        num_blocks = min(max(required_blocks, 1), max_blocks)
        words = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
        return cls(
            _with_hash_columns(keys, num_blocks).groupBy("_block").agg(*words),
            num_blocks,
        )

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return every row whose ``key`` is in the filter, plus any false positives."""
        all_bits_set = reduce(
            and_,
            (mask.bitwiseAND(col(word)) != 0 for word, mask in _bit_masks().items()),
        )
        probed = _with_hash_columns(df, self.size).join(
            broadcast(self.blocks), "_block"
        )
        return probed.filter(all_bits_set).select(*df.columns)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = 16,
    max_blocks: int = 1 << 19,
) -> DataFrame:
    """Classify each ``page_id`` and ``url`` row as allowed or blocked.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule wins; ties go to the longer
    host, then to a block rule. If no rule matches, a URL is blocked when its canonical form
    equals that of a ``url`` in ``blocklist``, and allowed otherwise.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the winning rule's host and path, or null),
    ``verdict`` and ``listed`` (whether the URL is in ``blocklist``).

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. URLs are
    never truncated. Every row is classified, regardless of its id. In ``rules`` and ``blocklist``,
    duplicates count once, a null path is treated as empty, and entries missing a host or verdict
    are ignored. Either input may be empty. Other columns are ignored.

    The Bloom filter is broadcast, and ``max_blocks`` caps its size (32 MB of bits by default).
    """
    rules = materialize(
        rules.select(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        ).filter((col("host") != "") & col("verdict").isNotNull())
    )
    lookup_table = materialize(_build_lookup_table(rules, blocklist))
    parsed_urls = pages.select("page_id", "url", url_host("url"), url_path("url"))
    keys = parsed_urls.filter(col("host") != "").select(
        "url", "path", explode(_url_lookup_keys(rules)).alias("key")
    )
    bloom_filter = BlockedBloomFilter.of(lookup_table, bits_per_key, max_blocks)
    precedence = struct(length("rule"), "host_length", "verdict", "rule")
    matches = (
        bloom_filter.possible_hits(keys)
        .join(lookup_table.hint("shuffle_hash"), "key")
        .filter(col("rule").isNull() | col("path").startswith(col("prefix")))
        .groupBy("url")
        .agg(
            F.max(precedence).alias("best"), F.max(col("rule").isNull()).alias("listed")
        )
    )
    is_listed = coalesce("listed", lit(False))
    return join_skewed(parsed_urls, materialize(matches), ["url"], "left").select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        is_listed.alias("listed"),
    )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict string, host string, path string>>"))
    )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_url_part(url, 1)).alias("host")


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2).alias("path")


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL so that equivalent URLs for a page compare equal.

    Removes the scheme, user info, ``www.``, default port, trailing slash, tracking parameters
    and fragment. Lowercases the host and sorts the query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(url_path(url), r"/(?=/|$)", "")
    parameters = F.filter(
        split(_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat_ws("?", concat(host, path), query)


def _url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)


def _page_key(url_col: str) -> Column:
    """Build a URL's blocklist key. Hosts never contain ``#``, so it cannot collide with a rule key."""
    return concat(lit("#"), canonical_url(url_col))


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Union the rules and blocklist by join key. A rule's key ends at the last slash of its path."""
    entries = rules.select(
        concat("host", regexp_extract("path", r"(?s)^.*/", 0)).alias("key"),
        concat("host", "path").alias("rule"),
        length("host").alias("host_length"),
        col("path").alias("prefix"),
        "verdict",
    )
    if blocklist is not None:
        blocklist_keys = blocklist.filter(url_host("url") != "").select(
            _page_key("url").alias("key")
        )
        entries = entries.unionByName(blocklist_keys, allowMissingColumns=True)
    return entries.distinct()


def _url_lookup_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys, capped at the rules' maximum host label count and path depth."""
    max_labels, max_depth = rules.select(
        coalesce(F.max(regexp_count("host", lit(r"\.")) + 1), lit(1)),
        coalesce(F.max(regexp_count("path", lit("/"))), lit(0)),
    ).first()
    num_labels = least(regexp_count("host", lit(r"\.")) + 1, lit(max_labels))
    path_depth = least(regexp_count("path", lit("/")), lit(max_depth))

    def substring_index(col_name: str, delimiter: str, count: Column) -> Column:
        return call_function("substring_index", col(col_name), lit(delimiter), count)

    def build_key(suffix_len: Column, depth: Column) -> Column:
        path_prefix = when(
            depth > 0, concat(substring_index("path", "/", depth), lit("/"))
        ).otherwise("")
        return concat(substring_index("host", ".", -suffix_len), path_prefix)

    keys_by_suffix = transform(
        sequence(lit(1), num_labels),
        lambda suffix_len: transform(
            sequence(lit(0), path_depth), lambda depth: build_key(suffix_len, depth)
        ),
    )
    return array_append(flatten(keys_by_suffix), _page_key("url"))


def _with_hash_columns(df: DataFrame, num_blocks: int) -> DataFrame:
    return df.withColumns(
        {"_block": pmod(xxhash64("key"), num_blocks), "_bits": xxhash64("key", lit(1))}
    )


def _bit_masks() -> dict[str, Column]:
    """Return a key's single-bit mask for each word of its block, each chosen by six hash bits."""
    return {
        f"_word{word}": expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))")
        for word in range(WORDS_PER_BLOCK)
    }
