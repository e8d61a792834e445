"""Thermal zones: clusters of racks in a facility whose temperatures are correlated.

Any two racks in a facility may be linked, but the pairs are never materialized as rows. Each
facility is partitioned into blocks of bounded size, and each task correlates one tile (a pair
of blocks) with a few matrix products. A task returns one row per rack: its link count and the
minimum rack ID in its connected component within the tile. These are then merged into zones.

Racks that cannot have a link (too few hours or a constant temperature) are filtered out before
tiling. A tile's sums are accumulated over chunks of hours to keep its matrices small.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from coldaisle.functions.measures import DECIMALS, TOLERANCE, null_to_zero, all_not_null
from coldaisle.functions.time import epoch_hour
from coldaisle.operators.components import connected_components
from coldaisle.operators.frames import join_skewed
from coldaisle.operators.gold import RACK_KEY
from coldaisle.session import checkpoint, register_pickle_by_value

RACKS_PER_BLOCK = 1000
HOURS_PER_CHUNK = 512
PAIRS_PER_BATCH = 4096

_TILE_SCHEMA = "facility_id string, rack_id string, reaches string, links bigint"

# Pairs whose one-pass result is this close to a decision threshold are recomputed exactly.
_NUMERICAL_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CorrelationRule:
    """Minimum correlation and number of shared hours required to link two racks."""

    min_correlation: float = 0.8
    min_shared_hours: int = 12


DEFAULT_RULE = CorrelationRule()


def thermal_zones(
    rack_hours: DataFrame,
    rule: CorrelationRule = DEFAULT_RULE,
    racks_per_block: int = RACKS_PER_BLOCK,
) -> DataFrame:
    """Return each rack's zone ID (the minimum rack ID in the zone), zone size and link count."""
    register_pickle_by_value()
    temp_varies = F.max("avg_temp_c") - F.min("avg_temp_c") >= TOLERANCE
    series = checkpoint(
        rack_hours.filter(all_not_null("facility_id", "avg_temp_c"))
        .groupBy(*RACK_KEY)
        .agg(
            collect_list(struct(epoch_hour("time_window"), "avg_temp_c")).alias(
                "points"
            ),
            ((count("*") >= rule.min_shared_hours) & temp_varies).alias("linkable"),
        )
    )
    tiles = checkpoint(
        _replicate_to_tiles(series.filter("linkable"), racks_per_block)
        .groupBy("facility_id", "low_block", "high_block")
        .applyInArrow(lambda tile: _cluster_tile(tile, rule), _TILE_SCHEMA)
    )
    node = struct(*RACK_KEY)
    tile_root = struct("facility_id", col("reaches").alias("rack_id"))
    zone_members = connected_components(
        tiles.select(node.alias("node"), tile_root.alias("root"))
    )
    zone_members = zone_members.select("node.*", col("root.rack_id").alias("zone_id"))
    racks = (
        tiles.select(*RACK_KEY, "links")
        .union(series.select(*RACK_KEY, lit(0)))
        .groupBy(*RACK_KEY)
        .agg(F.sum("links").alias("links"))
        .join(zone_members, list(RACK_KEY), "left")
        .withColumn("zone_id", coalesce("zone_id", "rack_id"))
    )
    zone_key = ["facility_id", "zone_id"]
    zone_sizes = zone_members.groupBy(*zone_key).agg(count("*").alias("further_racks"))
    return join_skewed(racks, zone_sizes, zone_key, "left").select(
        *RACK_KEY,
        "zone_id",
        (null_to_zero("further_racks") + 1).alias("zone_size"),
        "links",
    )


def _replicate_to_tiles(series: DataFrame, racks_per_block: int) -> DataFrame:
    """Hash each rack to a block and replicate it to every tile that includes that block."""
    block_counts = series.groupBy("facility_id").agg(
        ceil(count("*") / racks_per_block).alias("blocks")
    )
    return (
        join_skewed(series, block_counts, ["facility_id"])
        .withColumn("block", pmod(xxhash64("rack_id"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            *RACK_KEY,
            "points",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            (col("block") <= col("partner")).alias("is_left"),
            (col("block") >= col("partner")).alias("is_right"),
        )
    )


class _TemperatureMatrix:
    """Sparse matrix of a tile's temperatures: one row per rack, one column per distinct hour."""

    def __init__(self, points: pa.ListArray):
        hours, self._values = (field.to_numpy() for field in points.flatten().flatten())
        self._rows = points.value_parent_indices().to_numpy()
        self._columns = np.unique(hours, return_inverse=True)[1]
        self.means = np.bincount(self._rows, self._values) / np.bincount(self._rows)

    def chunks(self) -> Iterator[np.ndarray]:
        """Yield the matrix in dense chunks of hours, with NaN for missing values."""
        chunk_ids, columns = np.divmod(self._columns, HOURS_PER_CHUNK)
        for indices in np.split(
            np.argsort(chunk_ids), np.cumsum(np.bincount(chunk_ids))[:-1]
        ):
            matrix = np.full((len(self.means), columns[indices].max() + 1), np.nan)
            matrix[self._rows[indices], columns[indices]] = self._values[indices]
            yield matrix

    def shared(self, pairs: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch of pairs and its values per chunk, NaN where either rack has none."""
        for matrix in self.chunks() if pairs.size else ():
            for start in range(0, pairs.shape[1], PAIRS_PER_BATCH):
                batch = slice(start, start + PAIRS_PER_BATCH)
                values = matrix[pairs[:, batch]]
                yield batch, np.where(np.isfinite(values).all(axis=0), values, np.nan)


def _cluster_tile(tile: pa.Table, rule: CorrelationRule) -> pa.Table:
    tile = tile.sort_by("rack_id")
    temps = _TemperatureMatrix(tile["points"].combine_chunks())
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    adjacency[np.ix_(left, right)] = _correlation_mask(temps, left, right, rule)
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    return pa.table(
        {
            "facility_id": tile["facility_id"],
            "rack_id": tile["rack_id"],
            "reaches": tile["rack_id"].take(_find_component_roots(adjacency)),
            "links": adjacency.sum(axis=1),
        }
    )


def _correlation_mask(
    temps: _TemperatureMatrix,
    left: np.ndarray,
    right: np.ndarray,
    rule: CorrelationRule,
) -> np.ndarray:
    """Return a mask of the (left, right) rack pairs that meet the rule over their shared hours."""

    def partial_sums(matrix: np.ndarray) -> np.ndarray:
        valid = np.isfinite(matrix)
        centred = np.where(valid, matrix - temps.means[:, None], 0)
        has_x = 1.0 * valid[left]
        has_y = 1.0 * valid[right].T
        x = centred[left]
        y = centred[right].T
        return np.stack(
            [has_x @ has_y, x @ has_y, has_x @ y, x**2 @ has_y, has_x @ y**2, x @ y]
        )

    shared_hours, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sum(
        map(partial_sums, temps.chunks())
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x * sum_x / shared_hours
        sq_dev_y = sum_yy - sum_y * sum_y / shared_hours
        correlation = (sum_xy - sum_x * sum_y / shared_hours) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    eligible = shared_hours >= rule.min_shared_hours
    is_stable = (
        (sq_dev_x > _NUMERICAL_TOLERANCE * (sum_xx + _NUMERICAL_TOLERANCE))
        & (sq_dev_y > _NUMERICAL_TOLERANCE * (sum_yy + _NUMERICAL_TOLERANCE))
        & (np.abs(correlation - rule.min_correlation) > _NUMERICAL_TOLERANCE)
    )
    linked = eligible & (correlation >= rule.min_correlation)
    rows, columns = np.nonzero(eligible & ~is_stable)
    unstable_pairs = np.stack([left[rows], right[columns]])
    exact = _compute_exact_correlations(
        temps, unstable_pairs, shared_hours[rows, columns]
    )
    linked[rows, columns] = exact.round(DECIMALS) >= rule.min_correlation
    return linked


def _compute_exact_correlations(
    temps: _TemperatureMatrix, pairs: np.ndarray, hours: np.ndarray
) -> np.ndarray:
    """Compute two-pass correlations over each pair's shared hours; NaN if a side is constant."""
    means = np.zeros(pairs.shape)
    sum_squares = np.zeros(pairs.shape)
    sum_xy = np.zeros(len(hours))
    mins = np.full(pairs.shape, np.nan)
    maxs = np.full(pairs.shape, np.nan)
    for batch, values in temps.shared(pairs):
        means[:, batch] += np.nansum(values, axis=2) / hours[batch]
        mins[:, batch] = np.fmin(mins[:, batch], np.fmin.reduce(values, axis=2))
        maxs[:, batch] = np.fmax(maxs[:, batch], np.fmax.reduce(values, axis=2))
    for batch, values in temps.shared(pairs):
        centred = values - means[:, batch, None]
        sum_squares[:, batch] += np.nansum(centred**2, axis=2)
        sum_xy[batch] += np.nansum(centred.prod(axis=0), axis=1)
    both_vary = (maxs - mins >= TOLERANCE).all(axis=0)
    return sum_xy / np.sqrt(np.where(both_vary, sum_squares.prod(axis=0), np.nan))


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
