"""Ordered scans within a key that survive hot keys.

Every stateful operator in this package (running totals, previous values,
lookups as of a message) is a *prefix scan* within a key: each row needs an
aggregate over the earlier rows of its key, in a given order.  A window
``partitionBy(keys).orderBy(order)`` computes that, but it sends all rows of a
key to one task, and a single sensor or account may hold a third of the data.

``ordered_scan`` keeps the window plan for ordinary keys and splits hot keys:

1. A cheap per-key count (partial aggregation, so no key is ever gathered)
   finds the keys with more than ``hot_rows`` rows: at most one for every
   ``hot_rows`` rows of the input, which bounds the list.  It is computed first,
   as one small job: with no hot key the plan is the plain window (one scan).
2. A hot key's rows are cut into pieces of about ``piece_rows`` rows at
   approximate quantiles of a numeric *position* that rises with the scan
   order, so a few outlying positions don't make the pieces uneven.
3. Each piece is summarised (its sum, or its last set value), and a small
   window over the pieces of a key gives each piece its *carry*: the aggregate
   of all earlier pieces.
4. The carry enters the main window as one extra row that sorts first in its
   piece, so the window itself folds it in.  There is no join back and the
   only large shuffle is the window's own exchange on (keys, piece).

Aggregates are associative (sum; last non-null value), so the result equals
the one-task window exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = "_piece"
CARRY_ROW = "_carry_row"
POSITION = "_position"


@dataclass(frozen=True)
class SkewPlan:
    """When and how finely to split a key for an ordered scan."""

    hot_rows: int = 2_000_000
    piece_rows: int = 500_000
    # Fraction of rows the key statistics are computed from (1.0: all rows).
    sample_fraction: float = 1.0

    @classmethod
    def by_share(cls, rows: int, share: float) -> SkewPlan:
        """Split every key that has over ``share`` of all ``rows`` into pieces of that size, or the default size if smaller."""
        part = max(1, int(rows * share))
        return cls(min(cls.hot_rows, part), min(cls.piece_rows, part))


DEFAULT_SKEW = SkewPlan()


@dataclass(frozen=True)
class ScanAgg:
    """One prefix aggregate.

    kind: ``"sum"`` or ``"last"`` (last non-null value in scan order).
    frame: ``"upto"`` includes the current row, ``"before"`` excludes it.
    """

    name: str
    value: Column
    kind: str = "last"
    frame: str = "before"


def _keyed_cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def hot_keys(df: DataFrame, keys: Sequence[str], skew: SkewPlan) -> DataFrame:
    """The keys with more than ``skew.hot_rows`` rows, and their number of rows ``_n``.

    ``df`` holds the rows to count, already sampled at ``skew.sample_fraction``
    (counts are scaled back up).
    """
    counts = df.groupBy(*keys).agg((F.count(F.lit(1)) / F.lit(skew.sample_fraction)).alias("_n"))
    return counts.filter(F.col("_n") > F.lit(skew.hot_rows))


def _join_hot(df: DataFrame, keys: Sequence[str], hot: DataFrame, how: str) -> DataFrame:
    """Join the short list of hot keys, nulls equal to nulls; its key columns are dropped."""
    renamed = hot.withColumnsRenamed({k: f"_hk{i}" for i, k in enumerate(keys)})
    cond = [F.col(k).eqNullSafe(F.col(f"_hk{i}")) for i, k in enumerate(keys)]
    return df.join(F.broadcast(renamed), cond, how).drop(*[f"_hk{i}" for i in range(len(keys))])


def position_cuts(df: DataFrame, keys: Sequence[str], position: Column, hot: DataFrame, pieces: int) -> DataFrame:
    """Per hot key, the positions ``_cuts`` (ascending) that divide its rows into ``pieces`` equal parts."""
    shares = [i / pieces for i in range(1, pieces)]
    rows = _join_hot(df.withColumn("_pos", position), keys, hot.select(*keys), "left_semi")
    return rows.groupBy(*keys).agg(F.percentile_approx("_pos", shares, max(10_000, 20 * pieces)).alias("_cuts"))


def assign_pieces(df: DataFrame, keys: Sequence[str], position: Column, cuts: DataFrame, pieces: int) -> DataFrame:
    """Add ``_piece``: 0 for ordinary keys, the number of cuts below the row's position for hot ones.

    Rows whose position is null sort after all others, so they get the last
    piece of their key.  The piece never falls as the position rises, whatever rows the cuts
    came from: statistics from a sample or a superset of the rows only change how even the pieces are.
    """
    joined = _join_hot(df.withColumn("_pos", position), keys, cuts, "left")
    # Binary search: add each power of two while the cut there is still below the position.
    steps = F.array(*[F.lit(2**i) for i in reversed(range(pieces.bit_length()))])
    below = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) < F.col("_pos"), at + step).otherwise(at)
    )
    piece = F.when(F.col("_cuts").isNull(), 0).when(F.col("_pos").isNull(), F.size("_cuts") + 1).otherwise(below)
    return joined.withColumn(PIECE, piece).withColumn("_hot", F.col("_cuts").isNotNull()).drop("_cuts", "_pos")


def _piece_summary(agg: ScanAgg, order: Sequence[Column]) -> Column:
    v = F.col(f"_in_{agg.name}")
    if agg.kind == "sum":
        return F.sum(v)
    if agg.kind == "last":
        return F.max_by(v, F.when(v.isNotNull(), F.struct(*order)))
    raise ValueError(f"unknown scan kind {agg.kind!r}")


def _carry(agg: ScanAgg, w: Window) -> Column:
    v = F.col(f"_sum_{agg.name}")
    if agg.kind == "sum":
        return F.sum(v).over(w)
    return F.last(v, ignorenulls=True).over(w)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggs: Sequence[ScanAgg],
    position: Column | None = None,
    skew: SkewPlan | None = DEFAULT_SKEW,
    stats_source: DataFrame | None = None,
    add_position: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add one column per ``ScanAgg``: the aggregate over earlier rows of the key.

    ``order`` lists plain columns sorted ascending with nulls first (build a
    nulls-last order by putting ``col.isNull()`` before ``col``); it must be
    unique within a key, or ties give an arbitrary answer.
    ``position`` is a numeric column that never decreases along ``order``
    (null meaning "after everything"); it is used only to cut hot keys.
    With ``skew=None`` the plain window is used.  Finding hot keys runs one
    small job when this function is called.  ``stats_source`` gives cheaper rows
    to count keys on, with the key and position columns of ``df``: a superset
    of its rows (the scan before a dedup), or a sample taken at
    ``skew.sample_fraction`` before an expensive parse.  Without it, ``df`` is
    counted (sampled when the fraction is below one).

    ``add_position`` (instead of ``position``) adds a ``_position`` column when
    the position costs work of its own (a join): keys are counted first, and
    positions are added only if some key is hot - then to the hot keys' counted
    rows and to the data, otherwise never.
    """
    keys = list(keys)
    staged = df
    for a in aggs:
        staged = staged.withColumn(f"_in_{a.name}", a.value)

    hot = None
    if skew is not None and (position is not None or add_position is not None):
        counted = stats_source
        if counted is None:
            counted = df if skew.sample_fraction >= 1.0 else df.sample(skew.sample_fraction, seed=17)
        found = hot_keys(counted, keys, skew)
        names = found.collect()
        hot = df.sparkSession.createDataFrame(names, found.schema) if names else None
    if hot is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = staged
        for a in aggs:
            out = out.withColumn(a.name, _window_agg(a, w))
        return out.drop(*[f"_in_{a.name}" for a in aggs])

    if add_position is not None:
        position = F.col(POSITION)
        counted = add_position(_join_hot(counted, keys, hot.select(*keys), "left_semi"))
        staged = add_position(staged)
    parts = max(2, math.ceil(max(r["_n"] for r in names) / skew.piece_rows))
    cuts = position_cuts(counted, keys, position, hot, parts)
    cuts = df.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    pieces = assign_pieces(staged, keys, position, cuts, parts)
    summary = (
        pieces.filter(F.col("_hot"))
        .groupBy(*keys, PIECE)
        .agg(*[_piece_summary(a, order).alias(f"_sum_{a.name}") for a in aggs])
    )
    wp = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry_rows = summary.select(
        *keys,
        PIECE,
        *[_carry(a, wp).alias(f"_in_{a.name}") for a in aggs],
        F.lit(True).alias(CARRY_ROW),
    )
    data = pieces.drop("_hot").withColumn(CARRY_ROW, F.lit(False))
    both = data.unionByName(carry_rows, allowMissingColumns=True)
    # Carry rows sort first in their piece; their order columns are null.
    w = Window.partitionBy(*keys, PIECE).orderBy(F.col(CARRY_ROW).desc(), *order)
    out = both
    for a in aggs:
        out = out.withColumn(a.name, _window_agg(a, w))
    return out.filter(~F.col(CARRY_ROW)).drop(PIECE, CARRY_ROW, POSITION, *[f"_in_{a.name}" for a in aggs])


def _window_agg(a: ScanAgg, w: Window) -> Column:
    end = Window.currentRow if a.frame == "upto" else -1
    frame = w.rowsBetween(Window.unboundedPreceding, end)
    v = F.col(f"_in_{a.name}")
    if a.kind == "sum":
        return F.sum(v).over(frame)
    if a.kind == "last":
        return F.last(v, ignorenulls=True).over(frame)
    raise ValueError(f"unknown scan kind {a.kind!r}")
