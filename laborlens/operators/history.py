"""Type-2 change history (SCD2) of keyed snapshots whose columns change over time.

A *snapshot* is a key column plus any data columns. A *history* is snapshot rows
stamped with an effective date and a note. Notes:

- ``Original/1``: the first snapshot.
- ``New Employee``: a key never seen before.
- ``Changed a, Changed b``: the data columns that differ, null-safely, from the
  key's latest row, in sorted column order.
- ``Original/2 - Added columns: a, b``: rows written because new data columns
  appeared.

On one date a change or a new key outranks a schema row, which outranks a first
row, so "latest row per key" is well defined even when one run writes several
rows for a key. Data columns a side lacks read as typed nulls. Every comparison
is a join or window on the key, so work is spread by key; null keys are set aside
before any key shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY, DATE, NOTE = "Employee_ID", "Effective_Date", "Note"
ORIGINAL = "Original/1"
NEW_KEY = "New Employee"
CHANGED = "Changed "
ADDED_COLUMNS = "Original/2 - Added columns: "


@dataclass(frozen=True)
class Layout:
    """Names of the key, effective-date and note columns."""

    key: str = KEY
    date: str = DATE
    note: str = NOTE

    def tracking(self) -> set[str]:
        return {self.key, self.date, self.note}


DEFAULT = Layout()


def _q(name: str) -> Column:
    # Column names may hold dots, slashes or spaces.
    return F.col(f"`{name}`")


def data_columns(df: DataFrame, layout: Layout = DEFAULT,
                 extra_tracking: Sequence[str] = ()) -> list[str]:
    """Data columns of a snapshot or history: all but key, date, note (sorted)."""
    skip = layout.tracking() | set(extra_tracking)
    return sorted(c for c in df.columns if c not in skip)


def column_types(*frames: DataFrame) -> dict[str, T.DataType]:
    """Union of column types; a column typed differently on two sides is an error."""
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name in types and types[f.name] != f.dataType:
                raise TypeError(f"column {f.name!r} changed type: {types[f.name]} vs {f.dataType}")
            types[f.name] = f.dataType
    return types


def align(df: DataFrame, columns: Sequence[str], types: dict[str, T.DataType]) -> DataFrame:
    """Select ``columns`` in order; ones ``df`` lacks become typed nulls."""
    have = set(df.columns)
    return df.select(*[
        _q(c) if c in have else F.lit(None).cast(types[c]).alias(c) for c in columns
    ])


def history_columns(data: Sequence[str], layout: Layout = DEFAULT) -> list[str]:
    """Canonical column order: key, sorted data columns, date, note."""
    return [layout.key, *sorted(data), layout.date, layout.note]


def prepare_snapshot(snapshot: DataFrame, layout: Layout = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Split a snapshot into usable rows and rows set aside.

    Exact repeats count once. Rows with a null key, and every row of a key that
    has two or more different rows, are set aside (with a ``reason``). Null keys
    are removed before the key shuffle, so they cannot pile into one task.
    """
    key = _q(layout.key)
    with_key = snapshot.where(key.isNotNull())
    # Repartitioning by key first lets the deduplication and the per-key count
    # share one shuffle.
    distinct = with_key.repartition(key).dropDuplicates()
    counted = distinct.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    good = counted.where(F.col("_rows") == 1).drop("_rows")
    conflicts = counted.where(F.col("_rows") > 1).drop("_rows") \
        .withColumn("reason", F.lit("conflicting rows for key"))
    null_keys = snapshot.where(key.isNull()).withColumn("reason", F.lit("null key"))
    return good, conflicts.unionByName(null_keys)


def history_init(snapshot: DataFrame, as_of: date, layout: Layout = DEFAULT) -> DataFrame:
    """Every snapshot row, stamped ``as_of`` and ``Original/1``."""
    data = data_columns(snapshot, layout)
    return snapshot.select(
        _q(layout.key), *[_q(c) for c in data],
        F.lit(as_of).alias(layout.date), F.lit(ORIGINAL).alias(layout.note),
    )


def note_rank(note: Column) -> Column:
    """Precedence of rows on one date: changes and new keys, then schema rows, then
    first rows (lower is newer)."""
    return (F.when(note.startswith(ADDED_COLUMNS), F.lit(1))
            .when(note == ORIGINAL, F.lit(2)).otherwise(F.lit(0)))


def latest_rows(history: DataFrame, layout: Layout = DEFAULT,
                newest_first: Sequence[Column] = ()) -> DataFrame:
    """Each key's newest row: latest date, then ``newest_first`` columns (such as a
    run number, descending), then the note precedence.

    ``row_number() == 1`` over a key window is planned as a per-key group limit.
    """
    order = [*newest_first, F.desc(layout.date), note_rank(_q(layout.note))]
    w = Window.partitionBy(_q(layout.key)).orderBy(*order)
    return history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def history_latest(history: DataFrame, layout: Layout = DEFAULT) -> DataFrame:
    """Each key's row at its latest date; a key with two or more different rows on
    that date is left out. Null keys are dropped and exact repeats count once."""
    key = _q(layout.key)
    rows = history.where(key.isNotNull()).repartition(key).dropDuplicates()
    w = Window.partitionBy(key)
    ranked = rows.withColumns({
        "_max": F.max(_q(layout.date)).over(w),
    }).where(_q(layout.date) == F.col("_max"))
    counted = ranked.withColumn("_n", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_n") == 1).drop("_max", "_n")


def change_note(columns: Sequence[str], new_prefix: str = "", old_prefix: str = "_old_") -> Column:
    """``Changed a, Changed b`` for the data columns whose values differ null-safely;
    empty text when none do."""
    parts = [
        F.when(~_q(f"{new_prefix}{c}").eqNullSafe(_q(f"{old_prefix}{c}")), F.lit(f"{CHANGED}{c}"))
        for c in sorted(columns)
    ]
    return F.concat_ws(", ", *parts) if parts else F.lit("")


def classify_against(snapshot: DataFrame, latest: DataFrame, as_of: date,
                     layout: Layout = DEFAULT) -> DataFrame:
    """New keys and changed keys of ``snapshot`` against each key's latest row.

    One left join on the key: no match means ``New Employee``; a match with a
    non-empty change note means ``Changed ...``; unchanged keys give no row.
    Data columns are those of either side; an absent column reads null. Output
    rows carry the snapshot's values in canonical column order.
    """
    types = column_types(snapshot.drop(layout.date, layout.note)
                         if layout.date in snapshot.columns else snapshot,
                         latest.drop(layout.date, layout.note))
    data = sorted(c for c in types if c not in layout.tracking())
    snap = align(snapshot, [layout.key, *data], types)
    old = align(latest, [layout.key, *data], types).select(
        _q(layout.key).alias("_old_key"), *[_q(c).alias(f"_old_{c}") for c in data])
    joined = snap.join(old, snap[f"`{layout.key}`"] == old["_old_key"], "left")
    note = (F.when(F.col("_old_key").isNull(), F.lit(NEW_KEY))
            .otherwise(change_note(data)))
    out = joined.select(_q(layout.key), *[_q(c) for c in data],
                        F.lit(as_of).alias(layout.date), note.alias(layout.note))
    return out.where(F.col(layout.note) != "")


def history_new_keys(snapshot: DataFrame, history: DataFrame, as_of: date,
                     layout: Layout = DEFAULT) -> DataFrame:
    """Snapshot rows whose key appears nowhere in the history (``New Employee``)."""
    known = history.select(_q(layout.key)).distinct()
    data = data_columns(snapshot, layout)
    return snapshot.join(known, layout.key, "left_anti").select(
        _q(layout.key), *[_q(c) for c in data],
        F.lit(as_of).alias(layout.date), F.lit(NEW_KEY).alias(layout.note))


def history_changed_rows(snapshot: DataFrame, history: DataFrame, as_of: date,
                         layout: Layout = DEFAULT) -> DataFrame:
    """Snapshot rows that differ from their key's latest history row, with the
    ``Changed ...`` note; empty when there are no data columns."""
    rows = classify_against(snapshot, latest_rows(history, layout), as_of, layout)
    return rows.where(_q(layout.note) != NEW_KEY)


def added_columns(snapshot: DataFrame, history: DataFrame, layout: Layout = DEFAULT,
                  extra_tracking: Sequence[str] = ()) -> list[str]:
    """Data columns of the snapshot that the history has never had, sorted."""
    old = set(history.columns)
    return sorted(c for c in data_columns(snapshot, layout) if c not in old
                  and c not in extra_tracking)


def added_note(added: Sequence[str]) -> str:
    return ADDED_COLUMNS + ", ".join(sorted(added))


def history_schema_carry(latest: DataFrame, added: Sequence[str], as_of: date,
                         types: dict[str, T.DataType], layout: Layout = DEFAULT) -> DataFrame:
    """Every key's latest historical row (leavers too) with the added columns null,
    dated ``as_of`` and noted ``Original/2 - Added columns: ...``."""
    data = sorted(c for c in types if c not in layout.tracking())
    return align(latest, [layout.key, *data], types).select(
        _q(layout.key), *[_q(c) for c in data],
        F.lit(as_of).alias(layout.date), F.lit(added_note(added)).alias(layout.note))


def history_schema_rebase(snapshot: DataFrame, added: Sequence[str], as_of: date,
                          layout: Layout = DEFAULT) -> DataFrame:
    """The whole snapshot, dated ``as_of`` and noted ``Original/2 - Added columns: ...``."""
    data = data_columns(snapshot, layout)
    return snapshot.select(_q(layout.key), *[_q(c) for c in data],
                           F.lit(as_of).alias(layout.date),
                           F.lit(added_note(added)).alias(layout.note))


def history_retain(history: DataFrame, per_key: bool = False, layout: Layout = DEFAULT,
                   keep_month_end: bool = True, keep_latest: bool = True) -> DataFrame:
    """Rows dated at a month end, or at the latest date; exact repeats once.

    The latest date is the whole table's (a scalar subquery) or, with
    ``per_key=True``, each key's own (a window on the key), so an unchanged
    key's only row is never dropped. Either rule can be switched off; with both
    off the history is returned as it is.
    """
    if not keep_month_end and not keep_latest:
        return history
    d = _q(layout.date)
    if per_key:
        latest = F.max(d).over(Window.partitionBy(_q(layout.key)))
    else:
        latest = history.select(F.max(d)).scalar()
    rule = F.lit(False)
    if keep_month_end:
        rule = rule | (F.last_day(d) == d)
    if keep_latest:
        rule = rule | (d == F.col("_latest"))
    kept = history.withColumn("_latest", latest).where(rule).drop("_latest")
    return kept.dropDuplicates()


def stamp_snapshots(snapshots: Sequence[tuple[DataFrame, date]], layout: Layout = DEFAULT
                    ) -> DataFrame:
    """Union of snapshots by column name, each row stamped with its snapshot's date;
    a column a snapshot lacks reads null."""
    types = column_types(*[s for s, _ in snapshots])
    data = sorted(c for c in types if c != layout.key)
    stamped = [
        align(s, [layout.key, *data], types).withColumn(layout.date, F.lit(d))
        for s, d in snapshots
    ]
    out = stamped[0]
    for s in stamped[1:]:
        out = out.unionByName(s)
    return out.select(_q(layout.key), _q(layout.date), *[_q(c) for c in data])


def roster_turnover(earlier: DataFrame, later: DataFrame, as_of: date, group: str,
                    layout: Layout = DEFAULT) -> DataFrame:
    """Headcount movement between two prepared snapshots, per value of ``group``.

    One full outer join on the key classifies every employee as joiner (only in
    ``later``), leaver (only in ``earlier``) or stayer; a stayer whose group
    value changed (null-safely) moved out of one group and into another. Each
    employee then counts once on the side of its old group and once on the side
    of its new group, and one aggregation gives, per group value (exact text,
    null its own value): ``headcount_start``, ``headcount_end``, ``joiners``,
    ``leavers``, ``moved_in``, ``moved_out`` and ``leaver_rate_pct`` =
    100 * leavers / headcount_start (null without a starting headcount).
    """
    key = layout.key
    old = earlier.select(_q(key).alias("_k_old"), _q(group).cast("string").alias("_g_old"))
    new = later.select(_q(key).alias("_k_new"), _q(group).cast("string").alias("_g_new"))
    pairs = old.join(new, old["_k_old"] == new["_k_new"], "full_outer")
    in_old, in_new = F.col("_k_old").isNotNull(), F.col("_k_new").isNotNull()
    moved = in_old & in_new & ~F.col("_g_old").eqNullSafe(F.col("_g_new"))
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("_g_old").alias("value"),
                 in_old.cast("int").alias("_start"), F.lit(0).alias("_end"),
                 F.lit(0).alias("_join"), (in_old & ~in_new).cast("int").alias("_leave"),
                 F.lit(0).alias("_in"), moved.cast("int").alias("_out")),
        F.struct(F.col("_g_new").alias("value"),
                 F.lit(0).alias("_start"), in_new.cast("int").alias("_end"),
                 (in_new & ~in_old).cast("int").alias("_join"), F.lit(0).alias("_leave"),
                 moved.cast("int").alias("_in"), F.lit(0).alias("_out")),
    )))
    counted = sides.groupBy("value").agg(
        *[F.sum(c).cast("bigint").alias(n) for c, n in [
            ("_start", "headcount_start"), ("_end", "headcount_end"), ("_join", "joiners"),
            ("_leave", "leavers"), ("_in", "moved_in"), ("_out", "moved_out")]])
    counted = counted.where((F.col("headcount_start") > 0) | (F.col("headcount_end") > 0))
    return counted.select(
        F.lit(as_of).alias(layout.date), F.col("value").alias(group),
        "headcount_start", "headcount_end", "joiners", "leavers", "moved_in", "moved_out",
        F.when(F.col("headcount_start") > 0,
               F.lit(100.0) * F.col("leavers") / F.col("headcount_start")).alias("leaver_rate_pct"),
    )


def history_versions(history: DataFrame, snapshots: Sequence[tuple[DataFrame, date]],
                     layout: Layout = DEFAULT) -> DataFrame:
    """Each history row with the period in which it holds: ``valid_from``, ``valid_to``, ``is_current``.

    A row ends (exclusively) where its key has the next row, or at the first later snapshot that does not
    list the key at all; ``valid_to`` is null while neither has happened. A key counts as listed even where
    its rows were set aside. While a key is away it has no valid row.

    Rows and absences are ordered together in one window on the key. Only the first snapshot after a
    listing can begin an absence, so snapshots that go on lacking a key add no rows.
    """
    key, day = _q(layout.key), F.datediff(F.col("_at"), F.lit(date(1970, 1, 1)))
    by_date = sorted(snapshots, key=lambda s: s[1])
    listings = [s.where(key.isNotNull()).select(key.alias("_key"), F.lit(as_of).alias("_at"),
                                                F.lit(following).cast("date").alias("_next"))
                for (s, as_of), following in zip(by_date, [*[d for _, d in by_date[1:]], None])]
    listed = listings[0]
    for more in listings[1:]:
        listed = listed.unionByName(more)
    listed = listed.dropDuplicates(["_key", "_at"])
    next_listing = F.lead("_at").over(Window.partitionBy("_key").orderBy("_at"))
    absences = (listed.withColumn("_listed", next_listing)
                .where(F.col("_next").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_listed")))
                .select("_key", F.col("_next").alias("_at")))
    rows = history.select(key.alias("_key"), _q(layout.date).alias("_at"), F.struct("*").alias("_row"))
    later = Window.partitionBy("_key").orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    events = rows.unionByName(absences, allowMissingColumns=True).withColumn("valid_to", F.min("_at").over(later))
    return events.where(F.col("_row").isNotNull()).select(
        F.col("_key").alias(layout.key), F.col("_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"_row.`{c}`") for c in [*data_columns(history, layout), layout.note]])


def valid_on(versions: DataFrame, day: date) -> DataFrame:
    """The table as it was on a day, from ``history_versions``: one row per key present then."""
    return versions.where((F.col("valid_from") <= F.lit(day))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
