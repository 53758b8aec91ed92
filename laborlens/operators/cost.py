"""Labor cost operators over a clean payroll (see ``sources.payroll``).

Every operator is lazy and groups by ``period`` (plus its own keys), so one job
covers every pay period. Definitions:

- ``premiums`` = work conditions + overtime + other premiums
- ``cost`` = base salary + premiums + annual bonus + profit sharing + social
  contribution + LTIPs (absence and hiring cost are not part of it)
- ``ratio(a, b)`` = ``a / b`` if ``b > 0`` else 0

Group keys use exact text; a null key is its own group, so groups add up to the
period totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.expressions import ratio, to_double
from laborlens.operators.common import (
    FTE_EXACT,
    expand_dimensions,
    labor_sums,
    rank_within,
    roll_up,
    sum_amount,
)
from laborlens.operators.quantiles import approx_median, exact_median
from laborlens.sources.payroll import COST_COMPONENTS, HOUR_MEASURES, with_record_cost

# Dashboard band groups.
BAND_GROUPS = {
    "below BIII": ["BZ", "BV", "BIV"],
    "BIII+": ["BIII", "BII", "undefined"],
}
ALL = "All"


def _is_all(values: Sequence[str] | str | None) -> bool:
    if values is None:
        return True
    if isinstance(values, str):
        return values == ALL
    return len(values) == 0 or ALL in values


def payroll_condition(entities: Sequence[str] | None = None, band_group: str | None = None,
                      collar: str | None = None, location: str | None = None,
                      exported: bool = False) -> Column:
    """What records match every given filter (exact text; null matches nothing).

    An empty or missing filter, or one holding ``All``, does not filter. With ``exported``
    the columns have the export's names, so the condition can be applied at the scan.
    """
    entity_column, collar_column = (("entity_function", "Blue_White_Collar") if exported
                                    else ("entity", "collar"))
    cond = F.lit(True)
    if not _is_all(entities):
        cond = cond & F.col(entity_column).isin(list(entities))
    if not _is_all(band_group):
        if band_group not in BAND_GROUPS:
            raise ValueError(f"unknown band group {band_group!r}")
        cond = cond & F.col("band").isin(BAND_GROUPS[band_group])
    if not _is_all(collar):
        cond = cond & (F.col(collar_column) == F.lit(collar))
    if not _is_all(location):
        cond = cond & (F.col("location") == F.lit(location))
    return cond


def filter_payroll(payroll: DataFrame, entities: Sequence[str] | None = None,
                   band_group: str | None = None, collar: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Clean payroll records matching every given filter (see ``payroll_condition``)."""
    return payroll.where(payroll_condition(entities, band_group, collar, location))


def record_cost(payroll: DataFrame) -> DataFrame:
    """Per record: premiums, bonuses (annual bonus + profit sharing) and cost."""
    return with_record_cost(payroll).select(
        "record_id", "period",
        to_double("premiums").alias("premiums"),
        to_double("bonuses").alias("bonuses"),
        to_double("cost").alias("cost"),
    )


TOTALS_COLUMNS = [
    *COST_COMPONENTS, "fte", *HOUR_MEASURES, "absence_hours", "absence_cost", "premiums",
    "cost", "cost_per_fte",
]


def labor_totals(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """The twenty headline measures per group (doubles)."""
    sums = labor_sums(payroll, by)
    return totals_from_sums(sums, by)


def totals_from_sums(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    return sums.select(
        *by,
        *[to_double(c).alias(c) for c in COST_COMPONENTS],
        to_double("fte").alias("fte"),
        *[to_double(c).alias(c) for c in HOUR_MEASURES],
        to_double("absence_hours").alias("absence_hours"),
        F.col("absence_cost"),
        to_double("premiums").alias("premiums"),
        to_double("cost").alias("cost"),
        ratio("cost", "fte").alias("cost_per_fte"),
    )


# What the dashboard's filters offer beside the values found in payroll.
ALL_ENTITIES, ALL_BANDS, ALL_COLLARS = "All Entity/Function", "All Bands", "All Job Types"
BAND_CHOICES = {"Below BIII (BZ, BV, BIV)": BAND_GROUPS["below BIII"],
                "BIII+ (BIII, BII, Undefined)": BAND_GROUPS["BIII+"]}


def totals_by_filter(sums: DataFrame) -> DataFrame:
    """``labor_totals`` for every period and combination of the filters entity, band group and collar.

    ``sums`` are ``labor_sums`` by period, entity, band and collar; both uses of it read it anew, so it should
    be written before. Each of its rows counts for up to eight combinations: every filter set to its
    own value or to all. Combinations without records have zeros.
    """
    keys = ["period", "entity", "band_group", "collar"]
    group = F.lit(None).cast("string")
    for label, bands in BAND_CHOICES.items():
        group = F.when(F.col("band").isin(bands), label).otherwise(group)

    def choices(everything: str, own: Column) -> Column:
        return F.explode(F.array_compact(F.array(F.lit(everything), own)))

    measures = [c for c in sums.columns if c not in ("period", "entity", "band", "collar")]
    counted = (sums.select("period", "entity", "collar", choices(ALL_BANDS, group).alias("band_group"), *measures)
               .withColumn("entity", choices(ALL_ENTITIES, F.col("entity")))
               .withColumn("collar", choices(ALL_COLLARS, F.col("collar"))))
    totals = totals_from_sums(roll_up(counted, keys), keys)
    # One row of the values that the filters list, unfolded into the combinations that the result has anyway.
    grid = sums.agg(F.collect_set("period").alias("period"), F.collect_set("entity").alias("entity"),
                    F.collect_set("collar").alias("collar"))
    grid = (grid.withColumn("period", F.explode("period"))
            .withColumn("entity", F.explode(F.concat(F.array(F.lit(ALL_ENTITIES)), "entity")))
            .withColumn("collar", F.explode(F.concat(F.array(F.lit(ALL_COLLARS)), "collar")))
            .withColumn("band_group", F.explode(F.array(*map(F.lit, [ALL_BANDS, *BAND_CHOICES])))))
    return grid.join(totals, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in TOTALS_COLUMNS])


def cost_breakdown(totals: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """The 8 components as rows with percent of their sum, ranked largest first."""
    long = totals.select(
        *by, F.col("cost").alias("_total"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("component"), F.col(c).alias("amount"))
            for c in COST_COMPONENTS
        ])),
    )
    return long.select(
        *by, "component", "amount",
        F.when(F.col("_total") > 0, F.lit(100.0) * F.col("amount") / F.col("_total"))
        .otherwise(F.lit(0.0)).alias("pct"),
        rank_within(by, F.desc("amount"), F.asc("component")).alias("rank"),
    )


# Per-FTE bridge steps: (label, summed columns).
BRIDGE_STEPS = [
    ("base", ["base_salary"]),
    ("work_conditions", ["work_conditions_premium"]),
    ("overtime", ["overtime_premium"]),
    ("bonus_profit_sharing", ["annual_bonus", "profit_sharing"]),
    ("other_premiums", ["other_premiums"]),
    ("social", ["social_contribution"]),
    ("ltips", ["ltips"]),
]


def _running(long: DataFrame, by: Sequence[str], value: str) -> Column:
    w = Window.partitionBy(*by).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(w)


def cost_per_fte_bridge(sums: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Steps from base salary to total cost, per FTE; all 0 unless FTE > 0."""
    fte = to_double("fte")
    steps = [
        F.struct(
            F.lit(i).alias("step"), F.lit(label).alias("label"),
            F.when(fte > 0, to_double(sum((F.col(c) for c in cols[1:]), F.col(cols[0]))) / fte)
            .otherwise(F.lit(0.0)).alias("value"),
        )
        for i, (label, cols) in enumerate(BRIDGE_STEPS, start=1)
    ]
    long = sums.select(*by, F.inline(F.array(*steps)))
    long = long.withColumn("running", _running(long, by, "value"))
    total = (
        long.where(F.col("step") == len(BRIDGE_STEPS))
        .select(*by, F.lit(len(BRIDGE_STEPS) + 1).alias("step"), F.lit("total").alias("label"),
                F.col("running").alias("value"), F.col("running"))
    )
    return long.unionByName(total)


def cost_by_dimension(payroll: DataFrame,
                      dimensions: dict[str, str] | None = None,
                      by: Sequence[str] = ("period",)) -> DataFrame:
    """FTE, cost, mean base salary and cost per FTE per dimension value."""
    dimensions = dimensions or {"entity": "entity", "collar": "collar", "location": "location"}
    keys = [*by, "dimension", "value"]
    sums = labor_sums(expand_dimensions(payroll, dimensions), keys)
    return sums.select(
        *keys,
        to_double("fte").alias("fte"),
        to_double("cost").alias("cost"),
        (to_double("base_salary") / F.col("records")).alias("avg_base_salary"),
        ratio("cost", "fte").alias("cost_per_fte"),
    ).withColumn(
        "rank",
        rank_within([*by, "dimension"], F.desc("cost_per_fte"), F.asc_nulls_last("value")),
    )


def cost_benchmark(payroll: DataFrame, dimensions: dict[str, str] | None = None,
                   by: Sequence[str] = ("period",), approximate: bool = False,
                   stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per dimension value: FTE, cost, median record cost and cost per FTE, beside
    the period's overall cost per FTE.

    The median is exact by default (a two-pass selection that scales to hot
    groups); ``approximate=True`` gives ``approx_median_record_cost`` from a
    mergeable sketch instead. Sums and medians read one narrow table of
    ``(group keys, fte, cost)`` per record and dimension; ``stage`` (for example
    ``sources.workspace.materialize``) writes it once so the payroll is read once.
    """
    dimensions = dimensions or {"entity": "entity", "collar": "collar"}
    keys = [*by, "dimension", "value"]
    records = expand_dimensions(with_record_cost(payroll), dimensions).select(
        *keys, F.col("fte").cast(FTE_EXACT).alias("fte"), "cost")
    if stage is not None:
        records = stage(records)
    sums = [F.coalesce(F.sum("fte"), F.lit(0)).alias("fte"), sum_amount("cost").alias("cost")]
    if approximate:
        med_col = "approx_median_record_cost"
        out = approx_median(records, keys, "cost", med_col, extra=sums)
    else:
        med_col = "median_record_cost"
        out = exact_median(records, keys, "cost", med_col, extra=sums)
    # Groups of a dimension cover every record, so the period totals are the
    # sums over its groups (exact decimals): no extra scan of the payroll.
    period_dim = Window.partitionBy(*by, "dimension")
    out = out.withColumns({
        "_period_cost": F.sum("cost").over(period_dim),
        "_period_fte": F.sum("fte").over(period_dim),
    })
    return out.select(
        *keys,
        to_double("fte").alias("fte"),
        to_double("cost").alias("cost"),
        F.col(med_col),
        ratio("cost", "fte").alias("cost_per_fte"),
        ratio("_period_cost", "_period_fte").alias("overall_cost_per_fte"),
    )


def location_ranking(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Cost and FTE per location, ranked by cost."""
    sums = labor_sums(payroll, [*by, "location"])
    return sums.select(
        *by, "location", to_double("cost").alias("cost"), to_double("fte").alias("fte"),
    ).withColumn("rank", rank_within(by, F.desc("cost"), F.asc_nulls_last("location")))


def location_drilldown(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Per location: the whole location, then FTE and cost by entity and by collar.

    Each record is expanded to its three levels in one scan.
    """
    levels = F.array(
        F.struct(F.lit("location").alias("level"), F.lit(None).cast("string").alias("member")),
        F.struct(F.lit("entity").alias("level"), F.col("entity").alias("member")),
        F.struct(F.lit("collar").alias("level"), F.col("collar").alias("member")),
    )
    keys = [*by, "location", "level", "member"]
    sums = labor_sums(payroll.select("*", F.inline(levels)), keys)
    return sums.select(
        *keys,
        to_double("fte").alias("fte"),
        to_double("cost").alias("cost"),
        ratio("cost", "fte").alias("cost_per_fte"),
        F.col("records"),
    )


def band_ranking(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Per band: FTE, cost and mean cost per record, ranked by that mean."""
    sums = labor_sums(payroll, [*by, "band"])
    return sums.select(
        *by, "band", to_double("fte").alias("fte"), to_double("cost").alias("cost"),
        (to_double("cost") / F.col("records")).alias("avg_record_cost"),
    ).withColumn("rank", rank_within(by, F.desc("avg_record_cost"), F.asc_nulls_last("band")))


def entity_band_cost(payroll: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """FTE, cost and cost per FTE for every entity and band pair present."""
    sums = labor_sums(payroll, [*by, "entity", "band"])
    return sums.select(
        *by, "entity", "band", to_double("fte").alias("fte"), to_double("cost").alias("cost"),
        ratio("cost", "fte").alias("cost_per_fte"),
    )


def entity_band_matrix(entity_band: DataFrame, entities: Sequence[str],
                       by: Sequence[str] = ("period",)) -> DataFrame:
    """Cost per FTE with bands as rows and the given entities as columns.

    The entity list is explicit so the pivot needs no extra pass to find values.
    Absent pairs are null.
    """
    return (entity_band.groupBy(*by, "band").pivot("entity", list(entities))
            .agg(F.first("cost_per_fte")))


COMPENSATION_PARTS = [
    ("base_salary", "avg_base_salary"),
    ("premiums", "avg_premiums"),
    ("bonuses", "avg_bonuses"),
    ("social_contribution", "avg_social"),
    ("ltips", "avg_ltips"),
]


def _compensation_sums(payroll: DataFrame, dimensions: dict[str, str],
                       by: Sequence[str]) -> DataFrame:
    keys = [*by, "dimension", "value"]
    return labor_sums(expand_dimensions(payroll, dimensions), keys)


def compensation_averages(payroll: DataFrame, dimensions: dict[str, str] | None = None,
                          by: Sequence[str] = ("period",)) -> DataFrame:
    """Mean pay components per record, by entity and by band."""
    dimensions = dimensions or {"entity": "entity", "band": "band"}
    keys = [*by, "dimension", "value"]
    sums = _compensation_sums(payroll, dimensions, by)
    return sums.select(
        *keys, "records",
        *[(to_double(c) / F.col("records")).alias(name) for c, name in COMPENSATION_PARTS],
        (to_double("cost") / F.col("records")).alias("avg_cost"),
    )


def compensation_mix(payroll: DataFrame, dimensions: dict[str, str] | None = None,
                     by: Sequence[str] = ("period",)) -> DataFrame:
    """Share of each of the five pay components in the average package.

    Shares are over the five components only, so they sum to 1; all are null
    when the package is 0.
    """
    dimensions = dimensions or {"entity": "entity", "band": "band"}
    keys = [*by, "dimension", "value"]
    sums = _compensation_sums(payroll, dimensions, by)
    total = sum((F.col(c) for c, _ in COMPENSATION_PARTS[1:]), F.col(COMPENSATION_PARTS[0][0]))
    long = sums.select(
        *keys, total.alias("_total"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("component"), F.col(c).alias("_amount"))
            for c, _ in COMPENSATION_PARTS
        ])),
    )
    return long.select(
        *keys, "component",
        F.when(F.col("_total") != 0, to_double("_amount") / to_double("_total")).alias("share"),
    )


def monthly_cost(payroll: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Cost per calendar month of each period, always twelve rows per period.

    Only records whose pay date falls in their own period's year count; records
    with a missing or invalid date, or dated in another year, are left out one by
    one. ``periods`` (a ``period`` column) defaults to the periods in ``payroll``.
    """
    in_year = F.year("pay_date") == F.col("period")
    months = range(1, 13)
    wide = with_record_cost(payroll).groupBy("period").agg(*[
        sum_amount(F.when(in_year & (F.month("pay_date") == m), F.col("cost"))).alias(f"_{m}") for m in months])
    if periods is not None:
        wide = periods.select("period").distinct().join(wide, "period", "left")
    return wide.select("period", F.inline(F.array(*[
        F.struct(F.lit(m).alias("month"), F.coalesce(to_double(f"_{m}"), F.lit(0.0)).alias("cost")) for m in months])))


def dimension_values(payroll: DataFrame, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Sorted distinct non-null values of each dimension, for filter choices."""
    dimensions = dimensions or {"entity": "entity", "collar": "collar", "location": "location"}
    values = (
        expand_dimensions(payroll.select(*set(dimensions.values())), dimensions)
        .select("dimension", "value").where(F.col("value").isNotNull()).distinct()
    )
    return values.withColumn("position", rank_within(["dimension"], F.asc("value")))
