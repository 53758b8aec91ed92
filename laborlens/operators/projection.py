"""Hiring projections: rate cards, priced plan lines and projected labor cost.

A hiring plan is a table of lines ``(scenario_id, line_no, entity_function, band,
location, hires, start_month)``. A line is priced by the rate card row of its
exact ``(entity, band, location)``; duplicate rate rows are averaged, and a line
without a rate is reported as unpriced and adds nothing.

The payroll baseline is one aggregated row; it is attached to scenario rows as a
scalar subquery, so no plan is ever joined to payroll records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.expressions import pct_change, to_double
from laborlens.operators.common import labor_sums, sum_amount
from laborlens.sources.payroll import COST_COMPONENTS

# Rate card measure of each projected payroll column.
RATE_OF = {
    "base_salary": "avg_base_salary",
    "work_conditions_premium": "avg_work_conditions",
    "overtime_premium": "avg_overtime",
    "other_premiums": "avg_other_premiums",
    "annual_bonus": "avg_annual_bonus",
    "profit_sharing": "avg_profit_sharing",
    "social_contribution": "avg_social_contribution",
    "ltips": "avg_ltips",
    "planned_hours": "avg_planned_hours",
}
RATE_MEASURES = [*RATE_OF.values(), "avg_hiring_cost"]
RATE_KEYS = ["entity", "band", "location"]
SWEEP_COUNTS = [0, 5, 10, 15, 20]

PROJECTION_COLUMNS = [
    "scenario_id", "hires", "unpriced_hires", "fte", "planned_hours", *COST_COMPONENTS, "cost",
    "cost_per_fte", "hiring_costs",
]


def build_rate_card(payroll: DataFrame, hiring_costs: DataFrame) -> DataFrame:
    """Mean cost of one record per exact (entity, band, location), with the band's
    recruiting cost (null when the band has none).

    ``payroll`` is a clean payroll already restricted to the reference period.
    Records missing any key are left out.
    """
    keyed = payroll.where(F.col("entity").isNotNull() & F.col("band").isNotNull()
                          & F.col("location").isNotNull())
    sums = keyed.groupBy(*RATE_KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        *[sum_amount(c).alias(c) for c in RATE_OF],
    )
    card = sums.select(
        *RATE_KEYS, "records",
        *[(to_double(c) / F.col("records")).alias(r) for c, r in RATE_OF.items()],
    )
    costs = hiring_costs.groupBy("band").agg(F.avg("avg_hiring_cost").alias("avg_hiring_cost"))
    return card.join(costs, "band", "left").select(*RATE_KEYS, "records", *RATE_MEASURES)


def rate_card_from_table(hire_rates: DataFrame) -> DataFrame:
    """A rate card from a loaded rate table keyed by ``entity_function``."""
    return hire_rates.withColumnRenamed("entity_function", "entity")


def price_plan(plan: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Plan lines with the mean rate of their exact key and a ``priced`` flag."""
    rates = rate_card.groupBy(*RATE_KEYS).agg(*[F.avg(m).alias(m) for m in RATE_MEASURES])
    lines = plan.withColumnRenamed("entity_function", "entity")
    priced = lines.join(rates.withColumn("_priced", F.lit(True)), RATE_KEYS, "left")
    return priced.withColumn("priced", F.coalesce(F.col("_priced"), F.lit(False))).drop("_priced")


def annual_rate_cost() -> Column:
    """Annual cost of one hire at a line's rate: the eight cost measures."""
    cols = [F.col(RATE_OF[c]) for c in COST_COMPONENTS]
    return sum(cols[1:], cols[0])


def baseline_row(payroll: DataFrame) -> Column:
    """The payroll's totals as one struct, computed once as a scalar subquery."""
    return baseline_from_sums(labor_sums(payroll, []))


def baseline_from_sums(sums: DataFrame) -> Column:
    """A one-row frame of ``labor_sums`` as the baseline struct (scalar subquery)."""
    fields = [to_double(c).alias(c) for c in [*COST_COMPONENTS, "fte", "planned_hours", "cost"]]
    return sums.select(F.struct(*fields).alias("b")).scalar()


def _with_baseline(df: DataFrame, baseline: Column) -> DataFrame:
    return df.withColumn("_b", baseline)


def _b(name: str) -> Column:
    return F.coalesce(F.col("_b").getField(name), F.lit(0.0))


def project_hires(payroll: DataFrame | None, priced_plan: DataFrame,
                  scenarios: DataFrame | None = None,
                  baseline: Column | None = None) -> DataFrame:
    """Annual labor cost of each scenario: the baseline plus each priced line's
    hires at its rate. Hiring cost is kept apart, other hours do not move, and
    zero hires leave the baseline unchanged.

    ``scenarios`` (a ``scenario_id`` column) lists scenarios to report even
    without counted lines; it defaults to those in ``priced_plan``. ``baseline``
    (see ``baseline_row``) replaces the payroll when its totals are at hand.
    """
    h = F.col("hires")
    adds = priced_plan.groupBy("scenario_id").agg(
        F.sum(h).cast("bigint").alias("_hires"),
        F.sum(F.when(~F.col("priced"), h)).cast("bigint").alias("_unpriced"),
        F.sum(F.when(F.col("priced"), h)).alias("_priced_hires"),
        *[F.sum(F.when(F.col("priced"), h * F.col(r))).alias(f"_add_{c}") for c, r in RATE_OF.items()],
        F.sum(F.when(F.col("priced"), h * F.col("avg_hiring_cost"))).alias("_hiring"),
    )
    if scenarios is not None:
        adds = scenarios.select("scenario_id").distinct().join(adds, "scenario_id", "left")
    out = _with_baseline(adds, baseline if baseline is not None else baseline_row(payroll))
    projected = {
        c: _b(c) + F.coalesce(F.col(f"_add_{c}"), F.lit(0.0)) for c in RATE_OF
    }
    cost = sum((projected[c] for c in COST_COMPONENTS[1:]), projected[COST_COMPONENTS[0]])
    fte = _b("fte") + F.coalesce(F.col("_priced_hires"), F.lit(0)).cast("double")
    out = out.select(
        "scenario_id",
        F.coalesce(F.col("_hires"), F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce(F.col("_unpriced"), F.lit(0)).cast("bigint").alias("unpriced_hires"),
        fte.alias("fte"),
        projected["planned_hours"].alias("planned_hours"),
        *[projected[c].alias(c) for c in COST_COMPONENTS],
        cost.alias("cost"),
        F.coalesce(F.col("_hiring"), F.lit(0.0)).alias("hiring_costs"),
    )
    return out.withColumn(
        "cost_per_fte",
        F.when(F.col("fte") > 0, F.col("cost") / F.col("fte")).otherwise(F.lit(0.0)),
    ).select(*PROJECTION_COLUMNS)


# Components compared by the projected growth report: (name, payroll columns).
GROWTH_COMPONENTS = [
    ("base_salary", ["base_salary"]),
    ("premiums", ["work_conditions_premium", "overtime_premium", "other_premiums"]),
    ("bonuses", ["annual_bonus", "profit_sharing"]),
    ("social_contribution", ["social_contribution"]),
    ("ltips", ["ltips"]),
    ("cost", ["cost"]),
]


def projected_growth(baseline: Column, projection: DataFrame) -> DataFrame:
    """Percent change from the baseline to each scenario's projection, to 2
    decimals (half-even); null when the baseline is 0."""
    out = _with_baseline(projection, baseline)
    rows = []
    for name, cols in GROWTH_COMPONENTS:
        base = sum((_b(c) for c in cols[1:]), _b(cols[0]))
        proj = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
        rows.append(F.struct(F.lit(name).alias("component"), base.alias("baseline"),
                             proj.alias("projected")))
    long = out.select("scenario_id", F.inline(F.array(*rows)))
    return long.withColumn("pct_change", F.bround(pct_change("projected", "baseline"), 2))


def hire_cost_breakdown(priced_plan: DataFrame) -> DataFrame:
    """Per plan line: cost of one hire by component, with hiring cost, and the
    line's total for all its hires. Unpriced lines carry nulls."""
    parts = {
        "base": F.col("avg_base_salary"),
        "premiums": F.col("avg_work_conditions") + F.col("avg_overtime") + F.col("avg_other_premiums"),
        "bonuses": F.col("avg_annual_bonus") + F.col("avg_profit_sharing"),
        "social": F.col("avg_social_contribution"),
        "ltips": F.col("avg_ltips"),
        "hiring_cost": F.col("avg_hiring_cost"),
    }
    names = list(parts)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    out = priced_plan.select(
        "scenario_id", "line_no", "hires", "priced",
        *[F.when(F.col("priced"), v).alias(n) for n, v in parts.items()],
    )
    return out.withColumn("per_hire_total", total).withColumn(
        "line_total", F.col("per_hire_total") * F.col("hires"))


def hiring_sweep(payroll: DataFrame | None, priced_plan: DataFrame,
                 counts: Sequence[int] = SWEEP_COUNTS, baseline: Column | None = None) -> DataFrame:
    """Total cost of each line taken alone at several hire counts (and its planned
    count): the increase over 0 hires, also in percent to 2 decimals. ``baseline`` is
    as in ``project_hires``."""
    annual = F.when(F.col("priced"), annual_rate_cost()).otherwise(F.lit(0.0))
    grid = priced_plan.select(
        "scenario_id", "line_no", annual.alias("_annual"),
        F.explode(F.array_distinct(F.array(*[F.lit(c) for c in counts], F.col("hires"))))
        .alias("count"),
    )
    out = _with_baseline(grid, baseline if baseline is not None else baseline_row(payroll))
    cost = _b("cost") + F.col("count") * F.col("_annual")
    cost0 = _b("cost")
    return out.select(
        "scenario_id", "line_no", F.col("count").cast("int").alias("hires"),
        cost.alias("cost"), (cost - cost0).alias("increase"),
        F.bround(F.when(cost0 != 0, F.lit(100.0) * (cost - cost0) / cost0), 2).alias("increase_pct"),
    )


def monthly_projection(monthly_actual: DataFrame, priced_plan: DataFrame,
                       scenarios: DataFrame | None = None) -> DataFrame:
    """Monthly cost with each scenario's hires phased in from their start month.

    A priced line adds ``hires * annual cost / 12`` to every month from its start
    month on (hiring cost excluded). Additions are summed per start month and
    accumulated with a running window over the twelve months, so no range join
    is needed. ``monthly_actual`` has twelve ``(month, cost)`` rows.
    """
    starts = priced_plan.where(F.col("priced")).groupBy("scenario_id", "start_month").agg(
        F.sum(F.col("hires") * annual_rate_cost() / 12).alias("_add")
    ).withColumnRenamed("start_month", "month")
    if scenarios is None:
        scenarios = priced_plan.select("scenario_id")
    spine = scenarios.select("scenario_id").distinct().select(
        "scenario_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    running = Window.partitionBy("scenario_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    phased = spine.join(starts, ["scenario_id", "month"], "left").withColumn(
        "added_cost", F.coalesce(F.sum("_add").over(running), F.lit(0.0)))
    actual = monthly_actual.select("month", F.col("cost").alias("actual_cost"))
    return phased.join(actual, "month", "left").select(
        "scenario_id", "month", F.coalesce("actual_cost", F.lit(0.0)).alias("actual_cost"),
        "added_cost",
    ).withColumn("projected_cost", F.col("actual_cost") + F.col("added_cost"))


def monthly_scenario_series(monthly: DataFrame) -> DataFrame:
    """Actual and projected monthly cost as ``(scenario_id, month, series, cost)``."""
    return monthly.select("scenario_id", "month", F.inline(F.array(
        F.struct(F.lit("actual").alias("series"), F.col("actual_cost").alias("cost")),
        F.struct(F.lit("projected").alias("series"), F.col("projected_cost").alias("cost")),
    )))


def projection_reconciliation(monthly: DataFrame, priced_plan: DataFrame) -> DataFrame:
    """Sum of the phased months beside the full-year projection, and their gap."""
    phased = monthly.groupBy("scenario_id").agg(
        F.sum("projected_cost").alias("phased_total"),
        F.sum("actual_cost").alias("_actual"),
    )
    full = priced_plan.where(F.col("priced")).groupBy("scenario_id").agg(
        F.sum(F.col("hires") * annual_rate_cost()).alias("_full"))
    out = phased.join(full, "scenario_id", "left").withColumn(
        "annualized_total", F.col("_actual") + F.coalesce("_full", F.lit(0.0)))
    return out.select(
        "scenario_id", "phased_total", "annualized_total",
        F.greatest(F.col("annualized_total") - F.col("phased_total"), F.lit(0.0)).alias("difference"),
    )


def hiring_cost_summary(priced_plan: DataFrame) -> DataFrame:
    """Recruiting cost and cost per hire of each scenario that hires."""
    priced = priced_plan.where(F.col("priced"))
    out = priced.groupBy("scenario_id").agg(
        F.sum("hires").cast("bigint").alias("priced_hires"),
        F.sum(F.col("hires") * F.col("avg_hiring_cost")).alias("hiring_costs"),
    )
    return out.where((F.col("priced_hires") > 0) & (F.col("hiring_costs") > 0)).withColumn(
        "cost_per_hire", F.col("hiring_costs") / F.col("priced_hires"))


def hireable_bands(rate_card: DataFrame) -> DataFrame:
    """Sorted distinct bands with a rate, per entity and location."""
    return rate_card.groupBy("entity", "location").agg(
        F.sort_array(F.collect_set("band")).alias("bands"))
