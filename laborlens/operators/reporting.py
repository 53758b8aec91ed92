"""Report finishing: currency conversion and display labels.

Amounts are computed in US dollars and converted once, here; labels only format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.sources.payroll import COST_COMPONENTS

# US dollars per euro used by the dashboards.
USD_PER_EUR = 1.07
CURRENCY_SYMBOLS = {"USD": "$", "EUR": "€"}

MONEY_MEASURES = [*COST_COMPONENTS, "premiums", "cost", "absence_cost", "cost_per_fte"]


def in_currency(amount: Column | str, currency: Column | str,
                usd_per_eur: float = USD_PER_EUR) -> Column:
    """A USD amount in ``currency`` (``USD`` or ``EUR``)."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    currency = F.col(currency) if isinstance(currency, str) else currency
    return F.when(currency == "EUR", amount / F.lit(usd_per_eur)).otherwise(amount)


def _currencies(df: DataFrame, currencies: Sequence[str]) -> DataFrame:
    return df.select("*", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("currency"))


def convert_amounts(totals: DataFrame, measures: Sequence[str] = MONEY_MEASURES,
                    currencies: Sequence[str] = ("USD", "EUR"),
                    usd_per_eur: float = USD_PER_EUR, by: Sequence[str] = ("period",)) -> DataFrame:
    """Money measures of the totals as rows, in each currency."""
    long = totals.select(*by, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("_usd")) for m in measures
    ])))
    return _currencies(long, currencies).select(
        *by, "measure", "currency", in_currency("_usd", "currency", usd_per_eur).alias("amount"),
    )


def money_label(amount: Column, currency: Column) -> Column:
    """``$1,234.50`` / ``€-5.00``: symbol, then the amount to the cent with comma
    thousands separators."""
    symbol = F.create_map(*[x for k, v in CURRENCY_SYMBOLS.items() for x in (F.lit(k), F.lit(v))])
    return F.concat(symbol[currency], F.format_number(amount, 2))


def growth_label(g: Column) -> Column:
    """``▲ 1.0%``, ``▼ 1.0%``, ``▬ 0.0%``, ``N/A`` or ``N/A (from zero)``."""
    one_decimal = F.format_string("%.1f", F.abs(g))
    return (
        F.when(g.isNull() | F.isnan(g), F.lit("N/A"))
        .when(g == float("inf"), F.lit("N/A (from zero)"))
        .when(g > 0, F.concat(F.lit("▲ "), one_decimal, F.lit("%")))
        .when(g < 0, F.concat(F.lit("▼ "), one_decimal, F.lit("%")))
        .otherwise(F.lit("▬ 0.0%"))
    )


def growth_class(g: Column) -> Column:
    """``up``, ``down`` or ``neutral`` (zero, null, infinity)."""
    finite = g.isNotNull() & ~F.isnan(g) & (F.abs(g) != float("inf"))
    return (F.when(finite & (g > 0), "up").when(finite & (g < 0), "down")
            .otherwise("neutral"))


def format_report(growth_rows: DataFrame, currencies: Sequence[str] = ("USD", "EUR"),
                  usd_per_eur: float = USD_PER_EUR) -> DataFrame:
    """Display labels for a year-over-year cost table, in each currency."""
    rows = _currencies(growth_rows, currencies)
    cur = F.col("currency")
    return rows.select(
        "currency", "component",
        money_label(in_currency("base_amount", cur, usd_per_eur), cur).alias("base_label"),
        money_label(in_currency("current_amount", cur, usd_per_eur), cur).alias("current_label"),
        growth_label(F.col("growth_pct")).alias("growth_label"),
        growth_class(F.col("growth_pct")).alias("growth_class"),
    )
