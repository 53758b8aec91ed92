"""Structured dashboard requests: parsing against a declared schema.

A request's text may be wrapped in one Markdown code fence; it must then be a
JSON object. Requests that are not are set aside with their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.sources.schemas import REPORT_REQUEST_BODY

DEFAULT_DASHBOARD = "general"
_FENCE = r"(?s)^\s*```[^\n]*\n(.*?)\n?\s*```\s*$"


def strip_code_fence(text: Column) -> Column:
    """The text inside one surrounding Markdown code fence, or the text itself."""
    return F.when(text.rlike(_FENCE), F.regexp_extract(text, _FENCE, 1)).otherwise(text)


def parse_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into parsed ones and those set aside.

    Parsed rows: ``request_id``, ``dashboard_type`` (``general`` when missing),
    ``filters`` (a map of column name to text; empty when missing) and ``focus``.
    Set-aside rows: ``request_id`` and ``request_json``.
    """
    body = strip_code_fence(F.col("request_json"))
    staged = requests.select("request_id", "request_json", body.alias("_body"))
    # json_object_keys is null unless the text begins with a JSON object. Nothing may follow
    # it: in brackets it has to be an array of one. Filters, where given, are an object too.
    filters = F.get_json_object("_body", "$.filters")
    is_object = (F.json_object_keys("_body").isNotNull() & (F.json_array_length(F.concat(F.lit("["), "_body", F.lit("]"))) == 1)
                 & (filters.isNull() | F.json_object_keys(filters).isNotNull()))
    is_object = F.coalesce(is_object, F.lit(False))
    parsed = staged.where(is_object).select(
        "request_id", F.from_json("_body", REPORT_REQUEST_BODY).alias("_r"))
    ok = parsed.select(
        "request_id",
        F.coalesce(F.col("_r.dashboard_type"), F.lit(DEFAULT_DASHBOARD)).alias("dashboard_type"),
        F.coalesce(F.col("_r.filters"), F.create_map().cast("map<string,string>")).alias("filters"),
        F.col("_r.focus").alias("focus"),
    )
    rejected = staged.where(~is_object).select("request_id", "request_json")
    return ok, rejected
