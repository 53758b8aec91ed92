"""Totals under corrections in any order, and alerts of long weeks under restarts."""

import itertools
import random
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from laborlens.operators.cost import labor_totals
from laborlens.plans import running_totals
from laborlens.plans.running_totals import apply_export, read_labor_totals
from laborlens.sources.payroll import dedupe_records, normalize_payroll, read_payroll_records
from laborlens.sources.schemas import TIMESHEETS
from laborlens.sources.workspace import work_path
from laborlens.streaming.weekly_hours_alert import add_alerts, read_alerts, start_alerts


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_any_order_of_corrections_gives_the_totals_from_scratch(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(running_totals, "MERGE_EVERY", 2)
    first = read_payroll_records(spark, odd_dir).where("record_id < 10000000600").cache()
    second = first.where("record_id % 2 = 0").withColumns({"base_salary": F.lit(5.25), "period": F.lit(2023)})
    third = first.where("record_id % 3 = 0")
    left = dedupe_records(second.where("record_id % 3 <> 0")).unionByName(
        dedupe_records(first.where("record_id % 2 <> 0 and record_id % 3 <> 0")))
    expected = rows(labor_totals(normalize_payroll(left)))
    exports = {1: first, 2: second, 3: third}
    for order in itertools.permutations([1, 2, 3]):
        store = work_path(spark, "test-totals", uuid.uuid4().hex)
        assert read_labor_totals(spark, store) is None
        assert [apply_export(spark, exports[v], v, store, withdrawn=v == 3) for v in order][0]
        assert not apply_export(spark, exports[order[1]], order[1], store, withdrawn=order[1] == 3)
        assert rows(read_labor_totals(spark, store)) == expected, order


def test_a_period_without_records_disappears(spark, odd_dir):
    store = work_path(spark, "test-totals", uuid.uuid4().hex)
    some = read_payroll_records(spark, odd_dir).where("period = 2023").limit(20).cache()
    apply_export(spark, some, 1, store)
    assert read_labor_totals(spark, store).count() == 1
    apply_export(spark, some.withColumn("period", F.lit(2024)), 2, store)
    assert [r.period for r in read_labor_totals(spark, store).collect()] == [2024]
    apply_export(spark, some, 3, store, withdrawn=True)
    assert read_labor_totals(spark, store).count() == 0


def test_alerts_do_not_depend_on_deliveries(spark):
    draw, start = random.Random(2), datetime(2024, 1, 1, 18)
    entries = []
    for i in range(400):
        entered = start + timedelta(hours=5 * i)
        late = draw.choice([0, 0, 0, 3, 60])
        entries.append((i, draw.choice("ab"), (entered - timedelta(days=late)).date(), draw.choice([None, 4.0, 8.5, 12.0, 0.0]),
                        "build", None, entered, None))
    expected, sums = set(), {}
    for i, who, day, hours, *_, entered, _ in entries:
        week = (who, day - timedelta(days=day.weekday()))
        before = sums.get(week, 0)
        sums[week] = before + (hours or 0)
        if before <= 40 < sums[week]:
            expected.add((*week, entered, sums[week]))
    assert len(expected) > 10
    for cuts in ([400], [150, 151, 290, 400]):
        root = work_path(spark, "test-alerts", uuid.uuid4().hex)
        for a, b in zip([0, *cuts], cuts):
            copies = entries[max(0, a - 60):a:7]  # delivered again
            spark.createDataFrame(entries[a:b] + copies, TIMESHEETS).write.mode("append").parquet(f"{root}/in")
            start_alerts(spark, f"{root}/in", f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
        got = read_alerts(spark, f"{root}/alerts").collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_alerts_survive_merged_batches(spark):
    """Two employees' entries, made up for the test, in batches that each repeat the table before them."""
    store = work_path(spark, "test-alerts", uuid.uuid4().hex)
    entries = [(2 * i + who, "ab"[who], datetime(2024, 1, 1 + i).date(), 9.0 + who, "build", None,
                datetime(2024, 1, 1 + i, 18, who), None) for i in range(6) for who in (0, 1)]
    for batch in range(4):
        some = spark.createDataFrame(entries[3 * batch:3 * batch + 3] + entries[:2], TIMESHEETS)
        add_alerts(some, store, f"s_{batch}", merge_after=1)
        add_alerts(some, store, f"s_{batch}", merge_after=1)
    monday = datetime(2024, 1, 1).date()
    assert sorted(map(tuple, read_alerts(spark, store).collect())) == [
        ("a", monday, datetime(2024, 1, 5, 18), 45.0), ("b", monday, datetime(2024, 1, 5, 18, 1), 50.0)]
