"""Employee history, retention, wage bill and backtests on rows made up for the tests, worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.operators import forecast as fc
from rosterlake.operators import history as hist
from rosterlake.operators import series

RAW = ["registry_number", "company", "hire_date", "departure_date", "nominal_salary", "grade", "first_name", "last_name", "division", "department", "job_title",
       "job_property", "departure_type", "city", "marital_status", "education_level", "contract_type", "age", "gender", "tax_category"]
day = lambda text: dt.date.fromisoformat(text)


def lines(spark, rows):
    """Export lines from (extract_id, line_no, number, hire, departure, salary, grade)."""
    filled = [(e, n, number, "Co", hire, left, pay, grade, *[None] * 14) for e, n, number, hire, left, pay, grade in rows]
    return spark.createDataFrame(filled, "extract_id long, line_no long, " + ", ".join(f"{c} string" for c in RAW))


@pytest.fixture(scope="module")
def exports(spark):
    files = spark.createDataFrame([(i, dt.datetime(2025, month, 1)) for i, month in ((1, 3), (2, 1), (3, 5), (4, 7))], "extract_id long, exported_at timestamp")
    rules = spark.createDataFrame([], "company string, daily_wage_rule boolean, salary_threshold double, salary_multiplier double")
    return files, rules


ROWS = [
    (2, 5, " 007", "01/01/2020", None, "1000", "9"),          # January: first, a later line of the same file wins
    (2, 9, "007", "01/01/2020", None, "1100", "9"),
    (1, 2, "007", "01/01/2020", None, "1100", "9"),           # March: nothing new
    (3, 2, "007", "01/01/2020", "30/04/2025", "1100", "9"),   # May: has left
    (4, 2, "007", "15/06/2025", None, "1500", "10"),          # July: hired again
    (1, 3, "008", "31/01/2025", None, None, None),
    (3, 3, "008", "31/01/2025", None, None, "8"),
    (1, 4, "  ", "01/01/2020", None, "1", "1"),               # no number, no hire date: no part in it
    (1, 5, "009", "31/02/2020", None, "1", "1"),
]
VERSIONS = [
    ("007", 1, "first", 1100.0, 1, 5), ("007", 2, "departure", 1100.0, 5, 7), ("007", 3, "rehire", 1500.0, 7, None),
    ("008", 1, "first", None, 3, 5), ("008", 2, "pay", None, 5, None)]


def test_history_keeps_changes_whatever_the_order_of_files(spark, exports):
    for seed in range(2):
        shuffled = random.Random(seed).sample(ROWS * 2, len(ROWS) * 2)
        got = hist.versions(hist.employee_states(lines(spark, shuffled), *exports)).orderBy("employee_id", "version").collect()
        assert [(r.employee_id, r.version, r.change, r.nominal_salary, r.valid_from.month, r.valid_to and r.valid_to.month) for r in got] == VERSIONS


def test_wage_bill_adds_up(spark, exports):
    history = hist.versions(hist.employee_states(lines(spark, ROWS), *exports))
    roster = spark.createDataFrame([("007", "Co"), ("008", None), ("009", "Co")], "employee_id string, company string")
    rows = hist.payroll_bridge(history, roster, "2025-04-01", "2025-06-01").filter("company = 'Co'").orderBy("month").collect()
    # Left on 30 April; back since 15 June at a pay first known in July.
    assert [tuple(r)[2:] for r in rows] == [(1100.0, 0.0, 1100.0, 0.0, 0.0), (0.0,) * 5, (0.0, 1500.0, 0.0, 0.0, 1500.0)]


def test_scores_are_judged_by_the_spell_they_fell_in(spark, exports):
    history = hist.versions(hist.employee_states(lines(spark, ROWS), *exports))
    scores = spark.createDataFrame(
        [("007", day("2025-01-31"), "m", 0.9), ("008", day("2025-01-31"), "m", 0.2), ("007", day("2025-05-10"), "m", 0.5),   # no job on that day
         ("008", day("2025-01-30"), "m", 0.5), ("007", day("2025-06-20"), "m", 0.5), ("008", day("2025-04-01"), "m", None)],
        "registry_number string, scored_on date, model_version string, score double")
    rows = hist.risk_backtest(history, scores, F.lit(day("2025-07-01")), 3).collect()
    assert [tuple(r) for r in rows] == [("m", day("2025-01-01"), 2, 1, pytest.approx(0.55), 0.5, 1.0)]


def test_retention_counts_current_staff_until_today(spark):
    rows = [("A", "2024-01-31", "2024-02-29"), ("A", "2024-01-15", "2024-01-20"), ("A", "2024-03-01", None), ("A", "2024-03-31", "2025-01-01"),
            ("A", "2024-06-01", None), ("A", "2024-02-01", "2024-01-01"), (None, "2024-04-30", None)]
    roster = spark.createDataFrame([(c, day(h), d and day(d)) for c, h, d in rows], "company string, hire_date date, departure_date date")
    got = series.retention_curve(roster, F.lit(day("2024-05-31"))).orderBy("company", "service_month").collect()
    # Served: 1 (left), 0 (left), 2 (still there), 2 (leaves later); the others were not hired yet or left before they came.
    assert [tuple(r) for r in got] == [
        (None, 0, 1, 0, 1.0), (None, 1, 1, 0, 1.0),
        ("A", 0, 4, 1, 0.75), ("A", 1, 3, 1, pytest.approx(0.5)), ("A", 2, 2, 0, pytest.approx(0.5))]


def monthly(spark, values, company="A"):
    return spark.createDataFrame([(company, "hires", dt.date(2020 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)],
                                 "company string, metric string, month date, y double")


def test_backtest_never_sees_the_held_out_months(spark):
    cycle = [5, 3, -2, -6, -4, 0, 2, 7, 4, -1, -5, -3]
    truth = [100 + 0.8 * i + cycle[i % 12] for i in range(60)]
    changed = truth[:48] + [v * 3 for v in truth[48:]]
    long = monthly(spark, truth).unionByName(monthly(spark, changed, None)).unionByName(monthly(spark, truth[:35], "short")).unionByName(
        monthly(spark, [0] * 24 + [1] * 12, "silent"))
    held = fc.backtest(long).toPandas()
    assert held["company"].isna().sum() == 12 and set(held["company"].dropna()) == {"A"}
    by_month = lambda rows: rows.sort_values("month")["forecast"].to_numpy()
    assert np.allclose(by_month(held[held["company"] == "A"]), by_month(held[held["company"].isna()]))
    errors = {r.company: r for r in fc.backtest_errors(spark.createDataFrame(held)).collect()}
    assert errors["A"].first_month == dt.date(2024, 1, 1) and errors["A"].better
    assert errors["A"].model_mae <= 0.05 * (max(truth) - min(truth)) and errors["A"].naive_mae == pytest.approx(0.8 * 12)


def test_hiring_need_follows_plan_and_past_departures(spark):
    # Two people leave "A" every month, nobody leaves "B", and "C" is only planned.
    people = [("A", day("2020-01-01"), dt.date(2020 + i // 12, i % 12 + 1, 15)) for i in range(60) for _ in range(2)]
    people += [("A", day("2020-01-01"), None)] * 10 + [("B", day("2024-01-01"), None)] * 4
    schema = "company string, hire_date date, departure_date date"
    plan = [(c, "Headcount", day(m), v, i, dt.datetime(2024, 1, 1)) for i, (c, m, v) in enumerate(
        [(c, m, v) for c in "ABC" for m, v in (("2025-01-01", 99.0), ("2025-02-01", 12.0), ("2025-03-01", 11.0), ("2025-05-01", 50.0))])]
    plan = spark.createDataFrame(plan + [("B", "Headcount", day("2025-02-01"), 1.0, 99, dt.datetime(2025, 1, 1))],
                                 "company string, metric string, month date, value double, plan_id long, submitted_at timestamp")
    need = lambda rows: sorted(map(tuple, fc.hiring_need(spark.createDataFrame(rows, schema), plan, F.lit(day("2025-01-01")), 5).collect()))
    got = need(people)
    assert [r[:4] for r in got] == [
        ("A", day("2025-01-01"), 10.0, 12.0), ("A", day("2025-02-01"), 12.0, 11.0), ("B", day("2025-01-01"), 4.0, 1.0), ("B", day("2025-02-01"), 1.0, 11.0),
        ("C", day("2025-01-01"), 0.0, 12.0), ("C", day("2025-02-01"), 12.0, 11.0)]
    assert [r[4] for r in got] == pytest.approx([2, 2, 0, 0, 0, 0], abs=0.05)
    assert [r[5] for r in got] == pytest.approx([4, 1, 0, 10, 12, 0], abs=0.05)
    later = [(c, h, d or (day("2025-01-20") if i % 2 else None)) for i, (c, h, d) in enumerate(people)]
    assert [r[4] for r in need(later)] == pytest.approx([r[4] for r in got])


def test_series_from_a_start_year_counts_earlier_hires(spark):
    roster = spark.createDataFrame([("A", day("2019-11-05"), None), ("A", day("2020-02-01"), None)], "company string, hire_date date, departure_date date")
    rows = series.monthly_workforce(roster, start_year=2020).orderBy("month").collect()
    assert [(str(r["month"]), r["hires"], r["headcount"]) for r in rows] == [("2020-01-01", 0, 1), ("2020-02-01", 1, 2)]
