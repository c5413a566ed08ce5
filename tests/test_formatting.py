"""Display text of the job profiles agrees with Python's number formatting (ties to even on the exact binary value)."""

from __future__ import annotations

from rosterlake.plans import compensation


def _fmt(v, spec, suffix=""):
    return "N/A" if v is None else format(v, spec) + suffix


def test_profile_text_matches_python_formatting(spark, small_dir):
    numbers = {r["job_title"]: r for r in compensation.leaver_profile(spark, small_dir).collect()}
    text = {r["job_title"]: r for r in compensation.profile_export(spark, small_dir).filter("profile = 'leavers'").collect()}
    assert set(numbers) == set(text)
    for title, n in numbers.items():
        t = text[title]
        assert t["count"] == str(n["count"])
        assert t["monthly_rate"] == _fmt(n["monthly_rate"], ",.2f")
        assert t["mean_salary"] == _fmt(n["mean_salary"], ",.0f")
        assert t["cost_index"] == _fmt(n["cost_index"], ",.0f")
        assert t["share"] == _fmt(n["share_pct"], ",.1f", "%")
        assert t["modal_grade"] == ("N/A" if n["modal_grade"] is None else repr(float(n["modal_grade"])))
        assert t["modal_category"] == (n["modal_departure_type"] or "N/A")
