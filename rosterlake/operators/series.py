"""Monthly workforce series and the KPIs derived from it.

All series are computed for every segment at once: ``keys`` are grouping
columns (a NULL key value is its own segment).  The roster is read once;
every roster row emits at most four monthly events, which one aggregation
combines map-side into a table of (segment, month) counts.  Headcount is a
running sum over that small table, so the cost is one pass over the roster
rather than one pass per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import classify_departure

SERIES_METRICS = ["hires", "departures", "net_hires", "headcount", "turnover_rate"]


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "MM")


def next_month_start(d: Column) -> Column:
    """The first month start on or after ``d``: ``d`` itself on a first day, else the next month's first day."""
    return F.add_months(F.trunc(F.date_sub(d, 1), "MM"), 1)


def leaver_flag(types: Sequence[str] | None) -> Column:
    """Rows with a departure date and, when ``types`` is non-empty, one of those departure types."""
    has_departure = F.col("departure_date").isNotNull()
    if types:
        return has_departure & F.col("departure_type").isin(list(types))
    return has_departure


def monthly_events(roster: DataFrame, keys: Sequence[str], types: Sequence[str] | None = None, sign: str | None = None) -> DataFrame:
    """Per segment and month: hires, departures and the headcount change.

    A row joins the day-one headcount at the first month start on or after
    its hire date and leaves it at the first month start on or after its
    departure; a row departing on or before its hire date is never counted.
    Column ``sign``, if given, tells how often a row counts (-1 takes it out).
    """
    leaver = leaver_flag(types)
    hire, dep = F.col("hire_date"), F.col("departure_date")
    counted = dep.isNull() | (dep > hire)

    def event(month: Column, h: int, d: int, delta: int) -> Column:
        return F.struct(month.alias("month"), F.lit(h).alias("h"), F.lit(d).alias("d"), F.lit(delta).alias("delta"))

    events = F.array(
        event(month_start(hire), 1, 0, 0),
        F.when(leaver, event(month_start(dep), 0, 1, 0)),
        F.when(counted, event(next_month_start(hire), 0, 0, 1)),
        F.when(dep.isNotNull() & counted, event(next_month_start(dep), 0, 0, -1)),
    )
    weight = F.col("_weight")
    exploded = roster.select(*keys, (F.col(sign) if sign else F.lit(1)).alias("_weight"), F.explode(events).alias("e")).filter(F.col("e").isNotNull())
    return exploded.groupBy(*keys, F.col("e.month").alias("month")).agg(
        *[F.sum(F.col(f"e.{c}") * weight).alias(name) for c, name in (("h", "hires"), ("d", "departures"), ("delta", "delta"))]
    )


def fill_months(counts: DataFrame, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """Adds zero rows for the months between each segment's consecutive event months.

    Each row emits its own month plus the empty months since the previous
    event month of its segment (a ``lag`` window), so the counts table is
    read once and no spine is joined back to it.
    """
    by_month = Window.partitionBy(*keys).orderBy("month")
    prev = F.col("_prev")
    gap = F.when(prev.isNull(), F.array(F.col("month"))).otherwise(
        F.sequence(F.add_months(prev, 1), F.col("month"), F.expr("INTERVAL 1 MONTH")))
    with_prev = counts.withColumn("_prev", F.lag("month").over(by_month))
    exploded = with_prev.select(*keys, "month", *value_columns, F.explode(gap).alias("_m"))
    here = F.col("_m") == F.col("month")
    return exploded.select(
        *keys, F.col("_m").alias("month"),
        *[F.when(here, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in value_columns],
    )


def monthly_workforce(roster: DataFrame, keys: Sequence[str] = ("company",), types: Sequence[str] | None = None,
                      start_year: int | None = None) -> DataFrame:
    """Gap-free monthly series per segment.

    Months run from the segment's first hire month to its last leaver
    departure month (last hire month without leavers).  hires and
    departures are zero-filled, net_hires is their difference, headcount
    counts rows employed on the month's first day whatever their departure
    type, and turnover_rate = departures / headcount * 100 (NULL at zero).
    With ``start_year``, months before it are left out; their hires count in the headcount.
    """
    months = series_from_events(monthly_events(roster, list(keys), types), keys)
    return months if start_year is None else months.filter(F.col("month") >= F.make_date(F.lit(start_year), F.lit(1), F.lit(1)))


def series_from_events(events: DataFrame, keys: Sequence[str] = ("company",)) -> DataFrame:
    """The series of ``monthly_workforce`` from the monthly counts of ``monthly_events``.

    Every event lies on or after the first hire month, so the running sum
    of headcount changes from there is the day-one headcount.
    """
    keys = list(keys)
    filled = fill_months(events, keys, ["hires", "departures", "delta"])
    seg = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    framed = filled.select(
        *keys, "month", "hires", "departures",
        F.sum("delta").over(running).alias("headcount"),
        F.min(F.when(F.col("hires") > 0, F.col("month"))).over(seg).alias("first_month"),
        F.coalesce(
            F.max(F.when(F.col("departures") > 0, F.col("month"))).over(seg),
            F.max(F.when(F.col("hires") > 0, F.col("month"))).over(seg),
        ).alias("last_month"),
    )
    return framed.filter(F.col("month").between(F.col("first_month"), F.col("last_month"))).select(
        *keys,
        "month",
        F.col("hires").cast("bigint").alias("hires"),
        F.col("departures").cast("bigint").alias("departures"),
        (F.col("hires") - F.col("departures")).cast("bigint").alias("net_hires"),
        F.col("headcount").cast("bigint").alias("headcount"),
        (F.try_divide(F.col("departures").cast("double"), F.col("headcount").cast("double")) * 100.0).alias("turnover_rate"),
    )


def seasonality(series: DataFrame, keys: Sequence[str] = ("company",)) -> DataFrame:
    """Mean of each metric per segment and month of year, NULLs skipped."""
    return series.groupBy(*keys, F.month("month").cast("int").alias("month_of_year")).agg(
        *[F.avg(c).cast("double").alias(c) for c in SERIES_METRICS]
    )


def recent(series: DataFrame, n: int = 36, keys: Sequence[str] = ("company",)) -> DataFrame:
    """The ``n`` latest months of each segment's series."""
    latest = Window.partitionBy(*keys).orderBy(F.col("month").desc())
    return series.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") <= n).drop("_rn")


def departure_peak(series: DataFrame, keys: Sequence[str] = ("company",)) -> DataFrame:
    """Month with the most departures (earliest on ties) and the mean over all months."""
    peak = F.min(F.struct(-F.col("departures"), F.col("month"))).alias("_peak")
    return (
        series.groupBy(*keys)
        .agg(peak, F.avg("departures").alias("mean_departures"), F.sum("departures").alias("_total"))
        .filter(F.col("_total") > 0)
        .select(
            *keys,
            F.col("_peak.month").alias("peak_month"),
            (-F.col("_peak.col1")).cast("bigint").alias("peak_departures"),
            F.col("mean_departures").cast("double"),
        )
    )


def voluntary_by_month(roster: DataFrame, keys: Sequence[str] = ("company",)) -> DataFrame:
    """Leavers per segment, departure month and voluntary category; empty cells absent."""
    return (
        roster.filter(F.col("departure_date").isNotNull())
        .groupBy(*keys, month_start(F.col("departure_date")).alias("month"), classify_departure("departure_type").alias("category"))
        .agg(F.count(F.lit(1)).alias("leavers"))
    )


def early_leavers(roster: DataFrame, n_months: int = 12, keys: Sequence[str] = ("company",)) -> DataFrame:
    """Leavers who left before hire date + ``n_months`` calendar months, and their share."""
    leavers = roster.filter(F.col("departure_date").isNotNull())
    early = F.col("departure_date") < F.add_months(F.col("hire_date"), n_months)
    return leavers.groupBy(*keys).agg(F.count(F.lit(1)).alias("leavers"), F.count_if(early).alias("early")).select(
        *keys, "leavers", "early", (F.col("early") / F.col("leavers") * 100.0).alias("early_share")
    )


def workforce_kpis(roster: DataFrame, first: str = "2025-07-01", last: str = "2026-06-01",
                   keys: Sequence[str] = ("company",)) -> DataFrame:
    """Period turnover against mean day-one headcount, voluntary split and stability.

    Mean headcount is computed per row as the number of month starts in
    [first, last] at which the row is employed, so no monthly spine is built.
    """
    first_m = F.to_date(F.lit(first))
    last_m = F.to_date(F.lit(last))
    n_months = F.months_between(last_m, first_m).cast("int") + 1
    hire, dep = F.col("hire_date"), F.col("departure_date")
    lo = F.greatest(first_m, next_month_start(hire))
    # Last month start strictly before the departure date.
    before_dep = F.add_months(next_month_start(dep), -1)
    hi = F.when(dep.isNull(), last_m).otherwise(F.least(last_m, before_dep))
    months_employed = F.when(hi >= lo, F.months_between(hi, lo).cast("int") + 1).otherwise(0)
    departing = dep.between(first_m, F.last_day(last_m))
    category = classify_departure("departure_type")
    on_first = (hire <= first_m) & (dep.isNull() | (dep > first_m))
    on_last = (hire <= last_m) & (dep.isNull() | (dep > last_m))
    agg = roster.groupBy(*keys).agg(
        F.count_if(departing).alias("departures"),
        (F.sum(months_employed) / n_months).cast("double").alias("mean_headcount"),
        F.count_if(departing & (category == "Voluntary")).alias("_vol"),
        F.count_if(departing & (category == "Non-voluntary / Other")).alias("_nonvol"),
        F.count_if(departing & (category == "Other / Unknown")).alias("_unknown"),
        F.count_if(on_first).alias("_on_first"),
        F.count_if(on_first & on_last).alias("_stayed"),
    )

    def share(c: str) -> Column:
        return F.when(F.col("departures") > 0, F.col(c) / F.col("departures") * 100.0)

    return agg.select(
        *keys,
        "departures",
        "mean_headcount",
        F.when(F.col("mean_headcount") != 0, F.col("departures") / F.col("mean_headcount") * 100.0).alias("turnover_pct"),
        share("_vol").alias("voluntary_share"),
        share("_nonvol").alias("nonvoluntary_share"),
        share("_unknown").alias("unknown_share"),
        F.when(F.col("_on_first") > 0, F.col("_stayed") / F.col("_on_first") * 100.0).alias("stability_pct"),
    )


def months_between_days(first: Column, last: Column) -> Column:
    """Whole calendar months from ``first`` to ``last``: the most that can be added to ``first``, clamped to the month's end."""
    months = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)
    return months - (F.add_months(first, months) > last).cast("int")


def retention_curve(roster: DataFrame, last_day: Column, keys: Sequence[str] = ("company",)) -> DataFrame:
    """Share of hires still employed after each month of service (product-limit estimate).

    Who has not left by ``last_day`` is observed until then and only counts
    as at risk that long.  Rows hired later or with a departure before the
    hire date are left out.  Months run from 0 to the segment's longest service.
    """
    hire, dep = F.col("hire_date"), F.col("departure_date")
    left = F.coalesce(dep <= F.col("_last"), F.lit(False))
    served = (
        roster.withColumn("_last", last_day).filter((hire <= F.col("_last")) & (dep.isNull() | (dep >= hire)))
        .groupBy(*keys, months_between_days(hire, F.when(left, dep).otherwise(F.col("_last"))).alias("service_month"))
        .agg(F.count("*").alias("served"), F.count_if(left).alias("leavers")))
    idle = served.groupBy(*keys).agg(F.max("service_month").alias("_longest")).select(
        *keys, F.explode(F.sequence(F.lit(0), "_longest")).alias("service_month"), F.lit(0).alias("served"), F.lit(0).alias("leavers"))
    monthly = served.unionByName(idle).groupBy(*keys, "service_month").agg(F.sum("served").alias("served"), F.sum("leavers").alias("leavers"))
    by_month = Window.partitionBy(*keys).orderBy("service_month")
    at_risk = monthly.withColumn("at_risk", F.sum("served").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("leavers") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select(*keys, "service_month", "at_risk", "leavers", stay.alias("retention"))
