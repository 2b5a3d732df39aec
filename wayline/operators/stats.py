"""Profile and before/after statistics over the analysis frames.

Every function takes ``by``, the grouping columns that identify one history
(``["subject_id"]`` by default); ``by=[]`` pools all rows.  Quantiles are exact and
interpolated linearly at 0-based position (n-1)p.  ``describe_values`` finds them in
steps that never bring a whole history into one task; ``approx_quantiles`` is the cheap
alternative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BY_SUBJECT = ("subject_id",)
QUARTILES = [0.25, 0.5, 0.75]
NULL_RANGE = (1 << 31) - 1


def _value(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _same_group(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on ``columns`` with NULL equal to NULL, keeping the left side's columns."""
    right = right.select(*(F.col(c).alias(f"_r_{c}") if c in columns else c for c in right.columns))
    same = F.lit(True)
    for c in columns:
        same = same & left[c].eqNullSafe(right[f"_r_{c}"])
    return left.join(right, same, how).drop(*(f"_r_{c}" for c in columns))


def describe_values(df: DataFrame, value: Column | str, by, probabilities: list[float]) -> DataFrame:
    """``by...`` with the number of values ``_n``, ``_min``, ``_mean``, ``_max``, the number of
    NULLs ``_n_null``, and the exact quantiles of the values as array ``_q``, for each group.

    Equal values are counted first; everything follows from these counts, so the rows are read
    and exchanged once.  Coarse value ranges, a few hundred per group, then tell in which range
    each wanted rank lies, and only the values of those ranges are put in order, range by range.
    """
    by, v = list(by), F.col("_v")
    counted = df.select(*by, _value(value).cast("double").alias("_v")).groupBy(*by, "_v").agg(F.count("*").alias("_rows"))
    # Ranges of about 4 % around a value, in the order of the values.  NULL gets one of its own
    # and no weight: a filter would be pushed to the scan and have the rows read again.
    position = (F.signum(v) * F.floor(16 * F.log2(1 + F.abs(v)))).cast("int")
    counted = counted.select(*by, "_v", "_rows", F.when(v.isNull(), 0).otherwise(F.col("_rows")).alias("_n"),
                             F.coalesce(position, F.lit(NULL_RANGE)).alias("_range"))
    group = Window.partitionBy(*by)
    ranges = counted.groupBy(*by, "_range").agg(
        F.sum("_n").alias("_in_range"), F.sum("_rows").alias("_rows"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.sum(v * F.col("_n")).alias("_sum"))
    ranges = ranges.select(
        *by, "_range", "_in_range", F.sum("_in_range").over(group).alias("_total"),
        (F.sum("_rows").over(group) - F.sum("_in_range").over(group)).alias("_n_null"),
        F.min("_min").over(group).alias("_min"), F.max("_max").over(group).alias("_max"),
        F.try_divide(F.sum("_sum").over(group), F.sum("_in_range").over(group)).alias("_mean"),
        (F.sum("_in_range").over(group.orderBy("_range")) - F.col("_in_range")).alias("_before"))
    places = [(F.col("_total") - 1) * F.lit(p) for p in probabilities]
    wanted = F.array(*(step(place).cast("long") for place in places for step in (F.floor, F.ceil)))
    ranges = ranges.withColumn("_wanted", wanted).where((F.col("_total") == 0) | F.exists("_wanted", lambda rank: (
        rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_in_range"))))
    inside = Window.partitionBy(*by, "_range").orderBy("_v")
    ordered = _same_group(counted.drop("_rows"), ranges, [*by, "_range"], "inner").withColumn(
        "_end", F.col("_before") + F.sum("_n").over(inside))

    def at_rank(k: int) -> Column:
        rank = F.col("_wanted")[k]
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_v")))

    totals = ["_total", "_min", "_mean", "_max", "_n_null"]
    found = ordered.groupBy(*by).agg(*(F.first(name).alias(name) for name in totals), *(
        at_rank(k).alias(f"_{k}") for k in range(2 * len(probabilities))))

    def between(k: int, place: Column) -> Column:
        low, high, part = F.col(f"_{2 * k}"), F.col(f"_{2 * k + 1}"), place - F.floor(place)
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    return found.select(*by, *totals, F.array(*(between(k, place) for k, place in enumerate(places))).alias("_q")
                        ).withColumnRenamed("_total", "_n")


def six_number_summary(df: DataFrame, value: Column | str, by=BY_SUBJECT) -> DataFrame:
    """Six-number summary and missing count of one measure per group."""
    return describe_values(df, value, by, QUARTILES).select(
        *by, F.col("_n").alias("n_values"), F.col("_min").alias("min"), F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"), F.col("_mean").alias("mean"), F.col("_q")[2].alias("q3"),
        F.col("_max").alias("max"), F.col("_n_null").alias("n_null"))


def approx_quantiles(df: DataFrame, value: Column | str, by=BY_SUBJECT,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (each an actual value, rank error about n/accuracy)."""
    v = _value(value)
    by = list(by)
    q = F.percentile_approx(v, QUARTILES, accuracy)
    return (
        df.groupBy(*by)
        .agg(F.count(v).alias("n_values"), q.alias("_q"))
        .select(*by, "n_values", F.col("_q")[0].alias("q1"),
                F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )


def travel_mode_counts(seg: DataFrame, by=BY_SUBJECT, include_unknown: bool = False) -> DataFrame:
    """Trips per travel mode; NULL modes are left out unless ``include_unknown``."""
    rows = seg if include_unknown else seg.filter(F.col("travel_mode").isNotNull())
    return rows.groupBy(*by, "travel_mode").agg(F.count("*").alias("count"))


def distinct_place_count(vis: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Distinct place names, NULL counting as one name."""
    names = vis.select(*by, "place_name").distinct()
    return names.groupBy(*by).agg(F.count("*").alias("n_places"))


def daily_counts(seg: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Trips per UTC start date; unparsable starts form one NULL date group."""
    return seg.groupBy(*by, "start_date").agg(F.count("*").alias("count"))


def period_daily_counts(seg: DataFrame, by=BY_SUBJECT) -> DataFrame:
    return seg.groupBy(*by, "period", "start_date").agg(F.count("*").alias("count"))


def period_distance_stats(seg: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Mean and exact median of non-NULL distances per period (NULL when none)."""
    by = [*by, "period"]
    return describe_values(seg, "distance_meters", by, [0.5]).select(
        *by, F.col("_mean").alias("avg_distance"), F.col("_q")[0].alias("median_distance"))


def period_mode_counts(seg: DataFrame, by=BY_SUBJECT, more_than: int = 5) -> DataFrame:
    """Trips per period and known mode, keeping groups larger than ``more_than``."""
    return (
        seg.filter(F.col("travel_mode").isNotNull())
        .groupBy(*by, "period", "travel_mode")
        .agg(F.count("*").alias("count"))
        .filter(F.col("count") > more_than)
    )


def activity_density(seg: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Trips per period, weekday and hour of start; empty cells are absent."""
    return seg.groupBy(*by, "period", "day_of_week", "hour").agg(
        F.count("*").alias("activity_count"))


def pandemic_comparison(seg: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """Per period: trips, distinct active days, mean and exact median distance."""
    by = [*by, "period"]
    days = seg.groupBy(*by).agg(F.count_distinct("start_date").alias("n_days"))
    distances = describe_values(seg, "distance_meters", by, [0.5])
    return _same_group(distances, days, by, "inner").select(
        *by, (F.col("_n") + F.col("_n_null")).alias("n_trips"), "n_days", F.col("_mean").alias("avg_distance"),
        F.col("_q")[0].alias("median_distance"))


def approx_distinct_places(vis: DataFrame, by=BY_SUBJECT, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ estimate of distinct non-NULL place IDs."""
    return vis.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("place_id", rsd).alias("n_places_approx"),
    )


def activity_span(seg: DataFrame, vis: DataFrame, by=BY_SUBJECT) -> DataFrame:
    """First and last trip and visit dates, trip days and active months per history.

    Trips and visits are first reduced to distinct (history, kind, date) rows, a
    map-side hash aggregate, so a long history costs its number of days, not rows.
    Rows whose start does not parse keep their history in the result with NULL dates.
    """
    by = list(by)
    days = (
        seg.select(*by, F.lit("trip").alias("kind"), "start_date")
        .unionByName(vis.select(*by, F.lit("visit").alias("kind"), "start_date"))
        .distinct()
    )
    trip, visit = F.col("kind") == "trip", F.col("kind") == "visit"
    d = F.col("start_date")
    return days.groupBy(*by).agg(
        F.min(F.when(trip, d)).alias("first_trip_date"),
        F.max(F.when(trip, d)).alias("last_trip_date"),
        F.count_if(trip & d.isNotNull()).alias("n_trip_days"),
        F.min(F.when(visit, d)).alias("first_visit_date"),
        F.max(F.when(visit, d)).alias("last_visit_date"),
        F.count_if(visit & d.isNotNull()).alias("n_visit_days"),
        F.count_distinct(F.trunc(d, "month")).alias("n_active_months"),
    )


def monthly_rate_change(trips: DataFrame, since: str) -> DataFrame:
    """Quartiles, over all subjects, of each month's daily trips relative to the subject's own
    level before ``since``.

    ``trips`` hold subject_id and start_date.  A rate is trips per day with trips.  Subjects
    without trips before ``since`` don't count.
    """
    first, day = F.lit(since).cast("date"), F.col("start_date")
    per_day = trips.where(day.isNotNull()).groupBy("subject_id", "start_date").agg(F.count("*").alias("n"))
    month = F.when(day >= first, F.trunc(day, "month"))  # NULL stands for all days before
    rates = per_day.groupBy("subject_id", month.alias("month")).agg((F.sum("n") / F.count("*")).alias("rate"))
    # A subject has one row per month here, so its window is small.
    baseline = F.max(F.when(F.col("month").isNull(), F.col("rate"))).over(Window.partitionBy("subject_id"))
    ratios = rates.withColumn("ratio", F.col("rate") / baseline).where("month is not null and ratio is not null")
    return describe_values(ratios, "ratio", ["month"], QUARTILES).select(
        "month", F.col("_n").alias("n_subjects"),
        *(F.col("_q")[k].alias(name) for k, name in enumerate(("q1", "median", "q3"))))


def change_dates(trips: DataFrame, min_days: int = 28) -> DataFrame:
    """Per subject, the date that splits the daily trips into the two most even parts.

    ``trips`` hold subject_id and start_date.  Days without trips are gaps.  Both parts have at
    least ``min_days`` days.  The squared deviations within the parts are smallest where the
    part of the variation between them is largest, and that follows from running totals.
    """
    per_day = trips.where(F.col("start_date").isNotNull()).groupBy("subject_id", "start_date").agg(
        F.count("*").alias("n"))
    subject = Window.partitionBy("subject_id")  # one row per day of a single history
    earlier = subject.orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    n, left, days = F.col("n"), F.col("left"), F.col("days")
    split = per_day.select(
        "subject_id", "start_date", F.count(n).over(earlier).alias("days"), F.sum(n).over(earlier).alias("left"),
        F.count(n).over(subject).alias("all_days"), F.sum(n).over(subject).alias("total"),
        F.sum(n * n).over(subject).alias("squares"))
    right, days_right = F.col("total") - left, F.col("all_days") - days
    # A single division of whole numbers, so that equal splits compare as equal.
    between = (left * left * days_right + right * right * days) / (days * days_right)
    best = split.where((days >= min_days) & (days_right >= min_days)).groupBy("subject_id").agg(
        F.min(F.struct((-between).alias("neg_between"), "start_date", (left / days).alias("before"),
                       (right / days_right).alias("after"), "all_days", "total", "squares")).alias("b"))
    b, common = F.col("b"), F.col("b.total") * F.col("b.total") / F.col("b.all_days")
    spread = b["squares"] - common
    # All counts are equal if n * squares equals the squared total.
    even = b["squares"] * b["all_days"] == b["total"] * b["total"]
    return best.select("subject_id", b["start_date"].alias("change_date"), b["before"].alias("trips_before"),
                       b["after"].alias("trips_after"),
                       F.when(~even, 1 - (b["squares"] + b["neg_between"]) / spread).alias("explained"))
