"""How cases move through the department: backlog, waiting steps, closing times and readiness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civic_metrics.functions.periods import as_date, date_lit, days_between
from civic_metrics.functions.text import collapse_blanks
from civic_metrics.operators.dedupe import drop_repeats
from civic_metrics.operators.joins import join_spread
from civic_metrics.operators.ordering import in_ranges
from civic_metrics.plans.enforcement import HEARING_TYPE, completed_inspections, live, reported_cases

# Events that tell the owner of a hearing, by their name in the list of event types.
NOTICE_EVENTS = ["Hearing Notice Mailed", "Notice Posted"]


# ---------------------------------------------------------------------------------------------
# Backlog at every month end
# ---------------------------------------------------------------------------------------------

def case_backlog_history(cases: DataFrame, case_closures: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Open cases and their mean age in days at each month end, per division.

    Only month ends matter, so a closure becomes a span of month numbers, and a case has at most one
    span for each month in which it was closed. Overlapping spans are cut to what each adds to the
    ones before it. Cases then enter the totals when filed or reopened and leave them when closed;
    running sums per division give every month end, without a row for each case and month.
    """
    months = (as_of.year - start.year) * 12 + as_of.month - start.month
    months += (as_of + dt.timedelta(days=1)).day == 1  # an unfinished month has no month end yet

    def month(ts: str) -> Column:
        """Number of the first month end on or after a date, from 0; NULL if undated."""
        number = (F.year(as_date(ts)) - start.year) * 12 + F.month(as_date(ts)) - start.month
        return F.when(number < 0, 0).otherwise(number)

    filed = (live(cases).where(F.col("filed_at").isNotNull())
             .select("case_id", "division_id", F.unix_date(as_date("filed_at")).cast("long").alias("filed"),
                     month("filed_at").alias("opened")).where(F.col("opened") < months))
    spans = (live(case_closures).where(F.col("closed_at").isNotNull())
             .select("case_id", month("closed_at").alias("closed"),
                     F.coalesce(month("reopened_at"), F.lit(months)).alias("reopened"))
             .groupBy("case_id", "closed").agg(F.max("reopened").alias("reopened")))
    earlier = Window.partitionBy("case_id").orderBy("closed").rowsBetween(Window.unboundedPreceding, -1)
    added = spans.select("case_id", "reopened", F.greatest("closed", F.max("reopened").over(earlier)).alias("closed"))
    closed = (added.join(filed, "case_id").withColumn("closed", F.greatest("closed", "opened"))
              .where(F.col("closed") < F.col("reopened")))

    def change(month_number: str, cases_added: int) -> Column:
        return F.struct(F.col(month_number).cast("int").alias("month"), F.lit(cases_added).cast("long").alias("cases"),
                        (F.col("filed") * cases_added).alias("filed"))

    none = filed.select("division_id").distinct().select(
        "division_id", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month"),
        F.lit(0).cast("long").alias("cases"), F.lit(0).cast("long").alias("filed"))
    changes = (none.unionByName(filed.select("division_id", change("opened", 1).alias("c")).select("division_id", "c.*"))
               .unionByName(closed.select("division_id", F.inline(F.array(change("closed", -1), change("reopened", 1)))))
               .where(F.col("month") < months)
               .groupBy("division_id", "month").agg(F.sum("cases").alias("cases"), F.sum("filed").alias("filed")))
    so_far = Window.partitionBy("division_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        "division_id", F.last_day(F.add_months(date_lit(start), F.col("month"))).alias("month_end"),
        F.sum("cases").over(so_far).alias("open_cases"), F.sum("filed").over(so_far).alias("filed"))
    age = F.unix_date("month_end").cast("long") * F.col("open_cases") - F.col("filed")
    return totals.where(F.col("open_cases") > 0).select(
        "month_end", "division_id", "open_cases", (age / F.col("open_cases")).alias("avg_age_days"))


# ---------------------------------------------------------------------------------------------
# Readiness of upcoming hearings
# ---------------------------------------------------------------------------------------------

def hearing_readiness(cases: DataFrame, case_events: DataFrame, event_types: DataFrame,
                      inspections: DataFrame, as_of: dt.date) -> DataFrame:
    """Hearings after ``as_of`` with the notice and inspection that followed the case's last hearing.

    The latest hearing, notice and inspection of a case come out of one aggregation; since only the
    latest ones matter, a notice or inspection that is not later than the last hearing means that
    there is none since.
    """
    day = date_lit(as_of)
    kinds = event_types.select("event_type_id", (F.col("type") == HEARING_TYPE).alias("is_hearing"),
                               F.col("event_name").isin(NOTICE_EVENTS).alias("is_notice"))
    events = live(case_events).drop("event_name").join(kinds, "event_type_id")
    past = events.where((F.col("is_complete") == 1) & (as_date("event_at") <= day)).select(
        "case_id", F.when(F.col("is_hearing"), "hearing").when(F.col("is_notice"), "notice").alias("what"),
        F.col("event_at").alias("at")).where(F.col("what").isNotNull())
    inspected = completed_inspections(inspections).where(as_date("inspected_at") <= day).select(
        "case_id", F.lit("inspection").alias("what"), F.col("inspected_at").alias("at"))
    latest = past.unionByName(inspected).groupBy("case_id").agg(
        *(F.max(F.when(F.col("what") == what, F.col("at"))).alias(what) for what in ("hearing", "notice", "inspection")))

    def since_hearing(what: str) -> Column:
        return F.when(F.col("hearing").isNull() | (F.col(what) > F.col("hearing")), F.col(what))

    details = reported_cases(cases).select("case_id", "case_number").join(latest, "case_id", "left").select(
        "case_id", "case_number", F.col("hearing").alias("last_hearing_at"),
        since_hearing("notice").alias("noticed_at"), since_hearing("inspection").alias("inspected_at"))
    upcoming = events.where((F.col("is_complete") == 0) & F.col("is_hearing") & (as_date("event_at") > day)).select(
        "event_id", "case_id", F.col("event_at").alias("hearing_at"))
    return join_spread(drop_repeats(upcoming, "event_id"), details, "case_id", "event_id", population=upcoming).select(
        "event_id", "case_number", "hearing_at", "last_hearing_at", "noticed_at", "inspected_at",
        (F.col("noticed_at").isNotNull() & F.col("inspected_at").isNotNull()).alias("ready"))


# ---------------------------------------------------------------------------------------------
# Time to close
# ---------------------------------------------------------------------------------------------

def case_closing_times(cases: DataFrame, case_closures: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of a division's cases still open after each number of days (Kaplan-Meier estimate).

    Cases that have not closed by ``as_of`` count as long as they have been watched. All work after
    the first aggregation is on one row for each division and number of days.
    """
    day = date_lit(as_of)
    filed = live(cases).where(as_date("filed_at") <= day).select("case_id", "division_id", as_date("filed_at").alias("filed"))
    # A closure before the filing date does not count, and a later one may; with at most one row for
    # each case and day, even a case with very many closures stays small.
    closures = live(case_closures).where(as_date("closed_at") <= day).select(
        "case_id", as_date("closed_at").alias("closed")).distinct()
    closed = (closures.join(filed.select("case_id", "filed"), "case_id").where(F.col("closed") >= F.col("filed"))
              .groupBy("case_id").agg(F.min("closed").alias("closed")))
    times = filed.join(closed, "case_id", "left").groupBy(
        "division_id", days_between("filed", F.coalesce("closed", day)).alias("days")).agg(
        F.count(F.lit(1)).alias("cases"), F.count("closed").alias("closed"))
    later = Window.partitionBy("division_id").orderBy(F.desc("days"))
    until = Window.partitionBy("division_id").orderBy("days")
    # The product is exactly 0 once everybody has closed; logarithms carry it up to there.
    at_risk = times.withColumn("at_risk", F.sum("cases").over(later)).where(F.col("closed") > 0)
    kept = F.log(F.when(F.col("closed") < F.col("at_risk"), 1 - F.col("closed") / F.col("at_risk")))
    return at_risk.select(
        "division_id", "days", "at_risk", "closed",
        F.when(F.col("closed") == F.col("at_risk"), F.lit(0.0)).otherwise(F.exp(F.sum(kept).over(until))).alias("still_open"))


# ---------------------------------------------------------------------------------------------
# Steps that follow each other
# ---------------------------------------------------------------------------------------------

def workflow_bottlenecks(cases: DataFrame, case_events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Which workflow step follows which in a case, how often, and the median days between them."""
    types = event_types.select("event_type_id", F.col("event_name").alias("step"))
    steps = (live(case_events).where((F.col("is_complete") == 1) & F.col("event_at").isNotNull())
             .select("event_id", "case_id", "event_type_id", "event_at").join(types.select("event_type_id"), "event_type_id"))
    steps = join_spread(drop_repeats(steps, "event_id"), reported_cases(cases).select("case_id"), "case_id", "event_id",
                        "left_semi", population=steps)
    # Steps lie in ranges of (case, time), so a case with a long history is shared among tasks: only
    # the last step of a range is carried into the case's next one.
    rows = in_ranges(steps, "case_id", "event_at", "event_id")
    step = F.struct("event_at", "event_id", "event_type_id")
    within = Window.partitionBy("case_id", "_range").orderBy("event_at", "event_id")
    ranges = rows.groupBy("case_id", "_range").agg(F.max(step).alias("last"))
    carried = ranges.select("case_id", "_range", F.lag("last").over(
        Window.partitionBy("case_id").orderBy("_range")).alias("carried"))
    pairs = (rows.withColumn("before", F.lag(step).over(within)).join(carried, ["case_id", "_range"])
             .withColumn("before", F.coalesce("before", "carried")).where(F.col("before").isNotNull())
             .select("case_id", F.col("before.event_type_id").alias("from_type"), F.col("event_type_id").alias("to_type"),
                     days_between("before.event_at", "event_at").alias("days")))
    # Each case counts once for a pair of steps; the median comes from counts per number of days.
    per_case = pairs.groupBy("from_type", "to_type", "case_id").agg(F.lit(1).alias("one"))
    distinct_cases = per_case.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("cases"))
    per_days = pairs.groupBy("from_type", "to_type", "days").agg(F.count(F.lit(1)).alias("n"))
    found = per_days.groupBy("from_type", "to_type").agg(
        F.sum("n").alias("transitions"), F.expr("percentile(days, 0.5, n)").alias("median_days"))
    names = types.select(F.col("event_type_id").alias("type"), "step")
    return (found.join(distinct_cases, ["from_type", "to_type"])
            .join(names.toDF("from_type", "from_step"), "from_type").join(names.toDF("to_type", "to_step"), "to_type")
            .select("from_type", "to_type", "from_step", "to_step", "transitions", "cases", "median_days"))


# ---------------------------------------------------------------------------------------------
# Trouble after closing
# ---------------------------------------------------------------------------------------------

def relapse_after_closure(cases: DataFrame, case_closures: DataFrame, properties: DataFrame, as_of: dt.date,
                          days: int = 365) -> DataFrame:
    """Closures after which the property was in trouble again within ``days``, per reason and year.

    ``properties`` names each live case's property. Filings are counted per property and day, and a
    running count over these days tells how many followed a closure, so a property with very many
    cases is never paired with itself; the closed case's own filing is taken off.
    """
    filed = live(cases).select("case_id", F.unix_date(as_date("filed_at")).alias("filed")).join(
        properties.select("case_id", "property_id"), "case_id")
    closures = live(case_closures).where(as_date("closed_at") <= F.date_sub(date_lit(as_of), days)).select(
        "case_id", F.unix_date(as_date("closed_at")).alias("day"), F.year("closed_at").alias("year"),
        F.upper(collapse_blanks("reason", r"\s")).alias("reason"),
        days_between("closed_at", "reopened_at").between(1, days).alias("reopened"))
    closures = join_spread(closures, filed, "case_id", "day")
    per_day = (filed.where(F.col("filed").isNotNull()).select("property_id", F.col("filed").alias("day"), F.lit(1).alias("n"))
               .unionByName(closures.select("property_id", "day", F.lit(0).alias("n")))
               .groupBy("property_id", "day").agg(F.sum("n").alias("n")))
    following = F.sum("n").over(Window.partitionBy("property_id").orderBy("day").rangeBetween(1, days))
    own = F.coalesce((F.col("filed") - F.col("day")).between(1, days), F.lit(False)).cast("int")
    relapsed = F.coalesce("reopened", F.lit(False)) | (F.coalesce("following", F.lit(0)) > own)
    counts = join_spread(closures.withColumn("place", F.struct("property_id", "day")),
                         per_day.select(F.struct("property_id", "day").alias("place"), following.alias("following")),
                         "place", "case_id").groupBy("reason", "year").agg(
        F.count(F.lit(1)).alias("closures"), F.count_if(relapsed).alias("relapsed"))
    return counts.withColumn("share", F.col("relapsed") / F.col("closures"))
