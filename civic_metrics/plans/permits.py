"""Record-level historic-district permits approved by staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.periods import as_date, date_lit, days_between, quarter_label
from civic_metrics.functions.text import TEST_PATTERN, equals_ci, equals_text, not_test_record
from civic_metrics.operators.dedupe import drop_repeats
from civic_metrics.operators.joins import exclude_having

# Division of the historic-district commission and the permit event names used by the measure.
HISTORIC_DIVISION = "HDLC"
ISSUED_EVENT = "Permit Issued"
RETURNED_EVENT = "Returned for revision"

STAFF_PERMIT_COLUMNS = ["num", "numstring", "refcode", "isclosed", "d_exp", "division", "m_s",
                        "submittaltype", "filingdate", "issuedate", "daystoapprove", "type"]


def historic_permits(permits: DataFrame, permit_grid: DataFrame,
                     division: str = HISTORIC_DIVISION, case_sensitive: bool = False) -> DataFrame:
    """Live, non-test permits whose summary row is in the historic division."""
    live = permits.where((F.col("is_deleted") == 0) & not_test_record("descr", TEST_PATTERN))
    grid = permit_grid.where(equals_text("division", division, case_sensitive))
    return live.join(grid, "permit_id")


def issue_events(permit_events: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Distinct live, complete issue events (one row per event, so a permit may repeat)."""
    issued = permit_events.where(
        (F.col("is_deleted") == 0) & (F.col("is_complete") == 1)
        & equals_text("event_name", ISSUED_EVENT, case_sensitive))
    return drop_repeats(issued.select("permit_event_id", "permit_id"), "permit_event_id")


def without_review(permits: DataFrame, permit_events: DataFrame, permit_meetings: DataFrame,
                   case_sensitive: bool = False) -> DataFrame:
    """Permits with no live review meeting and no live return for revision (complete or not)."""
    no_meeting = exclude_having(permits, permit_meetings, "permit_id", F.col("is_deleted") == 0)
    returned = (F.col("is_deleted") == 0) & equals_text("event_name", RETURNED_EVENT,
                                                         case_sensitive)
    return exclude_having(no_meeting, permit_events, "permit_id", returned)


def staff_issues(permits: DataFrame, permit_grid: DataFrame, permit_events: DataFrame,
                 permit_meetings: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Staff-approved permits joined to each of their distinct issue events."""
    candidates = without_review(historic_permits(permits, permit_grid, case_sensitive=case_sensitive),
                                permit_events, permit_meetings, case_sensitive)
    return candidates.join(issue_events(permit_events, case_sensitive), "permit_id")


def dataset_staff_permits(permits: DataFrame, permit_grid: DataFrame, permit_events: DataFrame,
                          permit_meetings: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Staff-approved permits, one row per distinct issue event.

    Text tests ignore case and trailing spaces, as the source database compares text;
    ``case_sensitive=True`` compares exactly instead. ``daystoapprove`` counts midnights from
    filing to issue; negatives are kept here.
    """
    return staff_issues(permits, permit_grid, permit_events, permit_meetings, case_sensitive).select(
        "num",
        F.col("num_string").alias("numstring"),
        F.col("ref_code").alias("refcode"),
        F.col("is_closed").alias("isclosed"),
        F.col("expires_at").alias("d_exp"),
        "division",
        F.col("code").alias("m_s"),
        F.col("submittal_type").alias("submittaltype"),
        F.col("filing_date").alias("filingdate"),
        F.col("issue_date").alias("issuedate"),
        days_between("filed_at", "issue_date").alias("daystoapprove"),
        "type")


def approved_records(staff_permits: DataFrame) -> DataFrame:
    """The cleaned records behind the approval measure: non-negative days only."""
    return staff_permits.where(F.col("daystoapprove") >= 0)


# ---------------------------------------------------------------------------------------------
# Permit analyses
# ---------------------------------------------------------------------------------------------

def permits_without_meetings(permits: DataFrame, permit_events: DataFrame,
                             permit_meetings: DataFrame) -> DataFrame:
    """All permits (deleted or not) never reviewed in a live meeting or returned for revision."""
    return without_review(permits.select("permit_id"), permit_events, permit_meetings)


def staff_permit_rows(permits: DataFrame, permit_grid: DataFrame, permit_events: DataFrame,
                      permit_meetings: DataFrame) -> DataFrame:
    """Staff-approved permit rows keeping ``permit_id`` and the days to approve."""
    candidates = without_review(historic_permits(permits, permit_grid), permit_events,
                                permit_meetings)
    return candidates.join(issue_events(permit_events), "permit_id").select(
        "permit_id", "type", "issue_date",
        days_between("filed_at", "issue_date").alias("daystoapprove"))


def permit_days_to_approve_by_type(staff_permits: DataFrame) -> DataFrame:
    rows = approved_records(staff_permits)
    return rows.groupBy("type", quarter_label("issuedate").alias("yearqtr")).agg(
        F.count(F.lit(1)).alias("permits"), F.avg("daystoapprove").alias("avg_days"),
        F.max("daystoapprove").alias("max_days"))


# Reasons a historic-district permit leaves the approval measure, in the order they are tested.
EXCLUSION_REASONS = ["deleted", "test record", "meeting", "returned", "not issued",
                     "negative days", "kept"]


def permit_exclusion_breakdown(permits: DataFrame, permit_grid: DataFrame,
                               permit_events: DataFrame, permit_meetings: DataFrame) -> DataFrame:
    """Distinct historic-district permits by the first approval rule they fail.

    Meeting, revision and issue facts are stacked and reduced to one flag row per permit in a
    single aggregation, then joined to the permits once.
    """
    meetings = permit_meetings.where(F.col("is_deleted") == 0).select(
        "permit_id", F.lit(True).alias("meeting"), F.lit(False).alias("returned"),
        F.lit(False).alias("issued"))
    live_events = permit_events.where(F.col("is_deleted") == 0)
    events = live_events.select(
        "permit_id", F.lit(False).alias("meeting"),
        equals_ci("event_name", RETURNED_EVENT).alias("returned"),
        (equals_ci("event_name", ISSUED_EVENT) & (F.col("is_complete") == 1)).alias("issued"))
    flags = meetings.unionByName(events).groupBy("permit_id").agg(
        *[F.max(c).alias(c) for c in ("meeting", "returned", "issued")])
    grid = permit_grid.where(equals_ci("division", HISTORIC_DIVISION)).select(
        "permit_id", "issue_date")
    rows = permits.select("permit_id", "is_deleted", "descr", "filed_at").join(
        grid, "permit_id").join(flags, "permit_id", "left")
    days = days_between("filed_at", "issue_date")
    no = F.lit(False)
    reason = (F.when(F.col("is_deleted") == 1, "deleted")
              .when(F.coalesce(~not_test_record("descr", TEST_PATTERN), F.lit(True)), "test record")
              .when(F.coalesce("meeting", no), "meeting")
              .when(F.coalesce("returned", no), "returned")
              .when(~F.coalesce("issued", no), "not issued")
              .when(F.coalesce(days < 0, F.lit(True)), "negative days")
              .otherwise("kept"))
    return rows.groupBy(reason.alias("reason")).agg(
        F.countDistinct("permit_id").alias("permits"))


def staff_approval_share(permits: DataFrame, permit_grid: DataFrame, permit_events: DataFrame,
                         permit_meetings: DataFrame) -> DataFrame:
    base = historic_permits(permits, permit_grid).select("permit_id", "issue_date")
    issued_ids = issue_events(permit_events).select("permit_id")
    issued = base.join(issued_ids, "permit_id", "left_semi")
    staff = staff_permit_rows(permits, permit_grid, permit_events, permit_meetings).select(
        "permit_id").distinct().withColumn("_staff", F.lit(True))
    rows = issued.join(staff, "permit_id", "left")
    agg = rows.groupBy(quarter_label("issue_date").alias("yearqtr")).agg(
        F.count(F.lit(1)).alias("issued"),
        F.count_if(F.coalesce("_staff", F.lit(False))).alias("staff_approved"))
    return agg.withColumn("share", F.col("staff_approved") / F.col("issued"))


def permit_expiry_backlog(permits: DataFrame, permit_grid: DataFrame, as_of) -> DataFrame:
    open_permits = permits.where(
        (F.col("is_deleted") == 0) & (F.col("is_closed") == 0) & F.col("expires_at").isNotNull()
        & (as_date("expires_at") < date_lit(as_of)))
    grid = permit_grid.where(equals_ci("division", HISTORIC_DIVISION)).select("permit_id")
    rows = open_permits.join(grid, "permit_id", "left_semi")
    return rows.groupBy(quarter_label("expires_at").alias("yearqtr")).agg(
        F.count(F.lit(1)).alias("permits"))
