"""Hand-built source rows, each exercising one rule of the measures.

The rows are made up for the tests. ``START`` and ``AS_OF`` are the reporting window they are
written against; ``EXPECTED`` is the measure table they must produce.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from civic_metrics import schemas

START = dt.date(2010, 1, 1)
AS_OF = dt.date(2016, 2, 15)


def ts(text: str | None):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt)


# case_id, filed_at, descr, division_id, is_deleted   -- why
CASES = [
    (1, "2015-01-10 23:50", "roof", 3, 0),        # inspected 20 minutes later, across midnight
    (2, "2015-02-01 09:00", "weeds", 3, 0),       # deleted and incomplete inspections come first
    (3, "2015-03-10", "fence", 3, 0),             # first inspection precedes filing
    (4, "2015-03-01", "porch", 3, 0),             # undated inspection sorts first
    (5, "2015-03-20", "a ###TEST### b", 3, 0),    # test record
    (6, "2015-03-20", None, 3, 0),                # NULL description
    (7, "2009-12-31", "old", 3, 0),               # filed before start, no case summary row
    (8, "2015-01-05", "other", 1, 0),             # other division
    (9, "2015-01-05", "gone", 3, 1),              # deleted
    (10, "2016-02-01", "late", 3, 0),             # straddles the reporting date
]

# inspection_id, case_id, inspected_at, is_complete, is_deleted
INSPECTIONS = [
    (101, 1, "2015-01-11 00:10", 1, 0), (102, 1, "2015-02-20", 1, 0),
    (103, 2, "2015-02-02", 1, 1), (104, 2, "2015-02-03", 0, 0), (105, 2, "2015-02-11", 1, 0),
    (106, 3, "2015-03-05", 1, 0), (107, 3, "2015-04-02", 1, 0),
    (108, 4, None, 1, 0), (109, 4, "2015-04-05", 1, 0),
    (110, 5, "2015-04-01", 1, 0), (111, 6, "2015-04-01", 1, 0), (112, 7, "2015-01-20", 1, 0),
    (113, 8, "2015-01-21", 1, 0), (114, 9, "2015-01-22", 1, 0),
    (115, 10, "2016-02-05", 1, 0), (116, 10, "2016-03-01", 1, 0),
]

# event_id, case_id, event_at, status, is_complete, is_deleted  (hearings, event type 2)
HEARINGS = [
    (201, 1, "2015-02-02 09:00", "Reset: Insufficient Notice", 1, 0),
    (202, 1, "2015-03-02 09:00", "Dismissed: Abated", 1, 0),
    (203, 2, "2015-03-03 09:00", "Reset: Not Re-Inspected", 1, 0),
    (204, 2, "2015-03-03 09:00", "Guilty", 1, 0),
    (205, 2, "2015-04-07 09:00", "In COMPLIANCE", 1, 0),
    (206, 3, "2015-03-01 09:00", "Guilty", 1, 1),
    (207, 3, "2015-04-14 09:00", None, 1, 0),
    (208, 5, "2015-04-21 09:00", "Reset: Insufficient Notice", 1, 0),
    (209, 4, None, "Guilty", 1, 0),
    (210, 7, "2015-01-27 09:00", "Guilty", 1, 0),
    (211, 1, "2015-06-01 09:00", "Non-compliant", 1, 0),
    (212, 4, "2015-05-05 09:00", "Guilty", 1, 0),
]

# month, amount: one series serves both monthly adjustments
MONTHLY = [("2015-01-01", 10), ("2015-02-01", 0), ("2015-03-01", 20), ("2015-04-01", 5),
           ("2015-05-01", 7)]

# demolition_start text, units text
DEMOLITIONS = [("2015-01-15", "2"), ("2015-02-01", "1"), ("2015-03-31T23:59:00", None),
               ("2015-04-01", None), (None, "4")]

# permit_id, filed_at, issue_date, division, descr, is_deleted
PERMITS = [
    (1, "2015-01-05", "2015-01-07", "HDLC", "paint", 0),    # issued twice, counted twice
    (2, "2015-01-10", "2015-01-10", "HDLC", "sign", 0),     # zero days, deleted meeting
    (3, "2015-02-01", "2015-02-06", "HDLC", "door", 0),     # deleted revision
    (4, "2015-02-01", "2015-02-09", "HDLC", "roof", 0),     # live meeting
    (5, "2015-02-01", "2015-02-09", "HDLC", "wall", 0),     # incomplete revision still excludes
    (6, "2015-02-01", "2015-02-09", "HDLC", "gate", 0),     # issue event incomplete
    (7, "2015-02-09", "2015-02-01", "HDLC", "step", 0),     # negative days
    (8, "2015-02-01", "2015-02-09", "HDLC", "###TEST###", 0),  # test record
    (9, "2015-02-01", "2015-02-09", "OTHER", "shed", 0),    # other division
    (10, "2015-03-30", "2015-04-02", "hdlc", "rail", 0),    # lower-case division, next quarter
]

# (index, yearqtr) -> (value, count)
EXPECTED = {
    ("6-1", "2015 Q1"): (5.5, 2), ("6-1", "2016 Q1"): (4.0, 1),
    ("6-2", "2015 Q1"): (36.0, None), ("6-2", "2015 Q2"): (8.0, None),
    ("6-3", "2015 Q1"): (3.0, None), ("6-3", "2015 Q2"): (3.0, None), ("6-3", None): (1.0, None),
    ("6-4", "2015 Q1"): (1.0, 3), ("6-4", "2015 Q2"): (None, 3), ("6-4", None): (0.0, 1),
    ("6-5", "2015 Q1"): (1.0, 3), ("6-5", "2015 Q2"): (None, 3), ("6-5", None): (0.0, 1),
    ("6-6", "2015 Q1"): (3.0, None), ("6-6", "2015 Q2"): (0.0, None), ("6-6", None): (4.0, None),
    ("6-7", "2015 Q1"): (21.0, None), ("6-7", "2015 Q2"): (6.0, None),
    ("19-1", "2015 Q1"): (2.2, 4), ("19-1", "2015 Q2"): (3.0, 1),
}


def build_tables(spark) -> SimpleNamespace:
    cases = spark.createDataFrame(
        [(cid, f"C-{cid}", f"{cid} Main St", descr, div, ts(filed), ts(filed), 0, deleted,
          1.0 * cid, 2.0 * cid)
         for cid, filed, descr, div, deleted in CASES], schemas.CASES)
    inspections = spark.createDataFrame(
        [(iid, cid, "Routine", ts(at), "Done", complete, deleted)
         for iid, cid, at, complete, deleted in INSPECTIONS], schemas.INSPECTIONS)
    spawned = [(1000 + iid, cid, 1, "Inspection", ts(at), "Done", iid, 1, 1, 0)
               for iid, cid, at, _, _ in INSPECTIONS]
    spawned.append((2101, 1, 1, "Inspection", ts("2015-01-11 00:10"), "Done", 101, 1, 1, 0))
    hearings = [(eid, cid, 2, "Hearing", ts(at), status, None, None, complete, deleted)
                for eid, cid, at, status, complete, deleted in HEARINGS]
    case_events = spark.createDataFrame(spawned + hearings, schemas.CASE_EVENTS)
    event_types = spark.createDataFrame([(1, "Inspection", 1), (2, "Hearing", 3)],
                                        schemas.EVENT_TYPES)
    case_grid = spark.createDataFrame(
        [(cid, None, "Pending", None, "A") for cid, *_ in CASES if cid != 7], schemas.CASE_GRID)
    monthly = spark.createDataFrame(MONTHLY, schemas.DEMO_INSPECTIONS_RAW)
    lien = spark.createDataFrame(MONTHLY, schemas.LIEN_WAIVERS_RAW)
    demolitions = spark.createDataFrame(
        [(f"D{i}", "addr", "Program", start, units, None, None)
         for i, (start, units) in enumerate(DEMOLITIONS)], schemas.DEMOLITIONS_RAW)
    permits = spark.createDataFrame(
        [(pid, pid, f"P-{pid}", f"R{pid}", "S", 1, descr, ts(filed), ts("2016-01-01"), 0, deleted)
         for pid, filed, _, _, descr, deleted in PERMITS], schemas.PERMITS)
    permit_grid = spark.createDataFrame(
        [(pid, division, "Staff Approval", ts(filed), ts(issued))
         for pid, filed, issued, division, _, _ in PERMITS], schemas.PERMIT_GRID)
    events = []
    for pid, *_ in PERMITS:
        events.append((3000 + pid, pid, "Permit Issued", None, 0 if pid == 6 else 1, 0))
    events.append((3100, 1, "Permit Issued", None, 1, 0))
    events.append((3200, 3, "Returned for revision", None, 1, 1))
    events.append((3300, 5, "Returned for revision", None, 0, 0))
    permit_events = spark.createDataFrame(events, schemas.PERMIT_EVENTS)
    permit_meetings = spark.createDataFrame([(1, 2, "Review", None, 1), (2, 4, "Review", None, 0)],
                                            schemas.PERMIT_MEETINGS)
    return SimpleNamespace(cases=cases, inspections=inspections, case_events=case_events,
                           event_types=event_types, case_grid=case_grid,
                           demo_inspections=monthly, lien_waivers=lien, demolitions=demolitions,
                           permits=permits, permit_grid=permit_grid, permit_events=permit_events,
                           permit_meetings=permit_meetings)
