"""Case histories on made-up rows that are denser and odder than real extracts: overlapping and
reopened closures, ties, missing dates, one busy case, and many cases at one place."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civic_metrics import jobs, schemas
from civic_metrics.plans import reference_sql
from tests.compare import assert_same_rows

JOBS = ["case_backlog_history", "case_closing_times", "workflow_bottlenecks", "hearing_readiness",
        "cases_around_demolitions", "relapse_after_closure", "blight_hotspots"]


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory) -> str:
    folder, pick = tmp_path_factory.mktemp("case-flow"), random.Random(12)

    def day(first: str, days: int, missing: float = 0.05) -> dt.datetime | None:
        start = dt.datetime.fromisoformat(first)
        found = start + dt.timedelta(days=pick.randrange(days), hours=pick.choice([0, 9, 23]))
        return None if pick.random() < missing else found

    def place() -> tuple[float | None, float | None]:
        spot = pick.choice([(0.0, 0.0), (None, 5.0), (float("nan"), 1.0), (100.0, 100.0), (100.0, 100.0), (100.0, 600.0),
                            (-400.0, 100.0), (0.0, 850.0)])
        return spot if pick.random() < 0.5 else (pick.uniform(-2000, 2000), pick.uniform(-2000, 2000))

    cases = [(n, f"15-{n}", pick.choice(["1 Main St", None, f"{n} Oak Ave", f"{n} Oak Ave"]), "", pick.choice([3, 3, 3, 1, None]),
              day("2009-06-01", 700) if n % 2 else day("2014-07-01", 740), None, 0, int(pick.random() < 0.1), *place())
             for n in range(400)]
    busy = [pick.choice([0, 1, 2, 3, pick.randrange(400)]) for _ in range(900)]  # a few cases own most rows
    closures = [(n, case, "CODE", day("2009-06-01", 2600), pick.choice(["Voluntary  compliance", " DEMOLISHED", None]),
                 day("2009-06-01", 2600) if n % 2 else None, int(pick.random() < 0.1)) for n, case in enumerate(busy)]
    events = [(n, case, pick.choice([1, 2, 3, 4, 9]), "", day("2016-06-20", 20), None, None, None, pick.randrange(2),
               int(pick.random() < 0.1)) for n, case in enumerate(busy)]
    types = [(1, "Inspection", 1), (2, "Hearing", 3), (3, "Hearing Notice Mailed", 2), (4, "Notice Posted", 2)]
    inspections = [(n, case, "", day("2016-06-20", 20), None, pick.randrange(2), int(pick.random() < 0.1))
                   for n, case in enumerate(busy)]
    demolitions = [(f"d{n}", "", "", pick.choice(["2015-03-31", "2015-02-30", "03/31/2015", None, "2015-06-01T23:59:00"]),
                    "1", *place()) for n in range(80)]
    tables = {"cases": cases, "case_closures": closures, "case_events": events + events[:40], "event_types": types,
              "inspections": inspections, "demolitions": demolitions}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.SOURCE_TABLES[name][0]).coalesce(1).write.parquet(str(folder / "parts" / name))
        part = next((folder / "parts" / name).glob("*.parquet"))
        (folder / f"{name}.parquet").write_bytes(part.read_bytes())
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_equals_brute_force(spark, extract, name):
    result = getattr(jobs, name)(spark, extract)
    assert result.count() > 0
    assert_same_rows(result, reference_sql(name), extract)


def test_an_unfinished_month_has_no_month_end(spark, extract):
    ends = {r["month_end"] for r in jobs.case_backlog_history(spark, extract, "2015-03-10", "2015-06-29").collect()}
    assert ends == {dt.date(2015, 3, 31), dt.date(2015, 4, 30), dt.date(2015, 5, 31)}
