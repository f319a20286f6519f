"""Where cases lie: new cases around demolitions, and areas in which they pile up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.periods import as_date, date_lit
from civic_metrics.operators.components import connected_components
from civic_metrics.operators.nearby import apart, cell, cells_around, has_place, join_cells
from civic_metrics.plans.enforcement import live
from civic_metrics.session import checkpoint_dir
from civic_metrics.sources.open_data import type_demolitions

NEAR_DEMOLITION = 500.0
DAYS_AROUND = 365


def cases_around_demolitions(demolitions_raw: DataFrame, cases: DataFrame, distance: float = NEAR_DEMOLITION,
                             days: int = DAYS_AROUND) -> DataFrame:
    """Cases filed within ``distance`` and ``days`` of each demolition, before and after it.

    Cases filed on one day at one place count together, so an address with very many cases is a
    single row for each day. Cells are bounded in space and time, and the rows of a dense cell are
    dealt to several tasks.
    """
    grid = {"x": distance, "y": distance, "day": float(days)}
    sites = (type_demolitions(demolitions_raw).where(F.col("demolition_start").isNotNull() & has_place())
             .select("record_id", as_date("demolition_start").alias("demolished_on"), "x", "y")
             .withColumn("day", F.unix_date("demolished_on")))
    filed = (live(cases).where(F.col("filed_at").isNotNull() & has_place())
             .groupBy("x", "y", F.unix_date(as_date("filed_at")).alias("day")).agg(F.count(F.lit(1)).alias("cases"))
             .withColumn("cell", cell(**grid)))
    reached = sites.select("record_id", *(F.col(name).alias(f"site_{name}") for name in grid),
                           F.explode(cells_around(**grid)).alias("cell"))
    later = F.col("day") - F.col("site_day")
    found = (join_cells(filed.withColumn("place", F.struct("x", "y", "day")), reached, "place")
             .where((apart("x", "y", "site_x", "site_y") <= distance) & (F.abs(later) <= days) & (later != 0))
             .groupBy("record_id").agg(F.sum(F.when(later < 0, F.col("cases"))).alias("before"),
                                       F.sum(F.when(later > 0, F.col("cases"))).alias("after")))
    return sites.join(found, "record_id", "left").select(
        "record_id", "demolished_on", F.coalesce("before", F.lit(0)).cast("long").alias("cases_before"),
        F.coalesce("after", F.lit(0)).cast("long").alias("cases_after"))


# ---------------------------------------------------------------------------------------------
# Hot spots
# ---------------------------------------------------------------------------------------------

HOT_SPOT_DISTANCE = 750.0
HOT_SPOT_CASES = 5


def blight_hotspots(cases: DataFrame, as_of: dt.date, distance: float = HOT_SPOT_DISTANCE,
                    at_least: int = HOT_SPOT_CASES) -> DataFrame:
    """Areas where new cases lie close together and have at least doubled within a year.

    A new case is hot if ``at_least`` new cases, itself included, lie within ``distance``, and at
    least twice as many new ones as old ones. Cases at one place are counted as one row. Hot places
    in a cell with a diagonal of ``distance`` are all near each other, so groups are found over
    these cells and the pairs of cells that some two near places link.
    """
    age = F.datediff(date_lit(as_of), as_date("filed_at"))
    grid = {"x": distance, "y": distance}
    spots = (live(cases).where(age.between(0, 729) & has_place())
             .groupBy("x", "y").agg(F.count_if(age < 365).alias("new"), F.count_if(age >= 365).alias("old"),
                                    F.min(F.when(age < 365, F.col("case_id"))).alias("first_case"),
                                    F.max(F.when(age < 365, as_date("filed_at"))).alias("last_filed"))
             .withColumn("place", F.struct("x", "y")))

    def near(others: DataFrame, asking: DataFrame, *columns: str) -> DataFrame:
        """Pairs of places within the distance; ``asking`` gives ``spot_x``, ``spot_y`` and ``columns``."""
        asked = asking.select(F.col("x").alias("spot_x"), F.col("y").alias("spot_y"), *columns,
                              F.explode(cells_around(**grid)).alias("cell"))
        return join_cells(others.withColumn("cell", cell(**grid)), asked, "place").where(
            apart("x", "y", "spot_x", "spot_y") <= distance)

    around = (near(spots.select("x", "y", "place", "new", "old"), spots.where("new > 0")).groupBy("spot_x", "spot_y")
              .agg(F.sum("new").alias("new_near"), F.sum("old").alias("old_near")))
    hot = around.where((F.col("new_near") >= at_least) & (F.col("new_near") >= 2 * F.col("old_near")))
    side = distance / 1.4143  # a little more than the root of 2, so that no diagonal is too long
    spark = cases.sparkSession
    checkpoint_dir(spark)
    hot = (spots.join(hot.select(F.col("spot_x").alias("x"), F.col("spot_y").alias("y")), ["x", "y"], "left_semi")
           .withColumn("block", cell(x=side, y=side)).checkpoint())
    blocks = hot.groupBy("block").agg(F.min("first_case").alias("id"))
    named = hot.join(blocks, "block")
    links = near(named.select("x", "y", "place", "id"), named.select("x", "y", "place", F.col("id").alias("other")), "other").where(
        F.col("id") < F.col("other")).select("id", "other").distinct()
    ends = links.select(F.explode(F.array("id", "other")).alias("id"), F.struct("id", "other").alias("key"))
    groups = connected_components(spark, blocks.select("id"), ends)
    return named.join(groups, "id").groupBy(F.col("component").alias("hotspot_id")).agg(
        F.sum("new").alias("cases"), (F.sum(F.col("x") * F.col("new")) / F.sum("new")).alias("x"),
        (F.sum(F.col("y") * F.col("new")) / F.sum("new")).alias("y"), F.max("last_filed").alias("last_filed"))
