"""Joining points through grid cells: complete pairs, few repeated rows and no table held whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civic_metrics import schemas
from civic_metrics.operators.nearby import deal_cells, join_cells
from civic_metrics.plans import places


@pytest.fixture(scope="module")
def cells(spark):
    points = spark.range(330).select(F.col("id").alias("point"), F.expr("if(id < 300, 1, 2)").alias("cell"))
    return points, spark.range(20).select(F.col("id").alias("asks"), (F.col("id") % 2 + 1).alias("cell"))


@pytest.mark.parametrize("crowd, rows", [(300, 20), (100, 10 * 3 + 10), (299, 10 * 2 + 10)])
def test_asking_rows_are_repeated_in_crowded_cells_only(cells, crowd, rows):
    assert deal_cells(*cells, "point", crowd)[1].count() == rows
    pairs = join_cells(*cells, "point", crowd)
    assert pairs.count() == pairs.distinct().count() == 10 * 300 + 10 * 30


def test_cases_and_demolitions_are_merged_and_not_held_whole(spark, capsys):
    cases = spark.createDataFrame([], schemas.SOURCE_TABLES["cases"][0])
    demolitions = spark.createDataFrame([], schemas.SOURCE_TABLES["demolitions"][0])
    places.cases_around_demolitions(demolitions, cases).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [cell" in line and "_part" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
