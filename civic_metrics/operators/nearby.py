"""Points that lie close together, found through a grid instead of comparing all with all.

Space, and time if it matters too, is cut into cells as long as the largest allowed difference.
Points that are close enough then lie in the same or in neighbouring cells, so an equality join on
the cell finds them. Where points crowd, a cell is dealt to several tasks.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


CROWD = 10_000


def has_place(x: str = "x", y: str = "y") -> Column:
    """Whether both coordinates are finite numbers and not both 0."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in (x, y)]
    return finite[0] & finite[1] & ((F.col(x) != 0) | (F.col(y) != 0))


def apart(x: str, y: str, other_x: str, other_y: str) -> Column:
    """The straight-line distance between two places."""
    across, along = F.col(x) - F.col(other_x), F.col(y) - F.col(other_y)
    return F.sqrt(across * across + along * along)  # products cost less than powers


def cell(**sizes: float) -> Column:
    """The grid cell of a row; ``sizes`` gives each column's cell length."""
    return F.struct(*(F.floor(F.col(name) / size).alias(name) for name, size in sizes.items()))


def cells_around(**sizes: float) -> Column:
    """The row's own cell and all neighbouring ones, as an array."""
    return F.array(*(F.struct(*((F.floor(F.col(name) / size) + step).alias(name)
                                for (name, size), step in zip(sizes.items(), steps, strict=True)))
                     for steps in product((-1, 0, 1), repeat=len(sizes))))


def deal_cells(points: DataFrame, asking: DataFrame, spread_by: str, crowd: int = CROWD) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``_part``, on which, with ``cell``, every point meets all that ask for its cell.

    The points of a cell with more than ``crowd`` of them are dealt to several parts, by a hash of
    ``spread_by``. Only there are the rows of ``asking`` repeated; elsewhere each stays one row.
    """
    crowded = F.broadcast(  # at most one row for every ``crowd`` points
        points.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias("_parts")).where("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1))
    return (points.join(crowded, "cell", "left")
            .withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_parts"),
            asking.join(crowded, "cell", "left")
            .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))


def join_cells(points: DataFrame, asking: DataFrame, spread_by: str, crowd: int = CROWD) -> DataFrame:
    """Join ``points`` to ``asking`` on their column ``cell``.

    The rows sent grow with the tables and not with the pairs (``deal_cells``). Sorted rows are
    merged, so a task holds the points of one part while the rows of ``asking`` pass by, and never
    all rows of a table.
    """
    dealt, asked = deal_cells(points, asking, spread_by, crowd)
    return asked.join(dealt.hint("merge"), ["cell", "_part"]).drop("_part")
