"""Relational sources: parallel key-range reads and schema conformance."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A source column is missing or has another type than declared."""


def lowercase_columns(df: DataFrame) -> DataFrame:
    """The same rows with every column name lower-cased."""
    return df.toDF(*[c.lower() for c in df.columns])


def conform(df: DataFrame, schema: T.StructType, table: str = "") -> DataFrame:
    """Lower-case column names, check every declared column exists with its declared type, and
    return the declared columns in declared order. Values are not changed."""
    lowered = lowercase_columns(df)
    actual = {f.name: f.dataType for f in lowered.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return lowered.select(*[F.col(f.name) for f in schema.fields])


# When no number of reads is given, each fetches about this many rows; there are at most MAX_READS.
ROWS_PER_READ = 1_000_000
MAX_READS = 10_000
# Ranges that one counting query tells apart.
RANGES_COUNTED = 1_000
# How the database numbers ranges of a whole-number key. This suits databases that divide whole numbers
# to whole numbers (SQL Server, PostgreSQL, Derby); others need FLOOR(({key} - {low}) / {width}).
RANGE_NUMBER = "({key} - {low}) / {width}"


def range_counts(count: Callable[[int, int, int], list[tuple[int, int]]], low: int, high: int,
                 most: int) -> Iterator[tuple[int, int]]:
    """First keys and row counts of successive key ranges from ``low`` to ``high``.

    ``count(low, high, width)`` gives the number and the rows of each filled range of ``width`` keys.
    Ranges with more than ``most`` rows are counted again in finer ones, down to single keys.
    """
    width = max(1, -(-(high - low + 1) // RANGES_COUNTED))
    for number, rows in sorted(count(low, high, width)):
        start = low + number * width
        if rows > most and width > 1:
            yield from range_counts(count, start, min(high, start + width - 1), most)
        else:
            yield start, rows


def even_bounds(counts: Iterable[tuple[int, int]], rows_per_read: int) -> list[int]:
    """Keys at which to begin a new read, so that each read has about ``rows_per_read`` rows."""
    bounds, before, reads = [], 0, 0
    for start, rows in counts:
        if before // rows_per_read > reads:
            reads = before // rows_per_read
            bounds.append(start)
        before += rows
    return bounds


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str,
                    num_partitions: int | None = None, properties: dict[str, str] | None = None,
                    quote: str = '"', range_number: str = RANGE_NUMBER) -> DataFrame:
    """Read a whole table in parallel ranges of a key, with about equal numbers of rows.

    The database counts its rows by key range first, and dense ranges are cut finer, so gaps and
    clusters of keys do not matter. Every row is read, rows without a key with the first range.
    ``num_partitions`` sets the number of reads; otherwise it follows from the rows
    (``ROWS_PER_READ``, at most ``MAX_READS`` reads). A table whose key is not a whole number is
    read at once. ``properties`` holds the login (``user``, ``password``) and other connection
    settings. Timestamps without a zone are read as ``TIMESTAMP_NTZ``. ``quote`` delimits the key
    column in the queries.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    name = f"{quote}{key}{quote}"
    whole = spark.read.jdbc(url, table, properties=props)
    if not isinstance(whole.schema[key].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return whole

    def ask(query: str) -> list:
        return spark.read.jdbc(url, f"({query}) counted", properties=props).collect()

    low, high, rows = ask(f"SELECT MIN({name}) AS lo, MAX({name}) AS hi, COUNT(*) AS n FROM {table}")[0]
    rows_per_read = -(-int(rows) // num_partitions) if num_partitions else max(ROWS_PER_READ, -(-int(rows) // MAX_READS))
    if low is None or rows <= rows_per_read:
        return whole

    def count(start: int, end: int, width: int) -> list[tuple[int, int]]:
        number = range_number.format(key=name, low=start, width=width)
        found = ask(f"SELECT {number} AS part, COUNT(*) AS n FROM {table} WHERE {name} BETWEEN {start} AND {end} "
                    f"GROUP BY {number}")
        return [(int(part), int(n)) for part, n in found]

    bounds = even_bounds(range_counts(count, int(low), int(high), max(1, rows_per_read // 10)), rows_per_read)
    if not bounds:
        return whole
    reads = [f"{name} < {bounds[0]} OR {name} IS NULL", *(f"{name} >= {start} AND {name} < {end}"
                                                          for start, end in zip(bounds, bounds[1:])),
             f"{name} >= {bounds[-1]}"]
    return spark.read.jdbc(url, table, predicates=reads, properties=props)
