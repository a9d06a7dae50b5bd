"""Scans of the input tables.

Inputs are stored as Parquet tables named after what they hold (``charging_stations``,
``fleet_models``, ``sales_monitor``, ``grid_snapshots``, ``state_aliases``) under one root
folder, or delivered as headed CSV files. Either way every text column is read as text and
cleaned by the operators, never type-inferred.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evmarket.functions.missing import MISSING_TOKENS, null_if_missing
from evmarket.session import path_join

STATIONS = "charging_stations"
FLEET = "fleet_models"
SALES = "sales_monitor"
GRID = "grid_snapshots"
ALIASES = "state_aliases"
TABLE_SUFFIXES = (".parquet", ".csv")

# The six station columns the state ranking reads.
STATION_COLUMNS = ("id", "city", "country_code", "state_province", "power_kw", "is_fast_dc")


class MissingColumnError(ValueError):
    """A required input column is absent."""


def table_path(root: str, name: str) -> str:
    return path_join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    multi_line: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read headed, quoted delimited text with every column as a string, values untrimmed.

    Quoted fields may hold the separator and doubled quotes. ``multi_line`` allows line
    breaks inside quotes, at the price of reading each file in one task.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def with_missing_nulls(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens into nulls in every string column; other columns unchanged."""
    tokens = list(tokens)
    cols = [
        null_if_missing(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def require_columns(df: DataFrame, names: Sequence[str], table: str = "input") -> DataFrame:
    """Select ``names`` by name, failing with the absent names when any is missing."""
    present = set(df.columns)
    absent = [n for n in names if n not in present]
    if absent:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(absent)}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def csv_scan(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """The raw table with missing tokens as nulls, all rows and columns kept."""
    return with_missing_nulls(df, tokens)


def csv_scan_columns(
    df: DataFrame,
    names: Sequence[str] = STATION_COLUMNS,
    tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """The named columns of a wider table, bound by name, with missing tokens as nulls."""
    return with_missing_nulls(require_columns(df, names, "station table"), tokens)


def scan_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATIONS)


def scan_fleet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLEET)


def scan_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALES)


def scan_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GRID)


def scan_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ALIASES)


@dataclass(frozen=True)
class Folder:
    """A place where inputs are delivered; ``subfolders`` also searches below it, at any depth."""

    path: str
    subfolders: bool = False

    def __str__(self) -> str:
        return f"{self.path} and its subfolders" if self.subfolders else self.path


def find_table(spark: SparkSession, folder: Folder, name: str) -> str | None:
    """The path of table ``name`` in ``folder``: ``<name>.parquet``, or else ``<name>.csv``.

    Among subfolders the shallowest match wins, then Parquet, then the first path in order. Folders that
    are tables themselves, and hidden ones, are not searched.
    """
    start = spark._jvm.org.apache.hadoop.fs.Path(folder.path)
    files = start.getFileSystem(spark._jsc.hadoopConfiguration())
    level = [start] if files.exists(start) else []
    while level:
        found = sorted((entry for path in level for entry in files.listStatus(path)), key=lambda e: e.getPath().toString())
        for suffix in TABLE_SUFFIXES:
            for entry in found:
                if entry.getPath().getName() == name + suffix:
                    return entry.getPath().toString()
        level = [e.getPath() for e in found if e.isDirectory() and not e.getPath().getName().startswith((".", "_"))
                 and not e.getPath().getName().endswith(TABLE_SUFFIXES)] if folder.subfolders else []
    return None


def locate_table(spark: SparkSession, roots: Sequence[str | Folder], name: str) -> tuple[str, str]:
    """(root, path) of table ``name`` in the first of ``roots`` that holds it; fails listing every place searched.

    A root given as a plain path is searched without its subfolders.
    """
    folders = [root if isinstance(root, Folder) else Folder(root) for root in roots]
    for folder in folders:
        path = find_table(spark, folder, name)
        if path:
            return folder.path, path
    raise FileNotFoundError(
        f"table {name} ({' or '.join(name + suffix for suffix in TABLE_SUFFIXES)}) not found in: {', '.join(map(str, folders))}")


def read_located(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that ``locate_table`` found, Parquet or headed CSV.

    CSV values may hold line breaks, so each file is read by one task; a large table is delivered as a folder
    of several files, ``<name>.csv/``.
    """
    return read_delimited(spark, path, multi_line=True) if path.endswith(".csv") else spark.read.parquet(path)


def first_source(spark: SparkSession, roots: Sequence[str | Folder], name: str) -> tuple[DataFrame, str]:
    """Load table ``name`` from the first of ``roots`` that holds it, with the root it came from.

    Each table is looked up on its own, so one run may mix origins and formats.
    """
    root, path = locate_table(spark, roots, name)
    return read_located(spark, path), root
