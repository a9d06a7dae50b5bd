"""File sinks: headed CSV, JSON lines or one JSON array, and compressed input copies.

CSV output quotes a field only when it holds the separator, a quote or a line break, doubles
embedded quotes, and keeps surrounding blanks (Spark's writer trims by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns CSV cannot hold (arrays, maps, structs) as JSON text; others unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    compression: str | None = None,
    single_file: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as headed UTF-8 CSV under folder ``path``.

    ``single_file`` gathers the rows into one part file; use it only for bounded outputs.
    """
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    writer = (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


# Unquoted empty fields (how nulls are written) read as null; a quoted "" reads as ''. The
# reader's null text is set to a character that never occurs in the data to keep them apart.
NULL_SENTINEL = "\u0000"


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",") -> DataFrame:
    """Read CSV written by :func:`write_csv` back: unquoted empty fields are null, ``""`` is ''."""
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", NULL_SENTINEL)
        .option("inferSchema", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv_unless_empty(df: DataFrame, path: str, **options) -> bool:
    """Write ``df`` as CSV, or write nothing at all when it has no rows. True when written."""
    if df.isEmpty():
        return False
    write_csv(df, path, **options)
    return True


def write_json(
    df: DataFrame,
    path: str,
    as_array: bool = False,
    mode: str = "overwrite",
    order_by: str | None = None,
    single_file: bool = False,
) -> None:
    """Write ``df`` as UTF-8 JSON with nulls kept: one object per line, or one array.

    Lines are written by every task in parallel, in ``order_by`` order across the part files
    when given (the column itself is left out); ``single_file`` gathers them into one file,
    for bounded outputs only. The array form gathers all rows into one line, so it too is for
    bounded outputs only.
    """
    if not as_array:
        out = df.orderBy(order_by).drop(order_by) if order_by else df
        if single_file:
            out = out.coalesce(1)
        out.write.mode(mode).option("ignoreNullFields", False).json(path)
        return
    fields = [c for c in df.columns if c != order_by]
    keyed = F.struct(F.col(order_by).alias("k"), F.struct(*fields).alias("v")) if order_by else F.struct(
        F.lit(0).alias("k"), F.struct(*fields).alias("v")
    )
    rows = df.agg(F.array_sort(F.collect_list(keyed)).alias("rows"))
    text = rows.select(
        F.to_json(F.transform("rows", lambda r: r["v"]), {"ignoreNullFields": "false"}).alias("value")
    )
    text.coalesce(1).write.mode(mode).text(path)


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, compression: str = "gzip") -> DataFrame:
    """Write each table unchanged as compressed, headed CSV; (table, rows) counted from the copies."""
    counts = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path, compression=compression)
        counts.append((name, read_csv_text(spark, path).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")
