"""Reshaping, set operations, de-duplication and ranking operators."""

from __future__ import annotations

import fnmatch
import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType, StructField, StructType

from tidemark.operators.ordering import values_at_ranks
from tidemark.operators.row_checks import _where

# Text that stands in for a NULL field inside surrogate keys; fixed so keys
# stay equal to keys generated by earlier systems for the same fields.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def star(df: DataFrame, except_columns: list[str] | None = None, prefix: str = "",
         suffix: str = "") -> DataFrame:
    """All columns except a case-insensitive list, optionally renamed with prefix/suffix."""
    drop = {c.lower() for c in (except_columns or [])}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}")
                       for c in df.columns if c.lower() not in drop])


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Turn '' into NULL in every string column (no trimming); one projection."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def surrogate_key(fields: list[str | Column], null_text: str = SURROGATE_KEY_NULL) -> Column:
    """Lower-case hex MD5 of the fields rendered as text and joined by '-'."""
    parts = [F.coalesce((F.col(f) if isinstance(f, str) else f).cast("string"), F.lit(null_text))
             for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def union_relations(relations: dict[str, DataFrame], include: list[str] | None = None,
                    exclude: list[str] | None = None,
                    column_override: dict[str, str] | None = None,
                    source_column_name: str = "source_relation", where=None) -> DataFrame:
    """Union by name over the superset of columns, tagging each row's source.

    Missing columns are NULL; differing types widen to a common type; names
    match case-insensitively.  ``include`` and ``exclude`` are exclusive.
    """
    if include and exclude:
        raise ValueError("include and exclude are mutually exclusive")
    inc = [c.lower() for c in include] if include else None
    exc = {c.lower() for c in (exclude or [])}
    order: list[str] = []
    for df in relations.values():
        for c in df.columns:
            lc = c.lower()
            if lc in exc or (inc is not None and lc not in inc) or lc in order:
                continue
            order.append(lc)
    if inc is not None:
        order = [c for c in inc if c in order]
    types: dict[str, set] = {}
    for df in relations.values():
        for f in df.schema.fields:
            types.setdefault(f.name.lower(), set()).add(f.dataType)
    # Numbers widen to a common number; any other mix becomes text, which fits all.
    as_text = {c for c, ts in types.items()
               if len(ts) > 1 and not all(isinstance(t, NumericType) for t in ts)}
    frames = []
    for name, df in relations.items():
        cols = {c.lower(): c for c in df.columns}
        sel = [F.lit(name).alias(source_column_name)]
        for c in order:
            expr = F.col(cols[c]) if c in cols else F.lit(None)
            if column_override and c in column_override:
                expr = expr.cast(column_override[c])
            elif c in as_text:
                expr = expr.cast("string")
            sel.append(expr.alias(c))
        frames.append(_where(df, where).select(*sel))
    return reduce(lambda a, b: a.unionByName(b), frames)


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``<name>.parquet`` tables directly inside ``folder``.

    Files are listed by the executors (only paths are read, never contents);
    the distinct table names are few and come back to the driver.
    """
    root = folder.rstrip("/")
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", "*")
             .option("recursiveFileLookup", "true").load(root).select("path"))
    name = F.regexp_extract("path", r"/([^/]+)\.parquet(/|$)", 1)
    return sorted(r[0] for r in paths.select(name.alias("n")).filter("n != ''").distinct()
                  .collect())


def union_shards(spark: SparkSession, folder: str, pattern: str | None = None,
                 prefix: str | None = None, exclude: str | None = None,
                 reader=None) -> DataFrame:
    """Read every table whose name matches ``pattern`` (SQL LIKE or glob) or
    starts with ``prefix``, ignoring case, and union them by name with a tag."""
    def like(value: str, pat: str) -> bool:
        if "%" in pat or "_" in pat and "*" not in pat:
            rx = "^" + "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
                               for ch in pat) + "$"
            return re.match(rx, value, re.I) is not None
        return fnmatch.fnmatch(value.lower(), pat.lower())
    names = list_tables(spark, folder)
    chosen = [n for n in names
              if (pattern is None or like(n, pattern))
              and (prefix is None or n.lower().startswith(prefix.lower()))
              and (exclude is None or not like(n, exclude))]
    if not chosen:
        raise ValueError(f"no table in {folder} matches")
    read = reader or (lambda n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet"))
    return union_relations({n: read(n) for n in chosen})


def pivot(df: DataFrame, by: list[str], column: str, values: list, agg: str = "sum",
          cmp: str = "=", then_value=1, else_value=0, prefix: str = "", suffix: str = "",
          quote: bool = False, distinct: bool = False) -> DataFrame:
    """One conditional aggregate per value; with the defaults an absent cell is 0."""
    ops = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, ">": lambda c, v: c > v,
           "<": lambda c, v: c < v, ">=": lambda c, v: c >= v, "<=": lambda c, v: c <= v}
    funcs = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}
    outs = []
    for v in values:
        cell = F.when(ops[cmp](F.col(column), F.lit(v)), F.lit(then_value))
        cell = cell.otherwise(F.lit(else_value)) if else_value is not None else cell
        agg_col = F.count_distinct(cell) if (distinct and agg == "count") else funcs[agg](cell)
        name = f"{prefix}{v}{suffix}"
        outs.append(agg_col.alias(name if quote else re.sub(r"\W", "_", name).lower()))
    return df.groupBy(*by).agg(*outs)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: list[str] | None = None,
            remove: list[str] | None = None, field_name: str = "field_name",
            value_name: str = "value", lower_names: bool = True) -> DataFrame:
    """Wide to long in one scan: ``exclude`` columns stay as ids, ``remove``
    columns are dropped, NULL values are kept."""
    ids = list(exclude or [])
    dropped = {c.lower() for c in (remove or [])} | {c.lower() for c in ids}
    values = [c for c in df.columns if c.lower() not in dropped]
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c.lower() if lower_names else c)
                               for c in values])
    names = [c.lower() if lower_names else c for c in values]
    return casted.unpivot(ids, names, field_name, value_name)


def generate_series(spark: SparkSession, n: int) -> DataFrame:
    """Integers 1..n in column ``generated_number``."""
    if n < 1:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each key by ``order_by``; NULL keys form their own group.

    ``row_number() = 1`` lets Spark insert a per-partition group limit before
    the shuffle, so a hot key ships one row per map task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_identical_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column (NULL equal to NULL) collapse to one."""
    return df.dropDuplicates()


def column_values(df: DataFrame, column: str, max_records: int | None = None,
                  order_by: str = "count", where=None) -> DataFrame:
    """Distinct values with their row counts, most frequent first (ties by value).

    With ``max_records`` only a top-k is kept (Spark's take-ordered, no full
    sort) and ``rank`` numbers it; without it the result is globally sorted.
    """
    counts = _where(df, where).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    order = ([F.col("count").desc(), F.col("value").asc_nulls_first()] if order_by == "count"
             else [F.col("value").asc_nulls_first()])
    if max_records is None:
        return counts.orderBy(*order)
    top = counts.orderBy(*order).limit(max_records)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def percentiles(df: DataFrame, field: str, quantiles: list[float],
                partition_by: list[str] | None = None,
                names: list[str] | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles per group; NULL for a group without values.

    Rows are counted per group and distinct value, and running totals over the
    sorted values find each rank, so the values of a large group can spill to disk.
    Without groups the values are found at once, from the few value ranges that hold
    the ranks.
    """
    names, by = names or [f"p{int(q * 100)}" for q in quantiles], partition_by or []
    if not by:
        return _whole_column_percentiles(df, field, quantiles, names)
    value = F.col("_value")
    counts = df.groupBy(*by, F.col(field).cast("double").alias("_value")).agg(
        F.count(field).alias("_n"))
    group = Window.partitionBy(*by)
    ranked = counts.withColumns({
        "_upto": F.sum("_n").over(group.orderBy(value.asc_nulls_first())),
        "_last": F.sum("_n").over(group) - 1})
    found = []
    for q, name in zip(quantiles, names):
        rank = F.lit(float(q)) * F.col("_last")
        low = F.min(F.when(F.col("_upto") > F.floor(rank), value))
        high = F.min(F.when(F.col("_upto") > F.ceil(rank), value))
        found.append((low + F.max(rank - F.floor(rank)) * (high - low)).alias(name))
    return ranked.groupBy(*by).agg(*found)


def _whole_column_percentiles(df: DataFrame, field: str, quantiles: list[float],
                              names: list[str]) -> DataFrame:
    places: list[float] = []

    def ranks(count: int) -> list[int]:
        places.extend(q * (count - 1) for q in quantiles)
        return [rank for p in places for rank in (math.floor(p) + 1, math.ceil(p) + 1)]

    found = values_at_ranks(df, [field], ranks)[field]
    pairs = zip(found[::2], found[1::2], places)
    row = [low + (p - math.floor(p)) * (high - low) for low, high, p in pairs]
    return df.sparkSession.createDataFrame(
        [row or [None] * len(names)], StructType([StructField(n, DoubleType()) for n in names]))


def with_percentiles(df: DataFrame, field: str, quantiles: list[float],
                     partition_by: list[str], names: list[str] | None = None) -> DataFrame:
    """``df`` with its group's quantiles beside each row."""
    found = percentiles(df, field, quantiles, partition_by, names)
    found = found.toDF(*[f"_of_{c}" for c in partition_by], *found.columns[len(partition_by):])
    same = [df[c].eqNullSafe(found[f"_of_{c}"]) for c in partition_by]
    return df.join(found, same, "left").drop(*[f"_of_{c}" for c in partition_by])
