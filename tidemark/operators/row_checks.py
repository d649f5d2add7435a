"""Row-level checks.  Each returns the violating rows of its input.

Unless a check says otherwise a predicate that evaluates to NULL passes: the
violation filter is ``NOT coalesce(predicate, true)``.  Exceptions are named
in the docstrings (set membership treats NULL as a violation).  All checks
are narrow transformations: no shuffle, filters pushed to the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _where(df: DataFrame, where: str | Column | None) -> DataFrame:
    if where is None:
        return df
    return df.filter(F.expr(where) if isinstance(where, str) else where)


def failing(df: DataFrame, passes: Column, where: str | Column | None = None) -> DataFrame:
    """Rows where ``passes`` is false; NULL counts as passing."""
    return _where(df, where).filter(~F.coalesce(passes, F.lit(True)))


def null_violations(df: DataFrame, column: str, mode: str = "not_null") -> DataFrame:
    """``not_null``: rows where the column is NULL; ``null``: rows where it is filled."""
    if mode == "not_null":
        return df.filter(F.col(column).isNull())
    if mode == "null":
        return df.filter(F.col(column).isNotNull())
    raise ValueError(f"unknown mode {mode!r}")


def non_positive(df: DataFrame, column: str) -> DataFrame:
    """Values ``<= 0``; zero fails, NULL passes."""
    return failing(df, F.col(column) > 0)


def out_of_range(df: DataFrame, column: str, min_value=None, max_value=None,
                 inclusive: bool = True, where=None) -> DataFrame:
    """Values below ``min_value`` or above ``max_value`` (or equal, when strict)."""
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= min_value) if inclusive else (c > min_value))
    if max_value is not None:
        ok = ok & ((c <= max_value) if inclusive else (c < max_value))
    return failing(df, ok, where)


def expression_violations(df: DataFrame, expression: str | Column, where=None) -> DataFrame:
    """Rows on which a boolean expression is false (NULL passes)."""
    return failing(df, _as_col(F.expr(expression) if isinstance(expression, str) else expression),
                   where)


def grouped_expression_violations(df: DataFrame, aggregate_expression: str,
                                  by: list[str], where=None) -> DataFrame:
    """Groups on which an aggregate boolean expression is false (NULL passes)."""
    grouped = _where(df, where).groupBy(*by).agg(F.expr(aggregate_expression).alias("_ok"))
    return grouped.filter(~F.coalesce(F.col("_ok"), F.lit(True))).drop("_ok")


def values_outside_set(df: DataFrame, column: str, values: list, where=None) -> DataFrame:
    """Rows whose value is not one of ``values``; NULL fails."""
    c = F.col(column)
    return _where(df, where).filter(c.isNull() | ~c.isin(list(values)))


def forbidden_values(df: DataFrame, column: str, values: list, distinct: bool = False) -> DataFrame:
    """Rows whose value is in a forbidden set, or the distinct forbidden values present."""
    hits = df.filter(F.col(column).isin(list(values)))
    return hits.select(column).distinct() if distinct else hits


def empty_strings(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Values that are '' (after trimming spaces when ``trim_whitespace``)."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.filter(c == "")


def length_violations(df: DataFrame, column: str, min_length: int | None = None,
                      max_length: int | None = None, equal_to: int | None = None) -> DataFrame:
    """Values whose character length is outside bounds (or differs from ``equal_to``).

    Adds ``value_length``.  NULL passes.
    """
    n = F.char_length(F.col(column))
    if equal_to is not None:
        ok = n == equal_to
    else:
        ok = F.lit(True)
        if min_length is not None:
            ok = ok & (n >= min_length)
        if max_length is not None:
            ok = ok & (n <= max_length)
    return failing(df, ok).withColumn("value_length", n.cast("int"))


def _combine(matches: list[Column], match_on: str) -> Column:
    if match_on == "any":
        return reduce(lambda a, b: a | b, matches)
    if match_on == "all":
        return reduce(lambda a, b: a & b, matches)
    raise ValueError(f"match_on must be 'any' or 'all', not {match_on!r}")


def regex_violations(df: DataFrame, column: str, patterns: str | list[str],
                     match_on: str = "any", negate: bool = False, flags: str = "",
                     where=None) -> DataFrame:
    """Values not matching a pattern (search anywhere unless anchored).

    With a list, ``match_on='any'`` passes when one pattern matches and
    ``'all'`` when all do.  ``negate`` fails on matches instead: a negated
    ``any`` list passes when at least one pattern is absent.  ``flags`` such
    as ``'i'`` are applied inline.
    """
    pats = [patterns] if isinstance(patterns, str) else list(patterns)
    prefix = f"(?{flags})" if flags else ""
    found = [F.col(column).rlike(prefix + p) for p in pats]
    if negate:
        found = [~m for m in found]
    return failing(df, _combine(found, match_on), where)


def like_violations(df: DataFrame, column: str, patterns: str | list[str],
                    match_on: str = "any", negate: bool = False, where=None) -> DataFrame:
    """As :func:`regex_violations` with SQL LIKE patterns (case-sensitive)."""
    pats = [patterns] if isinstance(patterns, str) else list(patterns)
    found = [F.col(column).like(p) for p in pats]
    if negate:
        found = [~m for m in found]
    return failing(df, _combine(found, match_on), where)


def column_pair_violations(df: DataFrame, a: str, b: str, comparison: str = ">",
                           where=None) -> DataFrame:
    """Rows where ``a <comparison> b`` is false; comparisons: >, >=, =, <, <=."""
    ops = {">": lambda x, y: x > y, ">=": lambda x, y: x >= y, "=": lambda x, y: x == y,
           "<": lambda x, y: x < y, "<=": lambda x, y: x <= y}
    return failing(df, ops[comparison](F.col(a), F.col(b)), where)


def pair_not_in_set(df: DataFrame, a: str, b: str, pairs: list[tuple]) -> DataFrame:
    """Rows whose (a, b) equals none of ``pairs``; NULL in either column passes."""
    ok = reduce(lambda x, y: x | y,
                [(F.col(a) == F.lit(p)) & (F.col(b) == F.lit(q)) for p, q in pairs])
    return failing(df, ok)


def repeated_within_row(df: DataFrame, columns: list[str],
                        ignore_row_if: str = "all_values_are_missing") -> DataFrame:
    """Rows whose values in ``columns`` are not all distinct.

    A NULL is not a distinct value, so a partly NULL row fails unless
    ``ignore_row_if='any_value_is_missing'``; all-NULL rows are skipped.
    """
    cols = [F.col(c) for c in columns]
    if ignore_row_if == "all_values_are_missing":
        keep = reduce(lambda x, y: x | y, [c.isNotNull() for c in cols])
    elif ignore_row_if == "any_value_is_missing":
        keep = reduce(lambda x, y: x & y, [c.isNotNull() for c in cols])
    else:
        raise ValueError(f"unknown ignore_row_if {ignore_row_if!r}")
    distinct_filled = F.size(F.array_distinct(F.array_compact(F.array(*cols))))
    return df.filter(keep & (distinct_filled < len(columns)))


def expression_between(df: DataFrame, expression: str | Column, min_value=None,
                       max_value=None, by: list[str] | None = None, strictly: bool = False,
                       where=None) -> DataFrame:
    """Rows (or, with ``by``, groups of an aggregate expression) whose
    ``expression`` lies outside bounds; adds ``expression_value``.  NULL passes."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    rows = _where(df, where)
    if by:
        rows = rows.groupBy(*by).agg(expr.alias("expression_value"))
    else:
        rows = rows.withColumn("expression_value", expr)
    v = F.col("expression_value")
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((v <= min_value) if strictly else (v < min_value))
    if max_value is not None:
        bad = bad | ((v >= max_value) if strictly else (v > max_value))
    return rows.filter(F.coalesce(bad, F.lit(False)))


def date_filter(df: DataFrame, column: str, start, end=None) -> DataFrame:
    """Rows with ``column`` from ``start`` to ``end`` inclusive, or equal to
    ``start`` when no end is given.  On a timestamp column the bounds are the
    dates' midnights, so the end date itself contributes only its first instant."""
    dtype = df.schema[column].dataType.simpleString()
    c = F.col(column)
    if dtype.startswith("timestamp"):
        lo, hi = ntz(start), (ntz(end) if end is not None else None)
        if dtype == "timestamp":
            lo = lo.cast("timestamp")
            hi = hi.cast("timestamp") if hi is not None else None
    else:
        lo, hi = F.lit(start), (F.lit(end) if end is not None else None)
    if hi is None:
        return df.filter(c == lo)
    return df.filter((c >= lo) & (c <= hi))
