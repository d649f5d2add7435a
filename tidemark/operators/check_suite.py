"""Declarative check suites: many checks over many tables, few scans.

All row-predicate checks on one table become ``count_if`` terms of a single
aggregation, so a table is scanned once however many checks it carries.
Uniqueness and referential checks add one aggregation or anti join each.
The whole suite is one union plan; Spark runs the branches in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keys import orphans
from tidemark.operators.reconcile import union_frames


@dataclass
class Check:
    """One declared check.

    ``kind`` is ``row`` (``violation`` is true on failing rows), ``unique``
    (failures are distinct non-NULL values occurring twice or more) or
    ``relationship`` (failures are child rows without parent ``parent``).
    """
    table: str
    column: str
    name: str
    kind: str = "row"
    violation: Column | None = None
    parent: tuple[str, str] | None = None
    severity: str = "error"
    warn_after: int = 0
    error_after: int = 0
    dimension: str | None = "validity"


def not_null(table: str, column: str) -> Check:
    return Check(table, column, "not_null", violation=F.col(column).isNull(),
                 dimension="completeness")


def unique(table: str, column: str) -> Check:
    return Check(table, column, "unique", kind="unique", dimension="uniqueness")


def positive(table: str, column: str, as_number: str | None = None) -> Check:
    """Values must be > 0; NULL passes.  ``as_number`` parses text first
    (unparseable text fails)."""
    value = F.col(column).try_cast(as_number) if as_number else F.col(column)
    violation = F.col(column).isNotNull() & ~F.coalesce(value > 0, F.lit(False))
    return Check(table, column, "is_positive_amount", violation=violation, dimension=None)


def accepted_range(table: str, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> Check:
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= min_value) if inclusive else (c > min_value))
    if max_value is not None:
        ok = ok & ((c <= max_value) if inclusive else (c < max_value))
    return Check(table, column, "accepted_range", violation=~F.coalesce(ok, F.lit(True)))


def relationship(table: str, column: str, parent_table: str, parent_field: str) -> Check:
    return Check(table, column, "relationships", kind="relationship",
                 parent=(parent_table, parent_field), dimension="consistency")


def expression_is_true(table: str, column: str, expression: Column) -> Check:
    return Check(table, column, "expression_is_true",
                 violation=~F.coalesce(expression, F.lit(True)), dimension="accuracy")


def _status(failures: Column, check: Check) -> Column:
    warn = F.lit(check.warn_after)
    err = F.lit(check.error_after)
    if check.severity == "warn":
        return F.when(failures > warn, F.lit("warn")).otherwise(F.lit("pass"))
    return (F.when(failures > err, F.lit("fail"))
            .when(failures > warn, F.lit("warn")).otherwise(F.lit("pass")))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One result row per check: table_name, column_name, check_name,
    failures, status, quality dimension and failed_rows.

    ``failed_rows`` counts the rows behind the failures: for a unique check, all
    rows of each value that occurs more than once.
    """
    def labelled(c: Check, failures: Column, rows: Column | None = None) -> list[Column]:
        return [F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                F.lit(c.name).alias("check_name"), failures.cast("bigint").alias("failures"),
                _status(failures, c).alias("status"),
                F.lit(c.dimension).cast("string").alias("quality_dimension"),
                F.coalesce(failures if rows is None else rows, F.lit(0)).cast("bigint")
                .alias("failed_rows")]

    parts = []
    row_checks: dict[str, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        if c.kind == "row":
            row_checks.setdefault(c.table, []).append((i, c))
    for table, items in row_checks.items():
        counts = tables[table].agg(*[F.count_if(c.violation).alias(f"_c{i}") for i, c in items])
        rows = F.array(*[F.struct(*labelled(c, F.col(f"_c{i}"))) for i, c in items])
        parts.append(counts.select(F.inline(rows)))
    for c in checks:
        if c.kind == "unique":
            df = tables[c.table]
            found = (df.filter(F.col(c.column).isNotNull()).groupBy(c.column)
                     .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                     .agg(F.count(F.lit(1)).alias("_f"), F.sum("_n").alias("_r")))
            parts.append(found.select(*labelled(c, F.col("_f"), F.col("_r"))))
        elif c.kind == "relationship":
            ptable, pfield = c.parent
            found = (orphans(tables[c.table], c.column, tables[ptable], pfield)
                     .agg(F.count(F.lit(1)).alias("_f")))
            parts.append(found.select(*labelled(c, F.col("_f"))))
    return union_frames(parts)
