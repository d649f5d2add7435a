"""Quality history: schema drift, schema contracts and run logs.

Schema snapshots are a long table (table, column, type, snapshot time), so
drift detection is a set comparison of consecutive snapshots: one union and
one ``groupBy`` per (table, snapshot, column), with no driver-side loop
over tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_columns(snapshots: DataFrame, table: str = "full_table_name",
                     column: str = "column_name", dtype: str = "data_type",
                     at: str = "detected_at") -> DataFrame:
    """Distinct (table, snapshot time, lower-case column, type) rows."""
    return snapshots.select(F.col(table).alias("full_table_name"), F.col(at).alias("detected_at"),
                            F.lower(F.col(column)).alias("column_name"),
                            F.col(dtype).alias("data_type")).distinct()


def _compare(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Presence and type of each key on both sides (``_l``/``_r`` flags and types)."""
    lhs = left.select(*keys, F.lit(True).alias("_l"), F.lit(False).alias("_r"),
                      F.col("data_type").alias("_lt"), F.lit(None).cast("string").alias("_rt"))
    rhs = right.select(*keys, F.lit(False).alias("_l"), F.lit(True).alias("_r"),
                       F.lit(None).cast("string").alias("_lt"), F.col("data_type").alias("_rt"))
    return lhs.unionByName(rhs).groupBy(*keys).agg(
        F.max("_l").alias("_l"), F.max("_r").alias("_r"), F.max("_lt").alias("_lt"),
        F.max("_rt").alias("_rt"))


def schema_changes(snapshots: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between consecutive snapshots of each table.

    Names compare ignoring case; a table's first snapshot reports nothing and
    a table absent from later snapshots reports no removals.
    """
    cols = snapshot_columns(snapshots)
    times = cols.select("full_table_name", "detected_at").distinct()
    w = Window.partitionBy("full_table_name").orderBy("detected_at")
    pairs = (times.withColumn("previous_at", F.lag("detected_at").over(w))
             .filter(F.col("previous_at").isNotNull()))
    current = cols.join(pairs, ["full_table_name", "detected_at"])
    previous = (cols.withColumnRenamed("detected_at", "previous_at")
                .join(pairs, ["full_table_name", "previous_at"]))
    keys = ["full_table_name", "detected_at", "column_name"]
    cmp = _compare(previous.select(*keys, "data_type"), current.select(*keys, "data_type"), keys)
    change = (F.when(F.col("_r") & ~F.col("_l"), F.lit("column_added"))
              .when(F.col("_l") & ~F.col("_r"), F.lit("column_removed"))
              .when(F.col("_lt").isNotNull() & F.col("_rt").isNotNull()
                    & (F.col("_lt") != F.col("_rt")), F.lit("type_changed")))
    return (cmp.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
            .select("full_table_name", "column_name", "change_type",
                    F.col("_lt").alias("pre_data_type"), F.col("_rt").alias("post_data_type"),
                    "detected_at"))


def schema_audit(expected: DataFrame, actual: DataFrame, fail_on_added: bool = True,
                 check_count: bool = True) -> DataFrame:
    """Compare actual columns with an expected contract, per table.

    Both inputs hold ``full_table_name``, ``column_name`` (lower case) and
    ``data_type`` (NULL in the contract matches any type).  Problems:
    ``missing``, ``unexpected`` (when ``fail_on_added``), ``type_mismatch`` and
    ``column_count`` (types then hold the two counts as text).
    """
    keys = ["full_table_name", "column_name"]
    cmp = _compare(expected.select(*keys, "data_type"), actual.select(*keys, "data_type"), keys)
    problem = (F.when(F.col("_l") & ~F.col("_r"), F.lit("missing"))
               .when(F.col("_r") & ~F.col("_l") & F.lit(fail_on_added), F.lit("unexpected"))
               .when(F.col("_lt").isNotNull() & F.col("_rt").isNotNull()
                     & (F.col("_lt") != F.col("_rt")), F.lit("type_mismatch")))
    per_column = (cmp.withColumn("problem", problem).filter(F.col("problem").isNotNull())
                  .select(*keys, "problem", F.col("_lt").alias("expected_type"),
                          F.col("_rt").alias("actual_type")))
    if not check_count:
        return per_column
    counts = cmp.groupBy("full_table_name").agg(
        F.count_if("_l").alias("_e"), F.count_if("_r").alias("_a"))
    wrong = counts.filter(F.col("_e") != F.col("_a")).select(
        "full_table_name", F.lit(None).cast("string").alias("column_name"),
        F.lit("column_count").alias("problem"), F.col("_e").cast("string").alias("expected_type"),
        F.col("_a").cast("string").alias("actual_type"))
    return per_column.unionByName(wrong)


def column_order_violations(df: DataFrame, expected: list[str]) -> DataFrame:
    """Columns that ``df`` and the ``expected`` list do not have at the same place.

    One row per name and place, counted from 1, of either side; the other side's place is
    NULL.  Letter case does not matter.
    """
    actual = [(c.lower(), i) for i, c in enumerate(df.columns, 1)]
    wanted = [(c.lower(), i) for i, c in enumerate(expected, 1)]
    rows = [(c, None, i) for c, i in actual if (c, i) not in wanted]
    rows += [(c, i, None) for c, i in wanted if (c, i) not in actual]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_position int, actual_position int")


def schema_baseline_audit(snapshots: DataFrame, fail_on_added: bool = True) -> DataFrame:
    """Audit each table's latest snapshot against its earliest (the baseline).

    Tables with a single snapshot report nothing.
    """
    cols = snapshot_columns(snapshots)
    span = (cols.groupBy("full_table_name")
            .agg(F.min("detected_at").alias("_first"), F.max("detected_at").alias("_last"))
            .filter(F.col("_first") < F.col("_last")))
    base = cols.join(span, (cols["full_table_name"] == span["full_table_name"])
                     & (cols["detected_at"] == span["_first"]), "left_semi")
    latest = cols.join(span, (cols["full_table_name"] == span["full_table_name"])
                       & (cols["detected_at"] == span["_last"]), "left_semi")
    return schema_audit(base, latest, fail_on_added)


def model_run_results(runs: DataFrame, models: DataFrame, model_key: str = "model_id",
                      started: str = "started_at") -> DataFrame:
    """Join a run log to its model catalogue; rank runs by recency per model and
    flag each day's first and last run.

    Windows are partitioned by model (and day), so no task holds more than
    one model's runs.
    """
    joined = runs.join(models, model_key, "left")
    # Runs starting at the same instant are ordered by run id, so ranks are stable.
    by_model = Window.partitionBy(model_key).orderBy(F.col(started).desc(),
                                                     F.col("run_id").desc())
    day = (Window.partitionBy(model_key, F.to_date(started)).orderBy(started, "run_id")
           .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_of_day = F.first("run_id").over(day)
    last_of_day = F.last("run_id").over(day)
    return (joined.withColumn("recency_rank", F.row_number().over(by_model))
            .withColumn("is_the_first_invocation_of_the_day", F.col("run_id") == first_of_day)
            .withColumn("is_the_last_invocation_of_the_day", F.col("run_id") == last_of_day))


def job_run_results(invocations: DataFrame, job_key: str = "job_run_id",
                    started: str = "started_at", finished: str = "finished_at") -> DataFrame:
    """Start, end and duration in seconds per job run from its step records."""
    return (invocations.groupBy(job_key)
            .agg(F.min(started).alias("job_run_started_at"),
                 F.max(finished).alias("job_run_completed_at"),
                 F.count(F.lit(1)).alias("steps"))
            .withColumn("job_run_execution_time",
                        F.timestamp_diff("MICROSECOND", F.col("job_run_started_at"),
                                         F.col("job_run_completed_at")).cast("double") / 1e6))


# Types allowed by the end of a column's name.
ALLOWED_TYPES = {"_id": ["NUMBER"], "_ts": ["TIMESTAMP_NTZ"], "_date": ["DATE"],
                 "_flag": ["NUMBER", "BOOLEAN"]}


def schema_policy_violations(snapshots: DataFrame,
                             forbidden: tuple[str, ...] = ("legacy_", "batch_"),
                             allowed_types: dict[str, list[str]] | None = None,
                             min_columns: int = 6, max_columns: int = 12) -> DataFrame:
    """Rules that each table's latest snapshot breaks, one row per column and rule.

    ``forbidden`` lists beginnings of column names; ``allowed_types`` maps ends of
    names to types.  A missing type is allowed.  A table with fewer or more columns
    than allowed gives one row without a column name.
    """
    newest = snapshots.groupBy("full_table_name").agg(F.max("detected_at").alias("detected_at"))
    latest = snapshots.join(newest, ["full_table_name", "detected_at"]).select(
        "full_table_name", F.lower("column_name").alias("column_name"),
        F.upper("data_type").alias("data_type"))
    name = F.col("column_name")
    banned = F.greatest(F.lit(False), F.lit(False), *[name.startswith(p) for p in forbidden])
    wrong = F.greatest(F.lit(False), F.lit(False), *[
        name.endswith(end) & ~F.coalesce(F.col("data_type").isin(types), F.lit(True))
        for end, types in (allowed_types or ALLOWED_TYPES).items()])
    columns = latest.select("full_table_name", name, F.explode(F.array_compact(F.array(
        F.when(banned, "forbidden_column"), F.when(wrong, "type_not_allowed")))).alias("problem"))
    counts = latest.groupBy("full_table_name").agg(F.count_distinct(name).alias("n"))
    counts = counts.filter(~F.col("n").between(min_columns, max_columns)).select(
        "full_table_name", F.lit(None).cast("string").alias("column_name"),
        F.lit("column_count").alias("problem"))
    return columns.distinct().unionByName(counts)
