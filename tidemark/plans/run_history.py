"""Jobs over the logs of nightly runs: check trends, source freshness, alerts by owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.sources.sinks import publish_table
from tidemark.sources.tables import read_table

CHECK = ["project_id", "table_name", "column_name", "check_name"]


def check_result_trends(results: DataFrame) -> DataFrame:
    """Failures of each check per run, beside those of its last run that counted any.

    A check that ran again within a run counts with its latest result.
    """
    latest = F.max(F.struct("detected_at", "result_id", "failures"))
    results = results.groupBy(*CHECK, "run_id").agg(latest.alias("r")).select(
        *CHECK, "run_id", "r.detected_at", "r.failures")
    earlier = (Window.partitionBy(*CHECK).orderBy("detected_at", "run_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    change = F.col("failures") - F.col("previous_failures")
    return (results.withColumn("previous_failures",
                               F.last("failures", ignorenulls=True).over(earlier))
            .withColumn("change", change)
            .withColumn("got_worse", F.coalesce(F.col("change") > 0, F.lit(False))))


def run_check_result_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_result_trends(read_table(spark, tables_dir, "check_history"))


def source_freshness_history(runs: DataFrame, loads: DataFrame, warn_after: int = 12,
                             error_after: int = 24) -> DataFrame:
    """Age of each source's last successful load at the start of each run.

    Loads and runs of a source stand in one sequence by time, so one pass finds
    the last load before every run.  ``warn_after`` and ``error_after`` are hours.
    """
    started = runs.groupBy("project_id", "run_id").agg(F.min("started_at").alias("run_at"))
    sources = loads.select("project_id", "table_name").distinct()
    points = started.join(sources, "project_id").select(
        "project_id", "table_name", "run_id", "run_at", F.col("run_at").alias("at"),
        F.lit(1).alias("is_run"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    good = loads.filter((F.lower("status") == "success") & F.col("loaded_at").isNotNull())
    events = points.unionByName(good.select(
        "project_id", "table_name", "loaded_at", F.col("loaded_at").alias("at"),
        F.lit(0).alias("is_run")), allowMissingColumns=True)
    before = (Window.partitionBy("project_id", "table_name").orderBy("at", "is_run")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), F.col("run_at"))
    status = (F.when(F.col("age_seconds").isNull() | (F.col("age_seconds") > error_after * 3600),
                     "error")
              .when(F.col("age_seconds") > warn_after * 3600, "warn").otherwise("pass"))
    return (events.withColumn("max_loaded_at", F.last("loaded_at", ignorenulls=True).over(before))
            .filter("is_run = 1").withColumn("age_seconds", age).withColumn("status", status)
            .select("project_id", "run_id", "table_name", "run_at", "max_loaded_at",
                    "age_seconds", "status"))


def run_order_source_freshness_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    ages = source_freshness_history(read_table(spark, tables_dir, "run_log"),
                                    read_table(spark, tables_dir, "source_loads"))
    return publish_table(ages, "source_freshness_history")


def _owners() -> Column:
    """Distinct trimmed lower-case owners; one null when there are none."""
    clean = F.array_distinct(F.filter(
        F.transform("owners", lambda o: F.trim(F.lower(o))), lambda o: o != ""))
    return F.when(F.size(clean) > 0, clean).otherwise(F.array(F.lit(None).cast("string")))


def owner_alerts(checks: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per failed check or model run and owner, with its tags."""
    def feed(rows: DataFrame, kind: str, key: str, good: str, subject: str, at: str) -> DataFrame:
        bad = rows.dropDuplicates([key]).filter(~F.lower("status").isin(good, "skipped"))
        return bad.select(F.lit(kind).alias("alert_kind"), F.col(key).alias("alert_id"),
                          F.explode(_owners()).alias("owner"), "run_id",
                          F.col(subject).alias("subject"), F.lower("status").alias("status"),
                          F.col(at).alias("detected_at"), "tags")

    return feed(checks, "test", "result_id", "pass", "table_name", "detected_at").unionByName(
        feed(runs, "model", "model_run_id", "success", "model_name", "started_at"))


def run_owner_alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_alerts(read_table(spark, tables_dir, "check_history"),
                        read_table(spark, tables_dir, "run_log"))


def run_model_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model run with its rank by recency, each day's first and last run marked,
    and the model's current owners and tags."""
    log = read_table(spark, tables_dir, "run_log").dropDuplicates(["model_run_id"])
    log = log.withColumn("model_id", F.concat_ws(".", "project_id", "model_name"))
    models = log.groupBy("model_id").agg(F.max_by(
        F.struct("owners", "tags"), F.struct("started_at", "model_run_id")).alias("m"))
    runs = log.select("model_id", F.col("model_run_id").alias("run_id"), F.lower("status")
                      .alias("status"), "started_at", "ended_at")
    return history.model_run_results(runs, models.select("model_id", "m.owners", "m.tags"))


def run_job_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, steps and duration in seconds of every nightly run of a project."""
    log = read_table(spark, tables_dir, "run_log").dropDuplicates(["model_run_id"])
    job = F.concat_ws("-", "project_id", "run_id").alias("job_run_id")
    return history.job_run_results(log.select(job, "started_at",
                                              F.col("ended_at").alias("finished_at")))


# Reference SQL (DuckDB dialect).
JOB_RUN_RESULTS_SQL = """
SELECT project_id || '-' || run_id, MIN(started_at), MAX(ended_at), COUNT(*),
       (epoch_us(MAX(ended_at)) - epoch_us(MIN(started_at))) / 1e6
FROM (SELECT DISTINCT ON (model_run_id) * FROM run_log) GROUP BY 1"""

MODEL_RUN_RESULTS_SQL = """
WITH r AS (SELECT DISTINCT ON (model_run_id) *, project_id || '.' || model_name AS model_id
           FROM run_log),
m AS (SELECT * FROM r QUALIFY row_number() OVER (
        PARTITION BY model_id ORDER BY started_at DESC NULLS LAST, model_run_id DESC) = 1)
SELECT r.model_id, r.model_run_id, lower(r.status), r.started_at, r.ended_at, m.owners, m.tags,
       row_number() OVER (PARTITION BY r.model_id
                          ORDER BY r.started_at DESC NULLS LAST, r.model_run_id DESC),
       r.model_run_id = first_value(r.model_run_id) OVER d,
       r.model_run_id = last_value(r.model_run_id) OVER d
FROM r JOIN m USING (model_id)
WINDOW d AS (PARTITION BY r.model_id, CAST(r.started_at AS DATE)
             ORDER BY r.started_at NULLS FIRST, r.model_run_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

CHECK_RESULT_TRENDS_SQL = """
WITH r AS (SELECT * FROM check_history QUALIFY row_number() OVER (
             PARTITION BY project_id, table_name, column_name, check_name, run_id
             ORDER BY detected_at DESC, result_id DESC) = 1),
p AS (SELECT project_id, table_name, column_name, check_name, run_id, detected_at, failures,
        last_value(failures IGNORE NULLS) OVER (
          PARTITION BY project_id, table_name, column_name, check_name
          ORDER BY detected_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM r)
SELECT *, failures - prev, COALESCE(failures > prev, FALSE) FROM p"""

ORDER_SOURCE_FRESHNESS_HISTORY_SQL = """
WITH runs AS (SELECT project_id, run_id, MIN(started_at) AS run_at FROM run_log GROUP BY 1, 2),
s AS (SELECT DISTINCT project_id, table_name FROM source_loads),
a AS (SELECT runs.project_id, run_id, s.table_name, run_at,
        (SELECT MAX(loaded_at) FROM source_loads l
         WHERE l.project_id = runs.project_id AND l.table_name = s.table_name
           AND lower(l.status) = 'success' AND l.loaded_at <= run_at) AS loaded
      FROM runs JOIN s ON s.project_id = runs.project_id),
b AS (SELECT *, (epoch_us(run_at) - epoch_us(loaded)) // 1000000 AS age FROM a)
SELECT *, CASE WHEN age IS NULL OR age > 86400 THEN 'error' WHEN age > 43200 THEN 'warn'
               ELSE 'pass' END FROM b"""

OWNER_ALERT_FEED_SQL = """
WITH a AS (
  SELECT DISTINCT ON (result_id) 'test' AS kind, result_id AS id, owners, run_id,
         table_name AS subject, lower(status) AS status, detected_at, tags FROM check_history
  UNION ALL
  SELECT DISTINCT ON (model_run_id) 'model', model_run_id, owners, run_id, model_name,
         lower(status), started_at, tags FROM run_log),
bad AS (SELECT * FROM a WHERE status NOT IN ('pass', 'success', 'skipped')),
o AS (SELECT DISTINCT kind, id, trim(lower(owner)) AS owner
      FROM (SELECT kind, id, unnest(owners) AS owner FROM bad) WHERE trim(owner) <> '')
SELECT kind, id, owner, run_id, subject, status, detected_at, tags
FROM bad LEFT JOIN o USING (kind, id)"""

ORACLE_CASES = [
    ("model_run_results", run_model_run_results, MODEL_RUN_RESULTS_SQL),
    ("job_run_results", run_job_run_results, JOB_RUN_RESULTS_SQL),
    ("check_result_trends", run_check_result_trends, CHECK_RESULT_TRENDS_SQL),
    ("order_source_freshness_history", run_order_source_freshness_history,
     ORDER_SOURCE_FRESHNESS_HISTORY_SQL),
    ("owner_alert_feed", run_owner_alert_feed, OWNER_ALERT_FEED_SQL),
]
