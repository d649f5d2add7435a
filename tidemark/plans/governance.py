"""Schema-drift, schema-contract, JSON and user-defined check jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history, json_checks
from tidemark.sources.tables import read_table

_FLAG = {"type": "string", "enum": ["Y", "N"]}
# Expected shape of the menu's health-metrics JSON document.
MENU_HEALTH_SCHEMA = {
    "type": "object",
    "required": ["menu_item_id", "menu_item_health_metrics"],
    "properties": {
        "menu_item_id": {"type": "integer"},
        "menu_item_health_metrics": {
            "type": "array",
            "items": {
                "type": "object",
                "required": ["ingredients", "is_dairy_free_flag", "is_gluten_free_flag",
                             "is_healthy_flag", "is_nut_free_flag"],
                "properties": {
                    "ingredients": {"type": "array", "items": {"type": "string"}},
                    "is_dairy_free_flag": _FLAG, "is_gluten_free_flag": _FLAG,
                    "is_healthy_flag": _FLAG, "is_nut_free_flag": _FLAG,
                },
            },
        },
    },
}


def run_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.schema_changes(read_table(spark, tables_dir, "column_snapshots"))


def run_schema_baseline_audit(spark: SparkSession, tables_dir: str,
                              fail_on_added: bool = True) -> DataFrame:
    return history.schema_baseline_audit(read_table(spark, tables_dir, "column_snapshots"),
                                         fail_on_added)


def run_schema_policy_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.schema_policy_violations(read_table(spark, tables_dir, "column_snapshots"))


def run_menu_health_json_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = json_checks.json_schema_violations(read_table(spark, tables_dir, "menu"),
                                             "menu_item_health_metrics_obj", MENU_HEALTH_SCHEMA)
    return bad.select("menu_id", "menu_item_id", "problem")


def run_infer_json_schema(spark: SparkSession, tables_dir: str, mode: str = "skip") -> DataFrame:
    return json_checks.infer_json_schema(read_table(spark, tables_dir, "menu"),
                                         "menu_item_health_metrics_obj", mode)


def price_mismatches(lines: DataFrame) -> DataFrame:
    """A user check: order lines whose price is not quantity x unit price."""
    return lines.filter(F.col("quantity").isNotNull()
                        & (F.col("price") != F.col("quantity") * F.col("unit_price")))


def run_custom_python_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the user-written price check over all order lines as a failure count."""
    return json_checks.python_check(read_table(spark, tables_dir, "order_detail"),
                                    price_mismatches, "order_line_price_matches_quantity")


# Reference SQL (DuckDB dialect) for the schema drift between consecutive snapshots.
SCHEMA_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT full_table_name, detected_at, lower(column_name) AS column_name,
                  data_type FROM column_snapshots),
t AS (SELECT DISTINCT full_table_name, detected_at FROM c),
p AS (SELECT full_table_name, detected_at,
             lag(detected_at) OVER (PARTITION BY full_table_name ORDER BY detected_at) AS prev
      FROM t),
pairs AS (SELECT * FROM p WHERE prev IS NOT NULL),
cur AS (SELECT c.* FROM c JOIN pairs USING (full_table_name, detected_at)),
old AS (SELECT pairs.full_table_name, pairs.detected_at, c.column_name, c.data_type
        FROM pairs JOIN c ON c.full_table_name = pairs.full_table_name
                         AND c.detected_at = pairs.prev),
j AS (SELECT COALESCE(cur.full_table_name, old.full_table_name) AS full_table_name,
             COALESCE(cur.column_name, old.column_name) AS column_name,
             CASE WHEN old.column_name IS NULL THEN 'column_added'
                  WHEN cur.column_name IS NULL THEN 'column_removed'
                  WHEN old.data_type IS NOT NULL AND cur.data_type IS NOT NULL
                       AND old.data_type <> cur.data_type THEN 'type_changed' END
               AS change_type,
             old.data_type AS pre_data_type, cur.data_type AS post_data_type,
             COALESCE(cur.detected_at, old.detected_at) AS detected_at
      FROM cur FULL JOIN old ON cur.full_table_name = old.full_table_name
                            AND cur.detected_at = old.detected_at
                            AND cur.column_name = old.column_name)
SELECT * FROM j WHERE change_type IS NOT NULL"""

CUSTOM_PYTHON_CHECK_SQL = """
SELECT 'order_line_price_matches_quantity' AS check_name, n AS failures,
       CASE WHEN n > 0 THEN 'fail' ELSE 'pass' END AS status
FROM (SELECT COUNT(*) FILTER (WHERE quantity IS NOT NULL AND price <> quantity * unit_price) AS n
      FROM order_detail)"""

SCHEMA_POLICY_VIOLATIONS_SQL = """
WITH l AS (SELECT DISTINCT full_table_name AS t, lower(column_name) AS c, upper(data_type) AS d
           FROM column_snapshots s WHERE detected_at = (SELECT MAX(detected_at)
             FROM column_snapshots m WHERE m.full_table_name = s.full_table_name))
SELECT DISTINCT t, c, 'forbidden_column' FROM l
WHERE starts_with(c, 'legacy_') OR starts_with(c, 'batch_')
UNION ALL
SELECT DISTINCT t, c, 'type_not_allowed' FROM l
WHERE (ends_with(c, '_id') AND d <> 'NUMBER') OR (ends_with(c, '_ts') AND d <> 'TIMESTAMP_NTZ')
   OR (ends_with(c, '_date') AND d <> 'DATE')
   OR (ends_with(c, '_flag') AND d NOT IN ('NUMBER', 'BOOLEAN'))
UNION ALL
SELECT t, NULL, 'column_count' FROM l GROUP BY t HAVING COUNT(DISTINCT c) NOT BETWEEN 6 AND 12"""

ORACLE_CASES = [("schema_policy_violations", run_schema_policy_violations,
                 SCHEMA_POLICY_VIOLATIONS_SQL),
                ("schema_changes", run_schema_changes, SCHEMA_CHANGES_SQL),
                ("custom_python_check", run_custom_python_check, CUSTOM_PYTHON_CHECK_SQL)]
