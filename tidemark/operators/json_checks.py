"""JSON columns: schema validation, structure inference and user checks.

Validation compiles a JSON Schema into one Spark expression over the parsed
VARIANT value, so it runs inside the scan's code-generated stage.  Structure
inference walks each document in an Arrow-batched Python function (nested
paths have no fixed depth) and lets Spark count the (path, type) pairs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED_KEYWORDS = {"type", "properties", "required", "items", "enum", "minimum", "maximum",
                      "minLength", "maxLength", "pattern", "additionalProperties", "$schema",
                      "title", "description"}


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def _is_type(v: Column, json_type: str | list) -> Column:
    if isinstance(json_type, list):
        out = F.lit(False)
        for t in json_type:
            out = out | _is_type(v, t)
        return out
    s = F.schema_of_variant(v)
    checks = {
        "object": s.startswith("OBJECT"),
        "array": s.startswith("ARRAY"),
        "string": s == "STRING",
        "boolean": s == "BOOLEAN",
        "null": s == "VOID",
        "integer": (s == "BIGINT") | s.rlike(r"^DECIMAL\(\d+,0\)$"),
        "number": (s == "BIGINT") | (s == "DOUBLE") | (s == "FLOAT") | s.startswith("DECIMAL"),
    }
    return checks[json_type]


def schema_expression(v: Column, schema: dict) -> Column:
    """Boolean expression: the VARIANT ``v`` satisfies ``schema``."""
    unknown = set(schema) - SUPPORTED_KEYWORDS
    if unknown:
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unknown)}")
    ok = F.lit(True)
    if "type" in schema:
        ok = ok & _is_type(v, schema["type"])
    if "enum" in schema:
        as_text = F.to_json(v)
        ok = ok & as_text.isin([json.dumps(x) for x in schema["enum"]])
    if "minimum" in schema:
        ok = ok & (F.try_variant_get(v, "$", "double") >= schema["minimum"])
    if "maximum" in schema:
        ok = ok & (F.try_variant_get(v, "$", "double") <= schema["maximum"])
    text = F.try_variant_get(v, "$", "string")
    if "minLength" in schema:
        ok = ok & (F.char_length(text) >= schema["minLength"])
    if "maxLength" in schema:
        ok = ok & (F.char_length(text) <= schema["maxLength"])
    if "pattern" in schema:
        ok = ok & text.rlike(schema["pattern"])
    if "required" in schema or "properties" in schema:
        is_obj = _is_type(v, "object")
        inner = F.lit(True)
        for key in schema.get("required", []):
            inner = inner & F.variant_get(v, _path(key), "variant").isNotNull()
        for key, sub in schema.get("properties", {}).items():
            child = F.variant_get(v, _path(key), "variant")
            inner = inner & (child.isNull() | schema_expression(child, sub))
        ok = ok & (~is_obj | inner)
    if "items" in schema:
        items = F.try_variant_get(v, "$", "array<variant>")
        sub = schema["items"]
        ok = ok & (items.isNull() | F.forall(items, lambda e: schema_expression(e, sub)))
    return F.coalesce(ok, F.lit(False))


def json_schema_violations(df: DataFrame, column: str, schema: dict, where=None) -> DataFrame:
    """Rows whose JSON text is malformed (``invalid_json``) or breaks ``schema``
    (``schema_violation``); NULL values pass.  Adds ``problem``."""
    if where is not None:
        df = df.filter(F.expr(where) if isinstance(where, str) else where)
    parsed = F.try_parse_json(F.col(column))
    problem = (F.when(F.col(column).isNull(), F.lit(None))
               .when(parsed.isNull(), F.lit("invalid_json"))
               .when(~schema_expression(parsed, schema), F.lit("schema_violation")))
    return df.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def infer_json_schema(df: DataFrame, column: str, mode: str = "skip") -> DataFrame:
    """Merged structure of a JSON text column: (path, json_type, documents).

    NULL and empty values are skipped; malformed values are ignored in
    ``skip`` mode, while ``strict`` mode returns no rows if any exists.
    """
    def json_type(value) -> str:
        if value is None:
            return "null"
        if isinstance(value, bool):
            return "boolean"
        if isinstance(value, int):
            return "integer"
        if isinstance(value, float):
            return "number"
        if isinstance(value, str):
            return "string"
        return "array" if isinstance(value, list) else "object"

    def walk(value, path: str, out: set) -> None:
        out.add((path, json_type(value)))
        if isinstance(value, dict):
            for k, v in value.items():
                walk(v, f"{path}.{k}", out)
        elif isinstance(value, list):
            for v in value:
                walk(v, f"{path}[*]", out)

    def paths_of_documents(batches: Iterator) -> Iterator:
        # Defined inside the job so Spark ships it by value to the Python workers.
        import json as _json

        import pandas as pd
        for batch in batches:
            paths, types, bad = [], [], []
            for text in batch["doc"]:
                if text is None or not str(text).strip():
                    continue
                try:
                    doc = _json.loads(text)
                except ValueError:
                    paths.append(None)
                    types.append(None)
                    bad.append(True)
                    continue
                found: set = set()
                walk(doc, "$", found)
                for p, t in sorted(found):
                    paths.append(p)
                    types.append(t)
                    bad.append(False)
            yield pd.DataFrame({"path": paths, "json_type": types, "malformed": bad})

    walked = df.select(F.col(column).cast("string").alias("doc")).mapInPandas(
        paths_of_documents, "path string, json_type string, malformed boolean")
    counts = (walked.filter(~F.col("malformed")).groupBy("path", "json_type")
              .agg(F.count(F.lit(1)).alias("documents")))
    if mode == "strict":
        malformed = walked.select(F.count_if("malformed")).scalar()
        counts = counts.filter(malformed == 0)
    elif mode != "skip":
        raise ValueError(f"unknown mode {mode!r}")
    return counts


def python_check(df: DataFrame, fn: Callable[[DataFrame], object], check_name: str,
                 where=None) -> DataFrame:
    """Run a user function over a table and turn its result into one result row.

    A DataFrame result counts its rows as failures, an integer is the failure
    count, and a boolean means pass (True) or one failure (False).
    """
    if where is not None:
        df = df.filter(F.expr(where) if isinstance(where, str) else where)
    result = fn(df)
    spark = df.sparkSession
    if isinstance(result, DataFrame):
        failures = result.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    elif isinstance(result, bool):
        failures = spark.range(1).select(F.lit(0 if result else 1).cast("bigint")
                                         .alias("failures"))
    elif isinstance(result, int):
        failures = spark.range(1).select(F.lit(result).cast("bigint").alias("failures"))
    else:
        raise TypeError(f"check returned {type(result).__name__}; expected DataFrame, int or bool")
    return failures.select(F.lit(check_name).alias("check_name"), "failures",
                           F.when(F.col("failures") > 0, "fail").otherwise("pass")
                           .alias("status"))
