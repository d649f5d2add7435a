"""Fraud classifier trained on the transaction, customer and terminal features.

The feature table is stored first, so that training and scoring read it instead of
recomputing the windowed features.  Gradient-boosted trees are trained on all executors
(``operators.boosting``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.boosting import BoostedTrees, train_boosted_trees
from tidemark.plans.features import CUSTOMER_FEATURES, TERMINAL_FEATURES, fraud_feature_table
from tidemark.session import checkpoint_root, new_run_id, warehouse_root
from tidemark.sources.tables import read_table

TRAIN_BEFORE = _dt.datetime(2024, 8, 25)
SCORE_FROM = _dt.datetime(2024, 9, 1)
BASE_FEATURES = ["tx_amount_value", "tx_during_weekend", "tx_during_night",
                 "amount_to_avg_1", "amount_to_avg_7", "amount_to_avg_30"]


def model_inputs(features: DataFrame) -> DataFrame:
    """Numeric model inputs: raw features (NULL as 0) plus amount-to-habit ratios."""
    amount = F.col("tx_amount").cast("double")
    cols = [F.coalesce(amount, F.lit(0.0)).alias("tx_amount_value")]
    cols += [F.coalesce(F.try_divide(amount, F.col(f"cust_avg_amount_{n}")), F.lit(0.0))
             .alias(f"amount_to_avg_{n}") for n in (1, 7, 30)]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
             for c in ["tx_during_weekend", "tx_during_night", *CUSTOMER_FEATURES,
                       *TERMINAL_FEATURES]]
    return features.select("transaction_id", "tx_datetime", "tx_fraud", *cols)


FEATURES = BASE_FEATURES + CUSTOMER_FEATURES + TERMINAL_FEATURES


def train(rows: DataFrame, seed: int = 7) -> BoostedTrees:
    return train_boosted_trees(rows, FEATURES, "tx_fraud", rounds=60, depth=5, step=0.1,
                               share=0.8, seed=seed)


def score(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    return model.score(rows, "fraud_score")


def area_under_roc(scored: DataFrame, label: str = "tx_fraud") -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.withColumn("label", F.col(label).cast("double")))


def run_fraud_classifier(spark: SparkSession, tables_dir: str,
                         train_before: _dt.datetime = TRAIN_BEFORE,
                         score_from: _dt.datetime = SCORE_FROM) -> DataFrame:
    """Train on labelled transactions before ``train_before``, keep the model,
    and score one row per transaction id from ``score_from`` on."""
    run_id = new_run_id()
    # Training and scoring read the windowed features from the shared checkpoint folder.
    # Parquet takes a fraction of a checkpoint's space and time.
    path = f"{checkpoint_root(spark).rstrip('/')}/fraud-model-inputs-{run_id}"
    inputs = model_inputs(fraud_feature_table(read_table(spark, tables_dir, "card_transactions")))
    cut = ntz(train_before)
    used = (F.col("tx_datetime") < cut) | (F.col("tx_datetime") >= ntz(score_from))
    inputs.filter(used).write.parquet(path)
    table = spark.read.schema(inputs.schema).parquet(path)
    model = train(table.filter((F.col("tx_datetime") < cut) & F.col("tx_fraud").isNotNull()))
    model.save(spark, f"{warehouse_root(spark)}/models/fraud_classifier/{run_id}")
    later = (table.filter(F.col("tx_datetime") >= ntz(score_from))
             .dropDuplicates(["transaction_id"]))
    return score(model, later).select("transaction_id", "fraud_score")


def alert_queues(scored: DataFrame, transactions: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Transactions scored above ``min_score``, numbered per terminal and day from the
    most suspicious on."""
    details = transactions.dropDuplicates(["transaction_id"]).select(
        "transaction_id", "terminal_id", F.to_date("tx_datetime").alias("tx_date"), "tx_amount")
    queue = Window.partitionBy("terminal_id", "tx_date").orderBy(
        F.col("fraud_score").desc(), "transaction_id")
    return scored.filter(F.col("fraud_score") > min_score).join(details, "transaction_id").select(
        "terminal_id", "tx_date", F.row_number().over(queue).alias("queue_position"),
        "transaction_id", "tx_amount", "fraud_score")


def run_fraud_alerts(spark: SparkSession, tables_dir: str, min_score: float = 0.5) -> DataFrame:
    scored_days = read_table(spark, tables_dir, "card_transactions").filter(
        F.col("tx_datetime") >= ntz(SCORE_FROM))
    return alert_queues(run_fraud_classifier(spark, tables_dir), scored_days, min_score)
