"""Dispute propensity: which stored clearing records cardholders charge back, learned from their fields.

Training uses the earlier delivery days and only chargebacks that had arrived by their end, as a real
forecast would; scoring covers every row, so the later days are held out.
Feature encoding and logistic regression are Spark ML estimators fitted on the cluster
(distributed aggregation), never on one machine.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.plans.analytics import disputed_records
from clearwing.plans.clearing import load_clearing_rows
from clearwing.plans.disputes import chargeback_rows
from clearwing.session import scratch_path
from clearwing.sources.tables import Tables

CATEGORICAL = ["mchnt_type", "pos_entry_mode_code", "pos_cond_code", "message_type", "tran_code", "institution",
               "resp_code"]
TRAIN_SHARE = 0.7


def labelled_clearing(t: Tables) -> DataFrame:
    """Features of stored clearing rows, and ``disputed_on``: the day of the first chargeback about the row, or null."""
    clearing = load_clearing_rows(t)
    found = disputed_records(chargeback_rows(t), clearing, ["day", "id"], []).filter("record is not null")
    first = found.groupBy("record").agg(F.min("day").alias("disputed_on")).select("record.*", "disputed_on")
    # Encoders name features after category values, so blank values get an explicit name.
    named = [F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit("(blank)")).otherwise(F.col(c)).alias(c) for c in CATEGORICAL]
    amount = F.col("amt_trans").cast("double")
    rows = clearing.select("day", "id", *named, F.log1p(F.abs(amount)).alias("log_amount"), (amount < 0).cast("double").alias("negative"))
    return rows.join(first, ["day", "id"], "left")


def split_day(rows: DataFrame, share: float = TRAIN_SHARE) -> str:
    """The first held-out delivery day: days are a short list of partition names."""
    days = sorted(r[0] for r in rows.select("day").distinct().collect())
    return days[min(len(days) - 1, max(1, int(len(days) * share)))]


def fit_and_score(rows: DataFrame, first_holdout_day: str) -> DataFrame:
    """Fit on days before ``first_holdout_day``; score every row with its dispute probability."""
    known = F.coalesce(F.col("disputed_on") < first_holdout_day, F.lit(False)).cast("double")
    train = rows.filter(F.col("day") < first_holdout_day).withColumn("disputed", known)
    staged, train_staged = rows, train
    encoded_cols = []
    for c in CATEGORICAL:
        indexer = StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep").fit(train_staged)
        staged, train_staged = indexer.transform(staged), indexer.transform(train_staged)
        encoded_cols.append(f"{c}_ix")
    encoder = OneHotEncoder(inputCols=encoded_cols, outputCols=[f"{c}_oh" for c in encoded_cols],
                            handleInvalid="keep").fit(train_staged)
    staged, train_staged = encoder.transform(staged), encoder.transform(train_staged)
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in encoded_cols] + ["log_amount", "negative"],
                                outputCol="features")
    staged, train_staged = assembler.transform(staged), assembler.transform(train_staged)
    model = LogisticRegression(featuresCol="features", labelCol="disputed", regParam=0.01, maxIter=50).fit(train_staged)
    scored = model.transform(staged)
    return scored.select(
        "day", "id",
        F.when(F.col("day") < first_holdout_day, F.lit("train")).otherwise(F.lit("holdout")).alias("split"),
        F.col("disputed_on").isNotNull().alias("disputed"),
        vector_to_array("probability")[1].alias("score"),
    )


def dispute_propensity(t: Tables) -> DataFrame:
    # Written once: the encoders and the fit read these few columns many times.
    rows, path = labelled_clearing(t), scratch_path(t.spark, "dispute-features")
    rows.write.parquet(path)
    rows = t.spark.read.schema(rows.schema).parquet(path)
    return fit_and_score(rows, split_day(rows))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on held-out rows."""
    held = scored.filter(F.col("split") == "holdout").select(
        F.col("disputed").cast("double").alias("label"), F.col("score").alias("rawPrediction"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)
