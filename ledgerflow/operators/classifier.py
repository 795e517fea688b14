"""A fully-funded classifier trained on the loan feature mart with Spark ML.

Loans posted before a cut-off train the model; later loans are scored.  The
feature mart's amount columns define the label (funded >= requested), so the
model mostly learns that rule; the mart publishes those columns as features
on purpose, and this classifier documents how far they carry.

The pipeline (imputation of undefined ratios, vector assembly and a decision
tree) trains on executors, is saved as a Spark ML pipeline, and is reloaded
for scoring, so scoring never retrains.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import ts_literal
from ledgerflow.operators.models import COUNTRY_FLAGS, SECTOR_FLAGS

NUMERIC_FEATURES = [
    "loan_amount", "funded_amount", "amount_remaining", "funding_percentage", "funding_ratio", "log_loan_amount",
    "log_funded_amount", *SECTOR_FLAGS, *COUNTRY_FLAGS, "posted_month", "posted_day_of_week", "days_since_posted",
]
LABEL = "target_is_fully_funded"
# Stands in for ratios that are undefined (a zero loan) or logs of non-positive values.
UNDEFINED = -1.0


def model_input(features: DataFrame) -> DataFrame:
    """Numeric features as doubles, undefined values replaced by a sentinel the tree can split on."""
    return features.select(
        "loan_id",
        "posted_date",
        F.col(LABEL).cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(UNDEFINED)).alias(c) for c in NUMERIC_FEATURES],
    )


def split_by_posting(features: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    before = F.col("posted_date") < ts_literal(cutoff)
    return features.filter(before), features.filter(~before)


def train(training: DataFrame, seed: int = 7, max_depth: int = 5) -> PipelineModel:
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="features", handleInvalid="keep")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, tree]).fit(model_input(training))


def score(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Probability of being fully funded and the 0/1 prediction at 0.5."""
    scored = model.transform(model_input(loans))
    p = vector_to_array("probability")[1]
    return scored.select(
        "loan_id", F.when(p >= 0.5, 1).otherwise(0).alias("predicted"), p.alias("probability")
    )
