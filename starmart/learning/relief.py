"""Predicting at intake whether a complaint will end in relief.

Uses logistic regression on hashed intake features. Feature hashing keeps the model size fixed
regardless of the number of companies, and needs no special handling for values unseen in training.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count
from starmart.operators.frames import create_literal_df, union_all
from starmart.sources.scratch import materialize

INTAKE_COLUMNS = (
    "company_name",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "tags",
    "state_code",
    "submission_channel",
)

# An open or unanswered complaint has no outcome yet; labelling it negative would bias the model.
_LABEL = (
    "if(response_bucket IN ('in_progress', 'no_response'), NULL, got_relief) AS label"
)


def fit_relief_model(
    facts: DataFrame, path: str, num_features: int = 2**16, prior_variance: float = 0.15
) -> LogisticRegressionModel:
    """Train on the closed complaints in ``facts`` and save the model to a new ``path``.

    ``prior_variance`` controls how far one intake value is expected to shift the log odds. It
    regularizes rare companies, with less effect as their complaints accumulate. Training runs
    until convergence.
    """
    observed_counts = (
        facts.selectExpr(*INTAKE_COLUMNS, _LABEL)
        .filter("label IS NOT NULL")
        .groupBy(*INTAKE_COLUMNS, "label")
        .agg(row_count("weight"))
    )
    # Add-one smoothing, which keeps the model defined when an outcome has never occurred.
    pseudo_counts = create_literal_df(
        facts.sparkSession, [(True, 1), (False, 1)], "label boolean, weight long"
    )
    examples = materialize(
        union_all([observed_counts, pseudo_counts]), "relief-examples"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (prior_variance * examples.agg(F.sum("weight")).first()[0]),
        standardization=False,
        maxIter=2**31 - 1,
    )
    examples = examples.withColumn("label", F.col("label").cast("double"))
    model = estimator.fit(_with_features(examples, num_features))
    model.save(path)
    return model


def score_relief(facts: DataFrame, path: str) -> DataFrame:
    """Return each complaint's relief probability from the saved model, with its label if known."""
    model = (
        LogisticRegressionModel.load(path).setRawPredictionCol("").setPredictionCol("")
    )
    intake = facts.selectExpr("complaint_id", "received_date", _LABEL, *INTAKE_COLUMNS)
    return model.transform(_with_features(intake, model.numFeatures)).select(
        "complaint_id",
        "received_date",
        "label",
        vector_to_array("probability")[1].alias("relief_probability"),
    )


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=list(INTAKE_COLUMNS), outputCol="features"
    )
    return hasher.transform(df)
