"""Routing a complaint to a product group based on its narrative.

Uses Naive Bayes on the hashed words of the full narrative, which trains in a single aggregation.
Each word counts once per narrative, so that long, repetitive narratives do not outweigh short ones.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date
from starmart.functions.text import trim_to_null
from starmart.models.products import with_product_group
from starmart.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}]++"


def build_narrative_examples(
    records: DataFrame, product_groups: DataFrame
) -> DataFrame:
    """Return the dated export records that have a narrative, with ``words`` and product group.

    The result is materialized, since parsing the exports costs more than training and prediction
    combined.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("narrative"), F.lit(_WORD_PATTERN), 0)
    )
    examples = records.dropna(
        subset=["complaint_id", "date_received", "narrative"]
    ).select(
        "file_id",
        "complaint_id",
        utc_date("date_received").alias("received_date"),
        trim_to_null("product").alias("product"),
        words.alias("words"),
    )
    labelled = with_product_group(examples, product_groups).drop(
        "product", "display_order"
    )
    return materialize(labelled, "narratives")


def fit_routing_model(
    examples: DataFrame, path: str, num_features: int = 2**16
) -> bool:
    """Train on the examples that have a product group, and save the model to a new ``path``.

    Returns False without saving if there are no labelled examples.
    """
    training_df = examples.filter("product_group IS NOT NULL")
    labels = sorted(
        row[0] for row in training_df.select("product_group").distinct().collect()
    )
    if not labels:
        return False
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="product_group", outputCol="label"
    )
    stages = [
        HashingTF(numFeatures=num_features, inputCol="words", outputCol="features"),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted_group", labels=labels
        ),
    ]
    Pipeline(stages=stages).fit(indexer.transform(training_df)).save(path)
    return True


def predict_product_group(examples: DataFrame, path: str | None) -> DataFrame:
    """Return each example's ``predicted_group`` from the saved model, or null without a model."""
    if path is None:
        predictions = examples.withColumn("predicted_group", F.lit(None).cast("string"))
    else:
        predictions = PipelineModel.load(path).transform(examples)
    return predictions.select(
        "file_id", "complaint_id", "product_group", "predicted_group"
    )
