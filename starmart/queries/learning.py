"""Machine learning jobs. Predictive models train on earlier complaints and score later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.learning import (
    forecast,
    relief,
    routing,
    segments,
    smoothing,
    suggestions,
    themes,
)
from starmart.operators.frames import repartition_if_small
from starmart.queries.common import TODAY, load_star
from starmart.sources.exports import good_records
from starmart.sources.inputs import DataFolder
from starmart.sources.scratch import scratch_folder

CURRENT_YEAR_START = date(TODAY.year, 1, 1)
FORECAST_START = date(2026, 2, 1)


def smoothed_relief_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's trailing 365-day relief rate, shrunk toward the market rate."""
    return smoothing.smoothed_relief_rates(
        load_star(spark, data_dir).scorecard_period.company_facts
    )


def relief_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on prior years, then predict this year's relief probabilities."""
    star = load_star(spark, data_dir)
    model_path = scratch_folder(spark, "relief-model")
    relief.fit_relief_model(
        star.company_facts.filter(F.col("received_date") < CURRENT_YEAR_START),
        model_path,
    )
    return relief.score_relief(star.since(CURRENT_YEAR_START).company_facts, model_path)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of volume per product group; the first six already have actuals."""
    return forecast.forecast_volume(
        load_star(spark, data_dir).group_facts, FORECAST_START, TODAY
    )


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scorecard companies into four segments by timely response and relief rates."""
    return segments.company_segments(load_star(spark, data_dir).company_scorecard)


def product_group_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a dashboard group for each unmapped product based on its complaint issues."""
    star = load_star(spark, data_dir)
    return suggestions.suggest_product_groups(
        star.stage_complaints, star.inputs.product_groups
    )


def narrative_product_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on prior years, then classify this year's narratives by product group."""
    inputs = DataFolder(spark, data_dir)
    model_path = scratch_folder(spark, "routing-model")
    examples = routing.build_narrative_examples(
        good_records(inputs.export_files), inputs.product_groups
    )
    is_training = F.col("received_date") < CURRENT_YEAR_START
    was_fitted = routing.fit_routing_model(examples.filter(is_training), model_path)
    return routing.predict_product_group(
        examples.filter(~is_training), model_path if was_fitted else None
    )


def narrative_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring and trending narrative themes that the issue list does not capture."""
    return themes.narrative_themes(
        good_records(DataFolder(spark, data_dir).export_files), TODAY
    )


def emerging_story_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find themes in the deduplicated stored narratives and their trend over the last 90 days."""
    narratives = repartition_if_small(
        DataFolder(spark, data_dir).complaint_narratives.distinct()
    )
    records = narratives.withColumn("product", F.lit(None).cast("string"))
    return themes.narrative_themes(records, TODAY, recent_days=90).drop("top_product")
