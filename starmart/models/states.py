"""The jurisdictions that complaints are mapped to."""

from pyspark.sql import Column, DataFrame

from starmart.functions.measures import rounded_ratio
from starmart.sources.tables import JURISDICTIONS


def dim_state(jurisdictions: DataFrame) -> DataFrame:
    """Return all jurisdictions, with or without complaints, flagging those with null population."""
    return jurisdictions.selectExpr(
        *JURISDICTIONS.columns, "population IS NULL AS is_unpopulated"
    )


def with_unknown_state_flag(df: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add ``unknown_state``: true where ``state_code`` is non-null but matches no jurisdiction."""
    known_states = jurisdictions.selectExpr("state_code", "true AS is_listed")
    return (
        df.join(known_states, "state_code", "left")
        .selectExpr(
            "*", "state_code IS NOT NULL AND is_listed IS NULL AS unknown_state"
        )
        .drop("is_listed")
    )


def complaints_per_100k() -> Column:
    """Return complaints per 100,000 residents, to two decimals; null if there is no population."""
    return rounded_ratio("complaint_count", "population", per=100_000, digits=2)
