"""Create a small sample of the full history for development."""

from pyspark.sql import DataFrame

from starmart.operators.sampling import sample_by_key
from starmart.sources.tables import STAGED_COLUMNS, Table
from starmart.sources.warehouse import Warehouse

DEV_SAMPLE = Table("dev_sample", STAGED_COLUMNS)


def store_dev_sample(
    staged_df: DataFrame, warehouse: Warehouse, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Store all staged rows for a deterministic sample of complaint IDs, and read them back.

    Unlike a short lookback window, this keeps complaints from every month. Rows with the same ID
    are sampled together, so the checks still detect duplicates.
    """
    return warehouse.store(
        DEV_SAMPLE, sample_by_key(staged_df, "complaint_id", fraction, seed)
    )
