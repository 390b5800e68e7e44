"""Split the fact table into valid rows and quarantined rows that fail a data quality check."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count
from starmart.models.states import with_unknown_state_flag
from starmart.sources.scratch import materialize
from starmart.sources.tables import FCT_COMPLAINTS, Table
from starmart.sources.warehouse import Warehouse

PASSING_FACTS = Table(
    "fct_complaints_passing", FCT_COMPLAINTS.columns, month_of="received_date"
)
QUARANTINED_FACTS = Table(
    "fct_complaints_quarantine", {**FCT_COMPLAINTS.columns, "reasons": "string"}
)


def quarantine_facts(
    fact_df: DataFrame, states_df: DataFrame, warehouse: Warehouse, today: date
) -> None:
    """Overwrite the passing and quarantine tables.

    Each fact row goes to exactly one of them, and quarantined rows list all their failure reasons.
    """
    checked_df = _with_failure_reasons(fact_df, states_df, today)
    warehouse.replace_all(
        {
            PASSING_FACTS: checked_df.filter("reasons = ''"),
            QUARANTINED_FACTS: checked_df.filter("reasons != ''"),
        }
    )


def _with_failure_reasons(
    fact_df: DataFrame, states_df: DataFrame, today: date
) -> DataFrame:
    # Materialize the duplicate IDs so Spark knows their size and, when they are few, broadcasts
    # them instead of shuffling the fact table.
    id_counts_df = fact_df.groupBy("complaint_id").agg(row_count("copies"))
    duplicate_ids_df = materialize(id_counts_df.filter("copies > 1"), "repeated-ids")
    failure_conditions = {
        "repeated_id": "copies IS NOT NULL",
        "future_date": f"received_date > DATE '{today}'",
        "no_company": "company_key IS NULL",
        "no_product": "product_key IS NULL",
        "unknown_state": "unknown_state",
        "no_channel": "submission_channel IS NULL",
        "no_timely_flag": "is_timely IS NULL",
        "no_relief_flag": "got_relief IS NULL",
    }
    reasons = (
        F.expr(f"if({condition}, '{reason}', NULL)")
        for reason, condition in failure_conditions.items()
    )
    return (
        with_unknown_state_flag(fact_df, states_df)
        .join(duplicate_ids_df, "complaint_id", "left")
        .withColumn("reasons", F.concat_ws(",", *reasons))
    )
