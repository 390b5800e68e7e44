"""Alerts for companies that receive more complaints in one week than in the prior four weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import month_range
from starmart.functions.measures import row_count, sum_columns
from starmart.models.companies import with_company_name
from starmart.operators.frames import union_all
from starmart.settings import DEFAULT_START_DATE
from starmart.sources.merge import BatchMerger
from starmart.sources.tables import Table, columns_of_type
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import start_job

WEEK_DAYS, PRIOR_DAYS = 7, 28

# A complaint affects alerts on its received date and for this many days afterward.
_LOOKBACK_DAYS = WEEK_DAYS + PRIOR_DAYS - 1

_BATCH_DAILY_COUNTS = Table(
    "company_daily_counts",
    {"company_name": "string", "day": "date", "complaint_count": "bigint"},
)
COMPANY_DAILY_COUNTS = Table(
    _BATCH_DAILY_COUNTS.name, _BATCH_DAILY_COUNTS.columns, month_of="day"
)
SURGE_ALERTS = Table(
    "surge_alerts",
    {
        "company_name": "string",
        "alert_date": "date",
        **columns_of_type("bigint", "week_count", "prior_count"),
    },
)


def monitor_surges(
    staged_df: DataFrame,
    warehouse: Warehouse,
    overrides_df: DataFrame,
    start_date: date = DEFAULT_START_DATE,
    min_week_count: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that maintains the surge alerts table.

    Late-arriving complaints can insert, update or delete an alert. Daily company counts are
    partitioned by month. Each micro-batch updates only the partitions it has data for, and alerts
    are recomputed only for its companies, in the months affected by its complaints.
    """
    state = warehouse.area("state")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            with_company_name(
                batch_df.filter("company_name_raw IS NOT NULL"), overrides_df
            )
            .groupBy("company_name", F.col("received_date").alias("day"))
            .agg(row_count("complaint_count"))
        )
        incoming_df = warehouse.area("incoming").store(_BATCH_DAILY_COUNTS, counts_df)
        batch_dates = [
            row["day"] for row in incoming_df.select("day").distinct().collect()
        ]

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            by_company_day = existing_df.union(incoming_df).groupBy(
                "company_name", "day"
            )
            return by_company_day.agg(*sum_columns("complaint_count"))

        BatchMerger(state, COMPANY_DAILY_COUNTS).merge(
            batch_id, merge_counts, lambda _: _get_months_in_window(batch_dates, 0)
        )
        daily_counts_df = state.read(
            COMPANY_DAILY_COUNTS,
            months=_get_months_in_window(batch_dates, _LOOKBACK_DAYS),
        )

        def merge_alerts(existing_df: DataFrame) -> DataFrame:
            return _recompute_alerts(
                existing_df, incoming_df, daily_counts_df, start_date, min_week_count
            )

        BatchMerger(warehouse, SURGE_ALERTS).merge(batch_id, merge_alerts)

    complaints_df = staged_df.select("company_name_raw", "received_date")
    return start_job(
        complaints_df, warehouse, SURGE_ALERTS.name, process_batch, interval
    )


def surge_alerts(days: DataFrame, start_date: date, min_week_count: int) -> DataFrame:
    """Compute surge alerts from one ``complaint_count`` per company and ``day``.

    Dates with less than five full weeks of history since ``start_date`` produce no alerts.
    """
    company_window = Window.partitionBy("company_name").orderBy("day_number")
    complaint_sum = F.sum("complaint_count")
    return (
        days.withColumn("day_number", F.unix_date("day"))
        .select(
            "*",
            F.col("day").alias("alert_date"),
            complaint_sum.over(company_window.rangeBetween(1 - WEEK_DAYS, 0)).alias(
                "week_count"
            ),
            complaint_sum.over(company_window.rangeBetween(-_LOOKBACK_DAYS, 0)).alias(
                "reach_count"
            ),
        )
        .withColumn("prior_count", F.expr("reach_count - week_count"))
        .filter(f"week_count >= {min_week_count} AND week_count > prior_count")
        .filter(F.col("alert_date") >= start_date + timedelta(days=_LOOKBACK_DAYS))
    )


def _recompute_alerts(
    alerts_df: DataFrame,
    incoming_df: DataFrame,
    days: DataFrame,
    start_date: date,
    min_week_count: int,
) -> DataFrame:
    """Return all alerts, recomputing those for the companies and dates ``incoming_df`` affects.

    Companies and dates are joined separately. The set of (company, date) pairs is many times larger
    than the batch, which Spark's size estimate misses when it chooses what to broadcast.
    """
    companies_df = incoming_df.select("company_name").distinct()
    alert_dates_expr = f"explode(sequence(day, day + {_LOOKBACK_DAYS})) AS alert_date"
    dates_df = (
        incoming_df.select("day").distinct().selectExpr(alert_dates_expr).distinct()
    )
    recomputed_df = surge_alerts(
        days.join(companies_df, "company_name", "semi"), start_date, min_week_count
    )
    return union_all(
        [
            alerts_df.join(companies_df, "company_name", "anti"),
            alerts_df.join(companies_df, "company_name", "semi").join(
                dates_df, "alert_date", "anti"
            ),
            recomputed_df.select(*SURGE_ALERTS.columns).join(
                dates_df, "alert_date", "semi"
            ),
        ]
    )


def _get_months_in_window(days: list[date], padding_days: int) -> set[date]:
    padding = timedelta(days=padding_days)
    month_ranges = (
        month_range(day - padding, min(day, date.max - padding) + padding)
        for day in days
    )
    return set().union(*month_ranges)
