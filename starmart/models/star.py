"""The full star schema as lazy DataFrames over the inputs, usable without materializing tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models import (
    calendar,
    companies,
    facts,
    products,
    reports,
    responses,
    states,
)
from starmart.models.staging import clean, staging_filter, stage_complaints
from starmart.operators.checks import Check, Derivation, run_checks
from starmart.settings import Settings
from starmart.sources.inputs import Inputs


@dataclass(frozen=True)
class Star:
    """The star schema, with each relation exposed as a property and planned on first access.

    ``name_counts`` optionally holds stored counts per raw company name, product and sub-product.
    If set, the company and product dimensions and the canonical names are built from it, which
    saves a scan for each.
    """

    inputs: Inputs
    settings: Settings
    first_date: date = date.min
    name_counts: DataFrame | None = None

    def relation(self, name: str) -> DataFrame:
        """Look up a model or input by name."""
        return getattr(self if hasattr(Star, name) else self.inputs, name)

    def since(self, start_date: date) -> "Star":
        """Return a copy for complaints received on or after a date. The filter is pushed down."""
        return replace(
            self, first_date=max(start_date, self.first_date), name_counts=None
        )

    def check(self, checks: Sequence[Check]) -> DataFrame:
        """Run data quality checks on the relations without materializing them."""
        return run_checks(self.relation, checks, self.staging_chain)

    @property
    def staging_start(self) -> date:
        """The inclusive lower bound on the received date."""
        return max(self.settings.staging_start, self.first_date)

    @property
    def staging_chain(self) -> list[Derivation]:
        """The lineage from raw to staging to response flags, so one scan can check all three."""

        def add_flags(staged: DataFrame, *_: str) -> DataFrame:
            return responses.with_response_flags(staged)

        return [
            Derivation(
                "stage_complaints",
                "raw_complaints",
                staging_filter(self.staging_start),
                clean,
            ),
            Derivation("response_flags", "stage_complaints", F.lit(True), add_flags),
        ]

    @cached_property
    def scorecard_period(self) -> "Star":
        """The star schema filtered to the company scorecard's reporting period."""
        return self.since(self.settings.scorecard_start)

    @cached_property
    def stage_complaints(self) -> DataFrame:
        """The cleaned complaints feed."""
        return stage_complaints(self.inputs.raw_complaints, self.staging_start)

    @cached_property
    def company_facts(self) -> DataFrame:
        """Staged rows with their response flags and ``company_name``."""
        flagged = responses.with_response_flags(self.stage_complaints)
        return companies.with_company_name(flagged, self.inputs.company_overrides)

    @cached_property
    def group_facts(self) -> DataFrame:
        """Staged rows with their response flags, ``product_group`` and ``display_order``."""
        flagged = responses.with_response_flags(self.stage_complaints)
        return products.with_product_group(flagged, self.inputs.product_groups)

    @cached_property
    def labelled_facts(self) -> DataFrame:
        """Staged rows with their response flags, company name and product group."""
        return products.with_product_group(
            self.company_facts, self.inputs.product_groups
        )

    @cached_property
    def response_flags(self) -> DataFrame:
        """The classification of each response."""
        return responses.response_flags(self.stage_complaints)

    @cached_property
    def canonical_company_names(self) -> DataFrame:
        """The mapping from raw company names to canonical display names."""
        return companies.canonical_company_names(
            self._names, self.inputs.company_overrides
        )

    @cached_property
    def date_spine(self) -> DataFrame:
        """One row per day of the reporting calendar."""
        spark = self.inputs.raw_complaints.sparkSession
        return calendar.date_spine(spark, self.settings.start_date, self.settings.today)

    @cached_property
    def dim_company(self) -> DataFrame:
        """The company dimension."""
        return companies.dim_company(self.canonical_company_names)

    @cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension."""
        return products.dim_product(self._names, self.inputs.product_groups)

    @cached_property
    def dim_date(self) -> DataFrame:
        """The date dimension."""
        return calendar.dim_date(self.date_spine)

    @cached_property
    def dim_state(self) -> DataFrame:
        """The jurisdiction dimension."""
        return states.dim_state(self.inputs.jurisdictions)

    @cached_property
    def fct_complaints(self) -> DataFrame:
        """The complaint fact table."""
        return facts.fct_complaints(
            self.stage_complaints, self.inputs.company_overrides
        )

    @cached_property
    def monthly_trends(self) -> DataFrame:
        """The monthly report."""
        return reports.monthly_trends(
            reports.count_monthly_responses(self.group_facts), self.dim_date
        )

    @cached_property
    def company_scorecard(self) -> DataFrame:
        """The company report."""
        return reports.company_scorecard(self.scorecard_period.company_facts)

    @cached_property
    def state_summary(self) -> DataFrame:
        """The jurisdiction report."""
        return reports.state_summary(self.group_facts, self.dim_state)

    @property
    def _names(self) -> DataFrame:
        return self.stage_complaints if self.name_counts is None else self.name_counts
