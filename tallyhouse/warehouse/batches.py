"""Build the incremental batch for each warehouse table over a date range."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.history import join_as_of
from tallyhouse.operators.incremental import keep_latest_batch_per_key
from tallyhouse.operators.keyed_log import UpsertLog
from tallyhouse.operators.skew import may_skew_after_join, repeat_rows, salted_join
from tallyhouse.session import is_large
from tallyhouse.sources.stored_table import StoredTable, can_write_without_shuffle
from tallyhouse.warehouse import models, rules
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.models import Model


class BatchBuilder:
    """Builds one batch per model, equivalent to running each daily load once, in date order.

    Request batches in the stage order defined in ``models``, and load each before the next stage.
    A model without a stored table is computed from the bronze views when another model needs it.
    When a table is loaded ``alone``, the current state of the other tables is used for every date.
    """

    def __init__(
        self,
        days: DateRange,
        bronze: Mapping[str, DataFrame],
        tables: Mapping[Model, StoredTable | UpsertLog],
        alone: bool = False,
    ) -> None:
        self._days = days
        self._bronze = bronze
        self._tables = tables
        self._alone = alone

    def of(self, model: Model) -> DataFrame:
        """Return the rows to upsert into a model's table."""
        match model:
            case models.CUSTOMERS if self._days.is_single:
                return self._source_rows(model)
            case models.CUSTOMERS:
                return keep_latest_batch_per_key(
                    self._source_rows(model), model.key, "record_date"
                )
            case models.RISK_DRIVERS:
                return rules.clean_risk_drivers(self._source_rows(model))
            case models.LOANS:
                return rules.clean_loans(self._source_rows(model))
            case models.LOANS_WITH_DRIVERS:
                profiles = repeat_rows(self._profiles(), "copies", spread=False)
                loans = self._loaded_rows(models.LOANS)
                return rules.join_loans_with_profiles(
                    loans, profiles, self._day_sizes, self._days.is_single
                )
            case models.LOAN_AGGREGATES if models.LOANS_WITH_DRIVERS in self._tables:
                return rules.aggregate_loans(
                    self._loaded_rows(models.LOANS_WITH_DRIVERS)
                )
            case models.LOAN_AGGREGATES:
                return self._aggregate_without_pairing()
        raise ValueError(f"{model.name} is not a table of this warehouse")

    def is_arranged(self, model: Model) -> bool:
        """Return whether a batch is large and can be written to date partitions without a shuffle."""
        if model.source is None:
            return model is models.LOANS_WITH_DRIVERS and bool(self._day_sizes)
        source_df = self._source_rows(model)
        return is_large(source_df) and can_write_without_shuffle(
            source_df, model.partition_by
        )

    @cached_property
    def _day_sizes(self) -> dict[date, int]:
        """Combined loan and risk row counts by date; empty if loans are few or profiles may be skewed."""
        loans = self._loaded_rows(models.LOANS)
        risk = self._loaded_rows(models.RISK_DRIVERS)
        join_keys = self._genders.drop("gender").columns
        if not is_large(loans) or may_skew_after_join(
            risk, rules.CUSTOMER_DAY_KEY, self._genders, join_keys
        ):
            return {}
        dates_df = loans.select("record_date").union(risk.select("record_date"))
        return dict(sorted(dates_df.groupBy("record_date").count().collect()))

    def _source_rows(self, model: Model) -> DataFrame:
        return self._days.rows_of(self._bronze[model.source])

    def _loaded_rows(self, model: Model) -> DataFrame:
        if model in self._tables:
            return self._tables[model].read(self._days.has_partition)
        return self.of(model)

    def _aggregate_without_pairing(self) -> DataFrame:
        """Compute loan aggregates when the warehouse does not store the row-level join.

        Profiles are pre-aggregated by group and weighted by their row count. For a customer who is
        a hot key in all three feeds, the cost is then the sum of the row counts, not their product.
        """
        avg_exprs = {
            name: avg(name)
            for name in ("monthly_salary", "health_score", "current_debt")
        }
        grouped = self._profiles().groupBy(
            *rules.CUSTOMER_DAY_KEY, "category", "gender"
        )
        weighted_profiles = grouped.agg(
            *alias_columns(avg_exprs), F.sum("copies").alias("pairings")
        )
        joined_df = salted_join(
            self._loaded_rows(models.LOANS), weighted_profiles, rules.CUSTOMER_DAY_KEY
        )
        return rules.aggregate_loans(joined_df, weight="double(pairings)")

    def _profiles(self) -> DataFrame:
        """Join risk drivers to gender as of each record date. ``copies`` is the row multiplicity."""
        risk = self._loaded_rows(models.RISK_DRIVERS)
        genders = self._genders
        if "record_date" in genders.columns:
            return join_as_of(risk, genders, ["customer_id"], "record_date")
        joined_df = salted_join(
            risk, genders, ["customer_id"], "left", recurring=self._days.is_single
        )
        return joined_df.withColumn("copies", lit(1))

    @cached_property
    def _genders(self) -> DataFrame:
        """The customer gender lookup.

        A single-day load uses the current snapshot of the customer table. Over a date range that
        table changes from day to day, so the dated change history is used instead.
        """
        customers = self._tables.get(models.CUSTOMERS)
        if customers and (self._days.is_single or self._alone):
            return customers.read().select("customer_id", "gender")
        return self._gender_changes(customers)

    def _gender_changes(self, customers: StoredTable | None) -> DataFrame:
        """Return gender changes within the date range, plus the values recorded before it."""
        source_df = self._bronze[models.CUSTOMERS.source].select(
            *rules.CUSTOMER_DAY_KEY, "gender"
        )
        if customers is None:
            return DateRange.up_to(self._days.last).rows_of(source_df)
        changes = self._days.rows_of(source_df)
        if not customers.exists():
            return changes
        baseline_date_expr = f"DATE '{self._days.first}' - 1 AS record_date"
        return changes.unionByName(
            customers.read().selectExpr(baseline_date_expr, "customer_id", "gender")
        )
