"""Build, refresh, test and tear down the warehouse for one environment."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.feeds import Month
from farelake.functions.times import month_start
from farelake.operators.expectations import evaluate_expectations
from farelake.operators.frames import (
    rebalance_for_write,
    is_in_dates,
    local_rows,
    union_all,
)
from farelake.operators.lookup import broadcast_hint
from farelake.operators.sizing import small_tasks
from farelake.plans.warehouse.incremental import StagingTable
from farelake.plans.warehouse.marts import MART_KEY
from farelake.plans.warehouse.models import (
    LAYERS,
    MODELS,
    STAGING_MODELS,
    Model,
    select_models,
)
from farelake.session import run_concurrently
from farelake.sinks import catalog
from farelake.sources.lake import filter_month_range
from farelake.sources.tables import SCHEMAS, table_path
from farelake.storage import Storage, unique_name, new_scratch_path

log = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "prod")
DERIVED_LAYERS = ("staging", "intermediate", "marts")

TEARDOWN_SCHEMA = (
    "layer string, relation_name string, kind string, dropped boolean, rows_left bigint"
)


class Warehouse:
    """A warehouse with one catalog schema per layer, ``<namespace>_<environment>_<layer>``, under ``location``.

    ``dev`` fully rebuilds the staging tables on every build. ``prod`` loads them incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        environment: str = "dev",
        namespace: str = "taxi",
    ):
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"unknown environment {environment!r}; expected one of {ENVIRONMENTS}"
            )
        self.spark = spark
        self.location = Storage(spark).qualify(location)
        self.environment = environment
        self.namespace = namespace

    @classmethod
    def sandbox(cls, spark: SparkSession, environment: str = "dev") -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, isolated from other jobs."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            environment,
            unique_name("sandbox"),
        )

    def schema(self, layer: str) -> str:
        return f"{self.namespace}_{self.environment}_{layer}"

    def create_schema(self, layer: str) -> str:
        schema = self.schema(layer)
        catalog.create_schema(self.spark, schema, f"{self.location}/{schema}")
        return schema

    def full_name(self, model_name: str) -> str:
        return f"{self.schema(MODELS[model_name].layer)}.{model_name}"

    def bind_sources(self, tables: str, selection: Sequence[str] = ()) -> None:
        """Register the raw tables upstream of the selected models as external tables, without copying data."""
        raw_schema = self.create_schema("raw")
        models = select_models("+" + name.removeprefix("+") for name in selection)
        for name in sorted({name for model in models for name in model.sources}):
            catalog.create_external_table(
                self.spark,
                f"{raw_schema}.{name}",
                table_path(tables, name),
                SCHEMAS[name],
            )

    def bind_connector(
        self, name: str, connector: str, options: Mapping[str, str]
    ) -> None:
        """Register a raw table backed by a Spark connector. CSV and JSON use the table's declared schema."""
        table = f"{self.create_schema('raw')}.{name}"
        schema = (
            StructType.fromDDL(SCHEMAS[name]) if connector in ("csv", "json") else None
        )
        if "path" in options:
            options = {**options, "path": Storage(self.spark).qualify(options["path"])}
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.catalog.createTable(
            table, source=connector, schema=schema, **options
        )

    def source(self, name: str) -> DataFrame:
        """Read a raw table in this environment, refreshing it first to pick up newly landed files."""
        table = f"{self.schema('raw')}.{name}"
        if not self.spark.catalog.tableExists(table):
            raise LookupError(
                f"{self.environment} has no source {name!r}: the table {table} is missing"
            )
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def preview(self, name: str, num_rows: int = 10) -> DataFrame:
        """Return up to ``num_rows`` rows of a raw table, to check that it is readable."""
        return self.source(name).limit(num_rows)

    def relation(self, name: str) -> DataFrame:
        """Read the table or view of a built model."""
        return self.spark.table(self.full_name(name))

    def build(
        self,
        selection: Sequence[str] = (),
        full_refresh: bool = False,
        through: Month | None = None,
    ) -> None:
        """Build the selected models in dependency order, running independent models concurrently.

        A selected table reads existing upstream tables and computes missing ones without materialising them.
        Every step is an idempotent replace or merge, so rerunning an interrupted build completes it.
        If ``through`` is set, staging excludes raw files from later months.
        """
        selected_names = {model.name for model in select_models(selection)}
        for layer in {MODELS[name].layer for name in selected_names}:
            self.create_schema(layer)
        sorter = TopologicalSorter(
            {name: model.upstream for name, model in MODELS.items()}
        )
        sorter.prepare()
        while ready := sorter.get_ready():
            models = [MODELS[name] for name in ready if name in selected_names]
            run_concurrently(
                self.spark,
                lambda model: self._store(model, full_refresh, through),
                models,
            )
            sorter.done(*ready)

    def refresh_months(
        self, start_month: Month, end_month: Month | None = None
    ) -> list[date | None]:
        """Load the raw files in the given month range, and rewrite only the affected pickup month partitions.

        Late-arriving and re-sent trips produce the same result as a full rebuild.
        Returns the affected months, with None for trips that have no pickup time.
        """
        if self.environment != "prod":
            raise ValueError(
                "only prod keeps its staged trips by month; use build in dev"
            )
        feeds = [model.staged_feed for model in STAGING_MODELS]
        incoming_dfs = {
            feed: filter_month_range(self.source(feed.table), start_month, end_month)
            for feed in feeds
        }
        months_df = union_all(
            incoming_dfs[feed].select(month_start(feed.pickup).alias("month"))
            for feed in feeds
        )
        months = [row.month for row in months_df.distinct().collect()]

        def merge_into_staging(model: Model) -> tuple[str, DataFrame]:
            table = self._staging_table(model)
            table.merge_greatest(incoming_dfs[model.staged_feed])
            table.stored.register(self.full_name(model.name))
            return model.name, table.stored.read().filter(
                is_in_dates("pickup_month", months)
            )

        refreshed_dfs = dict(
            run_concurrently(self.spark, merge_into_staging, STAGING_MODELS)
        )
        for model in (model for model in MODELS.values() if model.partition_by):
            df = self._laid_out(model, self._compute(model, refreshed_dfs))
            with small_tasks(df):
                catalog.insert_into(df, self.full_name(model.name), overwrite=True)
            refreshed_dfs[model.name] = self.relation(model.name).filter(
                is_in_dates(*model.partition_by, months)
            )
        return months

    def revenue_overview(self, refreshed_months: Collection[date | None]) -> DataFrame:
        """Return the mart's trip counts and revenue, flagging the months returned by ``refresh_months``."""
        return self.relation("fct_monthly_zone_revenue").select(
            *MART_KEY,
            F.col("total_monthly_trips").alias("trips"),
            F.col("revenue_monthly_total_amount").alias("revenue"),
            is_in_dates("revenue_month", refreshed_months).alias("refreshed"),
        )

    def test(
        self, selection: Sequence[str] = (), count_rows: bool = False
    ) -> DataFrame:
        """Run the declared data tests against the built models. A failing test does not stop the others.

        If ``count_rows`` is set, each result also includes the ``row_count`` of its model.
        """
        model_dfs = [
            (model, self.relation(model.name))
            for model in select_models(selection)
            if model.tests
        ]
        results_df = union_all(
            evaluate_expectations(df, model.tests, count_rows).select(
                F.lit(model.name).alias("model"), "*"
            )
            for model, df in model_dfs
        )
        # Exclude views from the size estimate to avoid double-counting their underlying tables.
        sizing_dfs = [df for model, df in model_dfs if not model.is_view] or [
            results_df
        ]
        with small_tasks(*sizing_dfs):
            return local_rows(
                self.spark, results_df.collect(), results_df.schema.toDDL()
            )

    def build_and_test(
        self, selection: Sequence[str] = (), full_refresh: bool = False
    ) -> DataFrame:
        """Build the selected models, log each test result, and return the inventory."""
        self.build(selection, full_refresh)
        row_counts = {}
        if any(model.tests for model in select_models(selection)):
            for model, test_name, column, failures, num_rows, passed in self.test(
                selection, count_rows=True
            ).collect():
                level = logging.INFO if passed else logging.WARNING
                log.log(
                    level,
                    "%s: %s on %s found %d failures",
                    model,
                    test_name,
                    column,
                    failures,
                )
                row_counts[model] = num_rows
        return self.inventory(selection, row_counts)

    def inventory(
        self, selection: Sequence[str] = (), row_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Return each built model's name, layer, kind and row count. Models in ``row_counts`` are not rescanned."""

        def get_row_count(name: str) -> DataFrame:
            if row_counts and name in row_counts:
                return local_rows(
                    self.spark, [(row_counts[name],)], "row_count bigint NOT NULL"
                )
            return self.relation(name).select(F.count("*").alias("row_count"))

        return union_all(
            get_row_count(model.name).select(
                F.lit(model.name).alias("relation_name"),
                F.lit(model.layer).alias("layer"),
                F.lit("view" if model.is_view else "table").alias("kind"),
                "row_count",
            )
            for model in select_models(selection)
        )

    def teardown(self, layers: Sequence[str] = DERIVED_LAYERS) -> DataFrame:
        """Drop every table and view in the given layers' catalog schemas, leaving other schemas untouched.

        Returns every relation that existed before, whether it was dropped, and the row count of remaining tables.
        """
        layer_by_schema = {self.schema(layer): layer for layer in (*LAYERS, *layers)}
        relations = catalog.list_relations(self.spark, layer_by_schema)
        dropped = catalog.drop_relations(self.spark, map(self.schema, layers))

        def build_report_row(relation: catalog.Relation) -> tuple:
            is_remaining_table = relation.kind == "table" and relation not in dropped
            row_count = (
                self.spark.table(relation.full_name).count()
                if is_remaining_table
                else None
            )
            return (
                layer_by_schema[relation.schema],
                relation.name,
                relation.kind,
                relation in dropped,
                row_count,
            )

        return local_rows(
            self.spark,
            run_concurrently(self.spark, build_report_row, relations),
            TEARDOWN_SCHEMA,
        )

    def _store(self, model: Model, full_refresh: bool, through: Month | None) -> None:
        name = self.full_name(model.name)
        if model.is_view:
            inputs = {
                source: f"{self.schema('raw')}.{source}" for source in model.sources
            }
            inputs |= {parent: self.full_name(parent) for parent in model.upstream}
            catalog.create_view(
                self.spark, name, self._view_sql(model).format(**inputs)
            )
        elif model.staged_feed:
            self._stage(
                model,
                filter_month_range(self.source(*model.sources), None, through),
                full_refresh,
            )
        else:
            df = self._laid_out(model, self._compute(model, {}))
            with small_tasks(df):
                catalog.replace_table(df, name, model.partition_by)
        log.info("built %s", name)

    def _stage(self, model: Model, raw_df: DataFrame, full_refresh: bool) -> None:
        name = self.full_name(model.name)
        if self.environment == "dev":
            with small_tasks(raw_df):
                catalog.replace_table(model.definition(raw_df), name)
        else:
            table = self._staging_table(model)
            table.refresh(raw_df, full_refresh or not self._is_built(model))
            table.stored.register(name)

    def _compute(self, model: Model, overrides: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the model's DataFrame. ``overrides`` replaces upstream tables, including those read via a view."""
        if model.short_cut and not any(
            name in overrides or self._is_built(MODELS[name]) for name in model.upstream
        ):
            model = model.short_cut
        inputs = {name: self.source(name) for name in model.sources}
        inputs |= {name: self._upstream(name, overrides) for name in model.upstream}
        if model.is_view:
            return self.spark.sql(self._view_sql(model), **inputs)
        return model.definition(*inputs.values())

    def _upstream(self, name: str, overrides: Mapping[str, DataFrame]) -> DataFrame:
        if name in overrides:
            return overrides[name]
        is_materialized = not MODELS[name].is_view and self._is_built(MODELS[name])
        return (
            self.relation(name)
            if is_materialized
            else self._compute(MODELS[name], overrides)
        )

    def _view_sql(self, model: Model) -> str:
        lookups = {name: self._upstream(name, {}) for name in model.lookups}
        return model.definition.replace("{hint}", broadcast_hint(lookups))

    def _laid_out(self, model: Model, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` and sort it within partitions for writing.

        Trip-level models skip the shuffle when they read staging tables already partitioned by month.
        """
        staged_by_month = self.environment == "prod" and all(
            map(self._is_built, STAGING_MODELS)
        )
        df = (
            df
            if model.is_per_trip and staged_by_month
            else rebalance_for_write(df, model.partition_by)
        )
        return (
            df.sortWithinPartitions(*model.partition_by, *model.cluster_by)
            if model.cluster_by
            else df
        )

    def _is_built(self, model: Model) -> bool:
        return self.spark.catalog.tableExists(self.full_name(model.name))

    def _staging_table(self, model: Model) -> StagingTable:
        folder = f"{self.location}/{self.schema(model.layer)}/{model.name}"
        return StagingTable(self.spark, folder, model.staged_feed)
