"""Orchestrate the steps that derive a table plan from a delivery's documentation and settings."""

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from unbasket.operators.graphs import find_ancestors
from unbasket.operators.lookups import to_local_relation
from unbasket.plans import documentation
from unbasket.plans.columns import (
    build_code_dictionary,
    assign_unique_names,
    plan_columns,
)
from unbasket.plans.fields import assign_types, bind_fields, assign_table_positions
from unbasket.plans.layouts import choose_layouts, name_tables
from unbasket.plans.tables import Table, planned_tables
from unbasket.session import (
    SMALL_DATA_SETTINGS,
    create_helper_session,
    map_concurrently,
)
from unbasket.sources import lists
from unbasket.sources.delivery import Delivery


class Metadata:
    """A delivery's planning steps, each built lazily from only the inputs it needs and then cached.

    With ``rebuild``, layouts come from the rebuild list and unlisted tables are excluded.
    """

    def __init__(self, delivery: Delivery, rebuild: bool = False):
        self.delivery = delivery
        self.rebuild = rebuild
        self._planner_lock, self._planner = Lock(), None

    @property
    def planner(self) -> SparkSession:
        """The small-data session that runs the steps. Column metadata doesn't grow with the participant count."""
        with self._planner_lock:
            if self._planner is None:
                self._planner = create_helper_session(
                    self.delivery.spark, SMALL_DATA_SETTINGS
                )
            return self._planner

    def prepare(self, *steps: str) -> None:
        """Compute several independent steps concurrently."""
        pending = [step for step in steps if step not in vars(self)]
        map_concurrently(self.delivery.spark, lambda step: getattr(self, step), pending)

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialise a metadata-only DataFrame as a local relation for reuse."""
        return to_local_relation(df, self.planner)

    @cached_property
    def pages(self) -> DataFrame:
        return self.delivery.table("meta_pages")

    @cached_property
    def config(self) -> DataFrame:
        return self.delivery.table("config_lines")

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.settle(documentation.read_dictionary(self.pages))

    @cached_property
    def codings(self) -> DataFrame:
        return self.settle(documentation.read_codings(self.pages))

    @cached_property
    def categories(self) -> DataFrame:
        return documentation.read_categories(self.pages)

    @cached_property
    def branches(self) -> DataFrame:
        """The category closure table: each ``node`` paired with every ``ancestor``, including itself."""
        return find_ancestors(
            self.categories.selectExpr("category_id AS node", "parent_id AS parent"),
            self.planner,
        )

    @cached_property
    def catalogue(self) -> DataFrame:
        fields = documentation.read_catalogue(self.delivery.table("field_lines"))
        return self.settle(
            fields.drop("base_type", "item_type", "units", "notes", "item_count")
        )

    @cached_property
    def ignored(self) -> DataFrame:
        return self.settle(lists.read_ignored_fields(self.config))

    @cached_property
    def reserved(self) -> DataFrame:
        return self.settle(lists.reserved_words(self.config))

    @cached_property
    def overrides(self) -> DataFrame:
        return self.settle(lists.settings(self.config, "type_overrides"))

    @cached_property
    def layouts(self) -> DataFrame:
        settings = lists.settings(
            self.config, "rebuild_tables" if self.rebuild else "table_settings"
        )
        layouts = choose_layouts(name_tables(self.categories), settings)
        return self.settle(layouts.where("named") if self.rebuild else layouts)

    @cached_property
    def bindings(self) -> DataFrame:
        """Every dictionary field with its binding ``status``."""
        self.prepare("layouts", "dictionary", "catalogue", "ignored")
        return bind_fields(self.dictionary, self.catalogue, self.layouts, self.ignored)

    @cached_property
    def typed_fields(self) -> DataFrame:
        """The bound fields with their types."""
        self.prepare(
            "codings", "dictionary", "layouts", "catalogue", "ignored", "overrides"
        )
        return assign_types(
            self.bindings.where("status = 'bound'"), self.codings, self.overrides
        )

    @cached_property
    def fields(self) -> DataFrame:
        """The bound fields with their types and column positions."""
        return assign_table_positions(self.typed_fields)

    @cached_property
    def columns(self) -> DataFrame:
        """The named data columns of all tables."""
        self.prepare("fields", "reserved")
        return self.settle(
            assign_unique_names(plan_columns(self.fields, self.codings), self.reserved)
        )

    @cached_property
    def tables(self) -> list[Table]:
        return planned_tables(self.columns)

    @cached_property
    def code_dictionary(self) -> DataFrame:
        return self.settle(build_code_dictionary(self.columns, self.codings))
