"""The entry point for working with a delivery from Python."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from unbasket.operators import answers
from unbasket.operators.basket import Basket
from unbasket.operators.lookups import Lookup, materialise_lookup
from unbasket.operators.staging import Staging, with_parsed_eid
from unbasket.operators.text_rows import cast_to_table_schema
from unbasket.plans.documentation import CELL_ADDRESS, IS_NUMBER
from unbasket.plans.metadata import Metadata
from unbasket.plans.tables import Table, declared_tables, get_table
from unbasket.session import run_concurrently
from unbasket.sources.delivery import Delivery
from unbasket.sources.lists import withdrawals


class Study:
    """A delivery's metadata, basket and staged rows.

    Inputs are read lazily. Results derived from the small inputs are cached for the lifetime of this object,
    so create a new instance after the delivery changes.
    """

    def __init__(self, spark: SparkSession, input_dir: str, rebuild: bool = False):
        self.spark = spark
        self.delivery = Delivery(spark, input_dir)
        self.metadata = Metadata(self.delivery, rebuild)

    @cached_property
    def withdrawn(self) -> Lookup:
        """The ``eid`` of each participant who withdrew consent."""
        return materialise_lookup(
            withdrawals(self.delivery.table("withdrawal_lines"))
            .selectExpr("eid")
            .distinct()
        )

    @cached_property
    def basket(self) -> Basket:
        return Basket.described_by(
            *run_concurrently(
                self.spark,
                lambda: self.metadata.dictionary,
                lambda: self.delivery.table("basket_lines"),
                lambda: self.withdrawn,
            )
        )

    @cached_property
    def staged(self) -> Staging:
        """All staged rows, including those of withdrawn participants."""
        tables = declared_tables(self.delivery.table("staged_columns"))
        return Staging(with_parsed_eid(self.delivery.table("staged_rows")), tables)

    @cached_property
    def tables(self) -> list[Table]:
        """The participant table and all category tables."""
        return run_concurrently(
            self.spark, lambda: self.metadata.tables, lambda: self.withdrawn
        )[0]

    def consented(self, *table_names: str) -> Staging:
        """Return the staged rows of the given tables (all by default), excluding withdrawn participants."""
        staged, withdrawn = run_concurrently(
            self.spark, lambda: self.staged, lambda: self.withdrawn
        )
        return (staged.of_tables(*table_names) if table_names else staged).without(
            withdrawn
        )

    def answer_columns(self, where: str = "true", *attributes: str) -> DataFrame:
        """Return the basket columns of the bound fields matching ``where``, with the given field attributes."""
        fields, _ = run_concurrently(
            self.spark, lambda: self.metadata.typed_fields, lambda: self.withdrawn
        )
        columns = self.metadata.dictionary.join(fields.where(where), "field_id")
        return self.metadata.settle(
            columns.selectExpr("csv_position", *CELL_ADDRESS, *attributes)
        )

    def answers(self, where: str = "true", *attributes: str) -> DataFrame:
        """Unpivot the retained records to one row per non-empty cell in :meth:`answer_columns`."""
        columns = self.answer_columns(where, *attributes)
        return self.basket.melt(columns)

    def measurements(self, where: str = "true") -> DataFrame:
        """Return the answers to numeric fields, classified as valid amounts, special codes or invalid values."""
        numeric_answers = self.answers(
            f"{IS_NUMBER} AND ({where})", *answers.CODING_COLUMNS
        )
        return answers.parse_measurements(numeric_answers, self.metadata.codings)

    def amounts(self, where: str = "true") -> DataFrame:
        """Return only the measurements that have a valid amount."""
        return (
            self.measurements(where)
            .where("amount IS NOT NULL")
            .drop("state", "meaning")
        )

    def tables_and_rows(self) -> tuple[list[Table], DataFrame]:
        """Return the participant table and all category tables, with their text rows."""
        return self.tables, self.basket.text_rows(self.tables)

    def table(self, name: str) -> DataFrame:
        """Build one typed table directly from its basket cells, matching what a full run would write."""
        table = get_table(name, self.tables)
        return cast_to_table_schema(self.basket.text_rows([table]), table)
