"""Staged rows: text rows for multiple tables in one DataFrame, pending validation and loading."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.functions.sql import eval_all_once, literal_list, map_lookup, eval_once
from unbasket.functions.values import integer, read_as
from unbasket.operators.lookups import Lookup, join_lookup, local_frame
from unbasket.operators.text_rows import (
    INVALID_POSITIONS,
    flag_suspect_rows,
    with_column_metadata,
)
from unbasket.operators.versions import latest
from unbasket.plans.tables import KEY_TYPES, ROOT_TABLE, Table, get_table

ROW_KEY = ["target_table", *KEY_TYPES]
ROW_VERSION = ["staged_at", "row_id"]

HAS_KEY = "(eid IS NOT NULL AND instance_id IS NOT NULL AND array_index IS NOT NULL)"
HAS_EXPECTED_WIDTH = "(array_size(cell_values) <=> size(type_nos))"
IS_ROOT = f"(target_table = '{ROOT_TABLE}')"


def with_parsed_eid(staged_rows: DataFrame) -> DataFrame:
    """Parse ``eid`` as an integer (null if invalid), keeping the original string as ``eid_text``."""
    renamed_df = staged_rows.withColumnRenamed("eid", "eid_text")
    return renamed_df.selectExpr("*", f"{eval_once(integer('eid_text'))} AS eid")


@dataclass(frozen=True)
class Staging:
    """Staged rows, as returned by :func:`with_parsed_eid`, and their target tables."""

    rows: DataFrame
    tables: Sequence[Table]

    def table_names(self) -> DataFrame:
        """Return one row per declared ``target_table``."""
        return local_frame(
            self.rows.sparkSession,
            [(table.name,) for table in self.tables],
            "target_table string",
        )

    def table(self, name: str) -> Table:
        return get_table(name, self.tables)

    def where(self, condition: str) -> "Staging":
        return replace(self, rows=self.rows.where(condition))

    def of_tables(self, *names: str) -> "Staging":
        return self.where(f"target_table IN ({literal_list(names) or 'NULL'})")

    def without(self, excluded: Lookup) -> "Staging":
        """Exclude the participants or chunks in a lookup of ``eid`` or ``chunk_id``."""
        return replace(
            self,
            rows=join_lookup(
                self.rows,
                excluded,
                excluded.rows.columns,
                "left_anti",
                spread_by="row_id",
            ),
        )

    def usable(self) -> DataFrame:
        """Return the rows that have a declared table, a complete key and the expected number of values."""
        width_sql = map_lookup(
            "target_table", {table.name: len(table.columns) for table in self.tables}
        )
        return self.rows.where(f"{HAS_KEY} AND array_size(cell_values) = {width_sql}")

    def current(self, columns: Sequence[str] = ("cell_values",)) -> DataFrame:
        """Return the latest usable row for each key, with its version and the given columns."""
        return latest(
            self.usable().selectExpr(*ROW_KEY, *ROW_VERSION, *columns),
            ROW_KEY,
            ROW_VERSION,
        )

    def current_values(self, column_types: Mapping[str, str]) -> DataFrame:
        """Return the current rows of one table, parsing their leading values into the given columns and types."""
        value_exprs = (
            f"{read_as(f'get(cell_values, {index})', data_type)} AS {name}"
            for index, (name, data_type) in enumerate(column_types.items())
        )
        return self.current().selectExpr(
            *KEY_TYPES, "row_id", eval_all_once(value_exprs)
        )

    def faults(self, loaded_participants: DataFrame | None = None) -> DataFrame:
        """Return the rows that fail validation, as originally staged, with the first ``fault`` and its ``bad_column``.

        ``loaded_participants`` contains the ids already in the participant table.
        """
        df = self._with_id_faults(self._repeated_ids(loaded_participants))
        suspect_df = flag_suspect_rows(df, self.tables).where(
            f"id_fault IS NOT NULL OR NOT {HAS_KEY} OR is_doubtful"
        )
        return (
            self._with_faults(suspect_df, "true")
            .where("fault IS NOT NULL")
            .selectExpr(
                *(
                    "eid_text AS eid" if name == "eid_text" else name
                    for name in self.rows.columns
                    if name != "eid"
                ),
                "fault",
                "IF(fault = 'bad_value', sources[first_unfit].column_name, NULL) AS bad_column",
            )
        )

    def sound(self, withdrawn: Lookup) -> DataFrame:
        """Return the rows that pass validation, excluding ``withdrawn`` participants."""
        withdrawn_df = withdrawn.rows.selectExpr("eid", "true AS withdrawn")
        df = self._with_id_faults(
            self._repeated_ids(None).join(withdrawn_df, "eid", "full")
        ).where("withdrawn IS NULL")
        validated_df = self._with_faults(
            flag_suspect_rows(df, self.tables), "is_doubtful"
        )
        return validated_df.where("fault IS NULL").select(*self.rows.columns)

    def _with_id_faults(self, flagged_ids: DataFrame) -> DataFrame:
        """Add each row's ``id_fault`` and the columns of ``flagged_ids``, which must include all duplicate ids.

        Ids are validated on a narrow aggregate. Only the few orphaned or flagged ids are joined back, in a single join.
        """
        suspect_ids = (
            self.rows.where("eid IS NOT NULL")
            .groupBy("chunk_id", "eid")
            .agg(F.expr(f"NOT bool_or({IS_ROOT}) AS orphaned"))
            .join(flagged_ids.selectExpr("*", "true AS noted"), "eid", "left")
            .where("orphaned OR noted")
        )
        id_fault_sql = f"""CASE WHEN {IS_ROOT} AND (loaded OR row_id > first_row_id) THEN 'repeated_participant'
                            WHEN orphaned THEN 'orphan' END AS id_fault"""
        joined_df = join_lookup(
            self.rows, suspect_ids, ["chunk_id", "eid"], "left", spread_by="row_id"
        )
        return joined_df.selectExpr("*", id_fault_sql)

    def _with_faults(self, df: DataFrame, check_values_if: str) -> DataFrame:
        first_invalid_sql = f"IF({check_values_if}, get({INVALID_POSITIONS}, 0), NULL)"
        fault_sql = f"""CASE WHEN type_nos IS NULL THEN 'unknown_table'
                         WHEN NOT {HAS_KEY} THEN 'bad_key'
                         WHEN NOT {HAS_EXPECTED_WIDTH} THEN 'ragged'
                         WHEN first_unfit IS NOT NULL THEN 'bad_value'
                         ELSE id_fault END AS fault"""
        enriched_df = with_column_metadata(df, self.tables, "left")
        return enriched_df.selectExpr(
            "*", f"{eval_once(first_invalid_sql)} AS first_unfit"
        ).selectExpr("*", fault_sql)

    def _repeated_ids(self, loaded_participants: DataFrame | None) -> DataFrame:
        root_df = self.rows.where(f"{IS_ROOT} AND eid IS NOT NULL").selectExpr(
            "eid", "row_id"
        )
        if loaded_participants is not None:
            root_df = root_df.union(loaded_participants.selectExpr("eid", "NULL"))
        return (
            root_df.groupBy("eid")
            .agg(
                F.expr("min(row_id) AS first_row_id"),
                F.expr("bool_or(row_id IS NULL) AS loaded"),
                F.expr("count(*) AS n_roots"),
            )
            .where("n_roots > 1")
        )


def compute_chunk_outcomes(staged_rows: DataFrame, faults: DataFrame) -> DataFrame:
    """Return each chunk's ``status``, row and fault counts, and first fault, assuming chunks load atomically."""
    row_counts_df = staged_rows.groupBy("chunk_id").agg(F.expr("count(*) AS n_rows"))
    fault_summary_df = faults.groupBy("chunk_id").agg(
        F.expr("count(*) AS faulty"), F.expr("min_by(fault, row_id) AS first_fault")
    )
    return row_counts_df.join(fault_summary_df, "chunk_id", "left").selectExpr(
        "chunk_id",
        "IF(faulty > 0, 'failed', 'loaded') AS status",
        "n_rows",
        "coalesce(faulty, 0) AS n_faults",
        "first_fault",
    )
