"""Operators on answers: basket data in long format, with one row per participant and non-empty cell."""

from pyspark.sql import DataFrame

from unbasket.functions.sql import eval_once
from unbasket.functions.values import integer, read_as, trim_padding
from unbasket.operators.lookups import join_lookup
from unbasket.plans.documentation import CELL_ADDRESS

ANSWER_KEY = ["eid", *CELL_ADDRESS]

# Field attributes required to match an answer to its code.
CODING_COLUMNS = ["coded", "coding_id", "all_integer"]


def normalize_code(expr: str) -> str:
    """Build SQL for an answer's code: its integer value if the coding is ``all_integer``, else its trimmed text."""
    return f"IF(all_integer, string({integer(expr)}), nullif({trim_padding(expr)}, ''))"


def join_codings(
    answers: DataFrame, codings: DataFrame, how: str = "inner", spread_by: str = "eid"
) -> DataFrame:
    """Join each answer to the matching entry in its field's coding."""
    code_expr = f"IF(coded, {normalize_code('cell_value')}, NULL)"
    keyed = answers.selectExpr("*", f"{eval_once(code_expr)} AS code").drop(
        "all_integer"
    )
    return join_lookup(keyed, codings, ["coding_id", "code"], how, spread_by=spread_by)


def decode(
    df: DataFrame, input_col: str, codings: DataFrame, coding_id: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the meaning of ``input_col`` in the given coding, or null if there is no match."""
    entries = codings.where(f"coding_id = {coding_id}")
    first_entry = entries.first()
    answers = df.selectExpr(
        "*",
        f"{input_col} AS cell_value",
        "true AS coded",
        f"{coding_id}L AS coding_id",
        f"{first_entry is not None and first_entry.all_integer} AS all_integer",
    )
    return join_codings(answers, entries, "left").selectExpr(
        *df.columns, f"meaning AS {output_col}"
    )


def parse_measurements(answers: DataFrame, codings: DataFrame) -> DataFrame:
    """Parse numeric answers into ``amount`` and set ``state`` to ``special`` (coded), ``unfit`` (invalid) or ``ok``."""
    amount_expr = f"IF(option_no IS NULL, {read_as('cell_value', 'double')}, NULL)"
    return (
        join_codings(answers, codings, "left")
        .selectExpr("*", f"{eval_once(amount_expr)} AS amount")
        .selectExpr(
            *ANSWER_KEY,
            "CASE WHEN option_no > 0 THEN 'special' WHEN amount IS NULL THEN 'unfit' ELSE 'ok' END AS state",
            "amount",
            "meaning",
        )
    )
