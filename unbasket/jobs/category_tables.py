"""Jobs that each build a single category table with a fixed schema, one job per layout.

They need only the dictionary and read only the required cells, so they are the fast path to a single table.
"""

from pyspark.sql import DataFrame, SparkSession

from unbasket.jobs import known_fields as known
from unbasket.operators.answers import decode
from unbasket.operators.reshape import (
    Flags,
    build_table,
    repeat_column,
    visit_column,
    pivot_repeats,
)
from unbasket.session import run_concurrently
from unbasket.study import Study


def _yes_no_flags(field_id: int, suffix: str = "") -> Flags:
    return Flags(
        field_id, {f"not_sure{suffix}": -1, f"r_no{suffix}": 0, f"r_yes{suffix}": 1}
    )


VISITS = [
    visit_column("visit_date", "date", known.VISIT_DATE),
    visit_column("check_in_time", "timestamp", known.CHECK_IN_TIME),
    visit_column("age_at_visit", "int", known.AGE),
    visit_column("reception_note", "string", known.RECEPTION_NOTE),
]
CARD_GAME = [
    repeat_column("cards_shown", "int", 2701),
    repeat_column("wrong_turns", "int", 2702),
    repeat_column("round_seconds", "double", 2703),
    repeat_column("screen", "string", 2704),
]
HABITS = [
    Flags(known.TOBACCO_USE, {"declined": -3, "never": 0, "former": 1, "r_current": 2}),
    Flags(
        3102,
        {"r_none": -7, "car_van": 1, "walk": 2, "bus_and_rail": 3, "f_2_wheels": 10},
    ),
    _yes_no_flags(3103),
    _yes_no_flags(3104, "_2"),
]
DIET = [
    Flags(
        3201,
        {
            "crme_cakes": "10",
            "r_other": "9",
            "dairy": "DA",
            "eggs": "EG",
            "wheat_rye": "WH",
        },
    ),
    visit_column("cups_of_tea", "int", 3202),
    *pivot_repeats("meal_hour", "int", 3203, range(3)),
]
JOBS = [
    repeat_column("job_code", "string", 3301, instance_id=0),
    repeat_column("start_year", "int", 3302, instance_id=0),
    repeat_column("end_year", "int", 3303, instance_id=0),
]
CUFF_READINGS = [
    visit_column("cuff_serial", "string", known.CUFF_SERIAL),
    *pivot_repeats("systolic", "int", known.SYSTOLIC, range(2)),
    *pivot_repeats("diastolic", "int", known.DIASTOLIC, range(2)),
    *pivot_repeats("pulse", "int", known.PULSE, range(2)),
]
BREATH_TEST = [
    _yes_no_flags(2503),
    visit_column("blows_made", "int", 2504),
    *pivot_repeats("blow_volume", "double", 2501, range(3)),
    *pivot_repeats("blow_curve", "string", 2502, range(3)),
]
TONE_TEST = [
    _yes_no_flags(2601),
    _yes_no_flags(2602, "_2"),
    Flags(2603, {"f_25": 1, "f_50": 2, "f_90_top": 3}),
    *pivot_repeats("noise_margin", "double", 2604, range(1, 7)),
]


def instance_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the visits table, with one typed row per participant and visit."""
    return build_table(Study(spark, input_dir).basket, VISITS)


def array_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the card game table in row layout: one row per repeat, padding fields that have fewer with nulls."""
    return build_table(Study(spark, input_dir).basket, CARD_GAME)


def flag_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the habits table in multiple-choice layout, with a 0/1 flag column per answer option."""
    return build_table(Study(spark, input_dir).basket, HABITS)


def text_code_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the diet table, with flag columns for string codes and a column for every repeat of a repeated field."""
    return build_table(Study(spark, input_dir).basket, DIET, whole_fields=True)


def raw_code_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the jobs table: one row per job with its raw code and meaning, as there are too many codes for flags."""
    study = Study(spark, input_dir)
    basket, codings = run_concurrently(
        spark, lambda: study.basket, lambda: study.metadata.codings
    )
    return decode(
        build_table(basket, JOBS), "job_code", codings, known.JOB_CODING, "job_meaning"
    )


def array_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the cuff readings table in column layout, pivoting each visit's repeats into columns."""
    return build_table(Study(spark, input_dir).basket, CUFF_READINGS)


def mixed_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the breath test table, with flags, a scalar, pivoted repeats and long compound values in one row."""
    return build_table(Study(spark, input_dir).basket, BREATH_TEST, whole_fields=True)


def overridden_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the tone test table, overriding the catalogue's integer type to read noise margins as doubles."""
    return build_table(Study(spark, input_dir).basket, TONE_TEST, whole_fields=True)
