"""Reference results: each job has a function of the same name that computes its expected rows."""

import math
import statistics
from collections import Counter
from datetime import date, datetime
from itertools import combinations, pairwise, product

from tests.brute_force.formats import (
    sanitize_name,
    parse_column_code,
    integer,
    format_csv_record,
    read_as,
    trim,
)
from tests.brute_force.study import LAYOUTS, TYPE_OVERRIDES, Study, group_by_key

FOLLOW_UP_END_DATE = date(2022, 12, 31)


def mean(values):
    non_null = [value for value in values if value is not None]
    return statistics.fmean(non_null) if non_null else None


def cell(record, data_type, field_id, instance=0, index=0):
    return read_as(record.filled.get((field_id, instance, index)), data_type)


def get_field_cells(record, field_id, instance=None):
    return [
        text
        for code, text in record.filled.items()
        if code[0] == field_id and instance in (None, code[1])
    ]


def get_ancestors_and_self(node, parents):
    visited = set()
    while node in parents and node not in visited:
        visited.add(node)
        node = parents[node]
    return visited


def field_catalogue(study):
    return [tuple(vars(field).values()) for field in study.catalogue.values()]


def dictionary_columns(study):
    return [(*code, position) for code, position in study.dictionary.items()]


def coding_entries(study):
    for coding_id, coding in study.codings.items():
        for ordinal, (code, entry) in enumerate(coding.entries.items(), 1):
            yield coding_id, code, entry.meaning, entry.parent, coding.all_integer, ordinal


def category_tree(study):
    for key, category in study.categories.items():
        yield key, category.labels[-1], category.parent, len(
            category.labels
        ) - 1, " --> ".join(category.labels)


def table_names(study):
    return [
        (key, category.table, category.renamed)
        for key, category in study.categories.items()
    ]


def table_layouts(study):
    return [
        (key, c.table, c.layout, bool(set(c.wishes) & set(LAYOUTS)))
        for key, c in study.categories.items()
    ]


def bind_fields(study):
    return [
        (key, f.status, f.table, len(f.cells), f.indexes[-1])
        for key, f in study.bindings.items()
    ]


def field_types(study):
    return [
        (key, f.coded, f.flagged, f.declared_type, f.data_type)
        for key, f in study.fields.items()
    ]


def table_shapes(study):
    for name, table in study.tables.items():
        sizes = (
            len(table.fields),
            len(table.instances),
            max(table.sizes),
            len(table.sizes) > 1,
        )
        key_flags = "instance_id" in table.keys, "array_index" in table.keys
        yield table.fields[
            0
        ].category_id, name, table.layout, *sizes, table.mode, *key_flags


def array_size_groups(study):
    for name, table in study.tables.items():
        by_size = group_by_key(
            (field.indexes[-1], (field.field_id, field.value_type))
            for field in table.fields
        )
        for size, fields in by_size.items() if len(by_size) > 1 else ():
            yield name, size, len(fields), ", ".join(
                f"{key} -- {value_type}" for key, value_type in sorted(fields)
            )


def column_plan(study):
    for name, table in study.tables.items():
        yield from (
            (name, pos, c.field.field_id, c.kind, c.code, c.index)
            for pos, c in enumerate(table.columns, 1)
        )


def column_names(study):
    return [
        (name, pos, c.name)
        for name, table in study.tables.items()
        for pos, c in enumerate(table.columns, 1)
    ]


def metadata_lint(study):
    for key, field in study.catalogue.items():
        if key not in study.ignored and "pilot" in field.title.lower():
            yield key, "pilot", field.title
    yield from (
        (key, f.status, f.title)
        for key, f in study.bindings.items()
        if f.status.startswith("no_")
    )
    for key, field in study.fields.items():
        if field.value_type != 51 and field.coding_id and not field.coded:
            yield key, "missing_coding", field.title
        if field.value_type in (21, 22) and not field.coding_id:
            yield key, "uncoded_choice", field.title
        if field.value_type not in (11, 21, 22, 31, 41, 51, 61, 101):
            yield key, "unknown_type", field.title


def create_schema(study):
    for table, schema in study.schemas.items():
        for ordinal, (name, data_type) in enumerate(schema, 1):
            yield table, ordinal, name, data_type, name in (
                "eid",
                "instance_id",
                "array_index",
            )


def schema_script(study):
    type_names = {data_type: name for name, data_type in TYPE_OVERRIDES.items()} | {
        "bigint": "BIGINT"
    }
    overridden = {
        key
        for key, value in study.settings("type_overrides").items()
        if value.upper() in TYPE_OVERRIDES
    }
    for table, schema in study.schemas.items():
        fields = (
            {column.name: column.field for column in study.tables[table].columns}
            if table in study.tables
            else {}
        )
        key, category = next(
            (item for item in study.categories.items() if item[1].table == table),
            (None, None),
        )
        path = category and " --> ".join(category.labels)
        suffix = key if category and category.renamed else ""
        sequence = f"{table[:54] if len(table) > 56 else table}_seq{suffix}".upper()
        yield table, 0, "ref_id", "BIGINT", True, None, path, None, sequence
        for ordinal, (name, data_type) in enumerate(schema, 1):
            field = fields.get(name)
            sql_type = type_names[data_type]
            if (
                data_type == "string"
                and field.value_type in (21, 22)
                and str(field.field_id) not in overridden
            ):
                sql_type = "VARCHAR(65)"
            foreign_key = (
                f"{table[:54]}_f_k1{suffix}".upper()
                if fields and name == "eid"
                else None
            )
            is_key = name in ("eid", "instance_id", "array_index")
            yield table, ordinal, name, sql_type, is_key, field and field.field_id, path, foreign_key, None
    names = ["table_name", "column_name", "integer_code", "string_code", "meaning"]
    types = ["VARCHAR(65)", "VARCHAR(65)", "INTEGER", "VARCHAR(20)", "VARCHAR(500)"]
    for ordinal, (name, sql_type) in enumerate(zip(names, types), 1):
        yield "data_dictionary", ordinal, name, sql_type, not name.endswith(
            "_code"
        ), None, None, None, None


def code_dictionary(study):
    for name, table in study.tables.items():
        title_counts = Counter()
        for field in table.fields:
            title = sanitize_name(field.title, "F_").lower()
            title_counts[title] += 1
            title += str(title_counts[title]) * (title_counts[title] > 1)
            entries = study.codings[field.coding_id].entries if field.coded else {}
            field_columns = [
                column for column in table.columns if column.field is field
            ]
            for ordinal, (code, entry) in enumerate(entries.items(), 1):
                codes = (int(code), None) if field.all_integer else (None, code)
                physical_name = next(
                    column.name
                    for column in field_columns
                    if column.code in (None, code)
                )
                too_long = len(code) > 20 or len(entry.meaning) > 500
                yield field.field_id, ordinal, name, title, *codes, entry.meaning, physical_name, too_long


def control_totals(study):
    for table, rows in study.contents.items():
        for pos, (name, data_type) in enumerate(study.schemas[table]):
            values = [row[pos] for row in rows if row[pos] is not None]
            total = (
                math.fsum(map(abs, values))
                if data_type in ("int", "bigint", "double")
                else None
            )
            yield table, pos + 1, name, data_type, len(rows), len(values), total


def basket_to_tables(study):
    return [row[:3] + row[4:] for row in control_totals(study)]


def rebuild_tables(study):
    return control_totals(Study(study.folder, rebuild=True))


def convert_chunks_to_csv(study):
    options = study.settings("run_options")
    delimiter = options.get("CSV_DELIMITER", "").replace('"', "")
    csv_options = delimiter if len(delimiter) == 1 else ",", options.get(
        "COMPRESS_OUTPUT", ""
    ).lower() in ("t", "true", "1")
    for chunk_id, tables in group_by_key(
        (study.kept[eid].chunk_id, table) for table, eid, *_ in study.routed
    ).items():
        for order, table in enumerate(
            sorted(set(tables), key=lambda name: (name != "participant", name)), 1
        ):
            yield chunk_id, table, order, tables.count(table), *csv_options


def load_converted_chunks(study):
    to_numeric = {
        "string": len,
        "date": lambda day: (day - date(1970, 1, 1)).days,
        "timestamp": lambda timestamp: (
            timestamp - datetime(1970, 1, 1)
        ).total_seconds(),
    }
    for table, rows in study.contents.items():
        n_chunks = len({study.kept[row[0]].chunk_id for row in rows})
        for pos, (name, data_type) in enumerate(study.schemas[table]):
            abs_values = [
                abs(to_numeric.get(data_type, float)(row[pos]))
                for row in rows
                if row[pos] is not None
            ]
            yield table, pos + 1, name, len(rows), n_chunks, len(abs_values), math.fsum(
                abs_values
            )


def ingest_basket(study):
    for line in study.lines:
        yield line.line_id, line.verdict, line.eid, (
            sum(map(bool, line.cells[1:])) if line.verdict == "kept" else None
        )


def find_matching_visits(study, predicate):
    """Yield each retained record and instance with a non-empty cell matching ``predicate(field, index, text)``."""
    for record in study.kept.values():
        for instance in {
            i
            for (field, i, index), text in record.filled.items()
            if predicate(field, index, text)
        }:
            yield record, instance


def upsert_resent_records(study):
    for record, i in find_matching_visits(
        study, lambda field, index, _: 2301 <= field <= 2303 and index == 0
    ):
        yield record.eid, i, *(
            cell(record, "double", field, i) for field in (2301, 2302, 2303)
        ), record.line_id


def extract_sub_basket(study):
    parents = {key: category.parent for key, category in study.categories.items()}
    fields = {
        key
        for key, field in study.fields.items()
        if 30 in get_ancestors_and_self(field.category_id, parents)
    }
    codes = sorted(code for code in study.dictionary if code[0] in fields)
    for eid, record in study.kept.items():
        if any(cells := [record.filled.get(code, "") for code in codes]):
            yield eid, format_csv_record([str(eid), *cells])


def melt_cells(study):
    return [(*answer.key, answer.text) for answer in study.answers]


def route_rows(study):
    return [(*key, len(answers)) for key, answers in study.routed.items()]


def instance_rows(study):
    types = {2101: "date", 2102: "timestamp", 2103: "int", 2104: "string"}
    for record, i in find_matching_visits(
        study, lambda field, index, _: field in types and index == 0
    ):
        yield record.eid, i, *(
            cell(record, data_type, field, i) for field, data_type in types.items()
        )


def array_rows(study):
    types = {2701: "int", 2702: "int", 2703: "double", 2704: "string"}
    for eid, record in study.kept.items():
        for key in {code[1:] for code in record.filled if code[0] in types}:
            yield eid, *key, *(
                cell(record, data_type, field, *key)
                for field, data_type in types.items()
            )


def get_flag_values(record, instance, codes):
    return [
        int(code in map(integer, get_field_cells(record, field, instance)))
        for field in codes
        for code in codes[field]
    ]


def get_array_values(record, instance, data_type, fields, indexes):
    return [
        cell(record, data_type, field, instance, index)
        for field in fields
        for index in indexes
    ]


def flag_columns(study):
    codes = {
        3101: (-3, 0, 1, 2),
        3102: (-7, 1, 2, 3, 10),
        3103: (-1, 0, 1),
        3104: (-1, 0, 1),
    }
    return [
        (r.eid, i, *get_flag_values(r, i, codes))
        for r, i in find_matching_visits(study, lambda field, *_: field in codes)
    ]


def text_code_flags(study):
    for r, i in find_matching_visits(
        study,
        lambda field, _, text: field in (3202, 3203) or field == 3201 and trim(text),
    ):
        food_flags = [
            int(code in map(trim, get_field_cells(r, 3201, i)))
            for code in ("10", "9", "DA", "EG", "WH")
        ]
        yield r.eid, i, *food_flags, cell(r, "int", 3202, i), *get_array_values(
            r, i, "int", [3203], range(3)
        )


def raw_code_rows(study):
    for eid, record in study.kept.items():
        for index in {
            code[2]
            for code in record.filled
            if 3301 <= code[0] <= 3303 and code[1] == 0
        }:
            code = cell(record, "string", 3301, 0, index)
            yield eid, index, code, *get_array_values(
                record, 0, "int", [3302, 3303], [index]
            ), study.meaning(9, code)


def array_columns(study):
    cell_keys = {(2404, 0), *product((2401, 2402, 2403), (0, 1))}
    for r, i in find_matching_visits(
        study, lambda field, index, _: (field, index) in cell_keys
    ):
        yield r.eid, i, cell(r, "string", 2404, i), *get_array_values(
            r, i, "int", [2401, 2402, 2403], range(2)
        )


def mixed_layout(study):
    for r, i in find_matching_visits(study, lambda field, *_: 2501 <= field <= 2504):
        array_values = get_array_values(
            r, i, "double", [2501], range(3)
        ) + get_array_values(r, i, "string", [2502], range(3))
        yield r.eid, i, *get_flag_values(r, i, {2503: (-1, 0, 1)}), cell(
            r, "int", 2504, i
        ), *array_values


def overridden_table(study):
    codes = {2601: (-1, 0, 1), 2602: (-1, 0, 1), 2603: (1, 2, 3)}
    for r, i in find_matching_visits(study, lambda field, *_: 2601 <= field <= 2604):
        yield r.eid, i, *get_flag_values(r, i, codes), *get_array_values(
            r, i, "double", [2604], range(1, 7)
        )


def choice_flags(study):
    names = {
        (c.field.field_id, c.code): c.name
        for table in study.tables.values()
        for c in table.columns
    }
    return {
        (*a.key[:3], code, a.field.table, names[a.field.field_id, code])
        for a in study.answers
        if a.field.flagged and (code := study.match(a.field.coding_id, a.text))
    }


def clean_measurements(study):
    for answer in (
        answer for answer in study.answers if answer.field.value_type in (11, 31)
    ):
        value = read_as(answer.text, "double")
        if answer.field.coded and study.match(answer.field.coding_id, answer.text):
            yield *answer.key, "special", None, study.meaning(
                answer.field.coding_id, answer.text
            )
        else:
            yield *answer.key, "unfit" if value is None else "ok", value, None


def group_measurements_by_field(study):
    return group_by_key(
        (row[1], (*row[:4], row[5]))
        for row in clean_measurements(study)
        if row[4] == "ok"
    )


def cast_rejects(study):
    rejected = (
        a
        for a in study.answers
        if not a.field.flagged and read_as(a.text, a.field.data_type) is None
    )
    return [(*a.key, a.field.table, a.field.data_type, a.text) for a in rejected]


def header_check(study):
    for chunk_id, lines in group_by_key(
        (line.chunk_id, line) for line in study.lines
    ).items():
        header = next((line.cells for line in lines if line.line_no == 1), [])
        matched = {
            pos
            for pos, text in enumerate(header)
            if study.dictionary.get(parse_column_code(text)) == pos
        }
        mismatched = (
            set(range(header[:1] == ["eid"], max(len(header), study.width))) - matched
        )
        yield chunk_id, len(header), len(mismatched), min(mismatched, default=None)


def withdrawal_audit(study):
    record_counts = Counter(line.eid for line in study.lines)
    staged = group_by_key(
        (integer(row.eid), row.target_table) for row in study.table("staged_rows")
    )
    for eid, times in study.withdrawn.items():
        yield eid, min(times), len(times), record_counts[eid], len(staged[eid]), len(
            set(staged[eid])
        )


def resent_cell_changes(study):
    versions = group_by_key(
        (line.eid, line)
        for line in study.lines
        if line.verdict in ("kept", "superseded")
    )
    for before, after in (
        pair for lines in versions.values() for pair in pairwise(lines)
    ):
        for code in study.dictionary:
            old = before.filled.get(code)
            new = after.filled.get(code)
            if old != new:
                change_type = (
                    "added" if old is None else "removed" if new is None else "changed"
                )
                yield after.line_id, *code, after.eid, before.line_id, change_type, old, new


def choices(study):
    return [
        answer
        for answer in study.answers
        if answer.field.coded and answer.field.value_type in (21, 22)
    ]


def unknown_codes(study):
    unmatched = (
        a for a in choices(study) if not study.match(a.field.coding_id, a.text)
    )
    eids_by_code = group_by_key(
        ((a.field.field_id, a.text, a.field.coding_id), a.eid) for a in unmatched
    )
    return [(*key, len(eids), len(set(eids))) for key, eids in eids_by_code.items()]


def single_choice_conflicts(study):
    for key, texts in group_by_key(
        (a.key[:3], trim(a.text)) for a in study.answers if a.field.value_type == 21
    ).items():
        if len(distinct_values := sorted(set(texts) - {""})) > 1:
            yield *key, len(distinct_values), "|".join(distinct_values)


def column_profile(study):
    values_by_column = group_by_key(
        pair for record in study.kept.values() for pair in record.filled.items()
    )
    for code in study.dictionary:
        counts, n_filled = Counter(values_by_column[code]), len(values_by_column[code])
        top_value = min(counts, key=lambda text: (-counts[text], text), default=None)
        max_length = max(map(len, counts), default=0)
        yield *code, n_filled, len(study.kept) - n_filled, len(
            counts
        ), max_length, top_value, counts[top_value]


def exclusion_candidates(study):
    filled = (pair for record in study.kept.values() for pair in record.filled.items())
    cells = group_by_key(
        (study.bindings[code[0]].table, ("_".join(map(str, code)), text))
        for code, text in filled
    )
    for table, excluded in {
        (f.table, f.status == "excluded") for f in study.bindings.values() if f.table
    }:
        finding = (
            "self_naming"
            if all(name == text for name, text in cells[table])
            else "informative"
        )
        finding = {0: "no_data", 1: "constant"}.get(
            len({text for _, text in cells[table]}), finding
        )
        yield table, len(cells[table]), finding, excluded


def cell_accounting(study):
    def classify_cell(field_id, text):
        if (field := study.fields.get(field_id)) is None:
            return study.bindings[field_id].status
        if field.flagged:
            return (
                "unknown_code" if study.match(field.coding_id, text) is None else "flag"
            )
        return "rejected" if read_as(text, field.data_type) is None else "stored"

    cells = (
        (code[0], text)
        for record in study.kept.values()
        for code, text in record.filled.items()
    )
    counts = Counter(
        (field_id, classify_cell(field_id, text)) for field_id, text in cells
    )
    return [
        (field_id, outcome, study.bindings[field_id].table, n)
        for (field_id, outcome), n in counts.items()
    ]


def placeholder_dates(study):
    for answer in study.answers:
        field = answer.field
        if field.value_type == 51 and field.coding_id in study.codings:
            if (code := study.match(field.coding_id, answer.text)) is not None:
                yield *answer.key, field.table, answer.text, study.codings[
                    field.coding_id
                ].entries[code].meaning


def visit_order_check(study):
    for eid, record in study.kept.items():
        visits = [
            (day, instance)
            for instance in range(4)
            if (day := cell(record, "date", 2101, instance))
        ]
        for pos, (day, instance) in enumerate(visits[1:], 1):
            latest_day, latest_instance = max(visits[:pos])
            if day < latest_day:
                yield eid, instance, day, latest_instance, (latest_day - day).days


def type_override_candidates(study):
    int_answers = (
        a
        for a in study.answers
        if a.field.declared_type == "int" and not a.field.flagged
    )
    for key, texts in group_by_key(
        (answer.field.field_id, answer.text) for answer in int_answers
    ).items():
        non_int_values = [
            read_as(text, "double") for text in texts if read_as(text, "int") is None
        ]
        if n_decimals := len(non_int_values) - non_int_values.count(None):
            overridden = study.fields[key].data_type != "int"
            yield key, len(texts), n_decimals, non_int_values.count(
                None
            ), n_decimals / len(texts), overridden


def array_usage(study):
    used_indexes = group_by_key(
        (answer.key[:3], answer.index) for answer in study.answers
    )
    by_field = group_by_key(
        (field_id, (instance, used))
        for (_, field_id, instance), used in used_indexes.items()
    )
    for key, field in study.fields.items():
        if field.indexes[-1]:
            lengths = [len(used) for _, used in by_field[key]]
            n_with_gaps = sum(
                any(
                    i == instance and index < max(used) and index not in used
                    for i, index in field.cells
                )
                for instance, used in by_field[key]
            )
            yield key, len(field.indexes), len(lengths), mean(lengths), max(
                lengths, default=None
            ), n_with_gaps


def legacy_layout_loss(study):
    dropped_cells = []
    for answer in study.answers:
        table = study.tables[answer.field.table]
        if table.layout == "mixed":
            reason = "mixed_layout"
        elif table.layout == "column_table" or answer.field.flagged:
            reason = None
        elif table.has_flags or len(table.sizes) == 1:
            reason = answer.index > 0 and (
                "beside_flags" if table.has_flags else "equal_sizes"
            )
        else:
            reason = answer.index == max(table.sizes) and "last_index"
        dropped_cells += [((answer.field.table, reason), answer.eid)] * bool(reason)
    return [
        (*key, len(eids), len(set(eids)))
        for key, eids in group_by_key(dropped_cells).items()
    ]


def record_count_check(study):
    actual = Counter(row.eid for row in study.current["hospital_diagnoses"])
    yield from (
        (eid, None, count, "no_record")
        for eid, count in actual.items()
        if eid not in study.kept
    )
    for eid, record in study.kept.items():
        expected = cell(record, "int", 5101)
        if actual[eid] != (expected or 0):
            yield eid, expected, actual[eid], (
                "more_rows" if actual[eid] > (expected or 0) else "fewer_rows"
            )


def get_diagnoses(study):
    rows = (
        row for row in study.current["hospital_diagnoses"] if trim(row.cell_values[0])
    )
    return [
        (row.eid, trim(row.cell_values[0]).upper(), read_as(row.cell_values[1], "date"))
        for row in rows
    ]


def summary_field_check(study):
    recorded = {
        (eid, code) for eid, code, _ in get_diagnoses(study) if eid in study.kept
    }
    texts = (
        (eid, trim(text))
        for eid, record in study.kept.items()
        for text in get_field_cells(record, 5201)
    )
    summarised = {(eid, text.upper()) for eid, text in texts if text}
    return [
        (*pair, "records_only" if pair in recorded else "summary_only")
        for pair in recorded ^ summarised
    ]


def measurement_outliers(study):
    for rows in group_measurements_by_field(study).values():
        sorted_values = sorted(row[-1] for row in rows)
        q1, q3 = (
            sorted_values[math.ceil(len(rows) * quantile) - 1]
            for quantile in (0.25, 0.75)
        )
        low, high = q1 - 3 * (q3 - q1) - 1e-6, q3 + 3 * (q3 - q1) + 1e-6
        yield from (
            (*row, q1, q3) for row in rows if q1 != q3 and not low <= row[-1] <= high
        )


def answer_frequencies(study):
    matched = ((a, study.match(a.field.coding_id, a.text)) for a in choices(study))
    responses = group_by_key(
        {(answer.key[1:3], (answer.eid, code)) for answer, code in matched if code}
    )
    for question in {code[:2] for code in study.dictionary}:
        field = study.fields.get(question[0])
        if field and field.coded and field.value_type in (21, 22):
            counts = Counter(code for _, code in responses[question])
            n_respondents = len(dict(responses[question]))
            for code, entry in study.codings[field.coding_id].entries.items():
                share = counts[code] / n_respondents if n_respondents else None
                yield *question, code, entry.meaning, counts[code], n_respondents, share


def trace_summaries(study):
    for answer in (
        answer for answer in study.answers if answer.field.value_type == 101
    ):
        values = [read_as(token, "double") for token in answer.text.split(",")]
        samples = [value for value in values if value is not None]
        stats = (
            (max(samples), values.index(max(samples)), sum(samples))
            if samples
            else (None, None, None)
        )
        yield *answer.key, len(values), len(samples), *stats


def body_mass_index(record):
    height = cell(record, "double", 2301) or 0
    weight = cell(record, "double", 2302) or 0
    return 10000 * weight / height**2 if height > 0 and weight > 0 else None


def baseline_summary(study):
    stratum_records = []
    for record in study.kept.values():
        centre = study.meaning(2, cell(record, "string", 1104)) or "unknown"
        sex = study.meaning(1, cell(record, "string", 1101)) or "unknown"
        stratum_records += [
            (stratum, record) for stratum in product((centre, None), (sex, None))
        ]
    for stratum, records in group_by_key(stratum_records).items():
        bmi_values = list(filter(None, map(body_mass_index, records)))
        mean_age = mean(cell(record, "int", 2103) for record in records)
        yield *stratum, len(records), mean_age, mean(bmi_values), (
            statistics.median(bmi_values) if bmi_values else None
        )


def repeat_visit_change(study):
    for field_id, rows in group_measurements_by_field(study).items():
        means = sorted(
            (key, mean(values))
            for key, values in group_by_key(
                ((row[0], row[2]), row[4]) for row in rows
            ).items()
        )
        by_interval = group_by_key(
            ((a[1], b[1]), (old, new))
            for (a, old), (b, new) in pairwise(means)
            if a[0] == b[0]
        )
        for interval, pairs in by_interval.items():
            yield field_id, *interval, len(pairs), *map(mean, zip(*pairs)), mean(
                abs(new - old) for old, new in pairs
            )


def get_dated_visits(study):
    return find_matching_visits(
        study,
        lambda field, index, text: (field, index) == (2101, 0)
        and read_as(text, "date"),
    )


def last_known_values(study):
    for record, instance in get_dated_visits(study):
        row = [record.eid, instance, cell(record, "date", 2101, instance)]
        for field, data_type in ((2303, "double"), (4101, "double"), (3101, "int")):
            values = [
                (cell(record, data_type, field, i), i) for i in range(instance, -1, -1)
            ]
            valid_values = (
                pair
                for pair in values
                if pair[0] is not None and (field != 3101 or pair[0] >= 0)
            )
            row += next(valid_values, (None, None))
        yield tuple(row)


def get_follow_up_periods(study):
    """Yield (record, entry date, end date, onset dates by code) for participants enrolled before their end date."""
    deaths = group_by_key(
        (row.eid, read_as(row.cell_values[0], "date"))
        for row in study.current["registry_deaths"]
    )
    admissions = group_by_key(
        (eid, (code, day)) for eid, code, day in get_diagnoses(study) if day
    )
    for eid, record in study.kept.items():
        entry = cell(record, "date", 2101)
        end = min(filter(None, [FOLLOW_UP_END_DATE, *deaths[eid]]))
        if entry and entry < end:
            yield record, entry, end, dict(sorted(admissions[eid], reverse=True))


def analysis_cohort(study):
    for record, entry, end, onsets in get_follow_up_periods(study):
        exit_date = min(end, onsets.get("HX100", end))
        covariates = (
            cell(record, "int", 2103),
            cell(record, "int", 1101),
            body_mass_index(record),
        )
        systolic = mean(
            read_as(text, "int") for text in get_field_cells(record, 2401, 0)
        )
        if entry < exit_date:
            is_smoker = cell(record, "int", 3101) == 2
            yield record.eid, entry, exit_date, onsets.get(
                "HX100"
            ) == exit_date, *covariates, systolic, is_smoker


def diagnosis_incidence(study):
    participants = list(get_follow_up_periods(study))
    for code in {code for *_, onsets in participants for code in onsets}:
        periods = [
            (entry, end, onsets.get(code, date.max))
            for _, entry, end, onsets in participants
        ]
        n_incident = sum(entry < onset <= end for entry, end, onset in periods)
        person_days = sum(
            (min(onset, end) - entry).days
            for entry, end, onset in periods
            if onset > entry
        )
        n_prevalent = sum(onset <= entry for entry, _, onset in periods)
        yield code, n_prevalent, n_incident, person_days, (
            365250 * n_incident / person_days if person_days else None
        )


def operator_effects(study):
    readings = []
    for record, i in find_matching_visits(study, lambda field, *_: field == 2401):
        operator_key = cell(record, "int", 1104), cell(record, "int", 2201, i)
        reading = mean(
            read_as(text, "int") for text in get_field_cells(record, 2401, i)
        )
        readings += [(operator_key, reading)] * (None not in (*operator_key, reading))
    for operator_key, values in group_by_key(readings).items():
        peer_mean = mean(
            reading
            for key, reading in readings
            if key[0] == operator_key[0] and key != operator_key
        )
        yield *operator_key, len(values), mean(values), peer_mean, (
            mean(values) / peer_mean if peer_mean else None
        )


def assay_correlations(study):
    for fields in combinations(range(4101, 4113), 2):
        pairs = (
            [cell(record, "double", field) for field in fields]
            for record in study.kept.values()
        )
        pairs = [pair for pair in pairs if None not in pair]
        has_variance = pairs and all(len(set(values)) > 1 for values in zip(*pairs))
        yield *fields, len(pairs), (
            statistics.correlation(*zip(*pairs)) if has_variance else None
        )


def tests_before_visit(study):
    tests = group_by_key((row.eid, row) for row in study.current["practice_tests"])
    for record, instance in get_dated_visits(study):
        candidates = []
        for row in tests[record.eid]:
            code, time, reading = map(
                read_as, row.cell_values, ("string", "timestamp", "double")
            )
            if None not in (code, time, reading):
                days_before = (cell(record, "date", 2101, instance) - time.date()).days
                candidates += [(code, (time, row.row_id, reading, days_before))] * (
                    0 <= days_before <= 365
                )
        for code, (time, _, reading, days_before) in dict(sorted(candidates)).items():
            yield record.eid, instance, code, time, reading, days_before


def stream_basket_cells(study):
    for eid, answers in group_by_key(
        (answer.eid, answer) for answer in study.answers
    ).items():
        fields = {answer.field.field_id for answer in answers}
        yield eid, study.kept[eid].line_id, len(answers), len(fields), sum(
            len(answer.text) for answer in answers
        )


def category_coverage(study):
    parents = {key: category.parent for key, category in study.categories.items()}
    eids_by_field = group_by_key(
        (answer.field.field_id, answer.eid) for answer in study.answers
    )
    for category_id in parents:
        fields = [
            key
            for key, field in study.fields.items()
            if category_id in get_ancestors_and_self(field.category_id, parents)
        ]
        eids = [eid for key in fields for eid in eids_by_field[key]]
        yield category_id, len(fields), len(eids), len(set(eids))


def diagnosis_tree_rollup(study):
    entries = study.codings[16].entries
    parents = {code: entry.parent for code, entry in entries.items()}
    rollup = group_by_key(
        (node, (eid, code))
        for eid, code, _ in get_diagnoses(study)
        for node in get_ancestors_and_self(code, parents)
    )
    for code, entry in entries.items():
        yield code, entry.meaning, sum(
            diagnosis == code for _, diagnosis in rollup[code]
        ), len(rollup[code]), len(dict(rollup[code]))


def family_groups(study):
    families = {eid: {eid} for eid in study.kept}
    labels = (
        (trim(text), eid)
        for eid, record in study.kept.items()
        for text in get_field_cells(record, 4301)
    )
    for related_eids in group_by_key(pair for pair in labels if pair[0]).values():
        merged = set().union(*(families[eid] for eid in related_eids))
        families.update(dict.fromkeys(merged, merged))
    return [(eid, min(family), len(family)) for eid, family in families.items()]
