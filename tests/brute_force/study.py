"""A delivery held in dictionaries and lists."""

import html
import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import cached_property
from types import SimpleNamespace as Item

import pyarrow.parquet as pq

from tests.brute_force.formats import (
    sanitize_name,
    parse_column_code,
    integer,
    parse_record,
    read_as,
    trim,
)

LAYOUTS = [
    "multichoice",
    "ignore_multi",
    "row_table",
    "column_table",
    "mixed",
    "exclude",
]
TYPE_OVERRIDES = {
    "INTEGER": "int",
    "NUMERIC": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TEXT": "string",
}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def plain(value):
    """A value without its time zone, which is UTC throughout."""
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def strip_html(markup):
    return trim(
        re.sub("[ \t\r\n\f\xa0]+", " ", html.unescape(re.sub("<[^>]*>", "", markup)))
    )


class Study:
    def __init__(self, folder, rebuild=False):
        self.folder, self.rebuild = folder, rebuild

    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            Item(**{column: plain(value) for column, value in row.items()})
            for row in rows
        ]

    def pages(self, kind):
        pages = sorted(self.table("meta_pages"), key=lambda page: page.page_id)
        return [
            re.sub("(?s)<!--.*?-->", "", page.html)
            for page in pages
            if page.page_kind == kind
        ]

    def page_rows(self, kind):
        """Summary and cells of the rows of tables that are not nested."""
        for page in self.pages(kind):
            for attributes, content in re.findall(
                "(?is)<table([^>]*)>(.*?)</table>", page
            ):
                summary = "".join(re.findall('summary="(.*?)"', attributes))
                for row in re.split(
                    "(?i)<tr[^>]*>",
                    re.sub(r"(?is)<(thead|tfoot)>.*?</\1>", "", content),
                ):
                    cells = [
                        strip_html(cell) for cell in re.split("(?i)<td[^>]*>", row)[1:]
                    ]
                    if len(cells) >= 3:
                        yield summary, cells

    def config(self, file_name):
        lines = (
            line for line in self.table("config_lines") if line.file_name == file_name
        )
        return sorted((line.line_no, line.line_text) for line in lines)

    def settings(self, file_name):
        lines = [
            text
            for _, text in self.config(file_name)
            if "=" in text and not trim(text).startswith("#")
        ]
        return dict(map(trim, line.split("=", 1)) for line in lines)

    @cached_property
    def dictionary(self):
        rows = (
            (parse_column_code(cells[1]), integer(cells[0], 32))
            for _, cells in self.page_rows("dictionary")
        )
        return {
            code: position
            for code, position in rows
            if code and position and position > 0
        }

    @cached_property
    def width(self):
        return 1 + max(self.dictionary.values(), default=0)

    @cached_property
    def codings(self):
        lists = defaultdict(dict)
        for summary, cells in self.page_rows("codings"):
            words = summary.split(" ")
            if len(words) == 2 and integer(words[1]) is not None:
                code = trim(cells[1].replace("(not selectable)", ""))
                code = code if integer(code, 32) is None else str(int(code))
                lists[int(words[1])][code] = Item(
                    meaning=cells[2], parent="".join(cells[3:4]) or None
                )
        codings = {}
        for coding_id, entries in lists.items():
            all_integer = all(integer(code, 32) is not None for code in entries)
            ordered = {
                code: entries[code]
                for code in sorted(entries, key=int if all_integer else str)
            }
            codings[coding_id] = Item(all_integer=all_integer, entries=ordered)
        return codings

    def match(self, coding_id, text):
        coding = self.codings[coding_id]
        code = str(integer(text)) if coding.all_integer else trim(text)
        return code if code and code in coding.entries else None

    def meaning(self, coding_id, text):
        code = self.match(coding_id, text)
        return code and self.codings[coding_id].entries[code].meaning

    @cached_property
    def catalogue(self):
        fields = {}
        for line in sorted(self.table("field_lines"), key=lambda line: line.line_no):
            cells = line.line_text.split("\t")
            if line.line_no == 1 or len(cells) < 26:
                continue
            field = Item(
                field_id=integer(cells[0]),
                title=cells[1],
                value_type=integer(cells[5]),
                base_type=integer(cells[6]),
                item_type=integer(cells[7]),
                units=cells[12],
                category_id=integer(cells[13]),
                coding_id=integer(cells[14]),
                notes=cells[20],
                item_count=integer(cells[24]),
                order=read_as(cells[25], "double"),
            )
            if None not in vars(field).values():
                field.units, field.notes = field.units or None, field.notes or None
                field.coding_id = max(field.coding_id, 0) or None
                fields[field.field_id] = field
        return fields

    @cached_property
    def categories(self):
        categories = {}
        for page in self.pages("categories"):
            items = []
            for tag, href, label in re.findall(
                '(?s)<(/?li)>|<a href="(.*?)">(.*?)</a>', page
            ):
                if tag:
                    items = items + [None] if tag == "li" else items[:-1]
                elif (
                    items[-1] is None
                    and strip_html(label)
                    and (integer(href.partition("=")[2]) or 0) > 0
                ):
                    items[-1] = (int(href.partition("=")[2]), strip_html(label))
                    if all(items):
                        parent = items[-2][0] if len(items) > 1 else None
                        categories[items[-1][0]] = Item(
                            parent=parent, labels=[label for _, label in items]
                        )
        settings = self.settings("rebuild_tables" if self.rebuild else "table_settings")
        taken = set()
        for category_id, category in sorted(categories.items()):
            prefix = (
                categories[category.parent].labels[-1] + "_" if category.parent else ""
            )
            category.natural_name = name = sanitize_name(
                prefix + category.labels[-1], "T_"
            ).lower()
            category.renamed = name in taken
            category.table = f"{name}_{category_id}" if name in taken else name
            taken.add(name)
            category.wishes = [
                value.lower()
                for key, value in settings.items()
                if key.lower() == category.table
            ]
            category.layout = next(
                (layout for layout in LAYOUTS if layout in category.wishes), "row_table"
            )
        return categories

    @cached_property
    def ignored(self):
        return {
            integer(text.split()[0])
            for no, text in self.config("ignore_fields")
            if no != 1 and text.split()
        } - {0}

    @cached_property
    def bindings(self):
        bindings = {}
        for field_id, cells in group_by_key(
            (code[0], code[1:]) for code in self.dictionary
        ).items():
            field = Item(
                **vars(self.catalogue.get(field_id, Item(title=None, category_id=None)))
            )
            category = self.categories.get(field.category_id)
            field.cells, field.indexes, field.table = (
                sorted(cells),
                sorted({index for _, index in cells}),
                None,
            )
            if field_id in self.ignored:
                field.status = "ignored"
            elif field_id not in self.catalogue:
                field.status = "no_field"
            elif not category or (self.rebuild and not category.wishes):
                field.status = "no_category"
            else:
                field.status = "excluded" if category.layout == "exclude" else "bound"
                field.table, field.layout = category.table, category.layout
            bindings[field_id] = field
        return bindings

    @cached_property
    def fields(self):
        overrides = self.settings("type_overrides")
        fields = {
            field_id: field
            for field_id, field in self.bindings.items()
            if field.status == "bound"
        }
        for field in fields.values():
            field.coded = field.value_type != 51 and field.coding_id in self.codings
            field.flagged = (
                field.coded
                and field.value_type in (21, 22)
                and field.layout != "ignore_multi"
            )
            field.all_integer = (
                field.coded and self.codings[field.coding_id].all_integer
            )
            by_value_type = {11: "int", 31: "double", 51: "date", 61: "timestamp"}
            field.declared_type = by_value_type.get(
                field.value_type, "int" if field.all_integer else "string"
            )
            field.data_type = TYPE_OVERRIDES.get(
                overrides.get(str(field.field_id), "").upper(), field.declared_type
            )
        return fields

    @cached_property
    def tables(self):
        tables = {}
        in_order = sorted(
            self.fields.values(), key=lambda field: (field.order, field.field_id)
        )
        for name, fields in group_by_key(
            (field.table, field) for field in in_order
        ).items():
            table = tables[name] = Item(fields=fields, layout=fields[0].layout)
            table.has_flags = any(field.flagged for field in fields)
            table.mode = (
                "columns"
                if table.has_flags or table.layout in ("column_table", "mixed")
                else "rows"
            )
            table.instances = {
                instance for field in fields for instance, _ in field.cells
            }
            table.sizes = {field.indexes[-1] for field in fields}
            table.keys = ["eid"] + ["instance_id"] * any(table.instances)
            table.keys += ["array_index"] * (table.mode == "rows" and any(table.sizes))
            singles, slots = [], []
            for field in fields:
                if field.flagged:
                    entries = self.codings[field.coding_id].entries.items()
                    singles += [
                        Item(
                            field=field, kind="flag", code=c, index=None, text=e.meaning
                        )
                        for c, e in entries
                    ]
                elif table.mode == "columns" and field.indexes[-1]:
                    for index in field.indexes:
                        slots.append(
                            Item(
                                field=field,
                                kind="slot",
                                code=None,
                                index=index,
                                text=field.title,
                            )
                        )
                else:
                    singles.append(
                        Item(
                            field=field,
                            kind="value",
                            code=None,
                            index=None,
                            text=field.title,
                        )
                    )
            table.columns, taken = singles + slots, {
                "",
                "eid",
                "instance_id",
                "array_index",
            }
            for number, (column, proposal) in enumerate(
                zip(table.columns, self.proposed_names(table.columns)), 1
            ):
                column.name = f"{proposal}_c{number}" if proposal in taken else proposal
                column.data_type = (
                    "int" if column.kind == "flag" else column.field.data_type
                )
                taken.add(column.name)
        return tables

    @cached_property
    def reserved(self):
        return {
            trim(text.split("|")[0]).upper()
            for no, text in self.config("reserved_words")
            if no != 1
        } - {""}

    def proposed_names(self, columns):
        seen = Counter()
        for column in columns:
            name = sanitize_name(column.text, "F_") + (
                "" if column.index is None else f"_{column.index}"
            )
            base = re.sub(
                r"[^\w\s]",
                "",
                ("R_" * (name in self.reserved) + name).replace("__", "_"),
                flags=re.ASCII,
            )
            seen[base] += 1
            yield (base if seen[base] == 1 else f"{base[:58]}_{seen[base]}").replace(
                "__", "_"
            ).lower()

    @cached_property
    def withdrawn(self):
        listed = (
            (integer(trim(line.line_text)), line.listed_at)
            for line in self.table("withdrawal_lines")
        )
        return dict(group_by_key(pair for pair in listed if pair[0] is not None))

    @cached_property
    def lines(self):
        """The basket's lines, oldest first, each with its cells and verdict."""
        lines = sorted(
            self.table("basket_lines"),
            key=lambda line: (line.extracted_at, line.line_id),
        )
        newest = {}
        for line in lines:
            line.cells, line.eid = parse_record(line.line_text) or [], None
            if line.line_no == 1:
                line.verdict = "header"
            elif len(line.cells) != self.width:
                line.verdict = "ragged"
            elif integer(line.cells[0]) is None:
                line.verdict = "bad_id"
            else:
                line.eid = integer(line.cells[0])
                line.verdict = (
                    "withdrawn" if line.eid in self.withdrawn else "superseded"
                )
                line.filled = {
                    code: line.cells[at]
                    for code, at in self.dictionary.items()
                    if line.cells[at]
                }
                newest[line.eid] = line
        for eid in newest.keys() - self.withdrawn.keys():
            newest[eid].verdict = "kept"
        return lines

    @cached_property
    def kept(self):
        return {line.eid: line for line in self.lines if line.verdict == "kept"}

    @cached_property
    def answers(self):
        return [
            Item(
                key=(eid, *code),
                eid=eid,
                field=self.fields[code[0]],
                instance=code[1],
                index=code[2],
                text=text,
            )
            for eid, record in self.kept.items()
            for code, text in record.filled.items()
            if code[0] in self.fields
        ]

    @cached_property
    def routed(self):
        """The answers behind each row, by table, id, instance and array index."""
        counting = (
            a
            for a in self.answers
            if trim(a.text) or a.field.all_integer or not a.field.flagged
        )
        rows = group_by_key(
            (
                (
                    a.field.table,
                    a.eid,
                    a.instance,
                    a.index * (self.tables[a.field.table].mode == "rows"),
                ),
                a,
            )
            for a in counting
        )
        return {("participant", eid, 0, 0): [] for eid in self.kept} | rows

    @cached_property
    def schemas(self):
        schemas = {
            "participant": [
                ("eid", "bigint"),
                ("unique_participant_identifier", "bigint"),
            ]
        }
        for name, table in self.tables.items():
            keys = [(key, "bigint" if key == "eid" else "int") for key in table.keys]
            schemas[name] = keys + [
                (column.name, column.data_type) for column in table.columns
            ]
        return schemas

    @cached_property
    def contents(self):
        contents = {name: [] for name in self.schemas}
        for (name, eid, instance, index), answers in self.routed.items():
            if name == "participant":
                contents[name].append((eid, eid))
                continue
            row = [
                {"eid": eid, "instance_id": instance, "array_index": index}[key]
                for key in self.tables[name].keys
            ]
            for column in self.tables[name].columns:
                own = {
                    answer.index: answer.text
                    for answer in answers
                    if answer.field is column.field
                }
                if column.kind == "flag":
                    row.append(
                        int(
                            column.code
                            in [
                                self.match(column.field.coding_id, text)
                                for text in own.values()
                            ]
                        )
                    )
                else:
                    row.append(
                        read_as(
                            own.get(index if column.index is None else column.index),
                            column.data_type,
                        )
                    )
            contents[name].append(tuple(row))
        return contents

    @cached_property
    def staged_columns(self):
        columns = group_by_key(
            (column.target_table, column.column_no)
            for column in self.table("staged_columns")
        )
        return {name: sorted(numbers) for name, numbers in columns.items()}

    @cached_property
    def current(self):
        """The current staged rows by table."""
        newest = {}
        for row in sorted(
            self.table("staged_rows"), key=lambda row: (row.staged_at, row.row_id)
        ):
            row.eid = integer(row.eid)
            key = (row.target_table, row.eid, row.instance_id, row.array_index)
            fits = row.cell_values and len(row.cell_values) == len(
                self.staged_columns.get(row.target_table, [])
            )
            if fits and None not in key and row.eid not in self.withdrawn:
                newest[key] = row
        return group_by_key((row.target_table, row) for row in newest.values())
