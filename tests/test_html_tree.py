import pytest

from unbasket.sources.html_tree import body_rows, linked_items


def parse_table_cells(html):
    return [
        row["cells"] for row in sorted(body_rows(html), key=lambda row: row["place"])
    ]


def parse_item_paths(html):
    return {item["item_id"]: "/".join(item["labels"]) for item in linked_items(html)}


@pytest.mark.parametrize(
    ("html", "rows"),
    [
        ("<TABLE><TR><TD>a<TD>b<TR><TH>h<TD>c</TABLE>", [["a", "b"], ["c"]]),
        ("<table><td>no row tag", [["no row tag"]]),
        ("<table><thead><tr><td>h<tbody><tr><td>b<tfoot><tr><td>f</table>", [["b"]]),
        ("<table><caption>c<tr><td>a</tbody><tr><td>b</table>", [["a"], ["b"]]),
        ("<table><!-- <tr><td>x --><tr><td/>a<td></table><td>stray", [["a", ""]]),
        (
            "<table><tr><td> <i>a&nbsp;\n b</i>&lt;c&#x27; <script>x<y</script>",
            [["a b<c'"]],
        ),
        (
            "<table><tr><td>a<table><tr><td>in</table>z<td>b<tr><td>c</table>",
            [["ainz", "b"], ["in"], ["c"]],
        ),
        ("<div><table><form><tr><td><b>a</div></p><td>b</b></table>", [["a", "b"]]),
        ("<table><tr><td>a</td></tr><table><tr><td>b", [["a"], ["b"]]),
    ],
)
def test_body_rows(html, rows):
    assert parse_table_cells(html) == rows


@pytest.mark.parametrize(
    ("html", "paths"),
    [
        (
            "<ul><li><a href=?i=1>A</a><ul><li><a href=?i=2>B</ul><li><a href=?i=3>C</ul>",
            {1: "A", 2: "A/B", 3: "C"},
        ),
        (
            "<p>Intro<ul><li><ul><li><a href='g?i=2&x=9'>B</a></ul><a href='g?i=01#top'>A</a></ul>",
            {1: "A", 2: "A/B"},
        ),
        (
            "<ul><li><a href=?i=1><img></a><a href=help>H</a><a href=?i=2>B</a><a href=?i=3>C</a></ul>",
            {2: "B"},
        ),
        ("<ul><li><b><a href=?i=1>A</a></b><ul><li><a href=?i=2>B</a></ul></ul>", {}),
        (
            "<ul><li><a href=?i=0>A</a><li><a href='?x=y&i=2'>B</a><li><a href=?i=3x>C</a></ul>",
            {},
        ),
        (
            "<div><ul><li><a href=?i=1>A</a></ul></div><ol><li><a href=?i=2>B</a></ol>",
            {},
        ),
    ],
)
def test_linked_items(html, paths):
    assert parse_item_paths(html) == paths


def test_linked_items_handles_nesting_beyond_recursion_limit():
    html = "".join(
        f'<ul><li><a href="g?id={item_id}">x</a>' for item_id in range(1, 1501)
    )
    assert parse_item_paths(html)[1500].count("/") == 1499
