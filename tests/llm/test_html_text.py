import time
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomledger.llm.html_text import extract_text, render
from tests.llm.corpus import get_executed_plan

LAYOUT_CASES = {
    "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c -->seen": "seen",
    "<h1>Head</h1><p>one\n  two<p> a<b>b </b> <i>c</i><div>d</div><div>e</div>": "Head\n\none two\n\nab c\n\nd\ne",
    "a<br>b<br><br>c<br><p>d</p>e</p>f</br>g": "a\nb\n\nc\n\nd\n\ne\n\nf\ng",
    "&lt;a&gt; &amp;&nbsp;&nbsp;&#233; 1 < 2": "<a> &  é 1 < 2",
    "x<pre>\n  a\n\n   b</pre>y": "x\n\n  a\n\n   b\n\ny",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=20>f</ol><li>g</ul>h": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  20. f\n- g\n\nh"
    ),
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>q</blockquote>": "term\n  meaning\nother\n\n  q",
    "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c<b>d</b></span>e": "be",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<details><summary>s</summary>a<p>b</details><details open>c</details><dialog>d</dialog>": "s\nc",
    "<template><p>a</template><noscript><p>b</noscript><div hidden/>c</div>d": "d",
    "<body hidden>a": "",
    "<A TITLE='>' x=1>a</A><svg><title/><text>b</text></svg><textarea><i></textarea><![x]><a href='": "ab<i>",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    "<b><p>a</b>b</p><h2>c<h3>d</h2>e": "ab\n\nc\n\nd\n\ne",
    "<table><caption>T<thead><th>name<th>n<tbody><tr><td>x<td>1<tr><td>longer<td>22</table>z": (
        "T\nname    n\nx       1\nlonger  22\n\nz"
    ),
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>日本<td>e<tr><td colspan=2>f<td>g<br>h</table>": (
        "a  b     c\n   日本  e\nf        g\n         h"
    ),
    "<table>stray<form><tr><td><table><td>a<td>b<tr><td>c</table><td>d</table><td>e": "stray\na  b  d\nc\n\ne",
    "<a hidden href=x><div>a</a></div><p>rest of page": "rest of page",
    "<font style='display:none'><ul><li>a<br><li>b</font>c</ul>d": "- c\n\nd",
    "<b hidden><i style='visibility:hidden'><p>a</b>b</i>c": "c",
    "<a hidden><div>a<a>b</a></div>c": "b\nc",
    "<ol reversed><li>a<li>b</ol><pre>c  d<b style='white-space:normal'>  e</b></pre>": "2. a\n1. b\n\nc  d e",
    "<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>": "a  b\n   c\nd  e",
}
TAGS = "p div b a ul ol li table tr td th caption tbody pre br h1 dd blockquote select option button".split()


@pytest.mark.parametrize(("source", "text"), LAYOUT_CASES.items())
def test_layout(source, text):
    assert render(source) == text


@pytest.mark.parametrize("depth", [126, 127, 128, 5000])
@pytest.mark.parametrize("wrapper", ["<div>", "<font>"])
def test_unclosed_wrappers_do_not_affect_layout(wrapper, depth):
    assert {
        source: render(wrapper * depth + source) for source in LAYOUT_CASES
    } == LAYOUT_CASES


def test_wide_cells_and_spans_keep_later_columns_aligned():
    for wide_cell in ("x" * 80, "word " * 40):
        lines = render(
            f"<table><tr><td>{wide_cell}<td>|<tr><td>short<td>|</table>"
        ).split("\n")
        assert len({line.index("|") for line in lines if "|" in line}) == 1
        assert (
            " ".join(lines).replace("|", "").split() == [*wide_cell.split(), "short"]
            and max(map(len, lines)) <= 83
        )
    colspan_row, plain_row = render(
        f"<table><tr><td colspan=70>a<td>|<tr>{'<td>b' * 70}<td>|</table>"
    ).split("\n")
    assert colspan_row.index("|") == plain_row.index("|") == 210


def test_render_time_scales_with_output_size():
    start_time = time.process_time()
    assert render("<ul><li>x" * 4000).split("\n") == [
        f"{'  ' * depth}- x" for depth in range(4000)
    ]
    assert render("<table><td>x" * 20_000).split() == ["x"] * 20_000
    assert time.process_time() - start_time < 20


def written_and_laid_out(node):
    """Return the HTML and expected text lines for a word (str), list of nodes or two-column table (tuple of rows)."""
    if isinstance(node, str):
        return node, [node]
    if isinstance(node, list):
        items = list(map(written_and_laid_out, node))
        lines = [
            ("  " if i else "- ") + line
            for _, item_lines in items
            for i, line in enumerate(item_lines)
        ]
        return f"<ul>{''.join(f'<li>{markup}' for markup, _ in items)}</ul>", lines
    rows = [list(map(written_and_laid_out, row)) for row in node]
    width = max(len(line) for (_, left), _ in rows for line in left) + 2
    line_pairs = (
        pair
        for (_, left), (_, right) in rows
        for pair in zip_longest(left, right, fillvalue="")
    )
    lines = [(left.ljust(width) + right).rstrip() for left, right in line_pairs]
    return (
        f"<table>{''.join(f'<tr><td>{left}<td>{right}' for (left, _), (right, _) in rows)}</table>",
        lines,
    )


def lists_and_tables(inner):
    return st.lists(inner, min_size=1) | st.lists(
        st.tuples(inner, inner), min_size=1
    ).map(tuple)


@given(
    st.recursive(
        st.text("abc", min_size=1, max_size=70), lists_and_tables, max_leaves=20
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_generated_pages_match_recursive_reference_layout(node):
    markup, lines = written_and_laid_out(node)
    assert render(markup).split("\n") == lines


def test_renders_deeply_nested_tables_and_lists():
    assert render("<table><td>" * 2000 + "a<td>b<p hidden><b>c</b></p>") == "a  b"
    assert render("<ul><li>" * 2000 + "a") == "- " * 2000 + "a"
    assert render("<table>" + "<font>" * 5000 + "<tr><td>a<td>b") == "a  b"


@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=40,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_visible_words_appear_exactly_once_for_any_tag_sequence(tags):
    words = render("".join(f"{tag} w{i} " for i, tag in enumerate(tags))).split()
    assert sorted(word for word in words if word[0] == "w") == sorted(
        f"w{i}" for i in range(len(tags))
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;='\" \0[]-?!x1",
                "<![",
                "<!--",
                "<td colspan=",
                "<table>",
                "9" * 5000,
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_renders_malformed_markup(fragments):
    assert isinstance(render("".join(fragments)), str)


def test_extract_text_handles_edge_case_pages(spark):
    nested_page = "<ul><li><table><td>" * 2000 + "deep"
    long_page = "<p>word" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, nested_page),
        (4, long_page),
        (5, f"&#{'9' * 5000};"),
    ]
    pages = spark.createDataFrame(
        [(*row, "clash") for row in rows], "page_id long, html string, text string"
    )
    extracted = extract_text(pages.coalesce(2))
    null, empty, original, duplicate, nested_page, long_page, invalid_entity = (
        row.text for row in extracted.collect()
    )
    assert (null, empty, original, duplicate, invalid_entity) == (
        None,
        "",
        "a",
        "a",
        "�",
    )
    assert nested_page.endswith("deep") and long_page == "\n\n".join(["word"] * 50_000)
    assert extracted.columns == pages.columns and "Exchange" not in get_executed_plan(
        extracted
    )
    assert extract_text(pages.limit(0)).collect() == []
