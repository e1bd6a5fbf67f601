"""Tests for HTML-to-text rendering. The markup, including the malformed cases, is synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwright.llm import queries
from slotwright.llm.html_text import extract_text, render
from tests.helpers import assert_same_rows, index_by_key, collect_rows
from tests.llm.corpora import read_sample_rows, table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCK_CASES = {
    "<h1>Title</h1><p>one\n  <b>tw</b>o <i> three</i><div>a</div><div>b</div>": "Title\n\none two three\n\na\nb",
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "x<pre>\n  a\tb\n\n c</pre>y": "x\n\n  a\tb\n\n c\n\ny",
    "<blockquote>q<p>r</blockquote>s": "  q\n\n  r\n\ns",
    "1 < 2 &amp;&amp; 3 &gt; 2&nbsp;&copy &#x41;": "1 < 2 && 3 > 2 © A",
    "<a title='a>b' href=x/>link</a><!-- <p>no --><?php ?><span": "link",
    "a<div style='display:inline'>b</div><span style='display:block'>c</span>": "ab\nc",
}
IMPLIED_TAG_CASES = {
    "<head><title>t</title><p>a<p>b": "a\n\nb",
    "<p hidden>a<p>b<p hidden>c<div>d": "b\n\nd",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "a</div></td></p>b</body>c": "a\n\nbc",
    "<b hidden>a<p>b</b></p>c": "c",
    "<h1 hidden>a<h2>b</h1>c": "b\n\nc",
    "<svg><title/><text>a</text></svg>b": "ab",
}
VISIBILITY_CASES = {
    "<script>var a = '</p><p>x';</script><style>p{}</style><noscript>n</noscript><template><p>t</template>a": "a",
    "<div style='color: red; DISPLAY: none'>a<p>b</div>c": "c",
    "<p style='visibility:hidden'>a <b style='visibility:visible'>b</b> c": "b",
    "<style>.ad, #x {display:none} @media print {p {display:none}}</style><p class='big ad'>a<p id=x>b<p>c": "c",
    "<details><summary>s</summary>a</details><details open>b</details><dialog>c</dialog>": "s\nb",
    "<nav>menu</nav><p aria-hidden=true>seen</p><footer>foot</footer>": "menu\n\nseen\n\nfoot",
}
CSS_CASCADE_CASES = {
    "<style>.off {display:none} .on {display:block}</style><p class='on off'>a<p class=off>b": "a",
    "<style>p.on {display:block} .off {display:none}</style><p class='on off'>a<div class='on off'>b": "a",
    "<style>.off {display:none !important}</style><p class=off style='display:block'>a<p>b": "b",
    "<style>#x {display:none}</style><p id=x style='display:block'>a": "a",
    "<p style='display:none!important;display:block'>a<p style='display:none;display:block'>b": "b",
    "<style>.tab {display:none} .tab.open {display:block}</style><p class=tab>a<p class='open tab'>b": "b",
    "<style>.menu UL {display:none}</style><div class=menu>a<div><ul><li>b</div></div><ul><li>c": "a\n\n- c",
    "<style>div>b {display:none}</style><div><b>a</b><i><b>b</b></i></div>": "b",
    "<style>[data-x='1'], p[lang] {display:none}</style><p data-x=1>a<p data-x=2>b<p lang=en>c": "b",
    "<style>table > tbody > tr > .x {display:none}</style><table><td class=x>a<td>b</table>": "b",
    "<style>p:hover, i + p, :not(a, p, b), > p, p > {display:none}</style><p>a": "a",
    "<template><style>p {display:none}</style></template><p>a": "a",
}
LIST_CASES = {
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng",
    "<ol><li>a<li value=7>b<li>c</ol><ul><li value=3>d": "1. a\n7. b\n8. c\n\n- d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<ol><li hidden>a<li><p>b</p><li></ol>c": "1. b\n\nc",
}
TABLE_CASES = {
    "<table><caption>Cap<tr><th>name<th>n<tr><td>a<td>100</table>z": "Cap\nname | n\na    | 100\n\nz",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>dd<tr><td><td><td>e": "a | b  | c\n  | dd\n  |    | e",
    "<table><tr><td>中文<td>a<br>b<tr><td>x<td>c</table>": "中文 | a\n     | b\nx    | c",
    "<table>stray<tr><td hidden>a<td>b<tr hidden><td>c</table>": "stray\nb",
    "<table><td><table><td>a<td>b</table><td>c</table>": "a | b | c",
}
TAGS = "p b div li ul ol td tr table tbody caption pre h1 dd option br body".split()


@pytest.mark.parametrize(
    ("source", "text"),
    (
        BLOCK_CASES
        | IMPLIED_TAG_CASES
        | VISIBILITY_CASES
        | CSS_CASCADE_CASES
        | LIST_CASES
        | TABLE_CASES
    ).items(),
)
def test_renders_expected_text(source, text):
    assert render(source) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>")]
        ),
        max_size=30,
    )
)
def test_malformed_html_renders_each_visible_word_exactly_once(tags):
    source = "".join(f"{tag}w{i}w" for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render(source)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<p><table><td><i></p>"]
)
def test_deeply_nested_pages_are_not_truncated(opening):
    assert render(f"{opening}x " * 5000).count("x") == 5000


def test_scales_to_many_css_rules_with_deep_nesting():
    rules = "".join(f".c{i} div div b {{display:none}}" for i in range(5000))
    assert (
        render(
            f"<style>{rules}</style><b>x</b><div class=c7>{'<div><b>x</b>' * 5000}"
        ).count("x")
        == 2
    )


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (3, "u", "b"),
        (3, "u", "b"),
    ]
    pages.append((4, "u", "<p>c" * 100_000))
    texts = ["", "", "a", "b", "b", "\n\n".join("c" * 100_000)]
    result_df = extract_text(
        add_conflicting_columns(table(spark, pages, PAGES_SCHEMA), "text")
    )
    expected = [{"page_id": page[0], "text": text} for page, text in zip(pages, texts)]
    assert_same_rows(collect_rows(result_df), expected, ["page_id", "text"])
    assert extract_text(table(spark, [], PAGES_SCHEMA)).isEmpty()


def test_preserves_all_body_text_on_sample_data(spark, sample_dir):
    rows_by_page_id = index_by_key(
        collect_rows(queries.page_texts(spark, sample_dir)), ["page_id"]
    )
    for page in read_sample_rows(sample_dir, "pages"):
        body = re.sub(
            "<[^>]*>", "", page["html"].partition("<body>")[2].replace("<li>", "-")
        )
        assert "".join(rows_by_page_id[page["page_id"],]["text"].split()) == "".join(
            html.unescape(body).split()
        )
