import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorcast.llm.html_text import extract_text, render
from sensorcast.llm.queries import page_texts, read_table
from tests.support import make_df, collect_sorted_tuples

HTML_TO_TEXT_CASES = {
    "<h1>Title</h1><p>one\n <b>two</b>s<p>three<div>a</div><div>b</div>": "Title\n\none twos\n\nthree\n\na\nb",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<head><title>t</title><style>p{}</style><script>'</p><p>'</script>x<!-- <p>y -->z": "xz",
    "1 < 2 &amp; &eacute;&nbsp;&#65;&bogus; <a title='a>b'>link</a>": "1 < 2 & é A&bogus; link",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>": "* a\n  9. b\n     c\n  10. d\n* e",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<pre>\n a  b\n\n  c</pre>after": " a  b\n\n  c\n\nafter",
    "<p hidden>no<p>yes<span style='DISPLAY: none !important'>no<span>no</span>no</span>!": "yes!",
    "<div style='visibility:hidden'>no <i style='visibility:visible'>yes</i></div><template><p>no</template>": "yes",
    "<ul><li hidden>no<li>yes</ul><dialog>no</dialog><svg><title/><text>seen</text></svg>": "* yes\n\nseen",
    "<b><p>one</b> two</p>three": "one two\n\nthree",
    "<span style='display:block'>a</span><div style='display:inline'>b</div> c": "a\nb c",
    "<table><tr><th>name<th>n<tr><td>a<td align=right>1<tr><td>longer<td>100</table>": (
        "name    n\na         1\nlonger  100"
    ),
    "<table>stray<caption>cap</caption><td rowspan=2>a<td>b<br>c<tr><td>d<tr><td colspan=2>wide one<td>e": (
        "stray\ncap\na  b\n   c\n   d\nwide one  e"
    ),
    "<table><td>你好<td>x<tr><td><table><td>a<td>b</table><td>y</table><td>z": "你好  x\na  b  y\n\nz",
    "cut <a href='x": "cut",
}


@pytest.mark.parametrize("html", HTML_TO_TEXT_CASES)
def test_renders_expected_text(html):
    assert render(html) == HTML_TO_TEXT_CASES[html]


TAGS = "p div b ul ol li table tr td th tbody caption pre h1 h2 br dd select option button".split()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(tags):
    html = "".join(f"{prefix}{tag}>w{i}w" for i, (prefix, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>x</i>", "<table><td>x", "<ul><li>x", "x< ", "<td rowspan=99999>x"],
)
def test_deeply_nested_and_malformed_pages_render_fully_within_time_limit(unit):
    start = time.process_time()
    assert render("<table>" + unit * 20_000 + "&#" + "9" * 5000).count("x") == 20_000
    assert time.process_time() - start < 20


def test_sample_pages_preserve_visible_characters(spark, small_sample_dir):
    pages_df = read_table(spark, small_sample_dir, "pages").join(
        page_texts(spark, small_sample_dir), "page_id"
    )
    for html, text in collect_sorted_tuples(pages_df, "html", "text"):
        visible_text = re.sub(
            r"(?s)<(script|style|title|noscript)\b.*?</\1>|<!--.*?-->|</?[a-z!][^>]*>?",
            "",
            html,
        )
        assert re.sub(r"[\s*]", "", text) == re.sub(
            r"[\s*]", "", unescape(visible_text)
        )


def test_handles_null_empty_and_duplicate_input(spark):
    schema = "page_id bigint, html string, text string"
    rows = [
        (None, "a", "x"),
        (1, None, "x"),
        (2, "", "x"),
        (3, "<p>b", None),
        (3, "<p>b", None),
    ]
    assert collect_sorted_tuples(extract_text(make_df(spark, rows, schema))) == [
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, "b"),
        (3, "b"),
    ]
    assert extract_text(make_df(spark, [], schema)).collect() == []
