"""Tests for browser-compatible HTML parsing, using synthetic malformed markup."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tourledger.sources import markup
from tourledger.sources.markup import parse_html, compile_selector


@pytest.mark.parametrize(
    ("html", "css", "texts"),
    [
        (
            "<P CLASS='a  b'>x<b>y</b>z</P><p class=ab>no</p><p class=A>no</p>",
            "p.a",
            ["xyz"],
        ),
        (
            "<!-- <i>no</i> --><script>'<i>no</i>'</SCRIPT ><i>yes</i><!-- <i>no",
            "i",
            ["yes"],
        ),
        (
            "<template><i>no</i></template><noscript><i>yes</i></noscript><textarea><i>no",
            "i",
            ["yes"],
        ),
        ("<i>1 < 2 &amp; 3 &#62; 2&nbsp</i>", "i", ["1 < 2 & 3 > 2\xa0"]),
        ("<i>a\r\nb\rc</i>", "i", ["a\nb\nc"]),
        ('<i title="a > b" class="x" class="y">z</i>', ".x", ["z"]),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d", "li", ["a", "bc", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", "table tbody tr", ["ab", "c"]),
        ("<table><thead><tr><th>no<tbody><tr><td>a</div>b", "tbody tr", ["ab"]),
        ("<select><option>a<option>b</select>c", "option", ["a", "b"]),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dt", ["a", "c"]),
        ("<i>a<br>b<img src=x/></i>c", "i", ["ab"]),
        ("<svg><use href='#a'/></svg><span/>a", "use", [""]),
        ("<i>a</b>b<b class='cut", "i", ["ab"]),
        ("<div class=a><div class=a><i>once</i></div></div>", ".a i", ["once"]),
        (
            "<span><div class=p><li>a</span><li>b<li>c</div></span><li>no",
            ".p li",
            ["a", "b", "c"],
        ),
        ("<svg><title/></svg><i>yes</i>", "i", ["yes"]),
        (
            "<noframes><i>no</i></noframes><script/><i>no</i></script x><i>yes</i>",
            "i",
            ["yes"],
        ),
        (
            "<script><!-- <script>a</script><i>no</i> --></script><i>yes</i>",
            "i",
            ["yes"],
        ),
        (
            "<script><!-- a</script><i>yes</i><script>'<script>'</script><i>too</i>",
            "i",
            ["yes", "too"],
        ),
        ("<!--><i>a</i><![if x]><i>b</i><![ y><!-- --!><i>c &", "i", ["a", "b", "c &"]),
        ('{"error": "timeout"}', "i", []),
    ],
)
def test_selector_returns_expected_text(html, css, texts):
    assert [
        element.text for element in parse_html(html).select(compile_selector(css))
    ] == texts


def test_href_preserves_query_parameters_that_resemble_entities():
    assert (
        parse_html('<a HREF="/x?a=1&amp;b=2&copy=3">').href_of(compile_selector("a"))
        == "/x?a=1&b=2&copy=3"
    )


def test_deep_nesting_does_not_hit_recursion_limit():
    assert (
        parse_html("<div>" * 50_000 + "<i>deep").text_of(compile_selector("div i"))
        == "deep"
    )


@pytest.mark.parametrize(
    ("opening", "then"),
    [
        ("<div>", "</b>"),
        ("<b><div>", "</b>"),
        ("<div>", "<i>"),
        ("<span>", "<li>"),
        ("<a ", "<a "),
        ("<!--", "</"),
    ],
)
def test_large_malformed_page_parses_in_linear_time(opening, then):
    def measure_cpu_seconds(size: int) -> float:
        repeats = size // len(opening + then)
        start_time = time.process_time()
        assert (
            parse_html(opening * repeats + then * repeats).select(
                compile_selector("table i")
            )
            == []
        )
        return time.process_time() - start_time

    assert measure_cpu_seconds(2_000_000) < 40 * max(measure_cpu_seconds(200_000), 0.05)


FRAGMENTS = [
    "<",
    ">",
    "</",
    "/>",
    "<!--",
    "-->",
    "<![",
    "<tr",
    "<li>",
    "<svg",
    "<script>",
    "=",
    '"',
    "'",
    "&#",
    "9" * 5000,
]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_arbitrary_markup_does_not_raise(html):
    parse_html(html).text.encode()


def test_previously_seen_markup_uses_fast_path(monkeypatch):
    row = "<tr class='row row'><td>1 &lt; 2<br><td><b>3</b></td></tr>"
    parse_html(f"<table>{row}")
    fallback_calls = []
    monkeypatch.setattr(
        markup._Page, "updatepos", lambda page, i, j: fallback_calls.append(j) or j
    )
    page = parse_html(f"<table>{row * 500}</table>")
    assert [
        element.text for element in page.select(compile_selector("tbody .row"))
    ] == ["1 < 23"] * 500
    assert len(fallback_calls) < 10


PIECES = [
    *(
        f"<{slash}{name}>"
        for name in "table tr td ul li a b B br svg script template".split()
        for slash in ("", "/")
    ),
    *(
        "<b class='x x'>",
        "<a href='>'>",
        "<b/>",
        "</>",
        "<>",
        "<",
        ">",
        "<!--",
        "-->",
        "&amp",
        "&#1;",
        "\0",
        "text",
    ),
    f"<b title={'x' * 200}>",
]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(PIECES), max_size=40).map("".join))
def test_fast_path_matches_standard_parser(html):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(markup._Page, "_read_familiar", lambda page, i: i)
        expected = parse_html(html).page
    page = parse_html(html).page
    assert (page.texts, page.ends, page.attributes) == (
        expected.texts,
        expected.ends,
        expected.attributes,
    )
