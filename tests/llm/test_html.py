"""Test HTML-to-text rendering against hand-written expected layouts. All pages are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import html_text, queries
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows

LAYOUT_CASES = {
    "inline": ("a<b>b</b> \n <i> c </i>&amp;&nbsp;&#233; 1 < 2", "ab c & é 1 < 2"),
    "margins": (
        "<h1>T</h1><div>a</div><div><p>b</p></div>c<br>d<br><br>e<hr>f",
        "T\n\na\n\nb\n\nc\nd\n\ne\n\nf",
    ),
    "implied paragraph ends": (
        "<p><b>a<br><p>b<div>c</div>d</p>e",
        "a\n\nb\n\nc\nd\n\ne",
    ),
    "unseen": (
        "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style><template>x</template>a",
        "a",
    ),
    "hidden": (
        "<p hidden>x<p style='DISPLAY: none'>x<p>a<dialog>x</dialog><i aria-hidden=true>b</i>",
        "a\n\nb",
    ),
    "visibility": (
        "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b></div>",
        "a",
    ),
    "style sheet": (
        "<style>.ad,#b{display:none}@media print{i{display:none}}</style><b class='x ad'>x</b><i>a",
        "a",
    ),
    "widgets": (
        "<details><summary>a</summary>x</details><select><option>x<option selected>b</select>",
        "a\nb",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li>d</ul><li>e</ol>f",
        "9. a\n   * b\n     c\n   * d\n10. e\n\nf",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n    b\nc\n\n    d",
    ),
    "preformatted": ("a<pre>\n  b  c\n\n<i>d</i></pre>e", "a\n\n  b  c\n\nd\n\ne"),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>x<br>y<td>1234<td>z</table>",
        "T\nname  n\nx     1234  z\ny",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide<tr><td>b<td>c</table>",
        "a  wide\n   b  c",
    ),
    "stray table content": ("<table>a<td>b</td><p>c</p></table>", "a\n\nc\n\nb"),
    "nested tables": (
        "<table><td><table><td>a<td>b<tr><td>c</table><td>d</table>",
        "a  b  d\nc",
    ),
    "quotes and a cut": (
        '<a title="x>y" href=/a/>a</a><svg><title/><text>b</text></svg> <b class="c',
        "a b",
    ),
    "foot last": ("<table><tfoot><td>c<tbody><td>b<thead><td>a</table>", "a\nb\nc"),
    "spans end with their section": (
        "<table><td rowspan=0>a<td>b<tr><td>c<tbody><td>d</table>",
        "a  b\n   c\nd",
    ),
    "huge spans": (
        "<table><td colspan=999999999>a<td>b<tr><td>long<td>c</table>",
        "a        b\nlong  c",
    ),
    "reversed": (
        "<ol reversed><li>a<li hidden>x<li>b<li value=7>c<li>d</ol>",
        "4. a\n3. b\n7. c\n6. d",
    ),
    "types": (
        "<ol type=a start=26><li>a<li>b<li type=I value=1994>c<li value=0>d",
        "z. a\naa. b\nMCMXCIV. c\n0. d",
    ),
    "list styles": (
        "<ul style='list-style: none inside'><li>a<li style=list-style-type:lower-roman>b",
        "a\nii. b",
    ),
    "items of blocks": (
        "<ul><li><p>a<p>b<li><li><ol><li>c</ol></ul>",
        "* a\n\n  b\n* 1. c",
    ),
    "kept lines": ("<p style='white-space:pre-line'>a   b\n  c", "a b\nc"),
    "long reference": ("&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "65;", "�A"),
}

# Each case is a (stylesheet, body) pair in which every "yes" is visible and every "no" is hidden.
CSS_CASCADE_CASES = {
    "tabs": (
        ".tab{display:none}.tab.on{display:block}",
        '<div class="tab on">yes</div><div class=tab>no</div>',
    ),
    "source order": (
        ".b{display:none}.a{display:block}",
        '<p class="a b">yes<p class="b a">yes<p class=b>no',
    ),
    "compound": ("div.ad{display:none}", "<div class=ad>no</div><p class=ad>yes"),
    "descendant": (
        ".m .ad{display:none}",
        "<div class=m><p><b class=ad>no</b></div><b class='m ad'>yes",
    ),
    "case": ("P{display:none}.A{display:none}", "<p>no</p><b class=a>yes"),
    "child": ("body>div>b{display:none}", "<div><b>no</b><i><b>yes"),
    "siblings": (
        "i+b,u~s{display:none}",
        "<s>yes </s><u></u><i></i><b>no</b><b>yes</b><s>no",
    ),
    "specificity": (
        "#a{display:block}p.b.c{display:none}*{display:block}",
        "<p id=a class='b c'>yes<p class='b c'>no",
    ),
    "important": (
        "p{display:none ! important}#a{display:block}",
        "<b>yes</b><p id=a style=display:block>no",
    ),
    "attribute wins": (
        "#a{display:none!important}",
        "<p id=a style='display:block!important;display:none'>yes",
    ),
    "attributes": (
        "[lang|=en],a[href$='.PDF' i]{display:none}",
        "<p lang=en-GB>no<p lang=eng>yes<a href=a.pdf>no",
    ),
    "negation": (
        "li:not(.on,:first-child){display:none}",
        "<li>yes<li>no<li class=on>yes",
    ),
    "positions": (
        "td:nth-child(2n+3),table>tbody>:last-child{display:none}",
        "<table><td>yes<td>yes<td>no<tr><td>no",
    ),
    "states": (
        "p{display:none}:checked+p,b:hover+p{display:block}",
        "<input checked><p>yes</p><b></b><p>no",
    ),
    "pseudo-elements": ("p::after,p:before,b{display:none}", "<p>yes<b>no"),
    "root": ("html.js b,body{display:none}", "<html class=js><body>yes<b>no"),
    "media": (
        "@media (max-width:40em){p{display:none}}@media (min-width:600px){b{display:none}}",
        "<p>yes<b>no",
    ),
    "hidden overridden": (
        "p{display:block}b{display:revert}",
        "<p hidden>yes<b hidden>no",
    ),
    "invalid values": (
        "p{display:hidden}b{display:none;display:nonsense;x-display:block}",
        "<p>yes<b>no",
    ),
    "comments": (
        "<!--/*p{display:none}*/@import 'a';b{display:none}p{content:'}p{display:none'}",
        "<p>yes<b>no",
    ),
    "an escape and a cut": (".a\\:b{display:none", "<p>yes<b class=a:b>no"),
}
CSS_FRAGMENTS = [
    *"{}[]():;,>+~*.#'\"\\=@! an1-",
    ":not(",
    ":nth-child(",
    "@media ",
    "{display:none}",
]
TAGS = "p b li ul ol table tr td tbody caption h1 pre dd a br div blockquote button".split()


@pytest.mark.parametrize("html, text", LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_renders_expected_layout(html, text):
    assert html_text.render(html)[1] == text


@pytest.mark.parametrize(
    "sheet, body", CSS_CASCADE_CASES.values(), ids=CSS_CASCADE_CASES
)
def test_css_cascade_determines_visibility(sheet, body):
    text = html_text.render(f"<style>{sheet}</style>{body}")[1]
    assert re.findall("yes|no", text) == ["yes"] * body.count("yes")


COMPOUND_SELECTORS = st.sampled_from(["*", "div", "span", ".a", ".b", "div.a", ".a.b"])
SELECTORS = st.lists(
    st.tuples(st.sampled_from(" >+~"), COMPOUND_SELECTORS), min_size=1, max_size=3
)
RULES = st.lists(
    st.tuples(SELECTORS, st.sampled_from(["none", "block"]), st.booleans()), max_size=6
)
ELEMENTS = st.sampled_from(["div", "span"])
CLASSES = st.sampled_from([set(), {"a"}, {"b"}, {"a", "b"}])
FORESTS = st.recursive(
    st.just([]),
    lambda children: st.lists(
        st.tuples(ELEMENTS, CLASSES, children), min_size=1, max_size=4
    ),
    max_leaves=12,
)


def matches_selector(
    selector: list[tuple[str, str]], path: list[tuple[list, int]]
) -> bool:
    """Check by backtracking whether the last element in a path of (siblings, index) pairs matches ``selector``."""
    (combinator, compound), (siblings, index) = selector[-1], path[-1]
    tag, *classes = compound.split(".")
    if tag not in ("", "*", siblings[index][0]) or not siblings[index][1].issuperset(
        classes
    ):
        return False
    ancestors = [path[:depth] for depth in range(1, len(path))]
    prev_siblings = [[*path[:-1], (siblings, i)] for i in range(index)]
    candidates = {
        " ": ancestors,
        ">": ancestors[-1:],
        "~": prev_siblings,
        "+": prev_siblings[-1:],
    }[combinator]
    return len(selector) == 1 or any(
        matches_selector(selector[:-1], candidate) for candidate in candidates
    )


def build_reference_page(
    forest: list, rules: list, path: list
) -> tuple[str, list[str]]:
    """Return the HTML for ``forest``, with a unique word in each element, and the words visible under ``rules``."""
    markup, visible_words = "", []
    for index, (tag, classes, children) in enumerate(forest):
        node_path = [*path, (forest, index)]
        word, (inner_html, child_words) = "w" + "_".join(
            str(i) for _, i in node_path
        ), build_reference_page(children, rules, node_path)
        matched_rules = [
            (
                important,
                sum(part.count(".") for _, part in selector),
                sum(part[0].isalpha() for _, part in selector),
                order,
                display,
            )
            for order, (selector, display, important) in enumerate(rules)
            if matches_selector(selector, node_path)
        ]
        markup += f"<{tag} class='{' '.join(classes)}'> {word} {inner_html}</{tag}>"
        visible_words += (
            []
            if matched_rules and max(matched_rules)[-1] == "none"
            else [word, *child_words]
        )
    return markup, visible_words


@settings(deadline=None, max_examples=300)
@given(FORESTS, RULES)
def test_visible_words_match_reference_cascade(forest, rules):
    sheet = "".join(
        f"{''.join(map(''.join, selector))[1:]}{{display:{display}{'!important' * important}}}"
        for selector, display, important in rules
    )
    body, expected = build_reference_page(
        forest, rules, [([("html", set())], 0), ([("head", set()), ("body", set())], 1)]
    )
    assert html_text.render(f"<style>{sheet}</style>{body}")[1].split() == expected


def test_nesting_depth_does_not_affect_visibility_or_layout():
    page = "<div style='display:none'><p>x</p></div><table><td>a<td>b<tr><td>c<td>d</table><ol><li>e<li>f</ol>"
    assert html_text.render("<font>" * 50_000 + page * 500)[1] == "\n\n".join(
        ["a  b\nc  d\n\n1. e\n2. f"] * 500
    )


def test_large_rowspan_reserves_its_column():
    lines = html_text.render("<table><td rowspan=150>a" + "<td>b<tr>" * 151)[1].split(
        "\n"
    )
    assert lines == ["a  b", *["   b"] * 149, "b"]


@pytest.mark.parametrize(
    "wide", ["x" * 80, "word " * 200, "x" * 5_000], ids=["fits", "wraps", "unbreakable"]
)
def test_wide_cell_preserves_column_alignment(wide):
    text = html_text.render(
        f"<table><td>{wide}<td>|<tr><td>a<td>|<tr><td>b<td>|{wide}</table>"
    )[1]
    assert len({line.index("|") for line in text.split("\n") if "|" in line}) == 1
    assert sorted(text.replace("|", " ").split()) == sorted(
        f"a b {wide} {wide}".split()
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(CSS_FRAGMENTS)))
def test_tolerates_malformed_css(fragments):
    assert (
        html_text.render(f"<style>{''.join(fragments)}</style><p class=a></p>w")[1]
        == "w"
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=30,
    )
)
def test_arbitrary_nesting_does_not_drop_or_duplicate_text(tags):
    text = html_text.render("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))[1]
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>", "<blockquote>"]
)
def test_deeply_nested_pages_preserve_text(opening):
    assert html_text.render(f"{opening}w " * 10_000)[1].count("w") == 10_000


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "<title> a\n b</title>c"),
        (2, "<title> a\n b</title>c"),
        (3, "<p>w" * 50_000),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, html string"), "text"
    )
    expected = [
        (1, None, ""),
        (None, None, ""),
        (2, "a b", "c"),
        (2, "a b", "c"),
        (3, None, "\n\n".join("w" * 50_000)),
    ]
    assert_rows(
        html_text.extract_text(pages_df).select("page_id", "title", "text"), expected
    )
    assert html_text.extract_text(pages_df.limit(0)).count() == 0
