"""Test that articles embedded in page layouts are extracted exactly."""

from __future__ import annotations

import random
import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtape.llm import extraction, queries
from moodtape.llm.documents import read_corpus_table
from moodtape.llm.wrappers import Slot, main_text, match_trees
from tests.compare import rows
from tests.llm.corpus import pages, generate_text

LEGAL_BOILERPLATE = (
    "All rights reserved by the publisher and by nobody else at all. " * 20
)
LAYOUTS = {
    "declared": (
        "<header><h1>Site</h1><nav><a>{other}</a></nav></header>"
        "<div class='cookie-bar'>{other}</div>"
        "<main><article><header><h1>{title}</h1></header>{body}<div class=adSlot>{other}</div>"
        "<footer>{other}</footer></article><section id=comments><article><p>{long}</article>"
        "</section></main><aside>{other}</aside><form><label>{other}</label></form>"
    ),
    "undeclared": (
        "<div class=x1><a>{other}</a> | <a>{other}</a></div>"
        "<div class=y><div class=z7><h1>{title}</h1><div class=q>Print this page</div>"
        "<div class=w>{body}<p>Thanks for reading!</p></div></div>"
        f"<div class=v><p>{{other}}</p></div></div><div class=u><p>{LEGAL_BOILERPLATE}</p></div>"
    ),
    "bare": (
        f"<div><p>{LEGAL_BOILERPLATE}</div>"
        "<div><h2>{title}</h2>{body}</div><div><ul><li><a>{long}</a></ul></div>"
    ),
    "table": (
        "<form><table><tr><td><a>Home</a><td><h1>{title}</h1>{body}<td>{other}"
        "<tr><td>Imprint</table></form>"
    ),
    "discussed": (
        "<div class='page with-sidebar'><div class=k><h1>{title}</h1>{body}</div><div class=m>"
        "<div class=n><b>{other}</b><p>{long}</div>"
        "<div class=n><b>{other}</b><p>{long}</div></div></div>"
    ),
}
HTML_FRAGMENTS = [
    "<",
    "&#",
    *re.findall("<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values())),
]


def site(layout: str, n_pages: int) -> list[tuple[str, str]]:
    """Generate synthetic (HTML, expected text) pairs for one layout."""
    rng, cases = random.Random(layout), []
    for _ in range(n_pages):
        title, paragraphs = generate_text(rng, 5), [
            generate_text(rng, 30) for _ in range(rng.randint(1, 6))
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        noise = {"other": generate_text(rng, 4), "long": generate_text(rng, 300)}
        html = LAYOUTS[layout].format(title=title, body=body, **noise)
        cases.append((html, "\n".join([title, *paragraphs])))
    return cases


def induce_wrapper(htmls) -> Slot:
    return reduce(Slot.merge, map(Slot.of_page, htmls))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_site_wrapper_extracts_articles(layout):
    cases = site(layout, 12)
    wrapper = induce_wrapper(html for html, _ in cases[:9])
    assert [main_text(html, wrapper) for html, _ in cases] == [
        text for _, text in cases
    ]


def test_wrapper_round_trips_through_json():
    cases = site("undeclared", 9)
    serialized = induce_wrapper(
        [*(html for html, _ in cases), "<div>" * 5000]
    ).to_json()
    wrapper = Slot.from_json(serialized)
    assert wrapper.to_json() == serialized
    assert [main_text(html, wrapper) for html, _ in cases] == [
        text for _, text in cases
    ]


def test_keeps_unmarked_boilerplate_without_a_wrapper():
    [(html, _)] = site("undeclared", 1)
    assert "Thanks for reading!" in main_text(html, None)


def test_tree_match_count_equals_full_dp_reference():
    def count_matches_dp(left: Slot, right: Slot) -> int:
        if left.label != right.label:
            return 0
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for i, right_child in enumerate(right.children):
                row.append(
                    max(
                        prev_row[i + 1],
                        row[i],
                        prev_row[i] + count_matches_dp(left_child, right_child),
                    )
                )
        return row[-1] + 1

    def generate_tree(depth: int) -> str:
        names = rng.choices("xyz", k=rng.randint(0, 6) if depth else 0)
        return "".join(
            f'<div class="{name}">{generate_tree(depth - 1)}</div>' for name in names
        )

    rng = random.Random(1)
    for _ in range(200):
        left, right = Slot.of_page(generate_tree(3)), Slot.of_page(generate_tree(3))
        left_nodes, right_nodes = zip(*match_trees(left, right))
        assert (
            len(set(left_nodes))
            == len(set(right_nodes))
            == len(left_nodes)
            == count_matches_dp(left, right)
        )


def test_aligns_pages_with_thousands_of_paragraph_ids():
    rng = random.Random(2)
    names = sorted({"".join(rng.choices("xyzw", k=12)) for _ in range(10_000)})
    orders = [names, rng.sample(names, len(names))]
    htmls = ["".join(f'<p id="{name}">{name}' for name in order) for order in orders]
    assert main_text(htmls[1], induce_wrapper(htmls)) == "\n".join(orders[1])


def test_decodes_oversized_character_references():
    out_of_range, padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    assert (
        main_text(f'<p class="{out_of_range}">{out_of_range} {padded} &#66;</p>', None)
        == "\ufffd A B"
    )


def test_tree_matching_preserves_depth_and_order():
    left = Slot.of_page(
        "<div><p>a</div><div><ul><li>b</ul><p>c</div><section></section>"
    )
    right = Slot.of_page("<section></section><div><ul><li>d</ul><p>e</div>")
    pairs = match_trees(left, right)
    assert sorted(left_node.label.tag for left_node, _ in pairs) == [
        "body",
        "div",
        "li",
        "p",
        "ul",
    ]
    assert dict(pairs)[left.children[1]] is right.children[1]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b&#233;&#x1F600;&nbsp;\n c<b>d</b> &lt;i&gt; &amp;lt;",
            "a&bé😀 cd <i> &lt;",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            "x",
        ),
        ("<p><b>1<br><p>2</p>3<ul><li>4<li>5</ul>6", "1\n2\n3\n4\n5\n6"),
        (
            "<p>a<span hidden>b</span><i style='display: none'>c</i></div></p><p>d < e",
            "a\nd < e",
        ),
        (
            "<article><p>same</p><p><a>a link</a></p><p>same</p></article>",
            "same\na link\nsame",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav><![odd]>", ""),
        ("<P TITLE='a>b' data-x=\"<p hidden>\">c</P><DIV CLASS=Ad>d</DIV><p>e", "c\ne"),
        ("<script src='x'/>a<svg/>b<i hidden />c<i hidden title=x/>d</i>e", "abce"),
        ("a<!-->b<!-- -- > --!>c<?pi?>d</>e<SCRIPT>'</scripts>'</Script >f", "abcdef"),
        ("<p>a<p title=it's>b<p>it's<a href='cut off", "a\nb\nit's"),
        *(
            (f"<p>x{opener * 200_000}", "x")
            for opener in ("<!--", "<a ", "<a b='", "<style>")
        ),
    ],
    ids=range(15),
)
def test_handles_malformed_html(html, text):
    assert main_text(html, induce_wrapper([html] * 9)) == text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_alignment_handles_arbitrary_html_fragments(fragment_lists):
    htmls = ["", *map("".join, fragment_lists)]
    wrapper = induce_wrapper(htmls)
    for html in htmls:
        assert all(
            line == " ".join(line.split())
            for line in main_text(html, wrapper).split("\n")
        )


def test_induces_wrappers_per_host_across_tasks(spark, scattered):
    cases = [
        (f"HTTP://{name}.example/", *page)
        for name in LAYOUTS
        for page in site(name, 40)
    ]
    duplicate = site("declared", 1)[0]
    cases += [("//copies.example", *duplicate)] * 20 + [
        (None, *duplicate),
        ("no address", *duplicate),
    ]
    cases += [("http://bare.example:80", None, ""), ("http://bare.example", "", "")]
    cases += [
        ("http://long.example", "<p>word</p>" * 20_000, "\n".join(["word"] * 20_000))
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = pages(
        spark, [(page_id, url, html) for page_id, (url, html, _) in cases_with_ids]
    )
    extracted_df = extraction.extract_main_text(pages_df)
    expected = [
        (page_id, url, text, len(text)) for page_id, (url, _, text) in cases_with_ids
    ]
    assert rows(extracted_df) == [expected[0], *expected[:-2], expected[-1]]


def test_learns_each_layout_template_regardless_of_frequency_on_host(spark, scattered):
    def wrap_in_divs(
        class_names: list[str], cases: list[tuple[str, str]]
    ) -> list[tuple[str, str]]:
        return [
            ("".join(f"<div class={name}>" for name in class_names) + html, text)
            for html, text in cases
        ]

    *rare, held_out = site("undeclared", 41)
    mixed = site("declared", 2000) + rare
    themes = [f"theme{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    hosts = {
        "beside": mixed,
        "framed": wrap_in_divs(["frame"], mixed),
        "themed": [
            page for theme in themes for page in wrap_in_divs([theme], rare[:7])
        ],
        "nested": site("table", 4000)
        + wrap_in_divs(["old"], site("declared", 60) + rare[:7]),
    }
    cases = list(
        enumerate(
            (f"//{host}.example", *page) for host in hosts for page in hosts[host]
        )
    )
    pages_df = pages(spark, [(page_id, url, html) for page_id, (url, html, _) in cases])
    actual = dict(
        rows(extraction.extract_main_text(pages_df).select("page_id", "text"))
    )
    assert len(actual) == len(cases)
    assert sum(actual[page_id] != text for page_id, (*_, text) in cases) == 0

    wrappers_df = extraction.induce_wrappers(
        pages_df.filter("url = '//beside.example'")
    )
    extracted_df = extraction.extract_main_text(
        pages(spark, [(0, "//beside.example", held_out[0])]), wrappers_df
    )
    assert rows(extracted_df.select("text")) == [(held_out[1],)]


def test_sample_text_matches_article_elements(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>|<br>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = [
        extract_article(html)
        for *_, html in rows(read_corpus_table(spark, sample_dir, "pages"))
    ]
    assert [row[2] for row in rows(queries.page_texts(spark, sample_dir))] == expected
