"""Test main text extraction across page layouts. All pages are synthetic, and some are deliberately malformed."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonmix.llm import html_text, inputs
from carbonmix.llm.dom import Page
from carbonmix.llm.html_text import (
    composite_density,
    find_densest_element,
    extract_text,
    extract_main_text,
    compute_subtree_stats,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_prose, with_conflicting_columns

A, B, C = (generate_prose(seed, 45) for seed in range(3))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = f"<p>{generate_prose(9, 90)}</p>" * 5
ARTICLE = f"Title\n\n{A}\n\nShort.\n\n{B}\n\n{C}"
PARAGRAPHS = f"<p>{A}<p>Short.<p>{B}<p>{C}"

LAYOUTS = {
    "semantic tags": f"""<head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article><header><h1>Title</h1></header>{PARAGRAPHS}<footer>Filed under</footer></article>
        <section id="comments">{COMMENTS}</section></main><aside>{A}</aside><footer>{B}</footer>""",
    "class names": f"""<div class="cookieNotice">{C}</div><div class="page has-sidebar"><div class="post">
        <h1>Title</h1><div class="text"><p>{A}</p><div class="ad-slot">Buy now</div><p>Short.<p>{B}<p>{C}
        <form><label>Subscribe</label></form></div></div><div class="sidebar">{COMMENTS}</div></div>""",
    "a header in the main part": f"""<header><h1>Site</h1>{MENU}</header>
        <main><header><h1>Title</h1></header><div>{PARAGRAPHS}</div></main>""",
    "a header in a post": f"""<div class="site-header"><h1>Site</h1>{MENU}</div>
        <div class="post"><header><h1>Title</h1></header>{PARAGRAPHS}</div>""",
    "a header named after the post": f"""<div>{MENU}</div><div><div class="entry-header"><h1>Title</h1></div>
        <div class="entry-content">{PARAGRAPHS}</div></div><div class="post-comments">{COMMENTS}</div>""",
    "no hints at all": f"""<div><div>{MENU}</div><div><h1>Title</h1>{PARAGRAPHS}<div>{MENU}</div></div>
        <div><p>{generate_prose(5, 30)}</p></div></div><div>Imprint <a href="/">Home</a></div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{PARAGRAPHS}<tr><td>Imprint</table>",
    "sections": f"""<div>{MENU}</div><div><div><h1>Title</h1></div><section><p>{A}<p>Short.</section>
        <section><p>{B}<p>{C}</section></div>""",
    "wrapped in a form": f"<form><div>{MENU}</div><div><h1>Title</h1>{PARAGRAPHS}</div></form>",
    "a long list": f"<div>{MENU}</div><div><h1>Title</h1>{A}<p>Short.</p><ol><li>{B}<li>{C}</ol></div>",
    "longer text after the article": f"<article><h1>Title</h1>{PARAGRAPHS}</article><div class=x>{COMMENTS}</div>",
    "longer text before the main part": f"<div class=x>{COMMENTS}</div><main><h1>Title</h1>{PARAGRAPHS}</main>",
    "longer text and no hints": f"<div class=x><h1>Title</h1>{PARAGRAPHS}</div><div class=y>{COMMENTS}</div>",
    "an article open for comments": f"""<header><h1>Site</h1></header><div>Imprint</div>
        <article class="post comments-open"><h1>Title</h1>{PARAGRAPHS}</article><div id=comments>{COMMENTS}</div>""",
    "a layout named after its sidebar": f"""<aside><article><h1>Teaser</h1>{COMMENTS}</article></aside>
        <div class="sidebar-right"><article><h1>Title</h1>{PARAGRAPHS}</article></div>""",
    "an article in an article": f"""<article><article><h1>Title</h1>{PARAGRAPHS}</article>
        <article>{COMMENTS}</article></article>""",
    "teasers with titles": f"""<div class="related"><article><h1>Teaser</h1><p>{A}</article></div>
        <div><h1>Title</h1>{PARAGRAPHS}</div>""",
    "comments under a heading": f"<div><h1>Title</h1>{PARAGRAPHS}<h3>5 Comments</h3>{COMMENTS}<div>{A}</div></div>",
    "notices in the article": f"""<article><h1>Title</h1><div role="alert">We use cookies</div>{PARAGRAPHS}</p>
        <ins class="adsbygoogle">Buy now</ins><div aria-hidden="true">Sign in</div></article>""",
    "sections named like furniture": f"""<article><h1>Title</h1><section id="social-impact"><p>{A}<p>Short.</section>
        <section id="related-work"><p>{B}</section><div class="share-this">Share</div>
        <section id="market-share"><p>{C}</section><div class="comment-list">{COMMENTS}</div></article>""",
    "unlike parts": f"<main><h1>Title</h1><div><p>{A}</div><div><p>Short.<p>{B}<p>{C}</div></main>",
    "a lead in the article": f"""<div>{MENU}</div><article><h1>Title</h1><p>{A}</article>
        <div><p>Short.<p>{B}<p>{C}</div><div>Imprint</div>""",
    "a lesser title in a form": f"<form><div>{MENU}</div><div><h2>Title</h2>{PARAGRAPHS}</div></form><p>Imprint",
    "a lesser title beside a sidebar": f"""<div class="layout-sidebar"><div><h2>Title</h2>{PARAGRAPHS}</div>
        <div class="sidebar">{COMMENTS}</div></div>""",
    "bare": f"<h1>Title</h2>{PARAGRAPHS}<p hidden>unseen</p><!-- unfinished <p>comment",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;\n\t b&#233;&#x1D4B3; &lt;i&gt; </p><p> </p><p>c&amp",
            "a & bé𝒳 <i>\n\nc&",
        ),
        (
            "<p><b>one<br>two<p>th<i>re</i>e <a href=x>link</a>.",
            "one two\n\nthree link.",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("<p>a <span class=ad><span>buy</span> now</span> b", "a b"),
        ("plain 1 < 2 text", "plain 1 < 2 text"),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
        (MENU, ""),
        ("<![odd]>kept<script>never closed", "kept"),
    ],
)
def test_handles_block_elements_character_references_and_whitespace(html, text):
    assert extract_main_text(html) == text


@pytest.mark.parametrize(
    "blocks",
    [("Title", "3 comments", A, "More", B), ("Title", "Syntax", A, "Comments", B)],
)
def test_leading_comment_count_or_section_about_comments_does_not_truncate_article(
    blocks,
):
    assert extract_main_text(
        "<div><h1>{}</h1><h2>{}</h2><p>{}<h2>{}</h2><p>{}</div>".format(*blocks)
    ) == "\n\n".join(blocks)


def test_keeps_body_when_lead_paragraph_is_next_to_title():
    assert extract_main_text(
        f"<div class=x><h1>Title</h1><p>{generate_prose(4, 30)}</div><div class=y>{PARAGRAPHS}</div>"
    ).endswith(C)


def test_composite_density_matches_formula_and_penalizes_links():
    log_base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    assert composite_density(200, 4, 40, 2, 0.25) == pytest.approx(
        50 * math.log(10) / math.log(log_base)
    )
    assert (
        composite_density(200, 4, 200, 4, 0.25)
        == 0
        < composite_density(200, 4, 0, 0, 0.25)
    )


@pytest.mark.parametrize(
    "layout", ["no hints at all", "a lead in the article", "a lesser title in a form"]
)
def test_extraction_depends_on_density_scoring(layout, monkeypatch):
    monkeypatch.setattr(html_text, "composite_density", lambda *counts: 1.0)
    assert extract_main_text(LAYOUTS[layout]) != ARTICLE


@settings(deadline=None)
@given(
    st.recursive(
        st.builds(
            str.format,
            st.sampled_from(["<p>{}</p>", "<a href=x>{}</a>", "{}"]),
            st.sampled_from([A, "Two"]),
        ),
        lambda child_strategy: st.lists(child_strategy, max_size=5).map(
            lambda children: f"<div>{''.join(children)}</div>"
        ),
    )
)
def test_densest_element_matches_naive_recursion(html):
    def get_descendants(element):
        return [
            node
            for child in element.children
            for node in (child, *get_descendants(child))
        ]

    def get_subtree_counts(element):
        char_counts = [
            (node.own_chars, node.own_chars * node.in_link)
            for node in (element, *get_descendants(element))
        ]
        n_links = sum(node.tag == "a" for node in get_descendants(element))
        return (
            sum(n for n, _ in char_counts),
            len(get_descendants(element)),
            sum(n for _, n in char_counts),
            n_links,
        )

    def sum_densities(element):
        parts = [
            *map(get_subtree_counts, element.children),
            (element.own_chars, 1, element.own_chars * element.in_link, 0),
        ]
        return sum(composite_density(*part, link_ratio) for part in parts)

    elements = Page(html).elements
    link_ratio = max(
        get_subtree_counts(elements[0])[2] / max(get_subtree_counts(elements[0])[0], 1),
        0.1,
    )
    densest = find_densest_element(compute_subtree_stats(elements))
    assert (sum_densities(densest) if densest else 0) == pytest.approx(
        max(map(sum_densities, elements))
    )


def test_selects_first_article_on_tie():
    assert (
        extract_main_text(
            f"<div><h1>One</h1>{PARAGRAPHS}</div><div><h1>Two</h1>{PARAGRAPHS}</div>"
        )
        == "One" + ARTICLE[5:]
    )


def test_decodes_character_references_of_any_length():
    assert (
        extract_main_text(f"&#{'0' * 5000}65; &#{'9' * 5000};")
        == "A \N{REPLACEMENT CHARACTER}"
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div>" * 20_000 + A) == A
    assert extract_main_text(f"<p>{A}" * 5000 + "<a " * 50_000) == "\n\n".join(
        [A] * 5000
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & # x p a li td table div nav article script h1 = ' \"".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip()


def test_null_and_duplicate_pages_each_produce_one_row(spark):
    pages_df = spark.createDataFrame(
        [(None, None, None), *[(1, "u", "<p>𝒳y")] * 2], inputs.PAGES
    )
    extracted_df = extract_text(with_conflicting_columns(pages_df, "text", "n_chars"))
    assert collect_sorted_rows(extracted_df) == [
        (None, None, "", 0),
        (1, "u", "𝒳y", 2),
        (1, "u", "𝒳y", 2),
    ]
