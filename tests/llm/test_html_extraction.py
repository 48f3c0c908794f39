"""Tests for HTML main text extraction. All inline pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from gridmart.llm import queries
from gridmart.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_landmarks,
)
from gridmart.llm.tree_crf import sum_product
from tests.llm.corpus import generate_text, table, with_clashing_columns

A, B, C, NOISE = (f"{generate_text(seed, 40)}." for seed in range(4))
LINKS = "<ul>" + '<li><a href="/?a>b">Elsewhere</a>' * 6 + "</ul>"

LAYOUTS = {
    f"""<header><h1>Site</h1>{LINKS}</header><div class="cookie-notice"><p>{NOISE}</div><main><article><h1>Title</h1>
        <p>{A}<div class="adSlot">{NOISE}</div><h2>Part</h2><ul><li>one<li>two <a href=x>three</a></ul><div>{B}</div>
        <form><label>Mail</label><textarea><p>{NOISE}</textarea></form><p style="display: none">{NOISE}</p>
        <section id="comments"><ol>{f"<li><article><p>{NOISE}</article>" * 30}</ol></section></article>
        <div><p>{NOISE}</div></main><aside><article><p>{NOISE}</article></aside><footer>{NOISE}</footer>""": [
        "Title",
        A,
        "Part",
        "one",
        "two three",
        B,
    ],
    f"""<body class="with-sidebar"><div>{LINKS}</div><div><div><h1>Title</h1><div>{A}</div><div>Short.</div>
        <div>{B}</div></div><div><h3>More</h3>{LINKS}</div></div><div>&copy; Site</div>""": [
        "Title",
        A,
        "Short.",
        B,
    ],
    f"""<form id="all"><table><tr><td>{LINKS}<td><h1>Title</h1><p>{A}<p>{B}<p>{C}<tr><td>Imprint</table></form>""": [
        "Title",
        A,
        B,
        C,
    ],
    f"""<div class="menu">{LINKS}</div><div><p>{A}</p><p>{B}</p></div><div class="footer">{NOISE}</div>""": [
        A,
        B,
    ],
    """<ARTICLE><script>x = "</article>"</script><P> a &lt;b&gt; &amp;amp;&#x1F642; <!-- <p>no -->
       un<i>broken</i><br>1 < 2<style>p{}</style></P></div></ARTICLE>""": [
        "a <b> &amp;🙂 unbroken 1 < 2"
    ],
}


def expected_article_text(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def run_extraction(spark, pages, weights) -> list[str]:
    pages_df = table(
        spark,
        [(None, None, page) for page in pages],
        "page_id long, url string, html string",
    )
    return [
        row.text
        for row in extract_main_text(with_clashing_columns(pages_df), weights).collect()
    ]


@pytest.fixture(scope="module")
def weights(spark, corpus_dir):
    pages = queries.read_corpus_table(spark, corpus_dir, "pages")
    return fit_content_model(label_by_landmarks(pages.filter("page_id % 2 = 0")))


def test_extracts_article_text_from_every_page(spark, corpus_dir):
    pages = queries.read_corpus_table(spark, corpus_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            expected_article_text(page.html),
            len(expected_article_text(page.html)),
        )
        for page in pages
    ]
    assert sorted(
        row[:4] for row in queries.html_extraction(spark, corpus_dir).collect()
    ) == sorted(expected)


def test_extracts_held_out_pages_without_semantic_markup(spark, corpus_dir, weights):
    held_out_df = queries.read_corpus_table(spark, corpus_dir, "pages").filter(
        "page_id % 2 = 1"
    )
    pages = [row.html for row in held_out_df.collect()]
    stripped = [
        re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert (
        np.mean(
            [
                text == expected_article_text(page)
                for text, page in zip(run_extraction(spark, stripped, weights), pages)
            ]
        )
        > 0.93
    )


def test_generalises_to_unseen_layouts(spark, weights):
    assert [
        text.split("\n\n") for text in run_extraction(spark, LAYOUTS, weights)
    ] == list(LAYOUTS.values())


def test_training_labels_override_prior(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        content = [generate_text(seed * 10 + line, 2) for line in range(3)]
        return (
            f"<div><p>{generate_text(seed, 60)}.</div><ul><li>{'<li>'.join(content)}</ul>",
            "\n\n".join(content),
        )

    schema, (unseen_page, expected) = (
        "html string, main_text string",
        make_labelled_page(99),
    )
    fitted_weights = fit_content_model(
        table(
            spark,
            [
                *map(make_labelled_page, range(40)),
                (None, "x"),
                ("<p>x", None),
                ("", ""),
            ],
            schema,
        )
    )
    assert run_extraction(spark, [unseen_page], fitted_weights) == [expected]
    assert run_extraction(
        spark, [unseen_page], fit_content_model(table(spark, [], schema))
    ) != [expected]


def test_handles_edge_case_pages(spark, weights):
    pages = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><article></article><div>{NOISE}</div>": "",
        f"<article>{f'<p>{A}' * 20_000}": "\n\n".join([A] * 20_000),
        f"<article>{'<div>' * 20_000}{A}{'</span>' * 20_000}": A,
        f"<article>{A}" + '<a href="' * 50_001: A,
        f"<article>{A}" + "<!--<script " * 50_000: A,
        f"<article>&#{'9' * 5000};&#xD800;": "��",
    }
    assert run_extraction(spark, [*pages, *pages], weights) == 2 * list(pages.values())
    assert run_extraction(spark, [], weights) == []


def test_sum_product_matches_enumeration():
    parent = np.array([-1, 0, 1, 1, 0, -1, 5, 6])
    depth = np.array([0, 1, 2, 2, 1, 0, 1, 2])
    unary_scores, enter_scores, leave_scores = np.random.default_rng(0).normal(
        size=(3, 8)
    )
    labels = np.array(list(product([0, 1], repeat=8)))
    parent_labels = np.where(parent < 0, 0, labels[:, parent])
    events = (labels, labels * (1 - parent_labels), (1 - labels) * parent_labels)
    potentials = np.exp(
        events[0] @ unary_scores + events[1] @ enter_scores + events[2] @ leave_scores
    )
    expected = [
        *(potentials @ event / potentials.sum() for event in events),
        np.log(potentials.sum()),
    ]
    for actual, exact in zip(
        sum_product(parent, depth, unary_scores, enter_scores, leave_scores), expected
    ):
        assert actual == pytest.approx(exact)
