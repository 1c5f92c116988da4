"""Tests for HTML parsing, gradient boosting, decoding and main text extraction. The test pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from shelfscan.llm import queries
from shelfscan.llm.main_text.boosting import fit_trees
from shelfscan.llm.main_text.dom import TEXT, parse
from shelfscan.llm.main_text.extraction import decode, train_extractor, with_main_text
from shelfscan.llm.main_text.features import Forest
from shelfscan.llm.main_text.layouts import MAIN_LETTER, generate_synthetic_page
from tests.llm.corpora import (
    assert_input_columns_preserved,
    pages,
    random_text,
    with_clashing_columns,
)

ARTICLE = [
    random_text(1, 6),
    random_text(2, 70),
    "Short.",
    random_text(3, 4),
    random_text(4, 45),
    random_text(5, 9),
    random_text(6, 110),
]
BODY = "<h1>{}</h1><p>{}<p><em>{}</em></p><h2>{}</h2><p>{}</p><ul><li>{}</ul>{{}}<p>{}</p>".format(
    *ARTICLE
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(10, 16))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">{random_text(n, 2)}</a><p>{random_text(n, 40)}</p></div>'
    for n in range(20, 23)
)
LAYOUTS = [
    f"""<header><h2>Site</h2><nav>{LINKS}</nav></header><div id="cookieConsent"><p>{random_text(7, 25)}</p></div><main>
    <article>{BODY.format(f'<div class="ad-slot">{random_text(8, 20)}</div>')}</article><section id=comments>{COMMENTS_HTML}</section>
    <form><p>Leave a reply</p><textarea>Your text</textarea></form></main><aside><p>{random_text(9, 60)}</aside>
    <footer><p>{random_text(30, 20)}</p></footer>""",
    f"""<div class="top-menu">{LINKS}</div><div class="wrap"><div class="post">{BODY.format("")}</div>
    <div class="sidebar"><p>{random_text(9, 50)}</p>{LINKS}</div></div><div class="foot">{random_text(30, 12)}</div>""",
    f'<div class="q1">{LINKS}</div><div><div class="q2">{BODY.format("")}</div><div>{COMMENTS_HTML}</div></div><div>Legal</div>',
    f"<table><tr><td>{LINKS}<td>{BODY.format('')}<tr><td>{random_text(30, 8)}</table>",
]


def extract_text_blocks(page: str) -> list[str]:
    tree = parse(page)
    return [content for tag, content in zip(tree.tags, tree.contents) if tag == TEXT]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(pages(spark, []))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a<B>b</B>\n  c<br>d<p>e", ["ab c", "d", "e"]),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>b --><style>p{}</style>c",
            ["c"],
        ),
        ("&amp;lt; &#233;&nbsp;&#x1F600; &copy &am", ["&lt; é 😀 © &am"]),
        ("""<a title="1 > 0" alt=it's>1 < 2</a><svg/> <3""", ["1 < 2 <3"]),
        ("a</div>b<script>never closed", ["a", "b"]),
        ("a<p class='cut off", ["a"]),
        (
            "a</svg><svg><svg>b</svg><svg/><p>c</svg>d<template><template></template>e",
            ["ad"],
        ),
        ('<a href="/hidden" title="a hidden ad">a</a><img class="ad">b', ["ab"]),
        (
            "a<span hidden>b<span>c</span>d</span>e<p><i hidden>f</p>g</i>h",
            ["a", "bcd", "e", "f", "gh"],
        ),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
)
def test_parse_extracts_text_blocks(page, blocks):
    assert extract_text_blocks(page) == blocks


def test_omitted_end_tags_do_not_nest():
    tree = parse("<ul><li><p>a<li><ul><li>b</ul></ul><p>c<div>")
    elements = [
        (tag, tree.tags[parent])
        for tag, parent in zip(tree.tags, tree.parents)
        if tag != TEXT
    ][1:]
    assert (
        " ".join(map("<".join, elements))
        == "ul<body li<ul p<li li<ul ul<li li<ul p<body div<body"
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 8, (6, 3000)).astype(np.float32)
    labels = (features[0] > 2) != (features[3] > 4)
    model = fit_trees(features[:, :2000], labels[:2000], n_trees=30)
    assert np.mean((model.log_odds(features[:, 2000:]) > 0) == labels[2000:]) > 0.99


@pytest.mark.parametrize("seed", range(12))
def test_decode_finds_highest_scoring_consistent_labeling(seed):
    forest = Forest([parse("<div>a<p>b<br>c</p><p></p></div><p>d"), parse("e")])
    log_odds = np.random.default_rng(seed).normal(0.3, 2, len(forest.parents))

    def is_consistent(labels):
        return np.all(forest.is_text | (labels == (forest.over_children(labels) > 0)))

    labelings = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(log_odds)))
    )
    assert (
        decode(forest, log_odds).tolist() == max(labelings, key=log_odds.dot).tolist()
    )


def test_page_texts_extracts_exact_article_text(spark, data_folder):
    location = str(data_folder / "sf0.1")
    expected = {}
    for page in queries.read_table(spark, location, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected[page.page_id] = "\n".join(filter(None, blocks))
    rows = queries.page_texts(spark, location).collect()
    assert len(rows) == len(expected) and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert [row.page_id for row in rows if row.text != expected[row.page_id]] == []


def test_extracts_article_from_handwritten_layouts(spark, model):
    rows = with_main_text(pages(spark, enumerate(LAYOUTS)), model).collect()
    assert [row.text.split("\n") for row in rows] == [ARTICLE] * len(LAYOUTS)


def test_keeps_anchored_sections_and_removes_marked_boilerplate(spark, model):
    title = random_text(40, 2)
    text = random_text(41, 35)
    boilerplate = random_text(42, 12)
    anchored_sections = [
        f'<h2 id="legal-status">{title}</h2><p>{text}</p>',
        f'<h3 id="comments">{title}</h3><p>{text}</p>',
    ]
    for anchor in (
        "side-effects",
        "in-popular-culture",
        "history",
        "Related_work",
        "discussion",
        "social-life",
    ):
        anchored_sections += [
            f'<{tag} id="{anchor}"><h2>{title}</h2><p>{text}</p></{tag}>'
            for tag in ("section", "div")
        ]
    cases = dict.fromkeys(anchored_sections, [title, text]) | {
        f'<p><span class="advert">{boilerplate}</span></p>': [],
        f'<div id="google_ads_frame_1">{boilerplate}</div>': [],
        f'<section id="comments"><h2>{title}</h2>{COMMENTS_HTML}</section>': [],
        f"<p>{text} <span hidden>{boilerplate}</span> {title}</p>": [f"{text} {title}"],
        f'<p>{text}<a class="ad" href="/"> {boilerplate}</a>{title}</p>': [
            f"{text} {title}"
        ],
        f'<p><b style="display:none">{boilerplate}</b>{text}</p>': [text],
        f'<pre>{text}(<span class="comment">{title}</span>)</pre>': [
            f"{text}({title})"
        ],
        f"<p>{text}<svg><svg></svg><text>{boilerplate}</text></svg></p>": [text],
    }
    html_pages = [
        f"<nav>{LINKS}</nav><article>{BODY.format(fragment)}</article><footer>{boilerplate}</footer>"
        for fragment in cases
    ]
    actual = [
        row.text.split("\n")
        for row in with_main_text(pages(spark, enumerate(html_pages)), model).collect()
    ]
    assert dict(zip(cases, actual)) == {
        fragment: ARTICLE[:-1] + lines + ARTICLE[-1:]
        for fragment, lines in cases.items()
    }


def test_distinguishes_short_article_from_longer_unlabeled_comments(spark, model):
    page = f"<main><div><h1>Brief</h1><p>{random_text(1, 25)}</p></div><div>{COMMENTS_HTML}</div><div><p>{random_text(2, 90)}</div></main>"
    assert (
        with_main_text(pages(spark, [(1, page)]), model).first().text
        == f"Brief\n{random_text(1, 25)}"
    )


def test_precision_and_recall_on_held_out_synthetic_pages(spark, model):
    held_out_pages = [
        generate_synthetic_page(seed) for seed in range(10**6, 10**6 + 300)
    ]
    extracted = "".join(
        row.text
        for row in with_main_text(
            pages(spark, enumerate(held_out_pages)), model
        ).collect()
    )
    n_main_chars = sum(
        block.count(MAIN_LETTER)
        for page in held_out_pages
        for block in extract_text_blocks(page)
    )
    assert extracted.count(MAIN_LETTER) > 0.98 * max(
        n_main_chars, len("".join(extracted.split()))
    )


def test_handles_edge_case_rows(spark, model):
    paragraphs = [random_text(seed, 30) for seed in range(5000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "just text"),
        (3, long_page),
        (4, "<div>" * 3000 + BODY.format("")),
    ]
    rows += [(5, f"<nav>{LINKS}</nav><footer>{random_text(1, 9)}</footer>")]
    result = with_main_text(with_clashing_columns(pages(spark, rows)), model)
    texts = [row.text for row in result.orderBy("page_id").collect()]
    assert texts == [
        "",
        "",
        "",
        "just text",
        "\n".join(paragraphs),
        "\n".join(ARTICLE),
        "",
    ]
    assert_input_columns_preserved(result)
    assert with_main_text(pages(spark, []), model).count() == 0
