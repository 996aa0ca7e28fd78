"""Tests for main-text extraction on the fixture pages and on unseen synthetic layouts."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm.dom import parse_html
from corpusmill.llm.html_extraction import ContentModel, _PageLayout, fit_content_model
from corpusmill.llm.queries import page_texts
from corpusmill.llm.random_field import Forest
from corpusmill.sources.tables import read_table
from tests.llm.samples import CONFLICTING_COLUMNS, random_words
from tests.support import evaluate, collect_sorted_rows, write_table

LAYOUTS = [
    "<header><h1>{short}</h1><nav>{links}</nav></header><main><article>{story}</article>{comments}</main>"
    "<aside><p>{long}</p></aside><footer>{short}</footer>",
    '<div id="cookieNotice"><p>{long}</p></div><div class="page has-sidebar"><div class="menu">{links}</div>'
    '<div class="post">{story}</div><div class="sidebar"><h3>{short}</h3><p>{long}</p></div>{comments}</div>',
    "<div>{links}</div><div><div>{story}</div><div>{links}</div></div><div>{short}</div>",
    "<table><tr><td>{links}<td>{story}<tr><td>{short}</table>",
    '<form><article>{story}<div class="ad-slot">{long}</div><form><label>{short}</label><button>Go</button></form>'
    "{links}<footer>{short}</footer>{comments}</article></form>",
    '<main><article>{story}</article><div><p>{long}</p></div></main><div style="display: none"><p>{long}</p></div>',
    "<nav>{links}</nav>{story}<footer>{short}</footer>",
    "<article>{story}" + "<aside>{short}</aside>" * 100 + "</article>",
    "<div>{story}</div><div>{short}</div>" + "<nav>{links}</nav>" * 20,
    "<div>{links}</div><div><div>{story}</div><div>{unnamed_comments}</div></div><div><p>{short}</p></div>",
]
# Layouts with misleading or uninformative class names and IDs. Extraction must work with and without an ``h1``.
MISLEADING_LAYOUTS = [
    '<nav>{links}</nav><article class="post tag-social category-ads comments-open">{story}</article>{comments}',
    '<form id="page"><nav>{links}</nav><div>{story}</div>{comments}<footer>{short}</footer></form>',
    '<div class="with-sidebar"><div class="entry">{story}</div><div class="sidebar"><p>{long}</div>{comments}</div>',
    '<form><div class="content-sidebar-wrap"><article>{story}</article><aside><p>{long}</aside>{comments}</div></form>',
    '<div class="sidebar-left"><div role="main">{story}</div><aside>{links}</aside></div><footer>{short}</footer>',
    "<main><article>{story}</article><section><h2>30 <b>Comments</b></h2>{unnamed_comments}</section></main>",
    '<div class="post">{story}<ol class="commentlist">{unnamed_comments}</ol><div id="sitefooter">{long}</div></div>',
]
# HTML fragments appended to an article, mapped to the lines they should add to the extracted text.
CONTINUATIONS = {
    '<section id="discussion"><h2>Discussion</h2><p>It holds.</section>': [
        "Discussion",
        "It holds.",
    ],
    '<section id="side-effects"><p>Some felt sick.</section>': ["Some felt sick."],
    '<section id="binary-search"><h2>Halving</h2><p>Look in the middle.</section>': [
        "Halving",
        "Look in the middle.",
    ],
    '<section id="cookies"><h2>Cookies</h2><p>Bake them.</section>': [
        "Cookies",
        "Bake them.",
    ],
    '<div id="ad-hoc-networks"><h2>Ad hoc networks</h2><p>No hub.</div>': [
        "Ad hoc networks",
        "No hub.",
    ],
    '<h2><span id="Social_history">Social history</span></h2><p>Long.': [
        "Social history",
        "Long.",
    ],
    "<section><header><h2>Later years</h2></header><p>Calm.</section>": [
        "Later years",
        "Calm.",
    ],
    '<table><tr class="header"><th>Name<th>Age<tr><td>Ada<td>36</table>': [
        "Name",
        "Age",
        "Ada",
        "36",
    ],
    '<p>They met <a class="related-link">X</a> in May.': ["They met X in May."],
    "<h2>Comments</h2><p>Use a hash.<h2>Strings</h2><p>Quote.": [
        "Comments",
        "Use a hash.",
        "Strings",
        "Quote.",
    ],
    "<h3>3 Comments</h3><p>First!<div><b>Bo</b><p>I disagree with all of this.</div>": [],
    "<h2>Comments</h2><p>First!<h2>Leave a reply</h2><p>Be kind.": [],
    '<section class="newsletter"><h2>Our newsletter</h2><p>Sign up today.</section>': [],
    '<div class="social"><p>Follow us</div><div id="side-box"><a>One</a> <a>Two</a></div>': [],
    '<div class="werbung">Kaufen</div><p><span class="share">Share</span> | <a class="login">Log in</a>': [],
}


def random_page(rng, layout, headline="<h1>{}</h1>"):
    def make_sentence(min_words, max_words):
        return " ".join(random_words(rng, rng.randint(min_words, max_words)))

    blocks = [(headline, make_sentence(2, 8))] + [
        ("<p>{}</p>", make_sentence(15, 80)) for _ in range(rng.randint(1, 8))
    ]
    extra_templates = [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
        "<table><tr><td>{}</table>",
        "<div>{}</div>",
    ]
    blocks += [
        (template, make_sentence(1, 8))
        for template in rng.sample(extra_templates, rng.randint(0, 5))
    ]
    comments = "".join(
        f'<article class="comment"><p>{make_sentence(10, 60)}</p></article>'
        for _ in range(rng.randint(0, 40))
    )
    page = layout.format(
        story="".join(template.format(text) for template, text in blocks),
        short=make_sentence(2, 7),
        long=make_sentence(20, 40),
        links="<ul>"
        + "".join(
            f'<li><a href="/">{make_sentence(1, 3)}</a>'
            for _ in range(rng.randint(3, 30))
        )
        + "</ul>",
        unnamed_comments="".join(
            f"<div><b>{make_sentence(1, 2)}</b><p>{make_sentence(3, 12)}</p></div>"
            for _ in range(30)
        ),
        comments=f'<section id="comments"><h2>Comments</h2>{comments}</section>',
    )
    return (
        f"<html><head><title>{make_sentence(2, 5)}</title></head><body>{page}",
        "\n".join(text for _, text in blocks),
    )


@pytest.fixture(scope="module")
def model(spark, large_tables):
    return fit_content_model(read_table(spark, large_tables, "pages"))


def test_page_texts_query_extracts_article_from_every_page(spark, small_tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_table(spark, small_tables, "pages").collect()
    expected = {
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    }
    assert set(map(tuple, page_texts(spark, small_tables).collect())) == expected


@pytest.mark.parametrize("number", range(len(LAYOUTS)))
def test_extracts_main_text_from_unseen_layouts(spark, model, number):
    pages, texts = zip(
        *(random_page(random.Random(seed), LAYOUTS[number]) for seed in range(60))
    )
    assert (
        sum(
            actual == expected
            for actual, expected in zip(evaluate(spark, model.main_text, pages), texts)
        )
        >= 57
    )


@pytest.mark.parametrize("number", range(len(MISLEADING_LAYOUTS)))
def test_extraction_is_robust_to_misleading_class_names_and_ids(spark, model, number):
    headlines = enumerate(["<h1>{}</h1>", "<h2>{}</h2>", "<p>{}</p>"] * 20)
    pages, texts = zip(
        *(
            random_page(random.Random(seed), MISLEADING_LAYOUTS[number], template)
            for seed, template in headlines
        )
    )
    assert (
        sum(
            actual == expected
            for actual, expected in zip(evaluate(spark, model.main_text, pages), texts)
        )
        >= 57
    )


def test_handles_edge_cases_and_malformed_html(spark, model):
    cases = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><footer>Only a footer</footer>": "",
        "<form><p>Only a form</p></form>": "",
        '<article></article><div class="sidebar"><p>About us<div class="widget">Weather</div></div>': "",
        "<article><h2>Comments</h2><p>A story about comments</article>": "Comments\nA story about comments",
        f"<article><p>&#{'0' * 5_000}65;&#{'9' * 5_000};": "A\N{REPLACEMENT CHARACTER}",
        "<ARTICLE><P title='a > b'>cut off" + "<a " * 100_000: "cut off",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<article><p> a&amp;b &#x1F600;&nbsp;\n in<b>line</b><br>x<!-- no --><![odd]></p><p> </p><p>y": (
            "a&b 😀 inline x\ny"
        ),
        '<article><script>"</p>"</script><p>one <span class="ad">buy</span>two <a href=/>link</a></p>tail</article>': (
            "one two link\ntail"
        ),
        "<article><header><h1>Title</h1></header><p>Text</p><p>Text</p></article>": "Title\nText\nText",
        "<div><h1>Title</h1><section><h2>One</h2><p>A long first part</section><section><p>Two</section></div><p>x": (
            "Title\nOne\nA long first part\nTwo"
        ),
        "<article><p>Table<table>" + "<tr><td>1<td>2" * 500: "Table" + "\n1\n2" * 500,
        "<article>" + "<div>" * 5_000 + "<p>deep</p>" + "</i>" * 5_000: "deep",
        "<article>"
        + "<p>many words here" * 30_000: "\n".join(["many words here"] * 30_000),
    }
    assert evaluate(spark, model.main_text, list(cases)) == list(cases.values())


def test_training_labels_override_prior(spark):
    # On this synthetic site, the link list at the end of an article is part of the main text.
    def make_page(seed):
        rng = random.Random(seed)
        body, *links = (" ".join(random_words(rng, n)) for n in (40, 3, 3, 3))
        list_items = "".join(f"<li><a>{link}</a>" for link in links)
        return (
            f"<nav>Menu</nav><article><p>{body}<ul>{list_items}</ul></article>",
            "\n".join([body, *links]),
        )

    schema, (test_page, text) = "html string, main_text string", make_page(99)
    train_df = create_local_dataframe(
        spark,
        [*map(make_page, range(60)), make_page(0), (None, ""), ("<p>x", None)],
        schema,
    )
    assert evaluate(
        spark, fit_content_model(train_df, main_text="main_text").main_text, [test_page]
    ) == [text]
    assert (
        evaluate(
            spark,
            fit_content_model(create_local_dataframe(spark, [], schema)).main_text,
            [test_page],
        )
        == text.split("\n")[:1]
    )


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", "<main>{}</main>", '<div class="post">{}</div>']
)
def test_keeps_content_with_boilerplate_like_names_and_drops_comment_sections(
    spark, model, frame
):
    intro = ["A title", " ".join(random_words(random.Random(0), 60))]
    articles = [
        frame.format(f"<h1>{intro[0]}</h1><p>{intro[1]}</p>{fragment}")
        for fragment in CONTINUATIONS
    ]
    pages = [
        f"<nav><a>Home</a></nav>{article}<footer>Imprint</footer>"
        for article in articles
    ]
    assert evaluate(spark, model.main_text, pages) == [
        "\n".join(intro + lines) for lines in CONTINUATIONS.values()
    ]


def test_learns_site_specific_class_names_where_prior_fails(spark):
    # On this synthetic site, ads use the class "zing" and the article summary is in an <aside>.
    def make_page(seed):
        rng = random.Random(seed)
        templates = ["<p>{}</p>"] * rng.randint(2, 6) + [
            '<div class="zing">{}</div>',
            '<aside class="gist">{}</aside>',
        ]
        blocks = [
            (template, " ".join(random_words(rng, rng.randint(5, 50))))
            for template in rng.sample(templates, len(templates))
        ]
        body = "".join(template.format(text) for template, text in blocks)
        markup = f"<nav>Menu</nav><article>{body}<aside>Tip</aside></article><footer>Imprint</footer>"
        return markup, "\n".join(
            text for template, text in blocks if "zing" not in template
        )

    def count_correct(model):
        return sum(
            actual == expected
            for actual, expected in zip(
                evaluate(spark, model.main_text, test_pages), texts
            )
        )

    train_df = create_local_dataframe(
        spark, [*map(make_page, range(300))], "html string, main_text string"
    )
    test_pages, texts = zip(*map(make_page, range(300, 350)))
    assert count_correct(fit_content_model(train_df, main_text="main_text")) >= 48
    assert count_correct(ContentModel.untrained()) == 0


def test_marginals_match_brute_force_enumeration(model):
    nodes = parse_html(
        '<div><a>Home</a></div><div class="post"><h2>Title</h2><p>Some text</div><div>Imprint</div>'
    )
    parents, depths, name_hashes = np.array(
        [(node.parent, node.depth, node.names.hashed) for node in nodes]
    ).T
    potentials = (
        model.potentials(
            np.array([*_PageLayout(nodes).features()], np.float32), name_hashes
        )
        / 4
    )
    labellings = np.array(list(product([False, True], repeat=len(nodes))))
    parent_labels = labellings[:, parents] & (parents >= 0)
    states = np.stack(
        [
            ~parent_labels & labellings,
            parent_labels & ~labellings,
            parent_labels & labellings,
        ],
        axis=2,
    )
    weights = np.exp((states * potentials).sum(axis=(1, 2)))
    assert Forest(parents, depths).marginals(potentials) == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_handles_duplicate_pages_conflicting_columns_and_empty_input(spark, tmp_path):
    write_table(tmp_path, "pages", [])
    assert page_texts(spark, str(tmp_path)).collect() == []
    extra_columns = [
        f"'extra' AS {name}"
        for name in (*CONFLICTING_COLUMNS, "lot", "main_text", "features")
    ]
    pages = create_local_dataframe(
        spark, [(1, "<main>Text</main>")] * 2, "page_id long, html string"
    ).selectExpr("*", *extra_columns)
    assert (
        collect_sorted_rows(
            pages.select("page_id", fit_content_model(pages).main_text("html"))
        )
        == [(1, "Text")] * 2
    )
