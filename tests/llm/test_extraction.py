import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_df, generate_clean_text, sample_rows, words
from tests.support import sort_rows, tuples
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.html_blocks import parse_html
from tillhouse.llm.queries import page_texts
from tillhouse.llm.wrappers import extract_articles, merge_blocks, match

BOILERPLATE_NOTICE = "Everything on this site is offered as it is, and by reading on you agree to all of our terms."

# Synthetic site layouts. Only the first two label their sections with semantic tags or descriptive class names.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1></header>
        {body}<aside>{advert}</aside><footer>{notice}</footer></article><section id=comments>{comments}</section>""",
    "named": """<div class="page has-sidebar"><div class=topMenu>{links}</div><div class="with-sidebar"><div class=post>
        <h1>{title}</h1><span class="ad-slot">{advert}</span>{body}<form><label>Mail</label></form></div>
        <div class=sidebar><p>{advert}</div></div><div class=comment-list>{comments}</div><p class=cookie>{notice}""",
    "unnamed": """<div class=a>{links}</div><div class=b><div class=c>{advert}</div><div class=d><h1>{title}</h1>{body}
        <p>{notice}</p><ul>{links}</ul></div><div class=e>{comments}</div></div><div>{notice} {notice}</div>""",
    "headline apart": """<div><h1>Site</h1></div><div><h1>{title}</h1></div>
        <div><div>{body}</div><div>{notice}</div></div>""",
    "table": "<table><tr><td colspan=3>{notice}<tr><td>{links}<td><h1>{title}</h1>{body}<td>{advert}</table>",
    "bare sections": "<div>{links}</div><div><h1><a href=.>{title}</a></h1>{sections}<div>{comments}</div></div>",
    "no layout": "<p><a href=a>Home</a> <a href=b>{advert}</a> <a href=c>Help</a><h1>{title}</h1>{body}<p>© {advert}",
    "titled": "<div>{links}</div><div><h2>{title}</h2><div>{body}</div></div><div>{advert}</div>",
    "one form": "<form><div>{links}</div><div><h1>{title}</h1>{body}</div><div>{notice}</div></form>",
}


def make_page(layout, seed):
    title = " ".join(words(seed, 4))
    paragraphs = generate_clean_text(seed, 2 + seed % 4).split("\n")
    comment_template = "<div class=x><b>{}</b><p>{}</p></div>"
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        sections="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        links="".join(
            f"<li><a href='/{word}'>{word}</a></li>" for word in words(-seed, 8)
        ),
        advert=generate_clean_text((seed, "advert"), 1, 10),
        comments="".join(
            comment_template.format(name, generate_clean_text(name, 1, 15))
            for name in words((seed, "readers"), seed % 5)
        ),
        notice=BOILERPLATE_NOTICE,
    )
    return f"<html><head><title>{title}</title></head><body>{html}", " ".join(
        [title, *paragraphs]
    )


def extract_from_html(*pages):
    return extract_articles([parse_html(html) for html in pages])


@pytest.mark.parametrize("count", [2, 12])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_separates_article_from_boilerplate(layout, count):
    pages, expected = zip(*(make_page(layout, seed) for seed in range(1, count + 1)))
    assert extract_from_html(*pages) == list(expected)


@pytest.mark.parametrize(
    "layout", ["semantic", "named", "table", "no layout", "titled", "one form"]
)
def test_extracts_article_from_single_or_duplicate_pages(layout):
    html, text = make_page(layout, 3)
    last_word = text.split()[-1]
    assert (
        extract_from_html(html) == [text]
        and extract_from_html(html, html, html) == [text] * 3
    )
    assert extract_from_html(html, html.replace(last_word, "edited")) == [
        text,
        text.replace(last_word, "edited"),
    ]


def test_text_shared_only_by_article_versions_is_not_boilerplate():
    html, text = make_page("semantic", 3)
    html_with_quote = html.replace(
        "</h1></header>", "</h1></header><blockquote>Motto</blockquote>"
    )
    versions = [html_with_quote.replace(text.split()[-2], f"edit{i}") for i in range(4)]
    other_pages = [make_page("semantic", seed)[0] for seed in range(4, 12)]
    assert all(
        "Motto" in article for article in extract_from_html(*versions, *other_pages)[:4]
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "plain &amp; simple &#233;&#x20AC; &lt;b&gt; 1 < 2",
            "plain & simple é€ <b> 1 < 2",
        ),
        (
            "<p>un<b>br</b>oken<br>next\n\t line<P>then</p>after",
            "unbroken next line then after",
        ),
        (
            "<script>'</p>'<!--</script><style>p{}</STYLE ><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<p>shown<span hidden>no</span> <i style='display: none'>no</i></p></div></b><p>too<script>cut",
            "shown too",
        ),
        ("<nav>menu</nav><footer>foot</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>&#{'9' * 5000}; cut off <a href='x", "\ufffd cut off"),
    ],
    ids=["references", "blocks", "scripts", "hidden", "furniture", "deep", "truncated"],
)
def test_parses_html_like_a_browser(html, text):
    assert extract_from_html(html) == [text]


TAGS = "a article b div form h1 header li main nav p script svg table td tr".split()
HTML_FUZZ_FRAGMENTS = [
    *(
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "</{}>", "<{} class=ad>")
    ),
    *"<>&'/ ",
    "one",
    "two 2",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FUZZ_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_whitespace_normalized_text(pages):
    actual = extract_from_html(*pages)
    assert len(actual) == len(pages) and actual == [
        " ".join(text.split()) for text in actual
    ]


def test_tree_matching_preserves_order_and_skips_unmatched_nodes():
    left = merge_blocks(
        [parse_html("<div><ul><li>a</ul></div><div><h1>b</h1><p>c</div>")]
    )
    right = merge_blocks([parse_html("<div><h1>d</h1><p>e<p>f</div>")])
    matched_nodes = dict(match(left, right)[1])
    assert (
        left.children[0] not in matched_nodes
        and matched_nodes[left.children[1]] is right.children[0]
    )


def test_sample_extraction_matches_article_elements(spark, sample):
    def get_article_text(html):
        return " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )

    rows = sample_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article_text(html), len(get_article_text(html)))
        for page_id, url, html in rows
    ]
    assert tuples(page_texts(spark, sample)) == sort_rows(expected)


def test_handles_skewed_hosts_and_edge_case_rows(spark):
    hot_host_rows = [
        (seed, f"https://HOT.example/{seed}", *make_page("unnamed", seed))
        for seed in range(400)
    ]
    small_host_rows = [
        (-seed, f"https://small.example/{seed}", *make_page("table", seed))
        for seed in range(1, 4)
    ]
    long_text = generate_clean_text("long", 5000)
    edge_case_rows = [
        (None, None, "<p>no address 😀", "no address 😀"),
        (1000, "https://hot.example/null", None, ""),
        (1001, "https://hot.example/empty", "", ""),
        (
            1002,
            "https://long.example",
            "<p>" + long_text.replace("\n", "<p>"),
            long_text.replace("\n", " "),
        ),
    ]
    rows = [*hot_host_rows, *small_host_rows, small_host_rows[0], *edge_case_rows]
    result_df = extract_main_text(
        make_df(
            spark, (row[:3] for row in rows), "page_id long, url string, html string"
        )
    )
    assert tuples(result_df) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
