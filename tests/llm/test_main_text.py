"""Test main text extraction on synthetic HTML pages."""

from collections import Counter

import pytest

from tapewatch.llm.main_text import extract_main_text
from tapewatch.llm.page_outline import parse_outline
from tests.llm.corpus import PAGE_SCHEMA, collect_multiset, make_dataframe

BOILERPLATE_PAGE_TEMPLATE = """<!DOCTYPE html><html><head><title>Title</title><style>p {{margin: 0}}</style>
<script>var end = "</p>";</script></head><body class="has-sidebar"><header><h1>The Site</h1></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><main>{}
<section id="comments"><article><p>A reader's comment that runs on for longer than the article.</article></section>
</main><aside><p>Popular posts</aside><form><label>Your address</label></form><footer>&copy; The Site</footer>"""


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>un<b>bro</b>ken<br>line\n\t break<p>next",
            ["unbroken line break", "next"],
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; 1 < 2 &unknown;",
            ["<p> &amp; ééé 1 < 2 &unknown;"],
        ),
        ('<p title="a > b">text<!-- <p>no --></p><![CDATA[no]]><?no?>', ["text"]),
        (
            "<UL><LI>one<LI>two</UL><table><tr><td>three<td>four</table>",
            ["one", "two", "three", "four"],
        ),
        (
            "<p>kept<span hidden>no</span> <i style='display: none'>no</i><svg/>too</div></span>",
            ["kept too"],
        ),
        ("<p>before<script>never closed <p>no", ["before"]),
        ("<p>cut <a href='in the middle of a ta", ["cut"]),
        (
            "<div><a>one</a> <a>two</a> <a>three</a></div><p>with <a>a link</a>",
            ["with a link"],
        ),
        ("<form><main><p>wrapped whole</main></form>", ["wrapped whole"]),
        pytest.param("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"], id="deep"),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for _, text in parse_outline(html).blocks] == blocks


def test_removes_boilerplate_around_articles(spark):
    long_text = "many words " * 100_000 + "end"
    articles = {
        "<article><header><h1>Head</h1></header><p>Body<div class='ad'>Buy</div><p>More</article>": "Head Body More",
        "<article><section><p>A long section</section><section><p>End</section></article>": "A long section End",
        "<div class='post'><h1>Head</h1><div class='text'><p>The post itself</div></div>": "Head The post itself",
        f"<article><p>{long_text}</article>": long_text,
        "": "",
    }
    pages = [
        (page_id, f"https://{page_id}.test/", BOILERPLATE_PAGE_TEMPLATE.format(html))
        for page_id, html in enumerate(articles)
    ]
    assert collect_multiset(
        extract_main_text(make_dataframe(spark, pages, PAGE_SCHEMA)), "page_id", "text"
    ) == Counter(enumerate(articles.values()))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_host_consensus_overrides_per_page_selection(
    spark, configured, broadcast_limit
):
    def make_page(page_id: int, article: str, noise: str) -> str:
        boilerplate = "<div class='q'>Follow us</div>"
        return f"<div class='x-{1_000 + page_id}'><p>{article}</p>{boilerplate}</div><div class='y'><p>{noise}</p></div>"

    articles = {
        page_id: f"Article {page_id} has a good deal to say for itself."
        for page_id in range(6)
    }
    pages = [
        (page_id, f"http://A.test/{page_id}", make_page(page_id, text, f"Hi {page_id}"))
        for page_id, text in articles.items()
    ]
    misleading_html = make_page(
        6, "Brief.", "Chatter that goes on and on and on and on."
    )
    pages += [
        (6, "http://a.test/6", misleading_html),
        (7, "http://b.test/6", misleading_html),
    ]
    pages += [(8, "http://a.test/8", "<section><p>Another template.</section>")]
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = collect_multiset(
            extract_main_text(make_dataframe(spark, pages, PAGE_SCHEMA)),
            "page_id",
            "text",
            "path",
            "by_consensus",
        )
    assert result == Counter(
        [
            *(
                (page_id, text, "body/div.x-", True)
                for page_id, text in {**articles, 6: "Brief."}.items()
            ),
            (7, "Chatter that goes on and on and on and on.", "body/div.y", False),
            (8, "Another template.", "body/section", False),
        ]
    )


@pytest.mark.parametrize(
    ("paths_per_row", "broadcast_limit"), [(1_000, "10m"), (64, "10m"), (64, "-1")]
)
def test_host_consensus_covers_any_number_of_templates(
    spark, configured, paths_per_row, broadcast_limit
):
    def make_page(template_id: int, article: str, noise: str) -> str:
        return f"<div class='t{template_id}'><p>{article}</p><div class='q'>Follow us</div></div><div class='y'>{noise}"

    contents = [
        (f"Article {i} has a good deal to say for itself.", f"Hi {i}") for i in range(3)
    ]
    contents += [("Brief.", "Chatter that goes on and on and on and on.")] * 2
    layouts = [
        *(("http://many.test/", template_id) for template_id in range(90)),
        ("http://one.test/", 0),
    ]
    pages = [
        (template_id, url, make_page(template_id, *content))
        for url, template_id in layouts
        for content in contents
    ]
    expected = [
        (template_id, url, article, True)
        for url, template_id in layouts
        for article, _ in contents
    ]
    pages.append((None, "http://many.test/", None))
    expected.append((None, "http://many.test/", "", False))
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = extract_main_text(
            make_dataframe(spark, pages, PAGE_SCHEMA), paths_per_row=paths_per_row
        )
        assert collect_multiset(
            result_df, "page_id", "url", "text", "by_consensus"
        ) == Counter(expected)


def test_distinguishes_containers_without_semantic_names(spark):
    body = "<h1>Head</h1><div>A first paragraph, which is most of the text.</div><div>Second.</div>"
    layouts = [
        f"<div>Welcome</div><div>{body}</div><div>Small print</div>",
        f"<div class='box c1'>Welcome</div><div class='box c2'>{body}</div><div id='commentlist'>{'Hear! ' * 99}</div>",
        f"<table><tr><td>Welcome<td>{body}<tr><td>Small print</table>",
    ]
    result_df = extract_main_text(
        make_dataframe(spark, [(1, None, html) for html in layouts], PAGE_SCHEMA)
    )
    assert collect_multiset(result_df, "text") == {
        ("Head A first paragraph, which is most of the text. Second.",): 3
    }


def test_handles_malformed_rows_duplicate_pages_and_empty_input(spark):
    pages = [
        (1, None, None),
        (None, "no host", "just text"),
        (2, "http://a.test", ""),
        *[(3, "x://c", "<p>Same")] * 4,
    ]
    expected = [
        (1, None, ""),
        (None, "no host", "just text"),
        (2, "http://a.test", ""),
        *[(3, "x://c", "Same")] * 4,
    ]
    assert collect_multiset(
        extract_main_text(make_dataframe(spark, pages, PAGE_SCHEMA)),
        "page_id",
        "url",
        "text",
    ) == Counter(expected)
    assert extract_main_text(make_dataframe(spark, [], PAGE_SCHEMA)).isEmpty()
