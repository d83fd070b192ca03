"""Tests for wrapper induction and article extraction on synthetic sites with known article text."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daycast.llm import jobs
from daycast.llm.frames import read_table
from daycast.llm.html_article import extract_article_text
from daycast.llm.html_extraction import extract_articles, learn_wrappers
from daycast.llm.html_parsing import parse_page
from daycast.llm.wrappers import Node
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import generate_text, table, with_conflicting_columns

TOKENS = ["<div>", "</div>", "<p>", "<ul>", "<li>", "</ul>", "<h2>", "x"]
MENU_HTML = "".join(
    f'<a href="/{word}">{word}</a> ' for word in generate_text("menu", 8).split()
)
LEGAL_TEXT = generate_text("legal", 90)
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>{title}</header>{body}"
    "<footer>{teaser}</footer></article><section id=comments>{comments}</section></main><aside>{teaser}</aside>",
    "nameless": "<div class=a>{menu}</div><div class=b>{legal}</div><div class=c>{title}<div class=d>{body}"
    "<div class=e>{advert}</div></div></div><div class=f>{comments}</div><div class=g>{teaser}</div>",
    "bare": "<div>{menu}</div><div>{title}{body}</div><div>{advert}</div><div>{legal}</div>",
    "table": "<table><tr><td>{menu}<td>{title}{body}<td>{legal}</table>",
    "wrapped": "<form><div class='page has-sidebar'>{title}{body}<div class=sidebar>{teaser}</div></div></form>",
}


def make_page(layout, seed):
    rng = random.Random(seed)
    title = generate_text(seed, 5)
    paragraphs = [
        generate_text((seed, n), rng.randint(15, 60)) for n in range(rng.randint(2, 6))
    ]
    comments = (
        (generate_text(n, 1), generate_text((n, seed, 0), 20)) for n in range(seed % 4)
    )
    comment_divs = (
        f"<div class=x><div class=y>{author}</div><p>{comment}</p></div>"
        for author, comment in comments
    )
    page = LAYOUTS[layout].format(
        menu=MENU_HTML,
        legal=LEGAL_TEXT,
        title=f"<h1>{title}</h1>",
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        advert=generate_text(("advert", seed % 2), 12),
        teaser=generate_text(("teaser", seed), 6),
        comments="".join(comment_divs),
    )
    return page, "\n\n".join([title, *paragraphs])


def learn_page_wrapper(pages):
    wrapper, *remaining_trees = map(parse_page, pages)
    for tree in remaining_trees:
        wrapper.absorb(tree)
    return Node.from_json(wrapper.to_json())


def extracted(page, wrapper=None):
    tree = parse_page(page)
    if wrapper:
        tree.absorb(wrapper)
    return extract_article_text(tree)


def test_wrapper_generalizes_mismatches_to_slots_optionals_and_repetitions():
    pages = [
        "<h1>Shop</h1><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><div>Sale</div><dl><dt>b<dd>2<dt>c<dd>3</dl>",
    ]
    assert learn_page_wrapper(pages).pattern() == (
        "<#page><h1>#fixed</h1>(<div #leaf>#fixed</div>)?<dl>((<dt>#slot</dt>)?(<dd>#slot</dd>)?)+</dl></#page>"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), max_size=9), min_size=2, max_size=5))
def test_wrapper_matches_all_training_pages(tag_lists):
    pages = ["".join(tags) for tags in tag_lists]
    wrapper = learn_page_wrapper(pages[::2])
    wrapper.absorb(learn_page_wrapper(pages[1::2]))
    pattern = wrapper.pattern().replace("#slot", "#fixed")
    for page in map(parse_page, pages):
        assert re.fullmatch(pattern, page.pattern())
        blocks = sorted(block for node in page.walk() for block in node.blocks)
        page.absorb(wrapper)
        assert sorted(block for node in page.walk() for block in node.blocks) == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_unseen_pages(layout):
    pages, articles = zip(*(make_page(layout, seed) for seed in range(24)))
    wrapper = learn_page_wrapper(pages[:12])
    assert [extracted(page, wrapper) for page in pages] == list(articles)


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages, articles = zip(
        *(make_page("nameless", seed) for seed in [0] * 20 + [1, 2, 3])
    )
    assert (
        extracted(pages[0], learn_page_wrapper(pages))
        == articles[0]
        != extracted(pages[0])
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&#233;&nbsp;\n c<b>d</b>e<br>f<p>1 < 2",
            "a &lt; bé cde f\n\n1 < 2",
        ),
        (
            '<TITLE>x</TITLE><script>s="</p><p>x"</script><!-- <p>x --><P title="a>b">y<style>x',
            "y",
        ),
        (
            "<article>1<br> <br>2<div hidden>x</div><ul><li>a<li><a href=x>b</a> and c</ul>",
            "1\n\n2\n\na\n\nb and c",
        ),
        (
            "<article><p>a<ul><li><a href=x>more</a></ul><form>Name</form><p>a</article>",
            "a\n\na",
        ),
        ("<nav>x</nav><article></article><footer>x</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("plain", "plain"),
    ],
    ids=["blanks", "skipped", "blocks", "links", "no_article", "deep", "plain"],
)
def test_html_parsing_follows_browser_rules(page, text):
    assert extracted(page) == text


def test_pruning_keeps_most_frequent_nodes():
    wrapper = learn_page_wrapper(
        f"<h1>{n}</h1><div class={generate_text(n, 1)}><p>{n}</p></div>"
        for n in range(50)
    )
    wrapper.prune(10)
    assert len(list(wrapper.walk())) <= 10 and wrapper.pattern().startswith(
        "<#page><h1>#slot</h1>"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_extraction_handles_multiple_hosts_and_edge_case_rows(
    spark, max_broadcast_bytes
):
    cases = [
        (n, f"https://{layout}.example/{n}", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(12)
    ]
    paragraphs = [generate_text(n, 20) for n in range(5_000)]
    cases += [
        (None, None, None, ""),
        (20, "no url", "", ""),
        (21, "//user@BARE.example:80", "<p>new", "new"),
        cases[0],
    ]
    cases += [
        (22, "http://long.example", "<p>".join(paragraphs), "\n\n".join(paragraphs))
    ]
    pages_df = with_conflicting_columns(
        table(spark, [row[:3] for row in cases], page_id=int, url=str, html=str)
    )
    wrappers_df = learn_wrappers(pages_df)
    assert collect_sorted_tuples(wrappers_df, "host", "pages")[:3] == [
        ("", 2),
        ("bare.example", 13),
        ("long.example", 1),
    ]
    expected_df = table(
        spark,
        [(n, url, text) for n, url, _, text in cases],
        page_id=int,
        url=str,
        text=str,
    )
    assert collect_sorted_tuples(
        extract_articles(pages_df, wrappers_df, max_broadcast_bytes)
    ) == collect_sorted_tuples(expected_df)


def test_empty_input_returns_no_articles(spark):
    pages_df = table(spark, [], page_id=int, url=str, html=str)
    assert extract_articles(pages_df, learn_wrappers(pages_df)).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    pages_df = jobs.page_articles(spark, sample_dir).join(
        read_table(spark, sample_dir, "pages"), "page_id", "full"
    )
    for page in pages_df.collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article_html)
        )
        assert page.text == "\n\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )
