"""Tests for wrapper inference and main-text extraction. All pages and sites are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairsketch.llm import html_extraction, queries
from fairsketch.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from fairsketch.llm.html_tokens import OpenToken, TextToken, tokenize
from fairsketch.llm.wrappers import (
    GROUP,
    TEXT,
    from_bytes,
    generalise,
    prune_wrapper,
    serialize_wrapper,
    build_page_wrapper,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.documents import (
    LONG_TEXT,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_HTML = f"<p>{generate_text(300, -2)}</p><p>{generate_text(300, -3)}</p>"
MENU_HTML = "".join(
    f"<li><a href='/{word}'>{word}</a>" for word in generate_text(6, -4).split()
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<div class="share-bar">{advert}</div></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside>
        <footer>{small_print}</footer>""",
    "classes": """<div class="top-menu"><ul>{menu}</ul></div><div class="page has-sidebar">
        <div class="post-17"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div class="sidebar">{advert}</div></div><div class="cookie-notice">{small_print}</div>""",
    "opaque": """<div class="xa"><ul>{menu}</ul></div><div class="xb">{advert}</div>
        <div class="xc"><h1>{title}</h1>{body}<div class="xd">Support our work today.</div></div>
        <div class="xe">{comments}</div><div class="xf">{small_print}</div>""",
    "nameless": """<div><ul>{menu}</ul></div><div>{small_print}</div>
        <div><h1>{title}</h1>{body}</div><div><p>{advert}</p></div>""",
    "table": """<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{advert}
        <tr><td>{small_print}</table>""",
    "form": """<form><nav>{menu}</nav><article><h1>{title}</h1>{body}</article></form>""",
}


def make_page_and_article(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *blocks = [
        generate_text(rng.randrange(20, 60), 100 * seed + n)
        for n in range(3 + seed % 6)
    ]
    block_templates = ["<p>{}</p>"] * 3 + [
        "<p><i>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<pre>{}</pre>",
    ]
    comment_template = "<div class='xg'><div class='xh'>{}</div><p>{}</p></div>"
    page = LAYOUTS[layout].format(
        menu=MENU_HTML,
        title=title,
        body="".join(rng.choice(block_templates).format(block) for block in blocks),
        advert=generate_text(12, -seed),
        comments="".join(
            comment_template.format(n, generate_text(70, seed + n))
            for n in range(seed % 5)
        ),
        small_print=BOILERPLATE_HTML,
    )
    return page, "\n".join([title, *blocks])


def learn_wrapper(*pages: str):
    return reduce(generalise, (build_page_wrapper(tokenize(page)) for page in pages))


def find_match_ends(term, tokens, starts: set[int]) -> set[int]:
    """Return every position where a match of the term can end, tracking all alternatives as an NFA does."""

    def match_once(positions):
        if term.label == TEXT:
            return {
                n + 1
                for n in positions
                if n < len(tokens) and isinstance(tokens[n], TextToken)
            }
        if term.label != GROUP:
            open_positions = {
                n
                for n in positions
                if n < len(tokens) and isinstance(tokens[n], OpenToken)
            }
            positions = {n + 1 for n in open_positions if tokens[n].label == term.label}
        for child in term.children:
            positions = find_match_ends(child, tokens, positions)
        return (
            positions
            if term.label == GROUP
            else {n + 1 for n in positions if tokens[n] is None}
        )

    ends = match_once(starts) if starts else set()
    while term.repeated and ends and (new_ends := match_once(ends) - ends):
        ends |= new_ends
    return ends | starts if term.optional else ends


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    wrapper = learn_wrapper(
        "<h1>Books</h1><h2>Ann</h2><div>one</div><dl><dt>a<dd>b</dl>",
        "<h1>Books</h1><h2>Bob</h2><pre>new</pre><div>2</div><div>3</div><dl><dt>c<dd>d<dt>e<dd>f",
    )
    assert wrapper.expression() == (
        "<html><h1>#fixed</h1> <h2>#slot</h2> (<pre>#fixed</pre>)? (<div>#slot</div>)+ "
        "<dl>(<dt>#slot</dt> <dd>#slot</dd>)+</dl></html>"
    )
    assert from_bytes(serialize_wrapper(wrapper)) == wrapper


FRAGMENTS = (
    "<div> </div> <div></div> <p> </p> <h2> <li> <ul> </ul> <td> <br> a b".split()
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<div id=x>"]), max_size=70), min_size=1
    )
)
def test_wrapper_matches_all_training_pages_and_assigns_each_text_block_once(pages):
    pages = ["".join(fragments) for fragments in pages]
    wrapper = learn_wrapper(*pages)
    for tokens in map(tokenize, pages):
        assert len(tokens) + 2 in find_match_ends(
            wrapper, [OpenToken("html", ""), *tokens, None], {0}
        )
        for site_wrapper in (wrapper, prune_wrapper(wrapper, 5)):
            terms = [
                generalise(site_wrapper, build_page_wrapper(tokens, number_blocks=True))
            ]
            assigned_blocks = []
            for term in terms:
                terms += term.children
                assigned_blocks += term.blocks
            assert sorted(assigned_blocks) == [
                n for n, token in enumerate(tokens) if isinstance(token, TextToken)
            ]


def test_removing_unmarked_boilerplate_requires_wrapper():
    pages, articles = zip(
        *(make_page_and_article("nameless", seed) for seed in range(4))
    )
    assert extract_page_text(pages[0]) != articles[0]
    assert extract_page_text(pages[0], learn_wrapper(*pages[1:])) == articles[0]


def test_extracts_body_shared_by_pages_with_different_titles():
    pages = [f"<article><h1>Title {i}</h1><p>Body</article>" for i in range(5)]
    assert extract_page_text(pages[0], learn_wrapper(*pages)) == "Title 0\nBody"


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><div>{}</div><div>{} {}</div><div>{}</div></div>",
        "<h1>{}</h1><section><h2>{}</h2><p>{}</section><section><p>{}<p>{}</section>",
        "<div><p>{}</p><div class=listing><pre>{} {} {}</pre></div><p>{}</div>",
        "<article><p>{}<div class=s><h2>{}</h2><p>{}</div><div class=s><h2>{}</h2><p>{}</div>",
        "<article><p>{}<table><tr><th>Name<th>Price<tr><td>{}<td>{}<tr><td>{}<td>{}</table>",
    ],
)
def test_extracts_full_article_spanning_multiple_containers(layout):
    bodies = [
        layout.format(*(generate_text(20, 5 * page + n) for n in range(5)))
        for page in range(4)
    ]
    pages = [f"<ul>{MENU_HTML}</ul><div class=page>{body}" for body in bodies]
    expected = "\n".join(filter(None, re.split("<[^>]*>", bodies[0])))
    assert (
        extract_page_text(pages[0])
        == extract_page_text(pages[0], learn_wrapper(*pages))
        == expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;lt;b &#x41;&eacute;\n\t c<b>d</b> &nbsp;<P>e<br>f",
            "a&lt;b Aé cd\ne\nf",
        ),
        (
            "<script>'</p><p>no'</script><style>p{}</style><!-- <p>no --><p title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<p>a<span hidden>no<span>no</span>no</span><svg><text>no</text></svg>b",
            "ab",
        ),
        (
            "<article><pre><span class=comment># kept</span></pre><form>no</form>",
            "# kept",
        ),
        (
            "<article><p>see <a href=x>this long link</a><p>more",
            "see this long link\nmore",
        ),
        ("<nav><a href=x>menu</a></nav><footer>small print</footer>", ""),
        ("<div class=a><p>one</div><div class=b><p>two</div>", "one"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};<script>never closed", "A�"),
        ("<div>" * 5000 + "deep<nav>no</nav><p>deeper", "deep\ndeeper"),
        ("no markup at all", "no markup at all"),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page_without_wrapper(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize("broadcast", [True, False])
def test_extracts_all_layouts_across_multiple_partitions(
    spark, monkeypatch, no_broadcasts, broadcast
):
    if not broadcast:
        monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", -1)
    layouts = [*LAYOUTS, "opaque", "opaque"] * 15
    cases = [
        (f"https://{name}.example/{n}", *make_page_and_article(name, n // 8 + n))
        for n, name in enumerate(layouts)
    ]
    rows = [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    pages_df = make_docs_df(spark, rows, PAGE_SCHEMA).repartition(7)
    wrappers_df = infer_wrappers(pages_df, fan_in=3)
    expected_page_counts = [
        (f"{name}.example", layouts.count(name)) for name in LAYOUTS
    ]
    assert_same_rows(wrappers_df.select("host", "n_pages"), expected_page_counts)
    expected = [(n, url, text, len(text)) for n, (url, _, text) in enumerate(cases)]
    assert_same_rows(extract_main_text(pages_df, wrappers_df), expected)


def test_handles_nulls_duplicates_and_very_long_pages(spark):
    page_template = "<div class=ad>{}</div><div><h1>Title</h1><p>Body 🙂</div>"
    lines = LONG_TEXT.split()[:30_000]
    cases = [
        *[
            (
                1,
                "http://copies.example/",
                page_template.format(n // 2),
                "Title\nBody 🙂",
            )
            for n in range(8)
        ],
        (2, "http://copies.example/", None, ""),
        (3, None, "", ""),
        (None, "not a url", "<p>text", "text"),
        (4, "http://long.example/a", f"<p>{LONG_TEXT}", LONG_TEXT),
        (5, "http://LONG.example:80/b", "<p>" + "<p>".join(lines), "\n".join(lines)),
    ]
    pages_df = with_clashing_columns(
        make_docs_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS wrapper", "3 AS text")
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df), expected)


def test_empty_input_returns_empty_output(spark):
    assert extract_main_text(make_docs_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_article_element_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in run_sql(
        sample_dir, "SELECT page_id, url, html FROM pages"
    )[1]:
        segments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(s).split()) for s in segments))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
