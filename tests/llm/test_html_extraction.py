"""Tests for wrapper induction and main text extraction on synthetic sites."""

import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import html_extraction
from ledgerfold.llm.html_extraction import extract_main_text, infer_wrappers, main_text
from ledgerfold.llm.html_tokens import parse_page
from ledgerfold.llm.wrappers import generalize, prune_wrapper
from tests.llm.corpus import generate_long_text, generate_text
from tests.support import collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<!doctype html><html><head><title>{title}</title><script>a = "</p>"</script></head><body>
        <header><h1>The Site</h1></header><nav>{menu}</nav><div class="cookie-notice">{aside}</div>
        <main><article><h1>{title}</h1>{body}<div class="ad">{aside}</div><form><label>Mail</label>Join</form></article>
        <section id="comments"><article class="comment"><p>{comment}</p></article></section></main>
        <aside>{aside}</aside><footer>{aside}</footer></body></html>""",
    "nameless": """<div class="x1">{menu}</div><div class="y"><div class="q">{aside}</div>
        <div class="z"><h1>{title}</h1><div class="w">{body}</div><div class="v">Tell your friends about us.</div></div>
        </div><div class="u">Printed on every page of this site since the day it was founded.</div>""",
    "tabular": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>Always these words.</table></form>""",
}


def page(layout, rng):
    """Return the HTML of a random page in the given layout and its expected article text."""
    title, *paragraphs = (
        generate_text(rng, num_words) for num_words in [4] + [25] * rng.randint(3, 6)
    )
    menu = "".join(
        f'<li><a href="/{i}">{generate_text(rng, 2)}</a>'
        for i in range(rng.randint(2, 5))
    )
    templates = ["<p>{}", "<p>{}</p>", "<blockquote>{}</blockquote>"]
    body = "".join(rng.choice(templates).format(text) for text in paragraphs)
    fields = {
        "menu": f"<ul>{menu}</ul>",
        "aside": generate_text(rng, 8),
        "comment": generate_text(rng, 400),
    }
    return LAYOUTS[layout].format(title=title, body=body, **fields), "\n".join(
        [title, *paragraphs]
    )


def induce_wrapper(*htmls):
    return reduce(generalize, (parse_page(html)[0] for html in htmls))


@pytest.mark.parametrize(
    "htmls, expression",
    [
        (["<h1>Books</h1><p>one", "<h1>Books</h1><p>two"], "h1[TEXT] p[SLOT]"),
        (["<h1>a</h1><p>b", "<h1>a</h1><h2>c</h2><p>b"], "h1[TEXT] h2[TEXT]? p[TEXT]"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "ul[li[SLOT]+]"),
        (["<h1>a</h1>", "<h1>a</h1><p>b<p>c"], "h1[TEXT] p[SLOT]*"),
        (
            ["<dl><dt>Title<dd>a</dl>", "<dl><dt>Title<dd>b<dt>Title<dd>c</dl>"],
            "dl[(dt[TEXT] dd[SLOT])+]",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repetitions(htmls, expression):
    assert (
        str(induce_wrapper(*htmls))
        == str(induce_wrapper(*reversed(htmls)))
        == f"page[{expression}]"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a &amp;\n\t<b>b</b>c&#233;&lt;p&gt; <br>d</p><p> </p><P>e",
            "a & bcé<p> d\ne",
        ),
        (
            '<p title="a > b">1 < 2<!-- <p>no</p> --><style>p{}</style> <span hidden>no</span>yes',
            "1 < 2 yes",
        ),
        ("only text", "only text"),
        ("<p>cut short <a href='", "cut short"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>menu</nav>", ""),
    ],
    ids=range(6),
)
def test_extracts_text_blocks_without_wrapper(html, text):
    assert main_text(html, None) == text


def test_unmarked_boilerplate_is_removed_only_with_wrapper():
    rng = random.Random(0)
    htmls, articles = zip(*(page("nameless", rng) for _ in range(4)))
    assert main_text(htmls[0], None) == articles[0] + "\nTell your friends about us."
    assert main_text(htmls[0], induce_wrapper(*htmls)) == articles[0]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("p /p h2 /h2 div /div ul /ul li dt dd".split()), max_size=25
        ),
        min_size=1,
    ),
    st.sampled_from([5, 1000]),
)
def test_alignment_preserves_all_article_blocks_in_order(pages, max_parts):
    blocks = [
        [f"text {page_id} {i}" for i in range(len(tags))]
        for page_id, tags in enumerate(pages)
    ]
    htmls = [
        "<article>" + "".join(map("<{}>{}".format, tags, texts))
        for tags, texts in zip(pages, blocks)
    ]
    wrapper = prune_wrapper(induce_wrapper(*htmls), max_parts)
    assert wrapper.size() <= max_parts
    assert [main_text(html, wrapper) for html in htmls] == [
        "\n".join(texts) for texts in blocks
    ]


def test_extraction_handles_edge_case_pages_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(html_extraction, "SHAPES_PER_TASK", 3)
    rng = random.Random(1)
    long_text = generate_long_text()
    cases = [
        (f"https://{layout}.example/{i}", *page(layout, rng))
        for layout in LAYOUTS
        for i in range(25)
    ]
    cases += [
        (
            "http://copies.example",
            "<h1>Same</h1><p>on every page",
            "Same\non every page",
        )
    ] * 4
    cases += [
        (None, "<p>no address", "no address"),
        ("%%", None, ""),
        ("http://semantic.example", "", ""),
    ]
    cases += [
        ("http://long.example", "<p>" + long_text.replace("\n", "<p>"), long_text)
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages_df = spark.createDataFrame(rows + rows[:1], PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS _site"
    )
    expected = [(text, len(text), 2, 3) for *_, text in cases[:1] + cases]
    assert (
        collect_tuples(
            extract_main_text(pages_df),
            "text",
            "n_chars",
            "host",
            "_site",
            by="page_id",
        )
        == expected
    )
    assert collect_tuples(infer_wrappers(pages_df.repartition(5))) == collect_tuples(
        infer_wrappers(pages_df.coalesce(1))
    )


def test_article_duplicated_within_host_is_not_treated_as_boilerplate(spark):
    article_html = "<h1>Title</h1><p>The one long story.<blockquote>Said</blockquote>"
    text = "Title\nThe one long story.\nSaid"
    cases = [("http://failed.example", article_html, text)] * 4 + [
        ("http://failed.example", None, "")
    ]
    cases += [("http://viral.example", article_html, text)] * 4 + [
        ("http://viral.example", "<h1>B</h1><p>News", "B\nNews")
    ]
    comments = (
        f'<div class="comments">{generate_text(random.Random(seed), 50)}</div>'
        for seed in range(4)
    )
    cases += [
        ("http://debated.example", article_html + comment, text) for comment in comments
    ]
    pages_df = spark.createDataFrame(
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert collect_tuples(extract_main_text(pages_df), "text", by="page_id") == [
        (expected,) for *_, expected in cases
    ]
