"""All pages in these tests are synthetic, and some are deliberately malformed."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.extraction import extract_main_text
from starmill.llm.html_tokens import tokenise
from starmill.llm.page_template import Template
from starmill.sources.tables import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, generate_words, read_sample_rows
from tests.support import NO_BROADCAST_CONF, collect_multiset, configured, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
DISCLAIMER = "All that you read here is offered without any warranty. " * 6

# Only the first layout uses semantic markup. The others need a site template to separate
# content from boilerplate.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}"
    "</h1><p>{noise}</header>{body}<div class='ad-slot'>{noise}</div></article>"
    "<section id=comments>{comments}</section></main><aside>{noise}</aside><form>{noise}</form>"
    "<footer>{notice}</footer>",
    "opaque": "<div class=q1>{menu}</div><div class=q2><h1>{title}</h1><div class=q3>{body}"
    "<p>{notice}</p></div><div class=q4>{comments}</div></div><div class=q5><p>{noise}</p></div>",
    "bare": "<div>{notice}</div><div><h1>{title}</h1>{body}</div><div><p>{noise}</p></div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>{notice}</table>",
}

# Articles split across several containers, with no enclosing `<article>` element.
SPLIT_CONTENT_LAYOUTS = {
    "lead": "<main><h1>{title}</h1><div class=lead>{short}</div><div class=body>{a}</div></main>",
    "sections": "<main><h1>{title}</h1><section>{a}</section><section>{b}</section>"
    "<section>{c}</section></main>",
    "untitled": "<main><section>{a}</section><section>{b}</section><section>{short}</section>"
    "</main>",
    "discussed": "<div class=q1><div class=q2><h1>{title}</h1></div><div class=q3>{a}</div>"
    "<p>{short}</p><aside>{noise}</aside><div class=q4>{comments}</div></div>",
}


def extract_without_template(page: str) -> str:
    return Template(None).main_text(tokenise(page))


def generate_page(rng, layout) -> tuple[str, str]:
    def random_text(max_words):
        return " ".join(generate_words(rng, rng.randint(4, max_words)))

    title = random_text(6)
    paragraphs = [random_text(70) + " & more" for _ in range(rng.randint(1, 6))]
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>\n{html.escape(text)} </p>" for text in paragraphs),
        menu="".join(
            f"<li><a href='/'>{random_text(4)}</a>" for _ in range(rng.randint(3, 6))
        ),
        comments="".join(
            f"<div class=c><p>{random_text(50)}</div>" for _ in range(rng.randrange(6))
        ),
        noise=random_text(60),
        notice=DISCLAIMER,
    )
    return f"<html><title>{title}</title><body>{page}", "\n".join([title, *paragraphs])


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_site_templates_succeed_where_single_page_extraction_fails(spark, settings):
    rng = random.Random(6)
    cases = [
        (f"https://{name}.example/", *generate_page(rng, name))
        for name in [*LAYOUTS] * 30
    ]
    cases += [cases[0]] * 15 + [
        ("//copies.example", *generate_page(rng, "semantic"))
    ] * 5
    cases += [
        (None, *generate_page(rng, "semantic")),
        ("no url", None, ""),
        (cases[2][0], "", ""),
    ]
    values = [(i % 130 or None, url, page) for i, (url, page, _) in enumerate(cases)]
    pages = create_local_dataframe(spark, values, PAGES_SCHEMA).selectExpr(
        "*", "'extra' AS text", "1 AS host"
    )
    with configured(spark, settings):
        actual = collect_multiset(extract_main_text(pages))
    assert actual == Counter(
        (i, url, text) for (i, url, _), (*_, text) in zip(values, cases)
    )
    assert (
        sum(extract_without_template(page or "") != text for _, page, text in cases)
        > 30
    )


@pytest.mark.parametrize(
    "layout", SPLIT_CONTENT_LAYOUTS.values(), ids=SPLIT_CONTENT_LAYOUTS
)
def test_extracts_full_article_split_across_containers(spark, layout):
    rng = random.Random(4)
    word_counts = {"title": 5, "short": 12, "a": 80, "b": 80, "c": 80}
    values, expected = [], {}
    for page_id in range(30):
        parts = {
            name: " ".join(generate_words(rng, size))
            for name, size in word_counts.items()
        }
        noise, *comment_texts = (
            " ".join(generate_words(rng, size)) for size in [10] + [50] * (page_id % 6)
        )
        comments = "".join(f"<div class=c><p>{text}</div>" for text in comment_texts)
        page = layout.format(**parts, noise=noise, comments=comments)
        values.append(
            (page_id, "//a.example", f"<body>{page}<div class=q9>{noise}</div>")
        )
        placeholders = re.findall(r"{(\w+)}", layout)
        expected[page_id] = "\n".join(
            parts[name] for name in placeholders if name in parts
        )
    actual = rows(
        extract_main_text(create_local_dataframe(spark, values, PAGES_SCHEMA))
    )
    assert {page_id: text for page_id, _, text in actual} == expected


def test_extraction_without_template_keeps_lead_and_sections():
    page = (
        "<main><h1>T</h1><div class=lead>A</div><div class=body>The longer body</div>"
        "<section class=part><p>B</section><section class=part><p>C</section></main><div>x</div>"
    )
    assert extract_without_template(page) == "T\nA\nThe longer body\nB\nC"


@pytest.mark.parametrize(
    "page, expected",
    [
        ("just  text &lt;3 &#x41;&nbsp;b", "just text <3 A b"),
        ("<p>a<b>b</b> <i>c<br>d<p>e < f", "ab c\nd\ne < f"),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- <p>no --><p title='>'>yes",
            "yes",
        ),
        (
            "<article><p>See <a href=x>this</a> too<ul><li>one<li>two",
            "See this too\none\ntwo",
        ),
        (
            "<form><div class=sidebar-left><h1>Title</h1><p>Body</div></form>",
            "Title\nBody",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<p>shown <span hidden>not <span>at</span> all</span><script>open", "shown"),
        ("<div>" * 20_000 + LONG_TEXT + "</x>" * 20_000, LONG_TEXT),
    ],
    ids=range(8),
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_without_template(page) == expected


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <nav> <a> <td> <h1> < > ' x <!--".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(fragments):
    text = extract_without_template("".join(fragments))
    assert all(block and block == block.strip() for block in text.splitlines())


def test_template_flags_out_of_order_or_misnested_tokens():
    template = Template(
        [{"roles": roles, "is_steady": True} for roles in ([1, 2, 3, 4], [7, 8])]
    )
    assert list(template.misplaced([1, 2, 7, 0, 8, 7, 8, 3, 4])) == []
    assert list(template.misplaced([1, 3, 2, 4])) == [2]
    assert list(template.misplaced([1, 7, 2, 8, 3, 4])) == [8]


def test_extracts_article_text_from_sample_pages(spark, small_dir):
    expected = {}
    for page_id, page in read_sample_rows(small_dir, "pages", "page_id", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page_id] = "\n".join(filter(None, blocks))
    actual = rows(queries.extract_pages(spark, small_dir))
    assert {
        page_id: text for page_id, _, text, n_chars in actual if n_chars == len(text)
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(extract_main_text(create_local_dataframe(spark, [], PAGES_SCHEMA))) == []
    )
