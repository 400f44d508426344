"""Test article extraction and boilerplate removal. All sites and pages are synthetic."""

import html
import re

import pytest

from leadmill.llm.article import extract_article_text
from leadmill.llm.markup import parse_page
from leadmill.llm.queries import page_texts
from leadmill.llm.templates import extract_main_text
from tests.llm.corpus import generate_text, read, with_clashing_columns
from tests.support import to_multiset, create_df, collect_as_dict


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def make_non_semantic_page(*paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<body><div>Welcome to the site, {generate_text(1, 80)}</div>"
        f"<div>{body}<div>Tell a friend about us</div></div><div>Kept by the owner</div></body>"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (None, ""),
        ("plain &amp; simple&#33;", "plain & simple!"),
        ("<p>a <b>b</b>c\n\t d<br>e<p> </p><p>f &lt;p&gt;", "a bc d\ne\nf <p>"),
        (
            "<head><title>T</title><style>p{}</style><p>a<script>x='</p>b'</script><!-- c -->",
            "a",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<nav>a</nav><header>b</header><p>c</p><aside>d</aside><form>e</form><footer>f",
            "c",
        ),
        (
            "<div class='ad'>a</div><div class='lead'>b</div><div id='cookieNotice'>c</div>",
            "b",
        ),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p>c</p><div role='navigation'>d",
            "c",
        ),
        (
            "<p>a</p><article><header><h1>b</h1></header><p>c<footer>d</footer></article>",
            "b\nc",
        ),
        (
            "<article>a</article><div id='comments'><article>a longer remark</article></div>",
            "a",
        ),
        (
            "<body class='has-sidebar'><form><h1>a</h1><p>b<button>c</button></p></form>",
            "a\nb",
        ),
        (
            "<div><a href='/'>one</a><a href='/'>two</a></div><div>a <a href='/'>b</a> cd",
            "a b cd",
        ),
        ("<h1>a</h1><article><p>b</p></article>", "a\nb"),
        (
            "<div><h1>a</h1><p>b c</p></div><div><div><p>remark</p></div></div>",
            "a\nb c",
        ),
        (
            "<p>by</p><div><section><p>a b c</section><section><p>d</section></div>",
            "a b c\nd",
        ),
        (
            "<article><p>a b</p><ul><li><a href='/'>more</a></ul><div><h3>2 Comments</h3>c",
            "a b",
        ),
        (
            "<table><tr><td><a href='/'>a</a><br><a href='/'>b</a><td>c<br>d</table>",
            "c\nd",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("</div></p><p>a</b></html><p>b<![bad[ ]]>", "a\nb"),
        (f"&#{65:05000d};&#{'9' * 5000};", "A\ufffd"),
    ],
    ids=lambda value: (value or "")[:30],
)
def test_extracts_article_text_from_single_page(markup, text):
    assert extract_article_text(parse_page(markup), {}) == text


@pytest.mark.parametrize("joins", ["broadcast", "salted"])
def test_removes_repeated_subtrees_only_within_same_host(spark, request, joins):
    if joins == "salted":
        request.getfixturevalue("no_broadcast")
    articles = {
        n: [generate_text(100 + n, 20), generate_text(200 + n, 20)] for n in range(30)
    }
    articles |= {n: [*articles[n], "A line that some authors like"] for n in range(10)}
    articles |= {n: articles[0] for n in range(30, 45)}
    rows = [
        (
            n,
            f"http://user@Site.example:{80 + n % 2}/{n}",
            make_non_semantic_page(*paragraphs, "The staff"),
        )
        for n, paragraphs in articles.items()
    ]
    standalone_page = make_non_semantic_page("Own words")
    edge_cases = [
        (50, "https://other.example/", standalone_page),
        (51, None, standalone_page),
        (52, "//site.example", None),
    ]
    edge_cases.append((53, "http://site.example/blank", make_non_semantic_page()))
    actual = collect_as_dict(
        extract_main_text(pages(spark, rows + edge_cases)), "page_id", "text"
    )

    assert {n: actual[n] for n in articles} == {
        n: "\n".join(lines) for n, lines in articles.items()
    }
    assert actual[50] == actual[51] and actual[50].endswith(
        "about us\nKept by the owner"
    )
    assert actual[52] == actual[53] == ""


LAYOUTS = {
    "semantic": (
        "<header><h1>{site}</h1><nav>{menu}</nav></header><div>{notice}</div><main><article>"
        "<h1>{title}</h1>{start}<aside>{advert}</aside>{rest}</article>"
        "<section>{comments}</section></main><aside>{links}</aside><footer>{site}</footer>"
    ),
    "named": (
        "<div id='header'>{site}{menu}</div><div class='page with-sidebar'><div class='post'>"
        "<h1>{title}</h1><div class='entry'>{start}<p class='ad-1'>{advert}</p>{rest}</div></div>"
        "<div id='comments'>{comments}</div><div class='sidebar'>{notice}{links}</div></div>"
    ),
    "opaque": (
        "<div class='a'>{site}{menu}</div><main><div class='b'><h1>{title}</h1>{start}"
        "<div class='c'><a href='/'>{advert}</a></div><div class='d'>{notice}</div>{rest}</div>"
        "<div class='e'>{comments}</div><div class='f'><p>{advert}</p>{links}</div></main>"
    ),
    "tabular": (
        "<table><tr><td>{site}<td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{start}{rest}"
        "<div>{comments}</div><td><p>{advert}</p>{links}</table>"
    ),
}


def test_extracts_articles_with_varying_boilerplate_in_all_layouts(spark):
    def make_links(*seeds):
        return (
            "<ul>"
            + "".join(f"<li><a href='/'>{generate_text(n, 4)}</a>" for n in seeds)
            + "</ul>"
        )

    rows, expected = [], {}
    for page_id, (host, layout) in enumerate(list(LAYOUTS.items()) * 12):
        title, *blocks = (
            generate_text(10 * page_id + n, 4 + n * (page_id % 7)) for n in range(5)
        )
        comments = (
            generate_text(5000 + 3 * page_id + n, 30) for n in range(page_id % 3)
        )
        page = layout.format(
            site=host,
            menu=make_links(-1, -2, -3),
            notice=generate_text(-4, 40),
            title=title,
            start=f"<p>{blocks[0]}</p>",
            rest="<h2>{}</h2><ul><li>{}</li></ul><p>{}</p>".format(*blocks[1:]),
            advert=generate_text(1000 + page_id, 12),
            comments="<h3>Meinungen</h3>"
            + "".join(f"<div>Ann<p>{comment}</div>" for comment in comments),
            links=make_links(2000 + page_id, 3000 + page_id),
        )
        rows.append((page_id, f"https://{host}.example/{page_id}", page))
        expected[page_id] = "\n".join([title, *blocks])
    assert (
        collect_as_dict(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_preserves_long_article_when_host_has_only_duplicate_pages(spark):
    lines = [generate_text(n, 100) for n in range(2000)]
    page = (
        f"<nav>Home</nav><article>{''.join(f'<p>{line}' for line in lines)}</article>"
    )
    rows = [(None, "http://site.example/", page)] * 4
    expected = [(None, "http://site.example/", "\n".join(lines))] * 4
    assert to_multiset(extract_main_text(pages(spark, rows))) == to_multiset(expected)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_sample_page_texts_match_article_element_blocks(spark, large_dir):
    def extract_expected_text(page):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        return "\n".join(filter(None, parts))

    expected = [
        (row.page_id, row.url, text := extract_expected_text(row.html), len(text))
        for row in read(large_dir, "pages").itertuples()
    ]
    assert to_multiset(page_texts(spark, large_dir)) == to_multiset(expected)
