import html
import random
import re

from tests.llm.support import random_words
from tests.support.frames import row_multiset, make_df, read_rows
from tillhouse.llm import queries
from tillhouse.llm.site_templates import extract_main_text
from tillhouse.session import setting

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_page_texts(spark, pages) -> list[str]:
    rows = extract_main_text(
        make_df(spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(pages)])
    ).collect()
    return [row.text for row in sorted(rows, key=lambda row: row.page_id)]


def random_text(seed: int, n_words: int = 40) -> str:
    return " ".join(random_words(random.Random(seed), n_words))


def test_extracts_text_blocks_from_valid_and_malformed_html(spark):
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<p>a<b>b</b> <i>c<p>d&nbsp;&amp;\n&#233;&lt;p&gt;": "ab c\n\nd & é<p>",
        "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e<br>f<br> <br>g": "a\n\nb\n\nc\n\nd\n\ne f\n\ng",
        '<title>t</title><SCRIPT>x="</p><p>no"</SCRIPT><style>p{}</style><!-- <p>no --><p title="a>b">yes': "yes",
        "<p>1 < 2 </span>and</div><p>3 > 2<p class='cut": "1 < 2 and\n\n3 > 2",
        "<header>no</header><nav>no</nav><p>yes</p><form>no</form><aside>no</aside><p hidden>no<footer>no": "yes",
        '<div><a href="/">Home</a> <a href="/b">News</a></div><p>read <a href="/c">this</a> too': "read this too",
        '<div class="has-sidebar"><p>no<article><header><h1>Title</h1></header><p>body text<div class="ad-box">no'
        '</div><p>on</p><section id="comments"><article>no</article></section></article>': "Title\n\nbody text\n\non",
        '<h2 id="related-work">Related</h2><pre>x <span class="comment"># why</span></pre>': "Related\n\nx # why",
        "<div>" * 20_000 + "deep": "deep",
        "<p>word " * 50_000: "\n\n".join(["word"] * 50_000),
        "<a " * 50_000: "",
        "&#" + "9" * 5_000 + ";": "�",
    }
    assert extract_page_texts(spark, [(None, markup) for markup in cases]) == list(
        cases.values()
    )


def test_removes_per_host_boilerplate_without_markup_hints(spark):
    quote = random_text(-1, 9)
    boilerplate = "Please tell a friend about us."

    def make_page(n: int) -> tuple[str, list[str]]:
        blocks = [f"Story {n}", random_text(n), *[quote] * (n % 3 == 0)]
        body = "".join(f"<p>{block}</p>" for block in (*blocks, boilerplate))
        return (
            f'<div class="c{n}">The Daily Example</div><div>Offer {n % 4}</div><div>{body}</div>',
            blocks,
        )

    pages = [
        (f"https://{'NEWS' if n % 2 else 'news'}.example:80/{n}", make_page(n)[0])
        for n in range(20)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        *same_host_texts, other_host_text = extract_page_texts(
            spark, [*pages, ("https://other.example/", make_page(1)[0])]
        )
    assert same_host_texts == ["\n\n".join(make_page(n)[1]) for n in range(20)]
    assert other_host_text.startswith("The Daily Example") and other_host_text.endswith(
        boilerplate
    )


def test_locates_article_by_headline_without_semantic_class_names(spark):
    def make_page(n: int) -> str:
        ad_html = f'<div class="k3">Offer {n % 4}</div>'
        comments_html = f'<div class="k9"><p>{random_text(-n - 1)}</p></div>'
        return f'<div class="k1"><h1>Story {n}</h1><p>{random_text(n)}</p>{ad_html}<p>The end.{n}</p></div>{comments_html}'

    actual = extract_page_texts(
        spark, [(f"http://a.example/{n}", make_page(n)) for n in range(16)]
    )
    assert actual == [
        f"Story {n}\n\n{random_text(n)}\n\nThe end.{n}" for n in range(16)
    ]


def test_duplicate_and_revised_articles_are_not_treated_as_templates(spark):
    duplicates = [
        (
            f"http://a.example/{n}",
            f"<div>Visit {n % 2}</div><div><p>{random_text(0)}</div>",
        )
        for n in range(30)
    ]
    versions = [
        (f"http://b.example/{n}", f"<article><p>{random_text(1)}<p>v{n}</article>")
        for n in range(30)
    ]
    actual = extract_page_texts(spark, duplicates + versions)
    assert all(text.endswith(random_text(0)) for text in actual[:30])
    assert actual[30:] == [f"{random_text(1)}\n\nv{n}" for n in range(30)]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = make_df(
        spark,
        f"{PAGES_SCHEMA}, text int, host int, template int",
        [(None, "no url", "<p>a", 1, 2, 3)] * 2,
    )
    assert extract_main_text(df).collect() == [(None, "no url", "<p>a", 2, 3, "a")] * 2
    assert extract_main_text(df.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", markup.split("<article>")[1].split("</article>")[0]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = read_rows(samples / "sf0.01", "pages")
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert row_multiset(
        queries.page_texts(spark, str(samples / "sf0.01"))
    ) == row_multiset(expected)
