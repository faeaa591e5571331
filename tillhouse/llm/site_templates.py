"""Main text extraction from web pages, using site template detection and boilerplate removal.

The first pass hashes every element's subtree, and Spark counts the hashes per host. The second pass
removes subtrees that recur on many of a host's pages. Boilerplate that varies per page, such as
rotating ads and comments, cannot be detected by frequency and is identified by its markup instead.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, dropwhile

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts, sanitize_text
from tillhouse.llm.html_tree import Element, Page
from tillhouse.llm.rows import with_struct_fields
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.session import ship_with_tasks
from tillhouse.storage.scratch import materialize

ship_with_tasks(__name__)

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " reply share sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | {"p", "blockquote", "pre"}

# Score multipliers for locating the article: text next to the headline, and text inside article markup.
_HEADLINE_BONUS, _MARKUP_BONUS = 4, 10
_DOMINANT_TEXT_SHARE = 0.75

# Sentinel digest added to every page, so that its count is the host's page count.
_WHOLE_PAGE = -1


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template detection.

    A template subtree appears on at least ``min_pages`` distinct pages and ``min_share`` of its host's pages.
    Articles can quote one another, so a subtree inside the article must appear on ``article_share`` of them.
    """

    min_pages: int = 3
    min_share: float = 0.02
    article_share: float = 0.8


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _is_article(element: Element) -> bool:
    return (
        element.tag in ("article", "main")
        or element.raw_attributes
        and element.attributes().get("role") == "main"
    )


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    attributes = element.attributes() if element.raw_attributes else {}
    # Skip headings, whose ids derive from their text (e.g. "related-work"), and highlighted code, which has comments.
    check_keywords = (
        attributes
        and element.tag not in _HEADINGS
        and element.parent.tag not in ("pre", "code")
    )
    words = (
        re.findall(
            "[a-z]+", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        if check_keywords
        else ()
    )
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
        or (not in_article and (element.tag == "header" or "header" in words))
        or (
            not in_article
            and not element.is_inline
            and element.link_chars > 0.8 * element.n_chars
        )
    )


def _get_ancestors_and_self(element: Element | None) -> list[Element]:
    """Return an element and its ancestors, innermost first."""
    ancestors = []
    while element:
        ancestors.append(element)
        element = element.parent
    return ancestors


def _find_boilerplate(page: Page) -> set[Element]:
    """Detect boilerplate from markup. Wrappers of the headline and most of the text are exempt, whatever their markup."""
    headline_ancestors = _get_ancestors_and_self(
        next(
            (element for element in reversed(page.elements) if element.tag == "h1"),
            None,
        )
    )
    wrappers = set(
        dropwhile(
            lambda e: not _is_article(e) and e.n_chars <= page.elements[0].n_chars / 2,
            headline_ancestors,
        )
    )
    article_elements = _select_subtrees(page, _is_article)
    return _select_subtrees(
        page,
        lambda element: element not in wrappers
        and _is_boilerplate(element, element in article_elements),
    )


def _find_article(page: Page, excluded: set[Element]) -> tuple[set[Element], bool]:
    """Return the article's elements, and whether its boundaries come from article markup or a headline.

    Selects the marked-up article with the most text. Falls back to the element that directly contains
    the most prose, expanded to its lowest common ancestor with the headline.
    """
    prose_scores = Counter()
    article_scores = Counter()
    enclosing_article = {None: None}
    for element in page.elements:
        enclosing_article[element] = (
            element if _is_article(element) else enclosing_article[element.parent]
        )
    for element, text in chain.from_iterable(page.blocks):
        if element not in excluded and (n_chars := len(text.strip())):
            prose_scores[
                element.parent if element.tag in _PROSE_TAGS else element
            ] += n_chars
            article_scores[enclosing_article[element]] += n_chars
    headline = next(
        (e for e in page.elements if e.tag == "h1" and e.n_chars and e not in excluded),
        None,
    )
    for scores, headline_container in (
        (prose_scores, headline and headline.parent),
        (article_scores, enclosing_article[headline]),
    ):
        if headline_container in scores and headline:
            scores[headline_container] *= _HEADLINE_BONUS
    article_scores[None] /= _MARKUP_BONUS

    root = max(article_scores, key=article_scores.get)
    if not (is_bounded := root is not None):
        root = max(prose_scores, key=prose_scores.get, default=None)
        if is_bounded := headline is not None:
            root = next(
                filter(
                    set(_get_ancestors_and_self(headline)).__contains__,
                    _get_ancestors_and_self(root),
                )
            )
    return _select_subtrees(page, lambda element: element is root), is_bounded


def _fingerprint_page(html: str) -> dict:
    """Return a page's deduplication key and the digests of its block-level subtrees that contain text."""
    page = Page(html)
    boilerplate = _find_boilerplate(page)
    content_elements = _find_article(page, boilerplate)[0] - boilerplate
    article_text = "".join(
        text
        for block in page.blocks
        for element, text in block
        if element in content_elements
    )
    digests = {
        element.digest
        for element in page.elements
        if element.n_chars and not element.is_inline
    }
    return {
        "key": xxhash.xxh3_64_intdigest(article_text.encode()) >> 1,
        "digests": [_WHOLE_PAGE, *sorted(digests)],
    }


def _fingerprint_pages(htmls: pa.Array) -> pa.Array:
    return pa.array([_fingerprint_page(html) for html in htmls.to_pylist()])


def _find_template_elements(
    page: Page, article: set[Element], shares: dict[int, float], article_share: float
) -> set[Element]:
    """Return the recurring subtrees, excluding content that the article shares with other articles."""
    content_signatures = {
        (element.tag, element.raw_attributes)
        for element in article
        if element.digest not in shares
    }
    article_chars = max((element.n_chars for element in article), default=0)
    prose_elements = [element for element in article if element.tag in _PROSE_TAGS]
    site_wide_chars = sum(
        element.n_chars
        for element in prose_elements
        if shares.get(element.digest, 0) >= article_share
    )
    # If most of the article recurs, the host serves many versions of it, so it is not a template.
    is_near_duplicate = site_wide_chars > _DOMINANT_TEXT_SHARE * sum(
        element.n_chars for element in prose_elements
    )

    def is_content(element: Element) -> bool:
        is_plain = element.tag == "h1" or not element.raw_attributes
        has_content_markup = (
            is_plain or (element.tag, element.raw_attributes) in content_signatures
        )
        is_dominant = element.n_chars > _DOMINANT_TEXT_SHARE * article_chars
        return (
            element in article
            and (has_content_markup or is_dominant)
            and (is_near_duplicate or shares[element.digest] < article_share)
        )

    return _select_subtrees(
        page, lambda element: element.digest in shares and not is_content(element)
    )


def _extract_text_blocks(
    html: str, shares: dict[int, float], article_share: float
) -> Iterator[str]:
    page = Page(html)
    boilerplate = _find_boilerplate(page)
    marked_elements = _select_subtrees(page, _is_article)
    site_wide_elements = (
        _select_subtrees(
            page, lambda element: shares.get(element.digest, 0) >= article_share
        )
        - marked_elements
    )
    article, is_bounded = _find_article(page, boilerplate | site_wide_elements)
    template = _find_template_elements(page, article, shares, article_share)
    content_elements = (
        (article if is_bounded else set(page.elements)) - template - boilerplate
    )
    for block in page.blocks:
        if words := "".join(
            text for element, text in block if element in content_elements
        ).split():
            yield " ".join(words)


def _extract_host(url_col: str) -> Column:
    host = F.regexp_extract(
        sanitize_text(url_col),
        r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def detect_site_templates(
    pages: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return a ``template`` per ``host``: each recurring subtree's digest and the share of pages containing it.

    Duplicate articles count as one page. Counts are partially aggregated before the shuffle, so a very large
    host is spread across tasks. Its template is at most ``1 / min_share`` times an average page's element count.
    """
    fingerprint = map_texts(
        _fingerprint_pages, "html", "key bigint, digests array<bigint>"
    )
    host_pages_df = (
        pages.select(_extract_host(url_col), html_col)
        .toDF("host", "html")
        .filter("host IS NOT NULL")
    )
    fingerprints_df = with_struct_fields(host_pages_df, fingerprint, ["key", "digests"])
    deduplicated_df = fingerprints_df.groupBy("host", "key").agg(
        F.min("digests").alias("all")
    )
    counts_df = (
        deduplicated_df.select("host", F.explode("all").alias("digest"))
        .groupBy("host", "digest")
        .count()
    )
    counts_df = materialize(counts_df.filter(F.col("count") >= settings.min_pages))

    is_total = F.col("digest") == _WHOLE_PAGE
    totals_df = counts_df.filter(is_total).selectExpr("host", "count AS total")
    shares_df = join_null_safe(
        counts_df.filter(~is_total), totals_df, ["host"]
    ).withColumn("share", F.expr("count / total"))
    recurring_by_host = shares_df.filter(F.col("share") >= settings.min_share).groupBy(
        "host"
    )
    return recurring_by_host.agg(
        F.collect_list(F.struct("digest", "share")).alias("template")
    )


def extract_main_text(
    pages: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null or empty
    HTML produces empty text, and malformed or deeply nested markup is parsed on a best-effort basis. Pages
    without a host have no template. All rows are preserved, including duplicates, and an existing ``text``
    column is replaced.
    """

    def extract_batch(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        def extract_page_text(html: pa.Scalar, template: pa.Scalar) -> str:
            shares = (
                dict(zip(*(field.tolist() for field in template.values.flatten())))
                if template.is_valid
                else {}
            )
            return "\n\n".join(
                _extract_text_blocks(html.as_py(), shares, settings.article_share)
            )

        return pa.array(list(map(extract_page_text, htmls, templates)), pa.string())

    host_col = "host__of_page"
    template_col = "template__of_host"
    templates_df = broadcast_if_small(
        detect_site_templates(pages, settings, url_col, html_col).toDF(
            host_col, template_col
        )
    )
    joined_df = join_null_safe(
        pages.withColumn(host_col, _extract_host(url_col)),
        templates_df,
        [host_col],
        "left",
    )
    text = F.arrow_udf(extract_batch, "string")(sanitize_text(html_col), template_col)
    return with_columns_computed_once(joined_df, {"text": text}).drop(
        host_col, template_col
    )
