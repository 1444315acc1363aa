"""Main text extraction from web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, increased when it has few links and decreased when
it has many. The element with the highest sum of child densities, the *peak*, contains the article.
The lowest density on the path from the peak to the body is the threshold for additional content.

Density alone cannot distinguish an article from long comments, so it is scaled by a *trust* weight
derived from the element's tag, role, class and id. Readable content is never removed by name alone.
If the peak is inside an element named like boilerplate, the name is treated as a false positive and
that element's trust weight is restored.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.page_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    NON_TEXT_TAGS,
    Element,
    parse_page,
)

# Trust weights for suspected and explicitly declared boilerplate during the peak search. Declared
# boilerplate gets zero weight unless it is titled or has at least ARTICLE_CHARS non-link characters.
DOUBTED, DECLARED, ARTICLE_CHARS = 0.1, 0.01, 500

# Minimum fraction of the peak's density sum for other dense regions. Filters out isolated lines.
MIN_SHARE = 0.2

# Tags, ARIA roles and class or id words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_AMBIGUOUS_TAGS = frozenset(["form", "header"])
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sharing sidebar social sponsor sponsored
    subscribe toolbar""".split()
)
# Class names with these words describe a layout or a topic, as in 'has-sidebar' and 'tag-social'.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Matches headings that introduce a comments section.
_COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*(?:(?:reader )?comments?|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios)[\W\d]*"
)

# Elements that hold a fragment of an article, never the whole article.
_CONTENT_TAGS = HEADING_TAGS | frozenset(
    "a blockquote dd dl dt figure li ol p pre table tbody tr ul".split()
)

_WHITE_SPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main text extracted from each row's `html`.

    Blocks appear in document order, separated by a blank line. Within a block, character references
    are decoded and whitespace is collapsed to a single space. Menus, headers, footers, sidebars,
    notices, ads, forms, scripts, styles and comments are excluded.

    Null or empty HTML and pages without readable text produce an empty string. There is no limit on
    page length or nesting depth, and unclosed tags are closed as in a browser. Ties in density sum
    go to the first element. Pages are processed independently with no shuffle, so duplicate rows get
    identical results. An existing `text` column is overwritten. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in html], pa.string())

    return pages.withColumn("text", main_text_udf(F.make_valid_utf8("html")))


@dataclass(slots=True)
class ElementStats:
    """Text, tag and link statistics for an element's subtree."""

    chars: int = 0
    loose_chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    # Whether the element is or contains an `h1`, `article` or `main` element.
    titled: bool = False
    trust: float = 1.0
    density: float = 0.0
    density_sum: float = 0.0
    # The element of this subtree with the highest `density_sum`.
    peak: Element | None = None


PageStats = dict[Element, ElementStats]


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = compute_page_stats(html)
    body = next(iter(page))
    trust_weights = _compute_trust_weights(page)
    path = _path_to_body(score_elements(page, trust_weights))
    # Restore trust for the peak's ancestors and their matching siblings. Zero out other suspects.
    signatures = set(map(_sibling_signature, path))
    boilerplate = {
        element: 0.0
        for element in trust_weights
        if _sibling_signature(element) not in signatures
    }
    peak = score_elements(page, boilerplate)
    threshold = min(page[element].density for element in _path_to_body(peak))

    def is_boilerplate(element: Element) -> bool:
        stats = page[element]
        is_link_list = (
            stats.links > 1
            and 2 * stats.link_chars > stats.chars
            and element.tag != "p"
        )
        return stats.density < threshold and (is_link_list or not stats.trust)

    return _render_text(
        _select_dense_elements(page, body, threshold), body, skip=is_boilerplate
    )


def composite_density(stats: ElementStats, page_link_ratio: float) -> float:
    """Compute characters per tag, scaled by a log ratio of all text and tags to link text and tags.

    As in the paper, zero counts in denominators are replaced with one.
    """
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    links = max(stats.links, 1)
    link_chars = max(stats.link_chars, 1)
    link_penalty = (
        stats.chars / max(stats.chars - stats.link_chars, 1) * stats.link_chars
    )
    base = log(link_penalty + page_link_ratio * stats.chars + e)
    return (
        stats.trust
        * stats.chars
        / tags
        * log(stats.chars / link_chars * tags / links, base)
    )


def compute_page_stats(html: str) -> PageStats:
    """Return character, tag and link counts for every element, in document order."""
    page = {
        element: ElementStats()
        for element in _get_readable_elements(parse_page(html)[0])
    }
    for element, stats in reversed(page.items()):
        stats.loose_chars = _count_direct_chars(element)
        stats.chars += stats.loose_chars
        stats.titled |= element.tag in ("h1", "article", "main")
        if _is_link(element):
            stats.link_chars, stats.links = stats.chars, stats.links + 1
        if parent_stats := page.get(element.parent):
            parent_stats.chars += stats.chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_chars += stats.link_chars
            parent_stats.links += stats.links
            parent_stats.titled |= stats.titled
    return page


def score_elements(page: PageStats, trust_weights: dict[Element, float]) -> Element:
    """Compute densities and density sums in place, and return the peak element.

    Each element's trust weight is multiplied by those of its ancestors.
    """
    body_stats = next(iter(page.values()))
    link_ratio = max(body_stats.link_chars, 1) / max(body_stats.chars, 1)
    for element, stats in page.items():
        stats.trust = (
            trust_weights.get(element, 1.0) * page.get(element.parent, body_stats).trust
        )
        stats.density = composite_density(stats, link_ratio)
    for element, stats in reversed(page.items()):
        children = [page[child] for child in element.elements()]
        stats.density_sum = sum(child.density for child in children)
        if stats.loose_chars and not _is_link(element):
            # Treat the element's direct text as one additional child.
            direct_text_stats = ElementStats(chars=stats.loose_chars, trust=stats.trust)
            stats.density_sum += composite_density(direct_text_stats, link_ratio)
        candidates = [element, *(child.peak for child in children)]
        stats.peak = max(candidates, key=lambda candidate: page[candidate].density_sum)
    return body_stats.peak


def _select_dense_elements(
    page: PageStats, body: Element, threshold: float
) -> set[Element]:
    """Select the content around each subtree's peak, pruning subtrees below the density threshold."""
    selected, stack = set(), [body]
    while stack:
        element = stack.pop()
        if page[element].density >= threshold:
            selected.add(page[element].peak)
            stack.extend(element.elements())

    # Expand each content fragment to its enclosing container.
    containers, in_article = {}, set()
    for element in page:
        is_nested = element.parent in in_article and element.tag != "article"
        containers[element] = (
            containers[element.parent]
            if is_nested or element.tag in _CONTENT_TAGS
            else element
        )
        if is_nested or element.tag == "article":
            in_article.add(element)
    min_density_sum = MIN_SHARE * page[page[body].peak].density_sum
    selected = {
        el
        for el in map(containers.get, selected)
        if page[page[el].peak].density_sum >= min_density_sum
    }

    # Include adjacent headings and continuation sections, which may be too short to be dense.
    section_signatures = {
        _sibling_signature(element)
        for element in selected
        if element.tag in ("article", "section")
    }
    for parent in {element.parent for element in selected} - {None}:
        siblings = [el for el in parent.elements() if page[el].chars and page[el].trust]
        selected.update(
            el for el in siblings if _sibling_signature(el) in section_signatures
        )
        for previous, current in zip(siblings[-2::-1], siblings[::-1]):
            if current in selected and (
                previous.tag in HEADING_TAGS or _is_titled_article(previous)
            ):
                selected.add(previous)
    return selected


def _render_text(
    selected: set[Element], body: Element, skip: Callable[[Element], bool]
) -> str:
    """Render the text blocks inside `selected` elements. None marks a block boundary on the stack."""
    blocks, stack = [[]], [(body, False)]
    while stack:
        node, in_selection = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            if in_selection:
                blocks[-1].append(node)
        elif not (in_selection and skip(node)):
            boundary = [None] if node.tag in BLOCK_TAGS else []
            in_selection = in_selection or node in selected
            stack.extend(
                (child, in_selection)
                for child in [*boundary, *node.children[::-1], *boundary]
            )
    texts = (
        _WHITE_SPACE.sub(" ", "".join(block)).strip(" ") for block in blocks if block
    )
    return "\n\n".join(text for text in texts if text.strip())


def _get_readable_elements(body: Element) -> list[Element]:
    """Return the elements in document order, clearing the children of non-text and hidden elements.

    Headings in an article's own header are hoisted before it, since they are part of the article.
    """
    elements, stack = [], [(body, False)]
    while stack:
        element, in_article = stack.pop()
        elements.append(element)
        in_article = in_article or element.tag in ("article", "main")
        if element.tag in NON_TEXT_TAGS or _is_hidden(element):
            element.children = []
        elif in_article and any(child.tag == "header" for child in element.elements()):
            element.children = [
                node for child in element.children for node in _hoist_headings(child)
            ]
        stack.extend((child, in_article) for child in reversed(element.elements()))
    return elements


def _hoist_headings(child: Element | str) -> list[Element | str]:
    if isinstance(child, str) or child.tag != "header":
        return [child]
    headings = dict.fromkeys(el for el in child.elements() if el.tag in HEADING_TAGS)
    child.children = [node for node in child.children if node not in headings]
    for heading in headings:
        heading.parent = child.parent
    return [*headings, child]


def _compute_trust_weights(page: PageStats) -> dict[Element, float]:
    """Return trust weights for elements named like boilerplate or adjacent to declared content."""
    content_roots = [el for el in page if el.tag == "main" or _is_titled_article(el)]
    ancestors = set()
    for element in (el for el in content_roots if page[el].chars):
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent

    trust_weights = {}
    descendants = set(content_roots)
    for element, stats in page.items():
        if element.parent in descendants:
            descendants.add(element)
        trust = _trust_weight_by_name(element)
        if (
            element.parent in ancestors
            and element not in ancestors
            and element not in descendants
        ):
            trust = min(trust, DOUBTED)
        if (
            trust == DECLARED
            and not stats.titled
            and stats.chars - stats.link_chars < ARTICLE_CHARS
        ):
            trust = 0.0
        if trust < 1:
            trust_weights[element] = trust
    return trust_weights


def _trust_weight_by_name(element: Element) -> float:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return DECLARED
    if element.tag in ("div", "section") and _is_comments_heading(element):
        return DECLARED
    trust = DOUBTED if element.tag in _AMBIGUOUS_TAGS else 1.0
    if attributes and element.tag != "a" and element.tag not in HEADING_TAGS:
        for (
            name
        ) in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            words = {
                word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(name)
            }
            if words & _BOILERPLATE_WORDS and words.isdisjoint(_MODIFIER_WORDS):
                is_explicit = words <= _BOILERPLATE_WORDS or words & {
                    "comment",
                    "comments",
                }
                trust = min(trust, DECLARED if is_explicit else DOUBTED)
    return trust


def _sibling_signature(element: Element) -> tuple:
    """Return a key shared by siblings that belong to the same logical section."""
    return (
        element.parent,
        element.tag,
        element.attributes.get("class"),
        _trust_weight_by_name(element),
    )


def _path_to_body(element: Element) -> list[Element]:
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _is_titled_article(element: Element) -> bool:
    return element.tag == "article" and any(
        child.tag == "h1" for child in element.elements()
    )


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    style = (attributes.get("style") or "").replace(" ", "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )


def _is_comments_heading(element: Element) -> bool:
    first = next(iter(element.elements()), element)
    if first.tag not in HEADING_TAGS or _count_direct_chars(element):
        return False
    title = "".join(child for child in first.children if isinstance(child, str))
    return bool(_COMMENTS_HEADING.fullmatch(title))


def _count_direct_chars(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )
