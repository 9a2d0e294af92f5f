"""Extract the main text of web pages by scoring the element tree.

Boilerplate such as menus and adverts is removed first. Each remaining paragraph is scored by length and comma count,
and its score is propagated to its ancestors with decreasing weight. A container's score is discounted by its link
density. The highest-scoring container is kept, together with any siblings that appear to continue the article.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from adprism.llm.batches import map_texts
from adprism.llm.html_tree import (
    GROUP_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)

# Tags, ARIA roles and class name keywords that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset("nav aside footer dialog menu search".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner complementary contentinfo dialog alert alertdialog menu menubar search toolbar".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist disqus reply replies respond responses".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsense adsbygoogle advert adverts advertisement advertising".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer foot footer gdpr login logo masthead
    menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended related share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# These also name parts of articles, so they only indicate boilerplate outside the title's container.
_PERIPHERAL_WORDS = frozenset("aside discussion rail side".split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Keywords that are unambiguous even in a name without separators, such as rightsidebar.
_EMBEDDED_KEYWORD_PATTERN = re.compile(
    r"sidebar|footer|breadcrumb|newsletter|(?:menu|nav|comments)(?![a-z])"
)
# Modifier names such as has-sidebar or tag-social describe an element without identifying its role.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:has|with|no|is|tag|category|layout)[-_]\S*")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\W\d]*+(?:(?:reader |user )?comments?|leave a (?:comment|reply)|commentaires|comentarios|kommentare)[\W\d]*+"
    r"|\d++ (?:responses?|reply|replies)\W*+"
)
_ADVERT_LABEL_PATTERN = re.compile(
    r"(?i)\W*+(?:advertisement|sponsored|publicité|publicidad|anzeige|werbung)\W*+"
)
_LINK_SEPARATORS = "|·•"
_COMMAS = ",،、，"

# Weights for propagating a paragraph's score to its enclosing containers, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_FULL_PARAGRAPH_LENGTH = 25
_CHARACTERS_PER_POINT = 100
_DECLARED_ARTICLE_BONUS = 3
_CONTENT_NAME_BONUS = 1.5
_TITLE_BONUS = 1.5
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 2 / 3
_MAX_FORM_TEXT_LENGTH = 500
_MAX_BYLINE_LENGTH = 60
_MIN_FEED_ITEMS = 3


def main_text(html: Column | str) -> Column:
    """Extract the article from a full HTML page of any length, one block per line in page order, with whitespace collapsed.

    Null, empty and boilerplate-only pages return an empty string. Score ties go to the first container. Rows are
    processed independently, so there is no shuffle, duplicate rows get the same result and other columns are ignored.
    """
    return map_texts(
        html,
        lambda pages: pa.array(map(extract_main_text, pages.to_pylist()), pa.string()),
        "string",
    )


def extract_main_text(html: str) -> str:
    """Extract the main text of a single page. See `main_text`."""
    page = _remove_boilerplate(parse_page(html, hides_inline=_has_advert_name))
    page = _remove_comment_feeds(_remove_link_lists(_remove_boilerplate_lines(page)))
    if not page.blocks:
        return ""
    article_elements = _select_subtrees(
        page, _select_article_elements(page).__contains__
    )
    return "\n".join(
        block.text for block in page.blocks if block.element in article_elements
    )


@lru_cache(maxsize=4096)
def _words(names: str) -> frozenset[str]:
    names = _MODIFIER_NAME_PATTERN.sub("", names)
    return frozenset(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(names)
            + _EMBEDDED_KEYWORD_PATTERN.findall(names),
        )
    )


def _has_advert_name(names: str) -> bool:
    return not _words(names).isdisjoint(_ADVERT_WORDS)


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article"
        or element.role == "article"
        or "articleBody" in element.names
    )


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.role)


def _has_only_content_names(element: Element) -> bool:
    return bool(words := _words(element.names)) and words <= _CONTENT_WORDS


def _is_container(element: Element) -> bool:
    return element.tag not in PARAGRAPH_TAGS and element.tag not in GROUP_TAGS


def _sum_by_subtree(page: Page, values: Iterable[tuple[Element, float]]) -> Counter:
    """Sum the values over each element's subtree, including the element itself."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match `predicate`, along with all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _prune_subtrees(page: Page, should_prune: Callable[[Element], bool]) -> Page:
    pruned = _select_subtrees(
        page, lambda element: element.parent is not None and should_prune(element)
    )
    elements = [element for element in page.elements if element not in pruned]
    return Page(
        elements, [block for block in page.blocks if block.element not in pruned]
    )


def _compute_link_densities(page: Page) -> dict[Element, float]:
    """Return the link density of each element that contains text."""
    text_lengths = _sum_by_subtree(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    link_lengths = _sum_by_subtree(
        page,
        ((block.element, len(block.text) * block.link_share) for block in page.blocks),
    )
    return {
        element: link_lengths[element] / length
        for element, length in text_lengths.items()
    }


def _remove_boilerplate(page: Page) -> Page:
    """Remove boilerplate elements.

    Tag and role matches are always removed. Name matches and forms are kept if they wrap the whole article.
    """
    page = _prune_subtrees(
        page,
        lambda element: element.tag in _BOILERPLATE_TAGS
        or element.role in _BOILERPLATE_ROLES,
    )
    prose_chars = _sum_by_subtree(
        page,
        (
            (block.element, len(block.text) * (1 - block.link_share))
            for block in page.blocks
        ),
    )
    n_mains = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if _is_main(element))
    )
    n_titles = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if element.tag == "h1")
    )
    n_articles = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if _is_article(element))
    )
    content = _select_subtrees(
        page, lambda element: _is_article(element) or _is_main(element)
    )
    root = page.elements[0]
    comment_sections = _find_comment_sections(page)
    named_content = (
        element for element in page.elements if _has_only_content_names(element)
    )
    wrappers = {
        element.parent
        for element in named_content
        if 2 * prose_chars[element] > prose_chars[root]
    }
    titled_sections = (
        element
        for element in n_titles
        if _is_container(element) and prose_chars[element] > _CHARACTERS_PER_POINT
    )
    titled_section_parents = {element.parent for element in titled_sections}

    def is_boilerplate(element: Element) -> bool:
        words = _words(element.names)
        has_most_prose = 2 * prose_chars[element] > prose_chars[root]
        if n_mains[element] or (n_titles[element] and n_articles[element]):
            return False
        if element.tag == "header" or "header" in words:
            return element not in content and words.isdisjoint(
                _CONTENT_WORDS - {"main"}
            )
        if n_titles[element] and has_most_prose:
            return False
        if element in comment_sections or not words.isdisjoint(_COMMENT_WORDS):
            return True
        if (
            has_most_prose
            and n_articles[element] == n_articles[root]
            and not n_mains[root]
        ):
            is_page_form = element.tag == "form" and prose_chars[element] > max(
                _MAX_FORM_TEXT_LENGTH, 0.9 * prose_chars[root]
            )
            is_named_wrapper = (
                element in wrappers
                and not n_titles[root]
                and not words.isdisjoint(_CONTENT_WORDS)
            )
            if n_articles[element] == 1 or is_page_form or is_named_wrapper:
                return False
        if (
            not words.isdisjoint(_PERIPHERAL_WORDS)
            and element not in content
            and words.isdisjoint(_CONTENT_WORDS)
        ):
            if not n_titles[element] and element.parent in titled_section_parents:
                return True
        return element.tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)

    return _prune_subtrees(page, is_boilerplate)


def _find_comment_sections(page: Page) -> set[Element]:
    """Find comment sections by heading: the element that starts with the heading, or else the heading's later siblings.

    The siblings are not treated as comments if no prose precedes them, or if a heading of the same or a higher level
    follows. In those cases the heading is just a comment count under the title, or a section of the article.
    """
    headings = (block for block in page.blocks if block.element.tag in HEADING_TAGS)
    comment_headings = {
        block.element: block.element.tag
        for block in headings
        if _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
    }
    if not comment_headings:
        return set()
    n_blocks = _sum_by_subtree(page, ((block.element, 1) for block in page.blocks))
    for element in reversed(page.elements[1:]):
        if element in comment_headings and n_blocks[element.parent] == 1:
            comment_headings[element.parent] = comment_headings.pop(element)

    first_child = {element.parent: element for element in reversed(page.elements)}
    sections = {
        heading.parent
        for heading in comment_headings
        if first_child[heading.parent] is heading
    }
    sibling_runs = {}
    start_indices = _first_block_indices(page)
    prose_before = [
        0,
        *accumulate(
            _is_prose(block) and block.element.tag != "h1" for block in page.blocks
        ),
    ]
    for element in page.elements[1:]:
        siblings = sibling_runs.get(element.parent)
        if (
            element in comment_headings
            and prose_before[start_indices[element]]
            > prose_before[start_indices[element.parent]]
        ):
            sibling_runs.setdefault(element.parent, []).append(element)
        elif (
            siblings
            and element.tag in HEADING_TAGS
            and element.tag <= comment_headings[siblings[0]]
        ):
            del sibling_runs[element.parent]
        elif siblings:
            siblings.append(element)
    return sections.union(*sibling_runs.values())


def _remove_boilerplate_lines(page: Page) -> Page:
    """Remove advert labels and link bars such as 'Share | Print | Mail'."""

    def is_boilerplate_line(block: Block) -> bool:
        if (
            block.link_share > _MENU_LINK_DENSITY
            and sum(map(block.text.count, _LINK_SEPARATORS)) > 1
        ):
            return True
        return (
            _is_container(block.element)
            and _ADVERT_LABEL_PATTERN.fullmatch(block.text) is not None
        )

    return Page(
        page.elements,
        [block for block in page.blocks if not is_boilerplate_line(block)],
    )


def _remove_comment_feeds(page: Page) -> Page:
    """Remove unlabelled comments, detected as similar sibling containers after the title and some article prose.

    Each container must either start with a byline, or be marked up as an article while the title is in another article.
    """
    title_index = next(
        (index for index, block in enumerate(page.blocks) if block.element.tag == "h1"),
        None,
    )
    sibling_groups = defaultdict(list)
    for element in filter(_is_container, page.elements):
        sibling_groups[element.parent, element.tag, _words(element.names)].append(
            element
        )
    candidates = [
        group
        for (_, tag, _), group in sibling_groups.items()
        if len(group) >= _MIN_FEED_ITEMS and tag != "td"
    ]
    if title_index is None or not candidates:
        return page

    n_blocks = _sum_by_subtree(page, ((block.element, 1) for block in page.blocks))
    start_indices = _first_block_indices(page)
    after_title = range(title_index + 1, len(page.blocks))
    first_prose_index = next(
        (index for index in after_title if _is_prose(page.blocks[index])),
        len(page.blocks),
    )
    title_ancestors = _self_and_ancestors(page.blocks[title_index].element)
    title_container = next(filter(_is_container, title_ancestors))
    is_title_in_article = any(map(_is_article, title_ancestors))

    def is_comment(container: Element) -> bool:
        if (
            start_indices.get(container, 0) <= first_prose_index
            or container.parent is title_container
        ):
            return False
        first_block = page.blocks[start_indices[container]]
        has_byline = (
            n_blocks[container] > 1
            and _is_container(first_block.element)
            and len(first_block.text) <= _MAX_BYLINE_LENGTH
        )
        has_byline = (
            has_byline
            and first_block.element.tag != "td"
            and page.blocks[start_indices[container] + 1].element.tag == "p"
        )
        return has_byline or (is_title_in_article and _is_article(container))

    comments = {
        container
        for group in candidates
        if all(map(is_comment, group))
        for container in group
    }
    return _prune_subtrees(page, comments.__contains__)


def _first_block_indices(page: Page) -> dict[Element, int]:
    """Map each element to the index in `page.blocks` where its text begins."""
    indices = {}
    for index, block in enumerate(page.blocks):
        element = block.element
        while element is not None and element not in indices:
            indices[element], element = index, element.parent
    return indices


def _remove_link_lists(page: Page) -> Page:
    """Remove unlabelled menus: elements that are mostly links and contain neither a full prose paragraph nor the title."""
    densities = _compute_link_densities(page)
    n_prose_blocks = _sum_by_subtree(
        page, ((block.element, 1) for block in page.blocks if _is_prose(block))
    )
    n_articles = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if _is_article(element))
    )

    def is_link_list(element: Element) -> bool:
        is_exempt = (
            element.tag in PARAGRAPH_TAGS
            or n_prose_blocks[element]
            or n_articles[element]
        )
        return not is_exempt and densities.get(element, 0) > _MENU_LINK_DENSITY

    return _prune_subtrees(page, is_link_list)


def _is_prose(block: Block) -> bool:
    is_long = len(block.text) * (1 - block.link_share) >= _MIN_FULL_PARAGRAPH_LENGTH
    return block.element.tag == "h1" or (
        is_long and block.element.tag not in HEADING_TAGS
    )


def _score_block(block: Block) -> float:
    length = len(block.text)
    n_commas = sum(map(block.text.count, _COMMAS))
    return (
        min(length / _MIN_FULL_PARAGRAPH_LENGTH, 1)
        + length / _CHARACTERS_PER_POINT
        + n_commas
    ) * (1 - block.link_share)


def _score_containers(
    page: Page, densities: dict[Element, float]
) -> dict[Element, float]:
    """Score the containers that paragraph scores propagate to, in page order. Lists and quotations add no decay."""
    nearest_container = {None: None}
    scores = Counter()
    for element in page.elements:
        nearest_container[element] = (
            element if _is_container(element) else nearest_container[element.parent]
        )
    for block in page.blocks:
        container = nearest_container[block.element]
        block_score = _score_block(block)
        for weight in _ANCESTOR_WEIGHTS:
            scores[container] += block_score * weight
            if (container := nearest_container[container.parent]) is None:
                break
    for container in {
        nearest_container[block.element]
        for block in page.blocks
        if block.element.tag == "h1"
    }:
        scores[container] *= _TITLE_BONUS
    scored_elements = (element for element in page.elements if element in scores)
    return {
        element: scores[element] * _score_multiplier(element) * (1 - densities[element])
        for element in scored_elements
    }


def _score_multiplier(element: Element) -> float:
    if _is_article(element):
        return _DECLARED_ARTICLE_BONUS
    return (
        _CONTENT_NAME_BONUS
        if _is_main(element) or not _words(element.names).isdisjoint(_CONTENT_WORDS)
        else 1
    )


def _select_article_elements(page: Page) -> set[Element]:
    """Return the highest-scoring container, expanded to its enclosing article, and the siblings that continue it."""
    densities = _compute_link_densities(page)
    scores = _score_containers(page, densities)
    best = max(scores, key=scores.get)
    ancestors = _self_and_ancestors(best)
    article = next(filter(_is_article, ancestors), None)
    # When comparing siblings, treat a pure wrapper as equivalent to the innermost container it wraps.
    n_blocks = _sum_by_subtree(page, ((block.element, 1) for block in page.blocks))
    innermost = {}
    for element in filter(_is_container, reversed(page.elements)):
        innermost.setdefault(element, element)
        if n_blocks[element] == n_blocks[element.parent] and _is_container(
            element.parent
        ):
            innermost[element.parent] = innermost[element]
    content_root = (
        article
        or [
            element
            for element in ancestors
            if innermost.get(element) is innermost[best]
        ][-1]
    )
    n_titles = _sum_by_subtree(
        page, ((block.element, 1) for block in page.blocks if block.element.tag == "h1")
    )
    parents = {element.parent for element in page.elements}
    n_child_containers = Counter(
        element.parent for element in parents - {None} if _is_container(element)
    )
    has_own_heading = (
        page.blocks[_first_block_indices(page)[content_root]].element.tag
        in HEADING_TAGS
    )

    def is_continuation(sibling: Element) -> bool:
        if n_titles[sibling] and not n_titles[content_root]:
            is_site_name = has_own_heading and densities[sibling] > _MENU_LINK_DENSITY
            return not is_site_name and (
                n_blocks[sibling] == n_titles[sibling] or not _is_container(sibling)
            )
        if densities.get(sibling, 1) > _PROSE_LINK_DENSITY:
            return False
        if article is not None:
            return (
                _is_article(sibling)
                and scores.get(sibling, 0) >= _SIBLING_SCORE_RATIO * scores[best]
            )
        if not _is_container(sibling):
            return True
        if (sibling.tag, sibling.names) == (content_root.tag, content_root.names):
            if (
                content_root.names
                or content_root.tag == "section"
                or parents.isdisjoint([content_root, sibling])
            ):
                return True
        # Multiple child containers indicate a feed of comments or teasers rather than body text.
        has_high_score = scores.get(innermost[sibling], 0) >= max(
            _SIBLING_SCORE_RATIO * scores[best], _MIN_SIBLING_SCORE
        )
        return has_high_score and n_child_containers[innermost[sibling]] < 2

    return {
        content_root,
        *(
            element
            for element in page.elements
            if element.parent is content_root.parent and is_continuation(element)
        ),
    }


def _self_and_ancestors(element: Element) -> Sequence[Element]:
    """Return the element and its ancestors, nearest first."""
    ancestors = [element]
    while ancestors[-1].parent is not None:
        ancestors.append(ancestors[-1].parent)
    return ancestors
