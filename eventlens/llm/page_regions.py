"""Identify which of a page's variable text blocks belong to its article.

A template identifies static text, but ads, menus and comments also vary between pages. These are
distinguished from the article by their markup and by where prose (non-link text) is concentrated
across the host's pages.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from eventlens.llm.page_blocks import (
    CONTAINERS,
    BOILERPLATE_TAGS,
    HEADINGS,
    Block,
    Element,
    Page,
)

# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright crumbs
    dialog disclaimer discussion disqus foot footer gdpr head header hidden legal login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget
    """.split())
HEADER_WORDS = frozenset(["head", "header"])

# A name with one of these words describes a layout or a topic, as in ``has-sidebar``.
QUALIFIERS = frozenset("category has no tag with without".split())

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# The article search descends into a container that exceeds this share of its parent's prose.
# Prose under a headline is weighted more heavily.
DOMINANT_SHARE = 0.5
HEADLINE_WEIGHT = 4

# Text is treated as a link list if links exceed this share of its alphanumeric characters.
LINK_DENSITY_THRESHOLD = 0.8


def visible_blocks(page: Page) -> list[Block]:
    """Return blocks outside menus, headers, footers, sidebars, notices, ads, forms and comments.

    Headings in an article's own header are retained.
    """
    wrappers = _find_content_wrappers(page)
    excluded = [False]
    in_article = [False]
    in_header = [False]
    for index, element in enumerate(page.elements[1:], 1):
        markers = set() if index in wrappers else _boilerplate_markers(element)
        parent = element.parent
        is_article_header = (
            in_article[parent] and bool(markers) and markers <= HEADER_WORDS
        )
        excluded.append(excluded[parent] or (bool(markers) and not is_article_header))
        in_header.append(in_header[parent] or is_article_header)
        in_article.append(
            in_article[parent] or _is_article(element) or _is_main(element)
        )
    return [
        block
        for block in page.blocks
        if not excluded[block.element]
        and (
            not in_header[block.element] or page.elements[block.element].tag in HEADINGS
        )
    ]


def prose_by_role(page: Page, blocks: Sequence[Block]) -> Counter:
    """Count the non-link characters in ``blocks`` for each role, including descendants."""
    char_counts = _subtree_sums(
        page, ((b.element, len(b.text) - b.link_chars) for b in blocks)
    )
    prose = Counter()
    for element, n_chars in zip(page.elements, char_counts):
        prose[element.role] += n_chars
    return prose


def article_blocks(page: Page, template: Mapping[int, float | None]) -> list[Block]:
    """Return the blocks that make up the article.

    ``template`` holds the host's template tokens, with the mean prose length of each element. The
    mean is used instead of this page's prose length so that very short articles are still found.
    """
    blocks = visible_blocks(page)
    variable_blocks = _variable_blocks(page, blocks, template)
    all_prose = prose_by_role(page, blocks)
    variable_prose = prose_by_role(page, variable_blocks)
    expected_prose = {
        role: (
            max(template[role] - (all_prose[role] - n_chars), 1)
            if n_chars and role in template
            else n_chars
        )
        for role, n_chars in variable_prose.items()
    }
    return _select_article_blocks(
        page, variable_blocks, expected_prose
    ) or _select_article_blocks(page, blocks, all_prose)


def _variable_blocks(
    page: Page, blocks: list[Block], template: Mapping[int, float | None]
) -> list[Block]:
    """Return non-template blocks, plus same-role blocks and sibling h1s of varying paragraphs."""
    varying = {block for block in blocks if page.token_of(block) not in template}
    elements = [page.elements[block.element] for block in blocks]
    paragraphs = [
        e for block, e in zip(blocks, elements) if block in varying and e.tag == "p"
    ]
    roles = {e.role for e in paragraphs}
    parents = {e.parent for e in paragraphs}
    return [
        block
        for block, e in zip(blocks, elements)
        if block in varying
        or e.role in roles
        or (e.tag == "h1" and e.parent in parents)
    ]


def _select_article_blocks(
    page: Page, blocks: list[Block], prose: Mapping[int, float]
) -> list[Block]:
    article_roles = [element.role for element in page.elements if _is_article(element)]
    main_roles = [element.role for element in page.elements if _is_main(element)]
    region = max(article_roles, key=prose.get, default=None)
    # Article elements with only a small share of the page's prose are treated as teasers.
    if region is None or (
        10 * prose[region] < prose[0] and not _has_headline(page, region)
    ):
        region = _dominant_container(
            page, prose, max(main_roles, key=prose.get, default=0)
        )

    in_region = _role_subtree_mask(page, region)
    selected = [block for block in blocks if in_region[block.element]]
    if selected and region not in article_roles and not _has_headline(page, region):
        preceding = blocks[: blocks.index(selected[0])]
        selected = [
            block for block in preceding if page.elements[block.element].tag == "h1"
        ][-1:] + selected
    return _drop_link_lists(page, selected, trusted=region in article_roles)


def _is_article(element: Element) -> bool:
    return element.tag == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or "main" in element.names.split()


def _boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & BOILERPLATE_TAGS
    for name in element.names.split():
        words = {word.lower() for word in NAME_WORD.findall(name)}
        if not words & QUALIFIERS:
            markers |= words & BOILERPLATE_WORDS
    return markers


def _find_content_wrappers(page: Page) -> set[int]:
    """Find elements containing the headline, paragraphs and most text, regardless of their names."""
    tags = [element.tag for element in page.elements]
    text_lengths = _subtree_sums(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    headline_counts = _subtree_sums(
        page, ((index, tag in ("h1", "main")) for index, tag in enumerate(tags))
    )
    paragraph_counts = _subtree_sums(
        page, ((index, tag == "p") for index, tag in enumerate(tags))
    )
    return {
        index
        for index, tag in enumerate(tags)
        if 0 < headline_counts[index] == headline_counts[0]
        and paragraph_counts[index]
        and 2 * text_lengths[index] > text_lengths[0]
        and (tag == "form" or tag not in BOILERPLATE_TAGS)
    }


def _subtree_sums(page: Page, element_values) -> list[int]:
    """Sum (element index, value) pairs over each element's subtree, including the element itself."""
    totals = [0] * len(page.elements)
    for index, value in element_values:
        totals[index] += value
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def _role_subtree_mask(page: Page, role: int) -> list[bool]:
    mask = [role == 0]
    for element in page.elements[1:]:
        mask.append(element.role == role or mask[element.parent])
    return mask


def _has_headline(page: Page, role: int) -> bool:
    return any(
        in_subtree and e.tag == "h1"
        for in_subtree, e in zip(_role_subtree_mask(page, role), page.elements)
    )


def _dominant_container(page: Page, prose: Mapping[int, float], role: int) -> int:
    """Descend from ``role`` until no child dominates or a headline and paragraphs are siblings."""
    children = defaultdict(dict)
    occurrences = Counter(element.role for element in page.elements)
    for element in page.elements[1:]:
        if prose[element.role]:
            children[page.elements[element.parent].role][element.role] = element.tag
    headlines = (
        (index, prose[e.role]) for index, e in enumerate(page.elements) if e.tag == "h1"
    )
    headline_lengths = _subtree_sums(page, headlines)
    roles_with_headline = {
        e.role
        for e, length in zip(page.elements, headline_lengths)
        if 0 < length < prose[e.role]
    }

    def compute_weight(child: int) -> float:
        if child in roles_with_headline:
            return HEADLINE_WEIGHT * prose[child]
        # Weight a list of repeated items, such as comments or teasers, as a single item.
        item_roles = [
            r
            for r, tag in children[child].items()
            if children[r] and tag in ("div", "li")
        ]
        repeat_counts = (
            occurrences[item_role]
            for item_role in item_roles
            if 2 * prose[item_role] > prose[child]
        )
        return prose[child] / max(repeat_counts, default=1)

    while True:
        weights = {
            r: compute_weight(r)
            for r, tag in children[role].items()
            if tag in CONTAINERS
        }
        total = prose[role] + sum(weights[child] - prose[child] for child in weights)
        best_child = max(weights, key=weights.get, default=None)
        child_tags = set(children[role].values())
        if (
            best_child is None
            or weights[best_child] <= DOMINANT_SHARE * total
            or {"h1", "p"} <= child_tags
        ):
            return role
        # Repeated containers with only bare text or with sibling paragraphs are part of the article.
        if occurrences[best_child] > occurrences[role] and (
            not children[best_child] or "p" in child_tags
        ):
            return role
        role = best_child


def _drop_link_lists(page: Page, blocks: list[Block], trusted: bool) -> list[Block]:
    """Drop blocks in roles with high link density. Headings are always retained, as are paragraphs
    in a ``trusted`` region; other paragraphs are evaluated individually."""

    def get_group_key(block: Block) -> int | Block | None:
        element = page.elements[block.element]
        if element.tag in HEADINGS or (trusted and element.tag == "p"):
            return None
        return block if element.tag == "p" else element.role

    link_chars, alnum_chars = Counter(), Counter()
    for block in blocks:
        link_chars[get_group_key(block)] += block.link_chars
    for block in blocks:
        if link_chars[get_group_key(block)]:
            alnum_chars[get_group_key(block)] += sum(map(str.isalnum, block.text))
    link_list_keys = {
        key
        for key in alnum_chars
        if key is not None
        and link_chars[key] > LINK_DENSITY_THRESHOLD * alnum_chars[key]
    }
    return [block for block in blocks if get_group_key(block) not in link_list_keys]
