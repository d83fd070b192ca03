"""Extract the article content from a page that has been aligned with its site's wrapper."""

from collections.abc import Iterator
from dataclasses import dataclass

from daycast.llm.html_parsing import LISTINGS, PARAGRAPHS
from daycast.llm.wrappers import REPEAT, TEXT, Node, Role

# Boilerplate repeated across a site's articles still gets a small weight, in case a page has no other text.
TEMPLATE_WEIGHT = 0.02
# Repeated multi-field records are more often teasers or comments than article content.
RECORD_WEIGHT = 0.2
ARTICLE_WEIGHT = 100.0
# The article search descends into a child only if it has at least this fraction of its parent's weight.
DOMINANT_SHARE = 0.6


@dataclass
class _Part:
    """A node containing text on the current page, with the site's typical character counts for that node.

    ``chars`` counts all text, ``unlinked`` the text outside links, and ``own`` the article-specific unlinked text.
    """

    node: Node
    repeated: bool
    parts: list["_Part"]
    chars: float
    unlinked: float
    own: float
    weight: float


def extract_article_text(page: Node) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    root = _measure(page, repeated=False)
    region = _find_main_region(root)
    blocks = set(_iter_content_blocks(region))
    if blocks and not any(_iter_titles(region)):
        first_block = min(blocks)
        blocks.update(
            sorted(title for title in _iter_titles(root) if title < first_block)[-1:]
        )
    return "\n\n".join(text for _, text in sorted(blocks))


def _measure(node: Node, repeated: bool) -> _Part:
    if node.label == TEXT:
        scale = len(node.blocks) / node.seen
        unlinked = (node.chars - node.linked) * scale
        unique_chars = unlinked * node.own_share()
        return _Part(
            node,
            repeated,
            [],
            node.chars * scale,
            unlinked,
            unique_chars,
            unique_chars + TEMPLATE_WEIGHT * unlinked,
        )

    members = (
        (member, item.label == REPEAT)
        for item in node.items
        for member in item.members()
    )
    children = (
        _measure(member, is_repeated)
        for member, is_repeated in members
        if member.role is not Role.FURNITURE
    )
    parent = _Part(
        node, repeated, [part for part in children if part.chars], 0, 0, 0, 0
    )
    for part in parent.parts:
        parent.chars += part.chars
        parent.unlinked += part.unlinked
        parent.own += part.own
        parent.weight += part.weight
    if repeated and len(parent.parts) > 1:
        parent.weight *= RECORD_WEIGHT
    elif node.role is Role.ARTICLE:
        parent.weight *= ARTICLE_WEIGHT
    return parent


def _find_main_region(region: _Part) -> _Part:
    """Return the innermost container that holds the entire article."""
    while region.parts and region.node.role is not Role.ARTICLE:
        best = max(region.parts, key=lambda part: part.weight)
        is_container = best.node.tag != TEXT and (
            best.node.tag not in PARAGRAPHS or _is_layout_table(best)
        )
        has_prose = any(
            part.node.label == "p" and 2 * part.own > part.chars
            for part in region.parts
        )
        truncates_article = best.node.role is not Role.ARTICLE and (
            best.repeated or has_prose or not is_container
        )
        if truncates_article or best.weight < DOMINANT_SHARE * region.weight:
            break
        region = best
    return region


def _is_layout_table(part: _Part) -> bool:
    """Return whether ``part`` belongs to a table used for page layout rather than data."""
    return part.node.tag in ("tbody", "tr", "td") and any(
        node.tag in ("p", "div") for node in part.node.walk()
    )


def _iter_content_blocks(region: _Part) -> Iterator[tuple[int, str]]:
    """Yield a region's text blocks, skipping link lists and site boilerplate unless they carry most of its weight."""
    yield from region.node.blocks
    total_weight = sum(part.weight for part in region.parts)
    for part in region.parts:
        tag = part.node.tag
        is_prose = tag == TEXT or (
            tag in PARAGRAPHS and (tag != "p" or part.node.label == tag)
        )
        content_chars = part.unlinked if tag in LISTINGS else part.own
        if (
            is_prose
            or 2 * content_chars >= part.chars
            or 2 * part.weight > total_weight
        ):
            yield from _iter_content_blocks(part)


def _iter_titles(region: _Part) -> Iterator[tuple[int, str]]:
    """Yield the text blocks of ``h1`` headings that vary between articles."""
    if region.node.tag == "h1" and 2 * region.own > region.chars:
        yield from (block for node in region.node.walk() for block in node.blocks)
    for part in region.parts:
        yield from _iter_titles(part)
