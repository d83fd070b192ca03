"""Parse possibly malformed HTML into a balanced stream of block-level tags and the text between them."""

import html
import re
import zlib

from daycast.llm.wrappers import PAGE, TEXT, Node, Role

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p blockquote pre li dt dd tr td th thead tbody tfoot caption figcaption".split()
)
LISTINGS = frozenset("ul ol dl table figure".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog button".split())
_CONTAINERS = frozenset(
    "div section article main form fieldset center address details summary hgroup".split()
)
_BLOCKS = PARAGRAPHS | LISTINGS | _BOILERPLATE_TAGS | _CONTAINERS

# Maps a start tag to the open elements it implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead header banner footer contentinfo sidebar
    aside complementary widget related share social cookie cookies consent notice newsletter subscribe popup modal
    ad ads advert adverts advertisement sponsor sponsored promo comment comments reply replies""".split()
)
# Elements nested deeper than this only act as block separators, which bounds the recursion depth.
MAX_DEPTH = 60

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<opaque>script|style|title|noscript|template|textarea|select|svg|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>
            .*?(?:</(?P=opaque)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
        | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
_NAME = re.compile(r"(?<![a-z0-9])[a-z]{1,24}(?![a-z0-9])")
_HIDDEN = re.compile(r"""\shidden(?:\s|=|$)|aria-hidden=["']?true|display\s*:\s*none""")


def parse_page(markup: str) -> Node:
    """Parse HTML into a wrapper that matches only this page.

    Scripts, styles and similar elements are skipped, and inline tags are stripped. Two consecutive ``<br>`` tags end
    a block; a single one becomes a space. Unclosed elements are closed with their parent or at the end of the page.
    """
    builder, position = _PageBuilder(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            builder.text(markup[position : match.start()])
        position = match.end()
        if match["end"]:
            builder.end(match["tag"].lower())
        elif match["tag"]:
            builder.start(match["tag"].lower(), match["attributes"])
    builder.text(markup[position:])
    return builder.finish()


class _PageBuilder:
    def __init__(self):
        self.open, self.tags = [Node(PAGE)], [PAGE]
        self.slots: list[Node] = []
        self.suspects: list[Node] = []
        self.title = ""
        self.runs: list[str] = []
        self.linked = self.link_depth = 0
        self.after_break = False

    def text(self, raw_text: str) -> None:
        self.runs.append(html.unescape(raw_text))
        self.after_break = self.after_break and raw_text.isspace()
        if self.link_depth:
            self.linked += len(raw_text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while (
                self.tags[-1] == "p"
                or self.tags[-1] in HEADINGS
                or self.tags[-1] in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close()
            if len(self.open) < MAX_DEPTH:
                self.open[-1].items.append(
                    element := self._element(tag, attributes.lower())
                )
                self.open.append(element)
                self.tags.append(tag)
        elif tag == "hr" or (tag == "br" and self.after_break):
            self._end_block()
        elif tag == "br":
            self.runs.append(" ")
            self.after_break = True
        elif tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.open)

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while tag in self.tags and self._close() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0

    def finish(self) -> Node:
        self._end_block()
        while len(self.open) > 1:
            self._close()
        # Fingerprint the article so that duplicates do not make its text look like boilerplate.
        longest_text = max(
            (slot.blocks[0][1] for slot in self.slots), key=len, default=""
        )
        article_hash = zlib.crc32((self.title + longest_text).encode())
        for slot in self.slots:
            slot.texts[zlib.crc32(slot.blocks[0][1].encode())] = article_hash

        # A form, or an element named like 'has-sidebar', may wrap the whole page and is then not boilerplate.
        half_non_link_chars = sum(slot.chars - slot.linked for slot in self.slots) / 2
        for candidate in self.suspects:
            subtree = list(candidate.walk())
            if (
                any(node.tag in ("h1", "main") for node in subtree)
                and sum(n.chars - n.linked for n in subtree) > half_non_link_chars
            ):
                candidate.role = Role.UNKNOWN
        return self.open[0]

    def _element(self, tag: str, attributes: str) -> Node:
        names = (
            sorted(set(_NAME.findall(" ".join(_NAME_ATTRIBUTES.findall(attributes)))))
            if attributes
            else []
        )
        if attributes and _HIDDEN.search(attributes):
            return Node(f"{tag} #hidden", role=Role.FURNITURE)
        element = Node(" ".join([tag, *names[:8]]))
        # A header inside an article holds its title, so it is not boilerplate.
        exempt_names = {"header"} if "article" in self.tags else set()
        if tag in _BOILERPLATE_TAGS and tag not in exempt_names:
            element.role = Role.FURNITURE
        elif tag == "form" or _BOILERPLATE_NAMES.intersection(names) - exempt_names:
            element.role = Role.FURNITURE
            self.suspects.append(element)
        elif tag == "article":
            element.role = Role.ARTICLE
        return element

    def _close(self) -> str:
        element = self.open.pop()
        # On sites without classes or ids, only this marker distinguishes text-only elements from paragraph containers.
        if element.label in ("div", "td") and all(
            item.label == TEXT for item in element.items
        ):
            element.label += " #leaf"
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return self.tags.pop()

    def _end_block(self) -> None:
        if self.runs and (text := " ".join("".join(self.runs).split())):
            slot = Node(
                TEXT,
                chars=len(text),
                linked=min(self.linked, len(text)),
                blocks=[(len(self.slots), text)],
            )
            self.open[-1].items.append(slot)
            self.slots.append(slot)
            if self.tags[-1] == "h1":
                self.title = text
        self.runs, self.linked, self.after_break = [], 0, False
