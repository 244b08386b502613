"""Parse an HTML page into containers and text blocks in a single pass, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Tags grouped by their role in the HTML standard.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
LIST_TAGS = frozenset("dl menu ol ul".split())
BLOCK_TAGS = (CONTAINER_TAGS | LIST_TAGS).union(
    "address blockquote body caption dd details dialog dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "legend li p pre summary table tbody tfoot th thead tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "a": {"a"}}

# Boilerplate is detected by tag, by ARIA role, and by keywords in the class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORD_PATTERN = re.compile(
    r"(?:ads?|banner|consent|discussion|foot|masthead|modal|notice|pagination|popup|promo|related|replies|reply|share"
    r"|side|signup|social|topbar)|\w*(?:menu|nav)(?:bar|igation)?"
    r"|\w*(?:advert|breadcrumb|comment(?!ar)|cookie|footer|newsletter|sidebar|sponsor|subscribe(?!r)|widget)\w*"
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S+")
# Long numbers in a class or id are page-specific rather than part of the template.
SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")

# Link count and link density thresholds for classifying a list or container as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8


@dataclass(eq=False)
class Element:
    """An HTML element. ``path`` hashes the ``step`` (tag, classes and id) of each container from the root down.

    A ``div`` or ``td`` without a class or id is identified by its position among such siblings.
    """

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    step: str = ""
    path: int = 0
    is_furniture: bool = False
    named_furniture: bool = False
    named_article: bool = False
    in_article: bool = False
    has_headline: bool = False
    has_main: bool = False
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    unnamed_children: int = 0

    def lineage(self) -> list["Element"]:
        """Return this container and its ancestor containers, innermost first."""
        ancestors = [self]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent.container)
        return ancestors


@dataclass
class Outline:
    """A page with boilerplate removed. Both lists are in document order, and the first container is the root."""

    containers: list[Element] = field(default_factory=list)
    blocks: list[tuple[Element, str]] = field(default_factory=list)


def parse_outline(page: str) -> Outline:
    """Parse any string as HTML. Missing end tags are inferred, unmatched ones are ignored, and depth is unlimited."""
    parser, position = _OutlineParser(), 0
    for markup in MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    return parser.finish()


class _OutlineParser:
    def __init__(self):
        root = Element("body", step="body")
        root.container = root
        self.elements = [root]
        self.stack = [root]
        self.open_tags = Counter()
        self.runs: list[list[tuple[Element, str]]] = [[]]

    def add_text(self, raw_text: str) -> None:
        element = self.stack[-1]
        text = html.unescape(raw_text)
        self.runs[-1].append((element, text))
        n_chars = len(text.strip())
        element.characters += n_chars
        element.link_characters += n_chars if self.open_tags["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        elif tag == "br":
            self.add_text(" ")
        while tag in IMPLICITLY_CLOSED_BY.get(self.stack[-1].tag, ()):
            self.close(self.stack[-1].tag)
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (attributes.endswith("/") and tag not in BLOCK_TAGS)
        ):
            return
        element = _build_element(tag, attributes, self.stack[-1])
        self.elements.append(element)
        self.stack.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self.runs[-1]:
            self.runs.append([])
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            self.open_tags[self.stack.pop().tag] -= 1

    def finish(self) -> Outline:
        for element in reversed(self.elements[1:]):
            _propagate_to_parent(element)
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture
        outline = Outline(
            [
                node
                for node in self.elements
                if node.container is node and not node.is_furniture
            ]
        )
        for run in self.runs:
            content = [
                (element, text) for element, text in run if not element.is_furniture
            ]
            if block := " ".join("".join(text for _, text in content).split()):
                outline.blocks.append((content[0][0].container, block))
        return outline


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        parent.container,
        tag,
        in_article=parent.in_article or tag == "article",
    )
    element.is_furniture = tag in BOILERPLATE_TAGS
    element.named_furniture = tag == "form" or (
        tag == "header" and not parent.in_article
    )
    element.has_headline, element.links = tag == "h1", int(tag == "a")
    element.named_article = tag == "main"
    if attributes:
        values = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = MODIFIER_CLASS_PATTERN.sub(
            "", f"{values.get('class', '')} {values.get('id', '')}"
        )
        words = {word.lower() for word in NAME_WORD_PATTERN.findall(names)}
        is_hidden = (
            "hidden" in values
            or HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
        )
        element.is_furniture |= is_hidden or values.get("role") in BOILERPLATE_ROLES
        element.named_article |= values.get("role") == "main" or not words.isdisjoint(
            ARTICLE_WORDS
        )
        is_page_header = "header" in words and not (
            parent.in_article or element.named_article
        )
        element.named_furniture |= is_page_header or any(
            map(BOILERPLATE_WORD_PATTERN.fullmatch, words)
        )
        element.step = ".".join(
            [tag, *sorted(set(SERIAL_NUMBER_PATTERN.sub("", names).lower().split()))]
        )
    element.has_main = tag == "main" or (tag == "h1" and parent.in_article)
    if tag in CONTAINER_TAGS:
        if element.step in ("div", "td"):
            parent.container.unnamed_children += 1
            element.step += f"[{parent.container.unnamed_children}]"
        element.container = element
        element.path = (
            xxhash.xxh3_64_intdigest(element.step.encode(), parent.container.path) >> 1
        )
    return element


def _propagate_to_parent(element: Element) -> None:
    """Classify an element and, unless it is boilerplate, propagate its flags and counts to its parent.

    The name and link density heuristics don't apply to elements that contain the main content.
    """
    is_menu = (
        element.links >= MENU_LINKS
        and element.link_characters > MENU_LINK_SHARE * element.characters
    )
    is_menu &= element.tag in LIST_TAGS or element.tag in CONTAINER_TAGS
    element.is_furniture |= (
        element.named_furniture or is_menu
    ) and not element.has_main
    if not element.is_furniture:
        parent = element.parent
        parent.has_headline |= element.has_headline
        parent.has_main |= element.has_main
        parent.characters += element.characters
        parent.link_characters += element.link_characters
        parent.links += element.links
