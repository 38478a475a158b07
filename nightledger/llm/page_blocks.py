"""Parse web pages into leaf text blocks and extract the features used to classify them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags that contain multiple blocks, tags that form or wrap a single block, and line-break tags.
CONTAINER_TAGS = set(
    "article aside body center details dialog div footer form header main menu nav section td".split()
)
TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre "
    "summary table th tr ul".split()
)
BREAK_TAGS = {"br", "hr"}
# Elements whose content is never prose.
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in tag names and class, id and role attributes that suggest a role. The model learns each role's weight.
ROLE_KEYWORDS = {
    "comments": r"comment\w*|repl(?:y|ies)|respon(?:d|ses?)|discussion|disqus|talkback|reactions?|feedback",
    "advert": r"ads?|ad(?:vert|sby|sense|slot|box|unit)\w*|sponsor\w*|promo\w*|affiliate",
    "notice": r"cookie\w*|consent|gdpr|notice|alert|banner|popup|modal|dialog|overlay|paywall|disclaimer",
    "hidden": r"hidden",
    "menu": r"\w*nav|navbar|navigation|\w*menu\w*|(?:bread)?crumbs?|pagination|pager|toolbar|tags|links",
    "sidebar": r"a?side|sidebar|rail|widget\w*|related|recommended|popular|trending|teasers?|complementary",
    "social": r"shar(?:e|ing)|social|newsletter|subscribe|signup|login|search",
    "footer": r"\w*footer|foot|copyright|legal|colophon|contentinfo|bottom",
    "header": r"\w*header|head|masthead|topbar|top|logo|brand\w*",
    "form": r"form",
    "article": r"article\w*|story|post|entry|prose",
    "content": r"main|content",
}
LABEL_ATTRIBUTE = "data-main-text"

_ROLE_PATTERN = re.compile(
    r"\b(?:"
    + "|".join(f"(?P<{role}>{keywords})" for role, keywords in ROLE_KEYWORDS.items())
    + r")\b"
)
_NAME_SEPARATOR_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|[^A-Za-z]|(?<=[a-z])(?=[A-Z])"
)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|rights reserved|subscribe|sign (?:in|up)|advertis|sponsored|comment|reply|share"
)
_SHORT_TEXT_LENGTH = 200


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with parent container ``outer``. Elements that match a role keyword are also containers.

    ``ancestry`` holds the tags and roles of all enclosing elements, and ``nearest`` holds the innermost roles.
    """

    tag: str
    outer: Element | None = None
    ancestry: frozenset[str] = frozenset()
    nearest: tuple[str, ...] = ("nearest none",)
    label: bool = False
    is_container: bool = True
    look: tuple[str, str] = ("", "")
    # Containers only: non-link characters in direct blocks, then total and link characters in the whole subtree.
    own_prose: int = 0
    characters: int = 0
    linked: int = 0
    has_headline: bool = False

    @property
    def container(self) -> Element:
        return self if self.is_container else self.outer


class Block(NamedTuple):
    text: str
    linked: int
    element: Element


class Page(HTMLParser):
    """Parses HTML into ordered ``blocks`` of text between block-level tags. Malformed markup is parsed best-effort."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self.containers = [Element("page")]
        self._open = [self.containers[0]]
        self._open_tags = Counter()
        self._texts = []
        self._linked = 0
        self._link_depth = 0
        self._unread = 0
        # HTMLParser rejects unknown marked sections (comments to a browser) and overlong numeric character references.
        self.feed(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.replace("<![", "<!")))
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is slow and not needed."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._link_depth = len(self._open) if "href" in dict(attrs) else 0
        elif tag in IGNORED_TAGS:
            self._unread += 1
            self._push(Element(tag))
        elif self._unread:
            if tag in CONTAINER_TAGS or tag in TEXT_BLOCK_TAGS:
                self._push(Element(tag))
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag in CONTAINER_TAGS or tag in TEXT_BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(_build_element(tag, dict(attrs), self._open[-1]))
            if self._open[-1].is_container:
                self.containers.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._texts.append(data)
            if self._link_depth:
                self._linked += len(data.strip())

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        if not self._unread:
            self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._unread -= tag in IGNORED_TAGS
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._texts:
            while self._unread:
                self._pop()
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, min(self._linked, len(text)), self._open[-1])
                )
            self._texts, self._linked = [], 0


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(
        tag,
        parent.container,
        parent.ancestry,
        parent.nearest,
        parent.label,
        tag in CONTAINER_TAGS,
    )
    if attributes or tag in CONTAINER_TAGS:
        # Ignore classes on <body>: they describe the whole page, e.g. that it has a sidebar.
        names = (
            []
            if tag == "body"
            else [
                tag,
                *(attributes.get(name) or "" for name in ("class", "id", "role")),
            ]
        )
        if "hidden" in attributes or _DISPLAY_NONE_PATTERN.search(
            attributes.get("style") or ""
        ):
            names.append("hidden")
        roles = sorted(
            {
                match.lastgroup
                for match in _ROLE_PATTERN.finditer(
                    _NAME_SEPARATOR_PATTERN.sub(" ", " ".join(names)).lower()
                )
            }
        )
        element.is_container |= bool(roles) and tag != "h1"
        element.ancestry |= {f"role {role}" for role in roles}
        element.nearest = tuple(f"nearest {role}" for role in roles) or parent.nearest
        element.look = tag, attributes.get("class") or ""
        element.label = (
            attributes[LABEL_ATTRIBUTE] == "1"
            if LABEL_ATTRIBUTE in attributes
            else parent.label
        )
    if tag != "p":
        element.ancestry |= {f"inside {tag}"}
    return element


def extract_block_features(page: Page) -> list[list[str]]:
    """Return each block's feature names, derived from its ancestors, its text and its position on the page."""
    container_features = _extract_container_features(page)
    block_features, headlines_seen = [], 0
    total_headlines = sum(block.element.tag == "h1" for block in page.blocks)
    for text, link_chars, element in page.blocks:
        headlines_seen += element.tag == "h1"
        local_features = [
            f"tag {element.tag}",
            f"length {min(len(text).bit_length(), 9)}",
            f"links {-(-3 * link_chars // len(text))}",
            f"sentence {text[-1] in '.!?'}",
            f"headlines {min(headlines_seen, 2)} {headlines_seen < total_headlines}",
            f"stock phrase {len(text) < _SHORT_TEXT_LENGTH and bool(_BOILERPLATE_PATTERN.search(text.lower()))}",
        ]
        block_features.append(
            [
                *local_features,
                *element.ancestry,
                *element.nearest,
                *container_features[element.container],
            ]
        )
    return block_features


def get_transition_types(page: Page) -> list[int]:
    """Classify each block's container relative to the previous block's: same (0), child (1), parent (2) or other (3)."""
    containers = [block.element.container for block in page.blocks]
    return [
        (
            0
            if current is previous
            else (
                1
                if current.outer is previous
                else 2 if previous.outer is current else 3
            )
        )
        for previous, current in zip([Element("none"), *containers], containers)
    ]


def _extract_container_features(page: Page) -> dict[Element, list[str]]:
    for text, link_chars, element in page.blocks:
        container = element.container
        container.own_prose += len(text) - link_chars
        container.characters += len(text)
        container.linked += link_chars
        container.has_headline |= element.tag == "h1"
    for container in reversed(page.containers[1:]):
        container.outer.characters += container.characters
        container.outer.linked += container.linked

    total_prose = sum(container.own_prose for container in page.containers) or 1
    top_container = max(page.containers, key=lambda container: container.own_prose)
    num_with_headline = min(
        sum(container.has_headline for container in page.containers), 2
    )
    has_article = any(
        "role article" in container.ancestry for container in page.containers
    )
    sibling_counts = Counter(
        (container.outer, container.look)
        for container in page.containers
        if container.characters
    )
    # Depth (capped at 3) below the container with the most prose and below one with a headline, plus a repeated-sibling flag.
    positions, features = {None: (3, 3, False)}, {}
    for container in page.containers:
        prose_depth, headline_depth, is_repeated = positions[container.outer]
        prose_depth = 0 if container is top_container else min(prose_depth + 1, 3)
        headline_depth = 0 if container.has_headline else min(headline_depth + 1, 3)
        is_repeated |= (
            bool(container.look[1])
            and sibling_counts[container.outer, container.look] > 1
        )
        positions[container] = prose_depth, headline_depth, is_repeated
        features[container] = [
            f"richest {prose_depth}",
            f"headline {headline_depth} {num_with_headline}",
            f"beside an article {has_article and 'role article' not in container.ancestry}",
            f"place {positions[container]}",
            f"named {bool(container.look[1])} {headline_depth}",
            f"prose share {5 * container.own_prose // total_prose}",
            f"container links {4 * container.linked // (container.characters or 1)}",
        ]
    return features
