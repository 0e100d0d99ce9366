"""Parse a web page into text blocks and a tree of containers scored for main content extraction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set("article div main section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = set("dl ol table ul".split())
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dt figcaption li p pre summary th".split()
)
_GROUPING_TAGS = set("center details fieldset figure hr tr".split())
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _HEADING_TAGS
    | _LIST_TAGS
    | _PARAGRAPH_TAGS
    | _GROUPING_TAGS
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("tr",), "a": ("a",)}

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu\w*|breadcrumbs?|pager|pagination"
    r"|header|masthead|topbar|toolbar|footer|contentinfo|copyright|side|sidebar|aside|complementary|widgets?"
    r"|notice|alert|cookies?|consent|gdpr|popup|modal|dialog|newsletter|subscribe|signup|login|search"
    r"|share|sharing|social|related|recommended|comments?|commentlist|reply|replies|respond|discussion"
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MAX_PATH_DEPTH = 8
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
# Score multiplier, applied once if a container is an article and once if it has a headline.
_LANDMARK_BONUS = 2
# A path without a class may match unrelated containers, so require this fraction of the best score.
_UNNAMED_SIBLING_SHARE = 0.5


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    path: tuple[str, ...] = ()
    furniture: bool = False
    unshown: bool = False
    # Totals for the element and all its descendants.
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    links: int = 0
    landmarks: int = 0
    score: float = 0.0
    has_headline: bool = False
    has_blocks: bool = False

    @property
    def is_container(self) -> bool:
        """Whether this is a container. An unnamed ``div`` without block children counts as a paragraph."""
        return (
            self.parent is None
            or self.tag in _CONTAINER_TAGS
            and (self.has_blocks or self.path[-1] != "div")
        )


class PageLayout(HTMLParser):
    """A parsed HTML page. Missing end tags are inferred and unmatched ones ignored, much as in a browser."""

    def __init__(self, html: str):
        super().__init__()
        self._elements = [_Element("body", None, ("body",))]
        self._open = self._elements[:]
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[tuple[_Element, str]] = []
        self._pieces: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        self._settle_furniture()
        self._candidates = self._score_containers()

    def best_path(self, preferred_paths: Sequence[str] = ()) -> str | None:
        """Return the top-scoring container path, trying ``preferred_paths`` first, or None if there is no text."""
        scores: Counter[str] = Counter()
        for element, path in self._candidates.items():
            scores[path] = max(scores[path], element.score)
        matching_paths = [path for path in preferred_paths if path in scores]
        return max(matching_paths or +scores, key=scores.__getitem__, default=None)

    def text_at(self, path: str | None) -> str:
        """Return the text of the containers at ``path``, one block per line, excluding boilerplate."""
        selected = {
            element
            for element, candidate_path in self._candidates.items()
            if candidate_path == path
        }
        best = max(selected, key=lambda element: element.score, default=None)
        if best is not None and best.path[-1] in ("article", "div", "td"):
            selected = {
                element
                for element in selected
                if element.score >= _UNNAMED_SIBLING_SHARE * best.score
            }
        for element in self._elements:
            if element.parent in selected and not element.furniture:
                selected.add(element)
        return "\n".join(text for element, text in self._blocks if element in selected)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _BLOCK_TAGS:
            self._end_implied(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = _Element(
            tag, parent, parent.path, links=tag == "a", landmarks=tag in ("h1", "main")
        )
        element.unshown = (
            parent.unshown or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        if self._is_furniture(tag, attributes):
            # Inline boilerplate shares a block with the surrounding text, so skip it during parsing.
            element.furniture, element.unshown = (
                True,
                element.unshown or tag not in _BLOCK_TAGS,
            )
        if tag in _CONTAINER_TAGS:
            element.path = (*parent.path, _normalised_selector(tag, attributes))[
                -_MAX_PATH_DEPTH:
            ]
        parent.has_blocks |= tag in _BLOCK_TAGS
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unshown:
            return
        self._pieces.append(data)
        n_chars = len(data.strip())
        element.chars += n_chars
        if self._open_tags["a"]:
            element.link_chars += n_chars
        elif not self._open_tags["h1"]:
            element.prose_chars += n_chars

    def _end_block(self) -> None:
        if self._pieces and not self._open[-1].unshown:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append((self._open[-1], text))
            self._pieces.clear()

    def _end_implied(self, tags: Sequence[str]) -> None:
        if any(map(self._open_tags.get, tags)):
            for element in reversed(self._open):
                if element.tag in tags:
                    self.handle_endtag(element.tag)
                if (
                    element.tag in tags
                    or element.tag in _LIST_TAGS
                    or element.tag in _NON_TEXT_TAGS
                ):
                    return

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        boilerplate_names = [tag] if tag in _BOILERPLATE_TAGS else []
        if labels := " ".join(
            filter(None, map(attributes.get, ("class", "id", "role")))
        ):
            words = map(str.lower, _NAME_WORDS.findall(_MODIFIER_CLASS.sub("", labels)))
            boilerplate_names += (
                []
                if tag in _HEADING_TAGS
                else filter(_BOILERPLATE_NAME.fullmatch, words)
            )
        # A header inside an article contains the headline, so it is not boilerplate.
        return any(
            name != "header" or not self._open_tags["article"]
            for name in boilerplate_names
        )

    def _settle_furniture(self) -> None:
        """Flag unnamed link lists as boilerplate, and unflag elements that wrap the main content."""
        for element in self._elements:
            element.score = element.chars - element.link_chars
        for element in reversed(self._elements[1:]):
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.prose_chars += element.prose_chars
            parent.links += element.links
            parent.landmarks += element.landmarks
        for element in self._elements[1:]:
            if element.landmarks:
                element.furniture &= (
                    2 * element.prose_chars <= self._elements[0].prose_chars
                )
            elif element.links >= _MENU_LINKS and (
                element.tag in _LIST_TAGS or element.tag in _CONTAINER_TAGS
            ):
                element.furniture |= (
                    element.link_chars > _MENU_LINK_SHARE * element.chars
                )

    def _score_containers(self) -> dict[_Element, str]:
        """Score the visible, non-boilerplate containers and return a mapping from each to its path.

        A container's score is the length of its own non-link text plus half the scores of its nested
        containers. Articles and containers with their own headline get the full nested scores and a bonus.
        """
        for element in self._elements[1:]:
            element.furniture |= element.parent.furniture
        nested_scores: Counter[_Element] = Counter()
        candidates = {}
        for element in reversed(self._elements):
            if element.furniture or element.unshown:
                continue
            if element.is_container:
                landmarks = (element.tag == "article") + (
                    element.has_headline and element.parent is not None
                )
                element.score += nested_scores[element] * (1 if landmarks else 0.5)
                nested_scores[element.parent] += element.score
                element.score *= _LANDMARK_BONUS**landmarks
                candidates[element] = ">".join(element.path)
            else:
                element.parent.score += element.score
                element.parent.has_headline |= (
                    element.has_headline or element.tag == "h1"
                )
                nested_scores[element.parent] += nested_scores[element]
        return candidates


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


def _normalised_selector(tag: str, attributes: dict[str, str]) -> str:
    """Build a selector from the tag and its first class or id, stripping digits to match across a template's pages."""
    name = attributes.get("class") or attributes.get("id", "")
    return ".".join([tag, *re.sub(r"\d+", "", name).lower().split()[:1]])
