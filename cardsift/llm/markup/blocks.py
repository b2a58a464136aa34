"""Parse possibly malformed HTML into leaf text blocks, each with its ancestor tag path.

A leaf is the text of a block element. Inline elements with semantic hints, such as an advert within
a sentence, become separate leaves and are merged back into their line if they are kept.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

# Tags that end a line. As in a browser, all other tags are inline, including unknown ones.
BLOCK = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl "
    "dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr "
    "html label legend li main menu nav ol option p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "annotation annotation-xml audio canvas datalist iframe noembed noframes noscript object "
    "script select style svg template textarea title video".split()
)
NESTABLE_TAGS = frozenset({"object", "svg", "template"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Maps a start tag to the open elements it implicitly closes. Any block closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

FEATURE_TAGS = (
    "article aside blockquote button dd dialog div dt figcaption figure footer form h1 h2 h3 h4 "
    "header label li main nav ol p pre section table td th ul"
).split()
TAG_ALIASES = {
    "h5": "h4",
    "h6": "h4",
    "menu": "nav",
    "address": "footer",
    "fieldset": "form",
}

# Keywords in class, id and role attributes that indicate an element's purpose.
HINT_KEYWORDS = {
    "advert": "ad ads adsense adslot advert adverts advertisement advertising promo promotion "
    "sponsor sponsored",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "content": "article body content entry main post prose story text",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "form": "form login newsletter search signup subscribe subscription",
    "header": "banner head header logo masthead top topbar",
    "meta": "author byline dateline meta tags",
    "navigation": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination "
    "skip toolbar",
    "notice": "alert consent cookie cookies dialog gdpr modal notice notification overlay popup",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending "
    "widget widgets",
    "social": "follow share sharing social",
}

# Words that carry no hint themselves but are often compounded with a keyword, as in "cookiebar".
FILLER_WORDS = frozenset(
    "area articles bar block box button buttons col container holder icons info inline inner item "
    "left list message module outer page panel posts right section site slot stories thread unit "
    "user wrap wrapper".split()
)

# An id such as "legal-background" may just name a section's subject, so it only sets "topic".
PATH_FEATURES = (
    *FEATURE_TAGS,
    *(f".{hint}" for hint in HINT_KEYWORDS),
    "hidden",
    "topic",
)

_FEATURE_BITS = {name: 1 << index for index, name in enumerate(PATH_FEATURES)}
_HINT_BITS_BY_KEYWORD = {
    word: _FEATURE_BITS[f".{hint}"]
    for hint, words in HINT_KEYWORDS.items()
    for word in words.split()
}
_MAX_HINT_LENGTH = max(map(len, _HINT_BITS_BY_KEYWORD))
_CONTAINER_MASK = _FEATURE_BITS["article"] | _FEATURE_BITS["main"]

# Features that mark an element as main content.
MAIN_CONTENT_BITS = (
    _FEATURE_BITS["article"],
    _FEATURE_BITS["main"],
    _FEATURE_BITS[".content"],
)
# Features that mark an element as boilerplate.
BOILERPLATE_MASK = sum(
    _FEATURE_BITS[f".{hint}"] for hint in HINT_KEYWORDS if hint != "content"
) | sum(
    _FEATURE_BITS[tag]
    for tag in ("aside", "button", "dialog", "footer", "form", "header", "nav")
)

# Match end tags against at most this many open inline elements, so malformed pages parse in O(n).
_MAX_INLINE_SEARCH_DEPTH = 32

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-cookies" describe an element, but not its purpose.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in NON_RENDERED_TAGS
}
_START_OR_END_TAG_PATTERNS = {
    name: re.compile(rf"</?{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in NESTABLE_TAGS
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+[0-9]{8,};?")
_LEADING_ZEROS_PATTERN = re.compile(r"(?<=&#)0+(?=[0-9])")


@dataclass(slots=True, eq=False)
class Element:
    """An open block element. Paths are bitmasks over `PATH_FEATURES`."""

    name: str
    parent: "Element | None"
    depth: int
    own: int
    path: int
    inner_path: int
    """The part of the path starting at the nearest article or main element."""
    inline: list[tuple[str, int]] = field(default_factory=list)
    """Stack of open inline elements as (name, path), starting at the first one with features."""

    @property
    def inline_path(self) -> int:
        return self.inline[-1][1] if self.inline else 0


class Block(NamedTuple):
    text: str
    element: Element
    link_chars: int
    closed: int
    """Number of elements closed since the previous block."""
    inline_path: int
    line: int
    pieces: Sequence[tuple[int, str]]
    """Text fragments before whitespace normalization, each with its position in the line."""


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible text between block tags, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    position, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        is_end, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if name in BLOCK:
            parser.on_block_tag(name, attributes, bool(is_end))
        elif name not in NON_RENDERED_TAGS:
            parser.on_inline_tag(name, attributes, bool(is_end))
        elif not is_end and not (name == "svg" and attributes.endswith("/")):
            if name not in unclosed_tags and (
                end := _find_element_end(name, html, position)
            ):
                position = end
            elif name in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(name)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


def blocks_to_text(blocks: Iterable[Block]) -> str:
    """Join leaves given in document order, merging those of the same block into one line."""
    lines = (list(leaves) for _, leaves in groupby(blocks, attrgetter("line")))
    return "\n".join(
        (
            _join_and_normalize_whitespace(
                sorted(fragment for leaf in line for fragment in leaf.pieces)
            )
            if line[1:]
            else line[0].text
        )
        for line in lines
    )


def _join_and_normalize_whitespace(fragments: Iterable[tuple[int, str]]) -> str:
    return " ".join("".join(text for _, text in fragments).lstrip("\ufeff").split())


def _find_element_end(name: str, html: str, position: int) -> int | None:
    """Return the end offset of a non-rendered element, or None if it is never closed."""
    depth = 1
    for tag in (
        _START_OR_END_TAG_PATTERNS if name in NESTABLE_TAGS else _END_TAG_PATTERNS
    )[name].finditer(html, position):
        depth += -1 if tag[0].startswith("</") else not tag[0].endswith("/>")
        if not depth:
            return tag.end()
    return None


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._in_link = False
        self._element = Element("", None, 0, 0, 0, 0)
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, int, bool]] = []
        self._closed = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _LEADING_ZEROS_PATTERN.sub(
                    "", _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)
                )
            )
        self._parts.append((text, self._element.inline_path, self._in_link))

    def end_block(self) -> None:
        fragments_by_path = defaultdict(list)
        line = len(self.blocks)
        for index, (text, path, _) in enumerate(self._parts):
            fragments_by_path[path].append((index, text))
        # Whitespace between inline leaves is not a leaf itself, but must still separate their words.
        separators = (
            fragments_by_path.pop(0)
            if len(fragments_by_path) > 1
            and not _join_and_normalize_whitespace(fragments_by_path[0])
            else []
        )
        for path, fragments in sorted(fragments_by_path.items()):
            if text := _join_and_normalize_whitespace(fragments):
                link_chars = sum(
                    len(fragment)
                    for index, fragment in fragments
                    if self._parts[index][2]
                )
                leaf = Block(
                    text,
                    self._element,
                    link_chars,
                    self._closed,
                    path,
                    line,
                    fragments + separators,
                )
                self.blocks.append(leaf)
                self._closed = 0
        self._parts = []

    def on_inline_tag(self, name: str, attributes: str, is_end: bool) -> None:
        if name == "a":
            self._in_link = not is_end
        stack = self._element.inline
        if stack and (is_end or name == "a"):
            innermost = [
                open_name
                for open_name, _ in stack[: -_MAX_INLINE_SEARCH_DEPTH - 1 : -1]
            ]
            if name in innermost:
                del stack[-innermost.index(name) - 1 :]
        is_self_closing = name in VOID_TAGS or (
            attributes.endswith("/") and name != "a"
        )
        if not (is_end or is_self_closing) and (
            (features := _get_element_features(name, attributes)) or stack
        ):
            stack.append((name, self._element.inline_path | features))

    def on_block_tag(self, name: str, attributes: str, is_end: bool) -> None:
        if self._parts:
            self.end_block()
        if is_end:
            self._in_link = False
            if self._open[name]:
                while self._close() != name:
                    pass
        elif name not in VOID_TAGS:
            while (
                self._element.name == "p"
                or self._element.name in IMPLIED_END_TAGS.get(name, ())
            ):
                self._close()
            parent = self._element
            features = _get_element_features(name, attributes) | parent.inline_path
            inner_path = (
                features if features & _CONTAINER_MASK else parent.inner_path | features
            )
            self._element = Element(
                name,
                parent,
                parent.depth + 1,
                features,
                parent.path | features,
                inner_path,
            )
            self._open[name] += 1

    def _close(self) -> str:
        name, self._element = self._element.name, self._element.parent
        self._open[name] -= 1
        self._closed += 1
        return name


def _get_element_features(name: str, attributes: str) -> int:
    features = (
        _get_name_hints(name)
        if "-" in name
        else _FEATURE_BITS.get(TAG_ALIASES.get(name, name), 0)
    )
    if not attributes or name in ("html", "body"):
        return features
    return features | (
        _get_attribute_hints_cached if len(attributes) < 200 else _get_attribute_hints
    )(attributes, name in HEADING_TAGS)


def _get_attribute_hints(attributes: str, is_heading: bool) -> int:
    mask = 0
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            mask |= _FEATURE_BITS["hidden"]
        elif name in ("class", "id", "role", "itemprop") and (
            hints := _get_name_hints(value)
        ):
            is_topic = name == "id" and (is_heading or _has_content_words(value))
            mask |= _FEATURE_BITS["topic"] if is_topic else hints
    return mask


def _get_name_hints(name: str) -> int:
    mask = 0
    for word in _NAME_PART_PATTERN.findall(_DESCRIPTIVE_CLASS_PATTERN.sub("", name)):
        mask |= _get_word_hints(word.lower())
    return mask


def _has_content_words(name: str) -> bool:
    """Return whether a name has a word of over three letters that is neither a hint nor filler."""
    words = (word.lower() for word in _NAME_PART_PATTERN.findall(name))
    return any(
        len(word) > 3 and word not in FILLER_WORDS and not _get_word_hints(word)
        for word in words
    )


def _get_word_hints(word: str) -> int:
    """Return the hint bits for a keyword, or for a compound of two known words."""
    if word in _HINT_BITS_BY_KEYWORD:
        return _HINT_BITS_BY_KEYWORD[word]
    for split_index in range(2, min(len(word), _MAX_HINT_LENGTH + 1)):
        prefix, suffix = word[:split_index], word[split_index:]
        if all(
            part in _HINT_BITS_BY_KEYWORD or part in FILLER_WORDS
            for part in (prefix, suffix)
        ):
            return _HINT_BITS_BY_KEYWORD.get(prefix, 0) | _HINT_BITS_BY_KEYWORD.get(
                suffix, 0
            )
    return 0


_get_attribute_hints_cached = lru_cache(maxsize=2**14)(_get_attribute_hints)
