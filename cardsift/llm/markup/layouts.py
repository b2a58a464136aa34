"""Generate synthetic HTML pages with known main text to train the default labeller.

Pages use semantic tags, descriptive class names or neither, in a variety of layouts. Most words are
random strings, so the labeller learns from structure and generalises to any language.
"""

import random
from collections.abc import Callable, Iterator
from itertools import batched
from string import ascii_lowercase

from cardsift.llm.markup.blocks import HINT_KEYWORDS

# Typical phrases for each kind of boilerplate.
BOILERPLATE_PHRASES = {
    "advert": (
        "Advertisement",
        "Sponsored",
        "Buy now and save",
        "Limited offer, order today!",
    ),
    "comments": (
        "Comments",
        "Reply",
        "Leave a reply",
        "wrote:",
        "says:",
        "Thanks, great post!",
    ),
    "footer": (
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Contact us",
        "Imprint",
    ),
    "form": (
        "Subscribe to our newsletter",
        "Your email address",
        "Sign up",
        "Search",
        "Send",
    ),
    "header": ("Welcome to our site", "Sign in", "Daily news and more"),
    "meta": ("By", "Posted on", "Filed under", "Tags:"),
    "navigation": ("Home", "About", "News", "Contact", "Next page", "Skip to content"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all",
        "Manage your consent",
    ),
    "sidebar": (
        "Related articles",
        "Most read",
        "You may also like",
        "Archives",
        "Read more",
    ),
    "social": ("Share this", "Follow us", "Print", "Email"),
}
SEMANTIC_TAGS = {
    "advert": "aside",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "navigation": "nav",
    "notice": "dialog",
    "sidebar": "aside",
}
NEUTRAL_CLASS_NAMES = (
    "box",
    "col",
    "container",
    "inner",
    "item",
    "page",
    "row",
    "section",
    "wrap",
    "x7",
)
BOILERPLATE_BEFORE_CONTENT = (
    "notice",
    "header",
    "navigation",
    "advert",
    "form",
    "sidebar",
)
BOILERPLATE_WITHIN_CONTENT = (
    "advert",
    "social",
    "form",
    "sidebar",
    "notice",
    "navigation",
)
BOILERPLATE_AFTER_CONTENT = (
    "social",
    "comments",
    "sidebar",
    "advert",
    "form",
    "navigation",
    "footer",
    "notice",
)
# Within a sentence, INLINE_BOILERPLATE classes mark boilerplate; INLINE_STYLES only style main text.
INLINE_BOILERPLATE = ("advert", "advert", "advert", "social")
INLINE_STYLES = (
    "content",
    "content",
    "meta",
    "header",
    "footer",
    "form",
    "sidebar",
    "notice",
)
HIDDEN_ATTRIBUTES = ("hidden", 'style="display: none"')


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `count` pairs of HTML and its main text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(3000)
    ]
    words += [
        word
        for phrases in BOILERPLATE_PHRASES.values()
        for phrase in phrases
        for word in phrase.split()
    ]
    for _ in range(count):
        page = _PageGenerator(rng, words)
        yield page.html(), "\n".join(page.main_text)


class _PageGenerator:
    def __init__(self, rng: random.Random, words: list[str]) -> None:
        self.main_text: list[str] = []
        self._draw, self._words = rng, words
        self._semantic = rng.choice((0, 0, 0.5, 1, 1))
        self._named = rng.choice((0, 0.5, 1, 1))
        self._wordy = rng.choice((0, 0.5, 1))
        self._has_article_tag = self._chance(self._semantic)
        self._inline = rng.choice((0, 0, 0.1, 0.4))
        self._topical = rng.choice((0, 0, 0.3, 0.8))

    def html(self) -> str:
        if self._chance(0.15):
            return self._bare()
        leading_boilerplate = self._clutter(BOILERPLATE_BEFORE_CONTENT, 0.5)
        article = self._article() if self._chance(0.97) else ""
        if self._chance(0.4):
            inner_html = (
                self._clutter(BOILERPLATE_BEFORE_CONTENT[2:], 0.15)
                + article
                + self._clutter(BOILERPLATE_AFTER_CONTENT[:4], 0.35)
            )
            article = self._element("main", "content", inner_html)
        if self._chance(0.1):
            article = self._in_table(article)
        body = (
            leading_boilerplate
            + article
            + self._clutter(BOILERPLATE_AFTER_CONTENT, 0.35)
            + self._clutter(("footer",), 0.8)
        )
        for _ in range(self._draw.choice((0, 0, 1, 2))):
            class_name = self._draw.choice(
                (*NEUTRAL_CLASS_NAMES, "main", "content", "sidebar-left")
            )
            body = f'<div class="{class_name}">{body}</div>'
        if self._chance(0.02):
            body = f"<form>{body}</form>"
        return f"<html><body>{body}</body></html>"

    def _bare(self) -> str:
        """Generate a page with no surrounding layout, whose text may be very short or lack hints."""
        title = self._main("h1", 1, 14) if self._chance(0.1) else ""
        max_words = self._draw.choice((3, 8, 40, 150))
        tag = self._draw.choice(("p",) * 6 + ("div", "br"))
        n_parts = self._length(1, 80 if self._chance(0.2) else 8)
        is_plain = self._chance(0.75)
        parts = (
            self._article_part(tag, max_words, is_plain or not i)
            for i in range(n_parts)
        )
        body = title + "".join(parts)
        for _ in range(self._draw.choice((0, 0, 1, 1, 2))):
            body = f"<div>{body}</div>"
        return body if self._chance(0.3) else f"<html><body>{body}</body></html>"

    def _in_table(self, article: str) -> str:
        def optional_row(kind: str, max_words: int) -> str:
            return (
                f"<tr><td>{self._phrase(kind, max_words)}</tr>"
                if self._chance(0.6)
                else ""
            )

        left_cell = self._links("navigation", 2)
        right_cell = self._clutter(("sidebar", "advert"), 0.3)
        content_row = f"<tr><td>{left_cell}<td>{article}<td>{right_cell}</tr>"
        return f"<table>{optional_row('header', 6)}{content_row}{optional_row('footer', 15)}</table>"

    def _article(self) -> str:
        is_semantic = self._has_article_tag
        title = ""
        if self._chance(0.9):
            title = self._main(self._draw.choice(("h1",) * 6 + ("h2",)), 1, 14)
        byline = self._part("meta", marked=True) if self._chance(0.15) else ""
        if is_semantic and self._chance(0.2):
            title = f"<header>{title}{byline}</header>"
            byline = ""
        elif self._chance(0.1):
            class_name = self._draw.choice(
                ("entry-header", "article-head", "title", "headline")
            )
            title = f'<div class="{class_name}">{title}{byline}</div>'
            byline = ""
        n_parts = self._length(1, 120 if self._chance(0.05) else 20)
        max_words = self._draw.choice((8, 40, 150, 150) if is_semantic else (80, 150))
        tag = self._draw.choice(("p",) * 12 + ("div", "br"))
        parts = [
            self._article_part(tag, max_words, first=not i) for i in range(n_parts)
        ]
        has_sections = self._chance(0.3)
        if has_sections and self._chance(0.5):
            title, byline, parts[0] = "", "", title + byline + parts[0]
        body = self._in_sections(parts) if has_sections else "".join(parts)
        if self._chance(0.25):
            body = self._element("div", "content", body)
        footer = self._clutter(
            ("meta", "social", "footer", "comments"), 0.12, marked=True
        )
        if not (is_semantic or has_sections) and tag == "p" and self._chance(0.2):
            return title + byline + body + footer
        if self._chance(0.08):
            return (
                title
                + byline
                + self._element("article", "content", body + footer, is_semantic)
            )
        return self._element(
            "article", "content", title + byline + body + footer, is_semantic
        )

    def _in_sections(self, parts: list[str]) -> str:
        """Group the parts into wrapper elements, occasionally with boilerplate between them."""
        tag = self._draw.choice(("section", "div", "div"))
        class_name = self._draw.choice(NEUTRAL_CLASS_NAMES)
        sections = [
            "".join(group)
            for group in batched(parts, self._draw.choice((1, 1, 2, 3, 5)))
        ]
        for _ in range(self._draw.choice((1, 1, 2))):
            sections = [
                f'<{tag} class="{class_name}"{self._id()}>{section}</{tag}>'
                for section in sections
            ]
        return "".join(
            section + self._clutter(BOILERPLATE_WITHIN_CONTENT, 0.06, marked=True)
            for section in sections
        )

    def _article_part(self, tag: str, max_words: int, first: bool) -> str:
        def repeat(factory: Callable[[], str]) -> str:
            return "".join(factory() for _ in range(self._draw.randint(2, 4)))

        if first or self._chance(0.75):
            return self._main(
                tag, 1 if self._chance(0.3) else max_words // 6, max_words
            )
        factories = (
            lambda: self._main(self._draw.choice(("h2", "h2", "h3", "h4")), 1, 8),
            lambda: self._main("h2", 1, 8) + self._main(tag, 5, max_words),
            lambda: f"<section{self._id()}>{self._main('h2', 1, 8)}"
            f"{repeat(lambda: self._main(tag, 3, max_words))}</section>",
            lambda: f"<section{self._id()}>{self._main(tag, 3, max_words)}</section>",
            lambda: f"<ul>{repeat(lambda: self._main('li', 1, 20))}</ul>",
            lambda: f"<ol>{repeat(lambda: self._main('li', 1, 20))}</ol>",
            lambda: f"<dl>{self._main('dt', 1, 4)}{self._main('dd', 3, 30)}</dl>",
            lambda: f"<blockquote>{self._main('p', 3, 50)}</blockquote>",
            lambda: self._main(self._draw.choice(("pre", "blockquote")), 2, 40),
            lambda: f"<figure><img src=a.png>{self._main('figcaption', 2, 15)}</figure>",
            lambda: f"<table><tr>{repeat(lambda: self._main('th', 1, 3))}"
            f"<tr>{repeat(lambda: self._main('td', 1, 8))}</table>",
            lambda: f"<div hidden>{self._text(2, 40)}</div>",
            lambda: self._inline_clutter() + "<br>",
            *[
                lambda: self._part(
                    self._draw.choice(BOILERPLATE_WITHIN_CONTENT), marked=True
                )
            ]
            * 3,
            *[
                lambda: self._lone_note(
                    self._draw.choice(("advert", "advert", "notice"))
                )
            ]
            * 2,
        )
        return self._draw.choice(factories)()

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(
            min_words, max_words, sentence=tag in ("p", "div", "br", "blockquote")
        )
        self.main_text.append(text)
        words = text.split()
        if len(words) > 3 and self._chance(0.2):
            n_link_words = self._draw.randint(1, len(words) // 2)
            text = f"<a href=/>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}"
        elif self._chance(self._inline):
            text = self._with_inline_element(words)
        if tag == "br":
            return f"{text}<br>"
        if tag == "p":
            return f"<p>{text}<br>" if self._chance(0.1) else f"<p>{text}</p>"
        return f"<{tag}{self._id()}>{text}</{tag}>"

    def _with_inline_element(self, words: list[str]) -> str:
        start, stop = sorted(self._draw.choices(range(len(words) + 1), k=2))
        if self._chance(0.6):
            return " ".join([*words[:stop], self._inline_clutter(), *words[stop:]])
        kind = self._draw.choice(INLINE_STYLES)
        if kind in ("content", "header") and self._chance(0.5):
            start, stop = 0, len(words)
        styled_span = (
            f'<span class="{self._hint(kind)}">{" ".join(words[start:stop])}</span>'
        )
        return " ".join([*words[:start], styled_span, *words[stop:]])

    def _inline_clutter(self) -> str:
        kind = self._draw.choice(INLINE_BOILERPLATE)
        tag = self._draw.choice(("span", "a"))
        attribute = (
            self._draw.choice(HIDDEN_ATTRIBUTES)
            if self._chance(0.3)
            else f'class="{self._hint(kind)}"'
        )
        return f"<{tag} {attribute}>{self._phrase(kind, 40)}</{tag}>"

    def _hint(self, kind: str) -> str:
        return self._draw.choice(HINT_KEYWORDS[kind].split())

    def _id(self) -> str:
        """Return a topic `id` attribute containing a misleading boilerplate keyword, or ""."""
        return f' id="{self._hint("social")}-subject"' * self._chance(self._topical)

    def _clutter(
        self, kinds: tuple[str, ...], probability: float, marked: bool = False
    ) -> str:
        selected_kinds = [kind for kind in kinds if self._chance(probability)]
        if self._chance(0.2):
            self._draw.shuffle(selected_kinds)
        return "".join(self._part(kind, marked) for kind in selected_kinds)

    def _part(self, kind: str, marked: bool = False) -> str:
        """Generate one boilerplate element. If `marked`, its tag or class identifies it as such."""
        is_semantic = kind in SEMANTIC_TAGS and self._chance(self._semantic * 0.8)
        is_named = (marked and not is_semantic) or self._chance(self._named)
        max_words = 90 if is_semantic or is_named or self._has_article_tag else 40
        heading_tag = self._draw.choice(("h2", "h2", "h3", "h3", "h4", "div"))
        heading = (
            f"<{heading_tag}>{self._phrase(kind, 4)}</{heading_tag}>"
            if self._chance(0.4)
            else ""
        )
        if kind == "comments":
            inner_html = heading + "".join(
                self._comment(is_named) for _ in range(self._length(1, 8))
            )
        elif kind == "form":
            label = self._phrase(kind, 5)
            button = self._phrase(kind, 2)
            field = f"<label>{label}</label><input><button>{button}</button>"
            inner_html = heading + self._note(kind, 20) + field
        elif kind in ("navigation", "social"):
            inner_html = self._links(kind, 2)
            if not marked and self._chance(0.15):
                return f"{inner_html}<hr>"
            inner_html = heading * self._chance(0.3) + inner_html
        elif kind == "header":
            tag = self._draw.choice(("h1", "div", "div", "p"))
            tagline = self._note(kind, 12) if self._chance(0.3) else ""
            inner_html = f"<{tag}>{self._phrase(kind, 5)}</{tag}>{tagline}"
            inner_html += self._clutter(("navigation",), 0.5)
        elif kind == "sidebar" and self._chance(0.25):
            inner_html = heading + self._teasers()
        else:
            snippets = "".join(
                self._note(kind, max_words) for _ in range(self._length(1, 3))
            )
            links = (
                self._links(kind, 9)
                if self._chance(0.7 if kind == "sidebar" else 0.2)
                else ""
            )
            inner_html = heading + (
                links if links and self._chance(0.5) else snippets + links
            )
            if kind == "sidebar" and (is_semantic or is_named) and self._chance(0.15):
                inner_html += f"<article><h3>{self._text(2, 9)}</h3><p>{self._text(5, 40)}</p></article>"
        tag = SEMANTIC_TAGS.get(kind, "div")
        return self._element(tag, kind, inner_html, is_semantic, is_named)

    def _lone_note(self, kind: str) -> str:
        """Generate boilerplate that differs from an article paragraph only by its class name."""
        return self._element("div", kind, f"<p>{self._text(5, 60)}</p>", is_named=True)

    def _teasers(self) -> str:
        """Generate linked titles of other articles, each followed by an excerpt."""
        tag = (
            "article"
            if self._chance(self._semantic)
            else self._draw.choice(("div", "li"))
        )
        heading_tag = self._draw.choice(("h2", "h3", "h3", "h4"))
        titles = (
            f"<a href=/>{self._text(3, 10)}</a>" for _ in range(self._length(2, 6))
        )
        return "".join(
            f"<{tag}><{heading_tag}>{title}</{heading_tag}><p>{self._text(8, 40)}</p></{tag}>"
            for title in titles
        )

    def _comment(self, is_named: bool) -> str:
        author = f"<div>{self._text(1, 2, sentence=False)} {self._phrase('comments', 2)}</div>"
        max_words = 110 if is_named or self._has_article_tag else 60
        body = "".join(
            f"<p>{self._text(3, max_words)}</p>" for _ in range(self._length(1, 3))
        )
        if is_named and self._chance(0.3):
            return self._draw.choice((body, f"<article>{body}</article>"))
        if is_named and self._chance(0.3):
            author = ""
            body = f'<div class="comment-content">{body}</div>'
        tag = self._draw.choice(
            ("div", "div", "li", "article") if is_named else ("div", "li")
        )
        return self._element(
            tag, "comments", author + body, True, is_named and self._chance(0.7)
        )

    def _note(self, kind: str, max_words: int) -> str:
        text = self._phrase(kind, max_words)
        with_link = f"<p>{text} <a href=/>{self._phrase(kind, 3)}</a></p>"
        return self._draw.choice((text, f"<p>{text}</p>", with_link))

    def _links(self, kind: str, max_words: int) -> str:
        links = [
            f"<a href=/>{self._phrase(kind, max_words)}</a>"
            for _ in range(self._length(2, 9))
        ]
        if self._chance(0.3):
            return self._draw.choice((" ", " | ")).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _element(
        self,
        tag: str,
        kind: str,
        inner_html: str,
        is_semantic: bool | None = None,
        is_named: bool | None = None,
    ) -> str:
        if not (self._chance(self._semantic) if is_semantic is None else is_semantic):
            tag = self._draw.choice(("div",) * 5 + ("section",))
        class_name = self._draw.choice(NEUTRAL_CLASS_NAMES)
        if self._chance(self._named) if is_named is None else is_named:
            class_name = self._hint(kind)
            class_name += self._draw.choice(("",) * 6 + ("-content", "-text", "-box"))
            if kind != "content" and self._chance(0.1):
                class_name += self._draw.choice(
                    (" banner", " top", " bottom", " widget")
                )
            elif kind == "content" and tag != "div" and self._chance(0.15):
                class_name += self._draw.choice(
                    (" comments-open", " top-story", " tags-news", " ads-on")
                )
        return f'<{tag} class="{class_name}"{self._id() * self._chance(0.3)}>{inner_html}</{tag}>'

    def _phrase(self, kind: str, max_words: int) -> str:
        if not self._chance(self._wordy):
            return self._text(1, max_words, sentence=max_words > 9)
        phrase = self._draw.choice(BOILERPLATE_PHRASES[kind])
        return (
            f"{phrase} {self._text(1, max_words)}"
            if max_words > 9 and self._chance(0.5)
            else phrase
        )

    def _text(self, min_words: int, max_words: int, sentence: bool = True) -> str:
        words = self._draw.choices(
            self._words, k=self._length(max(min_words, 1), max_words)
        )
        if self._chance(0.02):
            words = words[:1] * len(words)
        return " ".join(words) + "." * self._chance(0.85 if sentence else 0.2)

    def _length(self, min_length: int, max_length: int) -> int:
        return round(min_length * (max_length / min_length) ** self._draw.random())

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
