"""Parses HTML, even if malformed or deeply nested, into a flat element list and flags boilerplate from its markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags that form part of an article's text, and container tags that can hold a whole article.
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
CONTAINERS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section td".split()
)

_BLOCKS = TEXT_BLOCKS | CONTAINERS
_IGNORED = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in an element's class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog disqus foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Generic layout words that say nothing about an element's content. A boilerplate word combined with any other
# word, as in `market-share`, may describe a topic instead.
_LAYOUT_WORDS = frozenset(
    "area article bar block body bottom box buttons container content entry form inner item links list main page post "
    "posts reader section site slot text thread top unit user widget wrap wrapper".split()
)
# Headings that start a reader comments section. A bare "Comments" is excluded, as an article may have such a section.
_COMMENTS_HEADING = re.compile(
    r"\d+ (?:comments?|replies)|comments \(\d+\)|reader comments|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_MIN_PROSE_CHARS = 80
# Words that identify a header as the article's rather than the site's.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCKS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# An overlong numeric character reference. Significant digits after the eighth do not affect the result but can
# exceed the digit limit of `int`.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block, link or boilerplate element. Formatting-only tags are not kept.

    `is_furniture` flags boilerplate. `is_suspect` flags possible boilerplate: a class, id or role contains a
    boilerplate word, possibly among other words.
    """

    tag: str
    parent: "Element | None"
    css_class: str = ""
    is_furniture: bool = False
    is_suspect: bool = False
    is_unseen: bool = False
    in_link: bool = False
    own_chars: int = 0
    comments_follow: bool = False
    children: list["Element"] = field(default_factory=list)

    @property
    def is_prose(self) -> bool:
        """Whether this is a paragraph too long to be a byline or a caption."""
        return self.tag == "p" and self.own_chars >= _MIN_PROSE_CHARS

    def path_to_body(self) -> list["Element"]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class Page(HTMLParser):
    """A parsed HTML page.

    `elements` lists the elements in document order, starting with the body. `pieces` lists the visible text
    fragments as (block number, element, text).
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", None)]
        self.pieces: list[tuple[int, Element, str]] = []
        self._current = self.elements[0]
        self._n_open = Counter()
        self._block = 0
        self._has_prose_since_title = False
        # The appended "<" flushes buffered text. An unterminated tag or comment at the end of the page is dropped.
        self.feed(
            _LONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")) + "<"
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._block += 1
        elif tag not in _IGNORED:
            self._end_implied(tag)
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self._current.tag in HEADINGS:
            tag = self._current.tag
        can_close_blocks = tag in _BLOCKS or tag in _NON_TEXT_TAGS or tag == "a"
        while self._n_open[tag] and (
            can_close_blocks or self._current.tag not in _BLOCKS
        ):
            closed, self._current = self._current, self._current.parent
            self._n_open[closed.tag] -= 1
            self._block += closed.tag in _BLOCKS
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._current.own_chars += len(data.strip())
            self.pieces.append((self._block, self._current, data))
            self._watch_for_comments(self._current, data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _watch_for_comments(self, element: Element, data: str) -> None:
        """Flag a comments heading that follows the article text, and its later siblings, as boilerplate."""
        self._has_prose_since_title = element.tag != "h1" and (
            self._has_prose_since_title or element.is_prose
        )
        if (
            element.tag in HEADINGS
            and self._has_prose_since_title
            and _COMMENTS_HEADING.fullmatch(data.strip())
        ):
            element.is_furniture = element.parent.comments_follow = True

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        is_invisible = (
            tag in _NON_TEXT_TAGS or bool(attributes) and _is_hidden(attributes)
        )
        boilerplate_flags = (
            (True, False) if parent.comments_follow else self._marks(tag, attributes)
        )
        if (
            tag in _BLOCKS
            or tag in ("a", "code")
            or is_invisible
            or any(boilerplate_flags)
            or self._n_open[tag]
        ):
            is_invisible = is_invisible or parent.is_unseen
            in_link = parent.in_link or tag == "a" and "href" in attributes
            self._current = Element(
                tag,
                parent,
                attributes.get("class", ""),
                *boilerplate_flags,
                is_invisible,
                in_link
            )
            parent.children.append(self._current)
            self.elements.append(self._current)
            self._n_open[tag] += 1
            self._block += tag in _BLOCKS

    def _end_implied(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.handle_endtag("p")
            if self._current.tag in HEADINGS:
                self.handle_endtag(self._current.tag)
        tags_to_close, boundary_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._n_open[name] for name in tags_to_close):
            element = self._current
            while element.tag not in tags_to_close and element.tag not in boundary_tags:
                element = element.parent
            if element.tag in tags_to_close:
                self.handle_endtag(element.tag)

    def _marks(self, tag: str, attributes: dict[str, str]) -> tuple[bool, bool]:
        """Return whether the element is boilerplate and whether it is suspected boilerplate."""
        # A nested <article> is treated as a comment on the enclosing article.
        if (
            tag in CONTAINERS
            and attributes.get("aria-hidden") == "true"
            or tag == "article"
            and self._n_open[tag]
        ):
            return True, False
        names = []
        if (
            attributes
            and tag not in HEADINGS
            and not (self._n_open["pre"] or self._n_open["code"])
        ):
            names = _tokenize_names(
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            )
        boilerplate_tags, boilerplate_words = _BOILERPLATE_TAGS, _BOILERPLATE_WORDS
        if (
            tag == "header" or any("header" in words for words in names)
        ) and self._belongs_to_article(names):
            boilerplate_tags, boilerplate_words = boilerplate_tags - {
                "header"
            }, boilerplate_words - {"header"}
        matched_names = [words for words in names if words & boilerplate_words]
        return tag in boilerplate_tags or any(
            words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS for words in matched_names
        ), bool(matched_names)

    def _belongs_to_article(self, names: list[set[str]]) -> bool:
        """Return whether a header with these tokenized names holds the article's title rather than the site's."""
        has_article_word = any(
            words & _ARTICLE_WORDS
            for words in (*names, *_tokenize_names(self._current.css_class))
        )
        return has_article_word or bool(self._n_open["article"] or self._n_open["main"])


def _tokenize_names(names: str) -> list[set[str]]:
    return [
        set(map(str.lower, _NAME_WORD.findall(name)))
        for name in _MODIFIER_CLASS.sub("", names).split()
    ]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
