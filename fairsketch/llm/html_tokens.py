"""Tokenize possibly malformed HTML into a well-nested stream of block tags and text."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that contain an article's prose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        """address article center details div fieldset hgroup main section summary table td th
    tr""".split()
    )
)
LINE_BREAK_TAGS = frozenset("br hr body".split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements that contribute no visible text: raw text elements, controls and graphics.
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*)?(?:>|\Z)|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript iframe".split()
}
NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# A start tag implicitly closes an open element in the first set, unless an element in the second
# set is nested inside it and still open.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
FURNITURE = "furniture"
ARTICLE = "article"
MAIN = "main"
# Blocks nested deeper than this are flattened into siblings.
MAX_DEPTH = 48

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)"""
    r"""((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
LABEL_ATTRIBUTES = ("class", "id", "role", "itemprop")
RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "|".join([*LABEL_ATTRIBUTES, "hidden", "style"]), re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_].*")


class OpenToken(NamedTuple):
    """The start of a block. ``label`` is its tag and its class and id words, joined with dots."""

    label: str
    role: str


class TextToken(NamedTuple):
    """The decoded text of one block and the number of its characters that are inside links."""

    text: str
    link_chars: int


# None closes the innermost open block.
Token = OpenToken | TextToken | None


def tokenize(html: str) -> list[Token]:
    """Tokenize HTML, stripping inline markup, skipping hidden content and closing all open blocks."""
    tokenizer, position = _HtmlTokenizer(), 0
    while match := MARKUP_PATTERN.search(html, position):
        if position < match.start():
            tokenizer.read(html[position : match.start()])
        position, (slash, name, attributes) = match.end(), match.groups()
        name = name and name.lower()
        if slash:
            tokenizer.close(name)
        elif name in RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[name].search(html, position).end()
        elif name:
            tokenizer.open(name, attributes)
    tokenizer.read(html[position:])
    return tokenizer.finish()


class _Element(NamedTuple):
    name: str
    is_token: bool
    is_unseen: bool
    in_article: bool


class _HtmlTokenizer:
    """Builds tokens while tracking open blocks and inline elements whose text is hidden."""

    def __init__(self):
        self._tokens: list[Token] = []
        self._stack = [_Element("", False, False, False)]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def read(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_unseen:
            self._pieces.append(_decode_entities(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._end_text()
            self._close_implied(name)
            self._push(name, attributes)
        elif name in LINE_BREAK_TAGS:
            self._end_text()
        elif name not in VOID_TAGS and name not in ("html", "head"):
            self._in_link |= name == "a" and "href" in attributes.lower()
            if not attributes.endswith("/"):
                self._push(name, attributes)

    def close(self, name: str) -> None:
        self._in_link &= name != "a"
        if name in BLOCK_TAGS or name in LINE_BREAK_TAGS:
            self._end_text()
        if self._n_open[name]:
            while self._pop() != name:
                pass

    def finish(self) -> list[Token]:
        self._end_text()
        while len(self._stack) > 1:
            self._pop()
        return self._tokens

    def _push(self, name: str, attributes: str) -> None:
        parent = self._stack[-1]
        label, role, is_hidden = _classify_element(name, attributes, parent.in_article)
        is_token = name in BLOCK_TAGS and len(self._stack) <= MAX_DEPTH
        is_unseen = parent.is_unseen or is_hidden or name in NON_TEXT_TAGS
        # In syntax-highlighted code, a class such as "comment" does not indicate boilerplate.
        is_unseen |= role == FURNITURE and not is_token and not self._n_open["pre"]
        if name in BLOCK_TAGS or is_unseen:
            in_article = parent.in_article or role in (ARTICLE, MAIN)
            self._stack.append(
                _Element(name, is_token and not is_unseen, is_unseen, in_article)
            )
            self._n_open[name] += 1
            if self._stack[-1].is_token:
                self._tokens.append(OpenToken(label, role))

    def _pop(self) -> str:
        element = self._stack.pop()
        self._n_open[element.name] -= 1
        if element.is_token:
            self._end_text()
            self._tokens.append(None)
            # A link may span paragraphs, but an unclosed link ends with its container or list.
            self._in_link &= element.name == "p" or element.name in HEADING_TAGS
        return element.name

    def _close_implied(self, name: str) -> None:
        if self._n_open["p"]:
            self.close("p")
        if self._stack[-1].name in HEADING_TAGS and name in PROSE_TAGS:
            self._pop()
        if name in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[name]
            open_tags = (element.name for element in reversed(self._stack[-MAX_DEPTH:]))
            if (
                nearest := next(
                    (n for n in open_tags if n in tags_to_close | scope_tags), None
                )
            ) in tags_to_close:
                self.close(nearest)

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._tokens.append(TextToken(text, min(self._link_chars, len(text))))
            self._pieces, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight digits.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed the
    Unicode range.
    """
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


def _classify_element(
    name: str, attributes: str, in_article: bool
) -> tuple[str, str, bool]:
    """Return an element's ``(label, role, is_hidden)``. Digits in ids and classes are ignored."""
    if name not in BOILERPLATE_TAGS and not (
        attributes and RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
    ):
        return name, name if name in (ARTICLE, MAIN) else "", False
    attrs = {
        key: value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    label_parts = " ".join(attrs.get(key, "") for key in LABEL_ATTRIBUTES).split()
    words = {
        word
        for part in label_parts
        for word in re.findall("[a-z]+", MODIFIER_CLASS_PATTERN.sub("", part))
    }
    boilerplate_markers = (words & BOILERPLATE_KEYWORDS) | ({name} & BOILERPLATE_TAGS)
    if name == "main" or attrs.get("role") == "main":
        role = MAIN
    elif boilerplate_markers - ({"header"} if in_article else set()):
        role = FURNITURE
    else:
        role = (
            ARTICLE
            if "article" in (name, attrs.get("role")) or "articlebody" in words
            else ""
        )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return ".".join([name, *sorted(words)]), role, is_hidden
