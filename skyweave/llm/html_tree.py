"""Parse possibly malformed HTML into a tree of block elements whose leaves are blocks of visible text."""

import html
import re
from collections import defaultdict
from functools import lru_cache

# Bit flags for the cues derived from an element's markup. FURNITURE marks boilerplate and RUNNING_TEXT marks body text.
ARTICLE, MAIN, NAMED_CONTENT, FURNITURE, HEADER, HEADLINE, RUNNING_TEXT, HIDDEN = (
    1 << bit for bit in range(8)
)

# Tags grouped by layout and typical content.
_BODY_TEXT_TAGS = (
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul"
)
_BOILERPLATE_TAGS = "aside dialog footer form menu nav search"
_BLOCK_TAGS = frozenset(
    f"""{_BODY_TEXT_TAGS} {_BOILERPLATE_TAGS} address article center details div fieldset header hgroup legend main section
    summary table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Maps each tag with an optional end tag to (open tags it implicitly closes, ancestor tags that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"})),
    "tr": ({"tr"}, {"table"}),
}


def _build_cue_table(*entries: tuple[int, str]) -> dict[str, int]:
    return {word: cue for cue, words in entries for word in words.split()}


_TAG_CUES = _build_cue_table(
    (RUNNING_TEXT, _BODY_TEXT_TAGS),
    (RUNNING_TEXT | HEADLINE, "h1"),
    (FURNITURE, _BOILERPLATE_TAGS),
    (HIDDEN, "audio button canvas datalist object select svg template video"),
    (ARTICLE, "article"),
    (MAIN, "main"),
    (HEADER, "header"),
)
# Cues for tokens in an element's class, id, role or itemprop attribute.
_WORD_CUES = _build_cue_table(
    (NAMED_CONTENT, "article blog body content entry main post story"),
    (HEADER, "banner head header masthead"),
    (FURNITURE, "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation"),
    (FURNITURE, "pager pagination skip toolbar topbar"),
    (
        FURNITURE,
        "aside complementary popular rail recommended related side sidebar tags trending widget",
    ),
    (FURNITURE, "colophon contentinfo copyright disclaimer foot footer legal"),
    (FURNITURE, "alert consent cookie cookies dialog gdpr modal notice overlay popup"),
    (
        FURNITURE,
        "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    ),
    (FURNITURE, "form login newsletter search share sharing signup social subscribe"),
    (
        FURNITURE,
        "comment commentlist comments discussion disqus replies reply respond responses",
    ),
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!(?=--).*?(?:--!?>|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE) for tag in _RAW_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_CUE_ATTRIBUTE_PATTERN = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ignore classes such as "has-sidebar" or "category-social", which do not describe the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class PageTree:
    """A page tree of any depth, stored as a flat list in document order. Node 0 is the root; only leaves have text."""

    def __init__(self, markup: str) -> None:
        # One (parent, depth, cues, character count, link character count) tuple per node.
        self.nodes = [(0, 0, 0, 0, 0)]
        self.texts = [""]
        # Stack of open elements as (tag, index of the node that receives its text, hidden flag).
        self._open = [("", 0, False)]
        # Maps each tag to the stack positions of its open elements.
        self._open_tags: defaultdict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._linked = 0
        self._read(markup)

    def _read(self, markup: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(markup, position):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            closing_slash, tag, attributes = match.groups("")
            tag, position = tag.lower(), match.end()
            if tag in ("br", "hr"):
                self._end_block()
            elif closing_slash:
                self._close(tag)
            elif tag in _RAW_END_TAG_PATTERNS:
                end_tag = _RAW_END_TAG_PATTERNS[tag].search(markup, position)
                position = (
                    position
                    if attributes.endswith("/")
                    else end_tag.end() if end_tag else len(markup)
                )
            elif tag and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(markup[position:])
        while self._open[-1][2]:
            self._open.pop()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1][2] and (self._pending or not text.isspace()):
            self._pending.append(
                text := _decode_entities(text) if "&" in text else text
            )
            if self._open_tags["a"]:
                self._linked += len(text)

    def _end_block(self) -> None:
        if self._pending and not self._open[-1][2]:
            if text := " ".join("".join(self._pending).split()):
                self._add_node(0, text, min(self._linked, len(text)))
            self._pending, self._linked = [], 0

    def _add_node(self, cues: int, text: str = "", link_chars: int = 0) -> int:
        parent = self._open[-1][1]
        self.nodes.append(
            (parent, self.nodes[parent][1] + 1, cues, len(text), link_chars)
        )
        self.texts.append(text)
        return len(self.nodes) - 1

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "a":
            self._close_implied(tag)
        cues = _TAG_CUES.get(tag, 0)
        if attributes and _CUE_ATTRIBUTE_PATTERN.search(attributes):
            cues |= _extract_attribute_cues(attributes)
        _, node, is_hidden = self._open[-1]
        is_hidden = is_hidden or bool(cues & HIDDEN)
        # Give inline boilerplate its own node, unless that would split a paragraph.
        needs_own_node = (
            cues & FURNITURE
            and not self._pending
            and not self.nodes[node][2] & RUNNING_TEXT
        )
        if not (is_hidden and attributes.endswith("/")):
            if (is_block or needs_own_node) and not is_hidden:
                self._end_block()
                node = self._add_node(cues)
            self._open_tags[tag].append(len(self._open))
            self._open.append((tag, node, is_hidden))

    def _close_implied(self, tag: str) -> None:
        self._close("a" if tag == "a" else "p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            depth = max(
                (
                    depths[-1]
                    for name in tags_to_close | scope_tags
                    if (depths := self._open_tags[name])
                ),
                default=0,
            )
            if (innermost_tag := self._open[depth][0]) in tags_to_close:
                self._close(innermost_tag)

    def _close(self, tag: str) -> None:
        remaining = len(self._open_tags[tag]) - 1
        while len(self._open_tags[tag]) > remaining >= 0:
            if (
                self._open[-1][1] != self._open[-2][1]
                or self._open[-1][0] in _BLOCK_TAGS
            ):
                self._end_block()
            self._open_tags[self._open.pop()[0]].pop()


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric references are truncated first, because Python rejects some of them."""
    return html.unescape(re.sub(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", text))


@lru_cache(maxsize=4096)
def _extract_attribute_cues(attributes: str) -> int:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _IGNORED_CLASS_PATTERN.sub(
        "",
        " ".join(values.get(name, "") for name in ("class", "id", "role", "itemprop")),
    )
    cues = (
        HIDDEN
        if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        else 0
    )
    cues |= {"article": ARTICLE, "main": MAIN}.get(values.get("role"), 0)
    for token in _NAME_TOKEN_PATTERN.findall(names):
        cues |= _WORD_CUES.get(token.lower(), 0)
    return cues
