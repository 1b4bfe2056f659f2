"""Parse possibly malformed HTML into a tree of block-level elements with text blocks as leaves."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements nested deeper than this still split text blocks, but are flattened into their ancestor.
_MAX_DEPTH = 100

# Tag names grouped by their role in the HTML parsing and layout rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TRANSPARENT_TAGS = frozenset("html head body".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_INLINE_CONTENT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|with|no|is|tag|category)[-_A-Z]|.*[-_](?:open|closed|free|enabled|disabled)$"
)
_SERIAL_NUMBER_PATTERN = re.compile(
    r"((?:article|comment|entry|id|item|node|page|post)[-_]?|[-_](?=\d{3}))\d+",
    re.IGNORECASE,
)
_NAME_PART_PATTERN = re.compile(r"[A-Za-z0-9]+")
_READABLE_NAME_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]++)*+|[A-Z]++)\d*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """Text between two block-level tags. ``number`` is its index in the page; ``link_chars`` counts anchor text."""

    number: int
    text: str
    link_chars: int


class Element(NamedTuple):
    """A tree node. ``label`` is the tag plus its class, id and role words, prefixed with "!" for boilerplate."""

    label: str
    parts: list


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    block_at: int
    in_link: bool
    silent: bool


def parse_page(page: str) -> Element:
    """Parse HTML, dropping comments, scripts, styles, hidden elements and inline boilerplate. Accepts any string."""
    root = Element("page", [])
    stack, open_counts, label_cache = (
        [_OpenElement("", root, 0, False, False)],
        Counter(),
        {},
    )
    text_buffer, link_chars, block_index = [], 0, 0

    def flush_block() -> None:
        nonlocal link_chars, block_index
        if text := " ".join("".join(text_buffer).split()):
            stack[-1].element.parts.append(
                Block(block_index, text, min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars, block_index = 0, block_index + 1

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            if text_buffer and stack[-1].tag in _BLOCK_TAGS:
                flush_block()
            open_counts[stack.pop().tag] -= 1

    tokens = iter([*_TOKEN_PATTERN.split(page), *[None] * _TOKEN_PATTERN.groups])
    for text, raw_tag, raw_text, closing, tag, attributes in zip(
        *[tokens] * (_TOKEN_PATTERN.groups + 1)
    ):
        if raw_tag and raw_tag.lower() == "title" and not root.parts:
            root.parts.append(Element("!title", [Block(-1, raw_text, 0)]))
        if text and not stack[-1].silent:
            text_buffer.append(
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            link_chars += len(text_buffer[-1].strip()) if stack[-1].in_link else 0
        if not tag or (tag := tag.lower()) in _TRANSPARENT_TAGS:
            continue
        is_block = tag in _BLOCK_TAGS
        if is_block and text_buffer:
            flush_block()
        if closing:
            if open_counts[tag]:
                close_to_depth(
                    next(
                        depth
                        for depth in range(len(stack) - 1, 0, -1)
                        if stack[depth].tag == tag
                    )
                )
            continue
        while is_block and (
            (parent_tag := stack[stack[-1].block_at].tag) in _INLINE_CONTENT_TAGS
            or parent_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            close_to_depth(stack[-1].block_at)
        if (
            tag in _VOID_TAGS
            or not is_block
            and tag != "a"
            and attributes.endswith("/")
        ):
            continue

        if (tag, attributes) not in label_cache:
            label_cache[tag, attributes] = _build_label(tag, attributes)
        label, (_, element, block_depth, in_link, skip_text) = (
            label_cache[tag, attributes],
            stack[-1],
        )
        if is_block and label and len(stack) < _MAX_DEPTH:
            element.parts.append(element := Element(label, []))
        else:
            skip_text = skip_text or not label or label[0] == "!"
        in_link = in_link or tag == "a" and "href" in attributes.lower()
        stack.append(
            _OpenElement(
                tag,
                element,
                len(stack) if is_block else block_depth,
                in_link,
                skip_text,
            )
        )
        open_counts[tag] += 1
    flush_block()
    return root


def _build_label(tag: str, attributes: str) -> str:
    """Return an element's label, or "" if it is hidden. Only layout numbers are kept, as in the class "col-8"."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "").lower()
    ):
        return ""
    names = _SERIAL_NUMBER_PATTERN.sub(r"\1", values.get("class", "")).split()
    names += (
        name.rstrip("0123456789")
        for attr in ("id", "role", "itemprop")
        for name in values.get(attr, "").split()
    )
    words = {
        word
        for name in names
        if not _MODIFIER_CLASS_PATTERN.match(name)
        for word in _split_identifier(name)
    }
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(
            [*words, values.get("aria-label", "").lower()]
        )
        or values.get("aria-hidden") == "true"
        or any(name == "data-ad" or name.startswith("data-ad-") for name in values)
    )
    return "!" * is_boilerplate + ".".join([tag, *sorted(words)])


def _split_identifier(name: str) -> list[str]:
    """Split a name such as "ad-slot" or "adSlot" into lowercase words. Generated names such as "c3ad91" stay whole."""
    words = []
    for part in _NAME_PART_PATTERN.findall(name):
        words += (
            [*_NAME_WORD_PATTERN.findall(part), *re.findall(r"\d+", part)]
            if _READABLE_NAME_PATTERN.fullmatch(part)
            else [part]
        )
    return [word.lower() for word in words]
