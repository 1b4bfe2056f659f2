"""Chat template that wraps turns in role markers and escapes their text so they can be parsed back losslessly."""

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"

# Opening and closing markers for each role. Any other role is rendered as [ROLE]role[TEXT]text[/ROLE].
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
_CONTROL_STRINGS = (
    BOS_TOKEN,
    "</s>",
    "[SYS]",
    "[/SYS]",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
)

_CONTROL_PATTERN = re.compile("|".join(map(re.escape, _CONTROL_STRINGS)))
_ESCAPABLE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(token[0])}\\*{re.escape(token[1:])}" for token in _CONTROL_STRINGS
    )
)
_ROLE_BY_CLOSING_MARKER = {
    closing: role for role, (_, closing) in _ROLE_MARKERS.items()
}


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return _ESCAPABLE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPABLE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opening, closing = _ROLE_MARKERS.get(role) or (
        f"[ROLE]{escape(role)}[TEXT]",
        "[/ROLE]",
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    start, custom_role = 0, None
    for marker in _CONTROL_PATTERN.finditer(formatted):
        text = unescape(formatted[start : marker.start()])
        start = marker.end()
        if marker[0] == "[TEXT]":
            custom_role = text
        elif marker[0] == "[/ROLE]" or marker[0] in _ROLE_BY_CLOSING_MARKER:
            yield _ROLE_BY_CLOSING_MARKER.get(marker[0], custom_role), text
