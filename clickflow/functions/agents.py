"""Classify visitors by the ``user_agent`` column. Matching is case-insensitive, and null is treated as empty."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that identify a self-declared bot.
BOT_KEYWORDS = ("bot", "crawler", "spider", "scrape", "headless")

# Keywords for each class. The first match wins: Android user agents also contain "linux", and Chrome's "safari/".
OPERATING_SYSTEMS = {
    "Windows": ("windows",),
    "iOS": ("iphone", "ipad"),
    "macOS": ("macintosh",),
    "Android": ("android",),
    "Linux": ("linux",),
}
BROWSERS = {
    "Edge": ("edg/", "edge/"),
    "Chrome": ("chrome/",),
    "Safari": ("safari/",),
    "Firefox": ("firefox/",),
}


def lowercase_user_agent() -> Column:
    """Return the normalized user agent that the other functions expect as ``agent``."""
    return F.lower(F.coalesce("user_agent", F.lit("")))


def is_bot_user_agent(agent: Column | None = None) -> Column:
    return _contains_any(
        lowercase_user_agent() if agent is None else agent, *BOT_KEYWORDS
    )


def bot_flag(agent: Column | None = None) -> Column:
    """Return the bot flag as the string 'true' or 'false', the format used in enriched messages."""
    return is_bot_user_agent(agent).cast("string")


def classify_user_agent(agent: Column) -> dict[str, Column]:
    """Derive the ``device``, ``os`` and ``browser`` columns from the user agent."""
    device = (
        F.when(is_bot_user_agent(agent), "Bot")
        .when(
            _contains_any(agent, "ipad")
            | (_contains_any(agent, "android") & ~_contains_any(agent, "mobile")),
            "Tablet",
        )
        .when(_contains_any(agent, "iphone", "mobile"), "Mobile")
        .otherwise("Desktop")
    )
    return {
        "device": device,
        "os": _first_matching_class(agent, OPERATING_SYSTEMS),
        "browser": _first_matching_class(agent, BROWSERS),
    }


def _contains_any(agent: Column, *keywords: str) -> Column:
    """Match any keyword using substring checks, which are several times faster than a single regex."""
    return reduce(or_, (agent.contains(keyword) for keyword in keywords))


def _first_matching_class(
    agent: Column, classes: Mapping[str, Sequence[str]]
) -> Column:
    return F.coalesce(
        *(
            F.when(_contains_any(agent, *keywords), name)
            for name, keywords in classes.items()
        ),
        F.lit("Other")
    )
