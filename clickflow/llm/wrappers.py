"""Wrapper induction: infer a union-free regular expression that describes the pages of one host.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The wrapper is initialized from one page and generalized
by aligning it with the next: mismatched texts become a slot, a recurring part becomes a repeated group, and a part
missing from one side becomes optional. Two wrappers align the same way, so a host's pages can be merged in any
grouping. Distinct counts are not additive, so they are computed afterwards, keyed by slot path in the final wrapper.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from hashlib import blake2b
from typing import NamedTuple

from clickflow.llm.markup import Block, Element

SLOT = "#text"

# Tags that make up body text. They can repeat in any order, so their position is not informative.
PROSE_TAGS = frozenset(
    "#text blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody thead ul".split()
)

_POSITIONAL_PARTS = 32
_MAX_TERMS = 2000


class SlotStats(NamedTuple):
    """A slot's distinct text and page counts, and hashes of the ``literals`` present whenever it was populated."""

    texts: int = 1
    pages: int = 1
    literals: frozenset[int] = frozenset()


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper tree node: an element or a text slot, with statistics from the observed pages.

    ``joined`` puts the term in the same repeated group as its previous sibling. A slot tracks total and link character
    counts, and gets a ``tally`` once its page is complete. ``blocks`` is set only in single-page patterns.
    """

    label: str
    parts: list[Term]
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    tally: SlotStats | None = None
    blocks: list[Block] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.lstrip("!").partition(".")[0]

    @property
    def kind(self) -> str | tuple:
        """The key used to match terms. For a container labelled only by its tag, it includes the child labels."""
        if self.label in PROSE_TAGS or not self.label.isalpha():
            return self.label
        return self.label, frozenset(part.label for part in self.parts)

    def walk(self) -> list[Term]:
        terms = [self]
        for term in terms:
            terms += term.parts
        return terms


class Site:
    """A host's wrapper with statistics (path, texts, pages, literals) for all slots, including pruned ones."""

    def __init__(self, wrapper: Term, slot_stats: Iterable[list] = ()):
        self.wrapper = wrapper
        self.paths = {term: path for path, term in enumerate(wrapper.walk())}
        self.tallies = {
            path: SlotStats(texts, pages, frozenset(literals))
            for path, texts, pages, literals in slot_stats
        }
        for term, path in self.paths.items():
            term.tally = self.tallies.get(path, SlotStats())

    def locate(self, pattern: Term) -> tuple[dict[Term, Term], dict[Term, int]]:
        """Map each term of a page to the term that holds its statistics, and to its path.

        A term missing from the wrapper derives its path from its parent's, so the path is stable across pages.
        """
        matches = match(self.wrapper, pattern)
        paths, occurrences = {pattern: 0}, Counter()
        for term in matches:
            for part in term.parts:
                if matches[part] in self.paths:
                    paths[part] = self.paths[matches[part]]
                    continue
                occurrences[term, kind := part.kind] += 1
                child_labels = [] if isinstance(kind, str) else sorted(kind[1])
                paths[part] = text_hash(
                    json.dumps(
                        [paths[term], part.label, child_labels, occurrences[term, kind]]
                    )
                )
                part.tally = self.tallies.get(paths[part], SlotStats())
        return matches, paths


def text_hash(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "big", signed=True
    )


def pattern_of(page: Element) -> Term:
    """Build the wrapper for a single page."""
    pattern = _build_term(page)
    default_stats = SlotStats()
    for term in pattern.walk():
        term.tally = default_stats
    return pattern


def page_hash(pattern: Term) -> int:
    """Return a page's deduplication key: a hash of its title and h1 text, falling back to its longest block."""
    terms = pattern.walk()
    headings = (
        slot for term in terms if term.tag in ("title", "h1") for slot in term.parts
    )
    heading_texts = [block.text for slot in headings for block in slot.blocks]
    return text_hash(
        "".join(heading_texts)
        or max(
            (block.text for term in terms for block in term.blocks), key=len, default=""
        )
    )


def generalize(wrapper: Term, other: Term) -> Term:
    """Generalize ``wrapper`` in place to also match what ``other`` matches. ``other`` must not be reused afterwards."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.count += other.count
    if wrapper.label == SLOT:
        wrapper.chars += other.chars
        wrapper.link_chars += other.link_chars
        if not other.tally:
            wrapper.blocks += other.blocks
        return wrapper

    # Iterate in reverse to detect terms that fall inside a repeated group on the other side and must be added to it.
    parts = []
    in_left_group = False
    in_right_group = False
    for left, right in reversed(list(align(wrapper.parts, other.parts))):
        in_left_group = left.joined if left else in_left_group
        in_right_group = right.joined if right else in_right_group
        parts.append(generalize(left, right) if left and right else left or right)
        parts[-1].optional |= not (left and right)
        parts[-1].joined = in_left_group or in_right_group
    if len(parts) > len(wrapper.parts):
        wrapper.parts = _merge_repeated_parts(parts[::-1])
    return wrapper


def align(
    left: list[Term], right: list[Term], by: str = "kind"
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two sequences in order, first by kind and then by label within gaps. Unmatched terms pair with None."""
    left_keys, right_keys = (
        [getattr(term, by) for term in terms] for terms in (left, right)
    )
    if left_keys == right_keys:
        yield from zip(left, right)
        return
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys, False
    ).get_opcodes():
        left_span, right_span = left[left_start:left_end], right[right_start:right_end]
        if opcode == "equal":
            yield from zip(left_span, right_span)
        elif opcode == "replace" and by == "kind":
            yield from align(left_span, right_span, "label")
        else:
            yield from [
                *((term, None) for term in left_span),
                *((None, term) for term in right_span),
            ]


def match(wrapper: Term, pattern: Term) -> dict[Term, Term]:
    """Map each term of a page's pattern to the matching wrapper term. Unmatched terms map to themselves."""
    pairs = [(wrapper, pattern)]
    for wrapper_term, page_term in pairs:
        for wrapper_part, page_part in align(wrapper_term.parts, page_term.parts):
            if page_part:
                pairs.append(
                    (
                        wrapper_part
                        or next(
                            (
                                part
                                for part in wrapper_term.parts
                                if part.kind == page_part.kind
                            ),
                            page_part,
                        ),
                        page_part,
                    )
                )
    return {page_term: wrapper_term for wrapper_term, page_term in pairs}


def prune_wrapper(wrapper: Term) -> Term:
    """Limit a wrapper's size by pruning its least frequent terms. Pruned slots still get statistics; see ``Site``."""
    terms = wrapper.walk()
    if len(terms) > _MAX_TERMS:
        frequent_terms = set(
            sorted(terms, key=lambda term: -term.count)[: _MAX_TERMS // 2]
        )
        for term in terms:
            term.parts = [part for part in term.parts if part in frequent_terms]
    return wrapper


def expression(term: Term) -> str:
    """Render the wrapper as a regular expression over tags, where #const marks text that is constant across pages."""
    if term.label == SLOT:
        return (
            "#const"
            if term.tally.pages > 1 and term.tally.texts <= len(term.tally.literals)
            else SLOT
        )
    groups = []
    for part in term.parts:
        groups += [] if part.joined and groups else [[]]
        groups[-1].append(part)
    fragments = []
    for first, *rest in groups:
        if rest:
            fragments.append(
                f"({''.join(f'({expression(part)})?' for part in (first, *rest))})+"
            )
        elif quantifier := ("", "?", "+", "*")[first.optional + 2 * first.repeated]:
            fragments.append(f"({expression(first)}){quantifier}")
        else:
            fragments.append(expression(first))
    return f"<{term.label.lstrip('!')}>{''.join(fragments)}</{term.tag}>"


def to_json(wrapper: Term, slot_stats: Iterable[list] = ()) -> str:
    def serialize_term(term: Term) -> list:
        attributes = [
            term.optional,
            term.repeated,
            term.joined,
            term.count,
            term.chars,
            term.link_chars,
        ]
        return [term.label, list(map(serialize_term, term.parts)), attributes]

    return json.dumps(
        [serialize_term(wrapper), sorted(slot_stats)], separators=(",", ":")
    )


def from_json(text: str) -> tuple[Term, list[list]]:
    def deserialize_term(label: str, parts: list, attributes: list) -> Term:
        return Term(label, [deserialize_term(*part) for part in parts], *attributes)

    wrapper, slot_stats = json.loads(text)
    return deserialize_term(*wrapper), slot_stats


def _build_term(node: Element | Block) -> Term:
    if isinstance(node, Block):
        return Term(
            SLOT, [], chars=len(node.text), link_chars=node.link_chars, blocks=[node]
        )
    return Term(
        node.label, _merge_repeated_parts([_build_term(part) for part in node.parts])
    )


def _merge_repeated_parts(parts: list[Term]) -> list[Term]:
    """Merge each recurring part into its first occurrence, and mark the span between them as a repeated group.

    Containers labelled only by their tag are identified by position, so in a short sequence they are merged only
    when adjacent.
    """
    if len(parts) < 2:
        return parts
    merged, index_by_kind, group_ends = [], {}, {}
    for part in parts:
        index, last_index = index_by_kind.get(kind := part.kind), len(merged) - 1
        if (
            index is None
            or index < last_index < _POSITIONAL_PARTS
            and not isinstance(kind, str)
        ):
            index_by_kind[kind] = len(merged)
            merged.append(part)
        else:
            generalize(merged[index], part).repeated = True
            group_ends[index] = last_index
    max_group_end = 0
    for index, part in enumerate(merged):
        part.joined |= 0 < index <= max_group_end
        max_group_end = max(max_group_end, group_ends.get(index, 0))
    return merged
