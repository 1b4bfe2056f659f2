"""Extract the main text of web pages using per-host wrapper induction.

Spark merges all pages of a host into one wrapper and joins it back to the pages. The wrapper records which text slots
hold long text that varies between pages, and which hold template boilerplate or link lists.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import iter_row_groups, split_text_batches
from clickflow.llm.dataflow import map_to_rows, or_empty, ensure_parallelism, stored
from clickflow.llm.markup import Block, parse_page
from clickflow.llm.wrappers import (
    PROSE_TAGS,
    SLOT,
    Site,
    Term,
    expression,
    from_json,
    generalize,
    page_hash,
    pattern_of,
    text_hash,
    to_json,
    prune_wrapper,
)
from clickflow.operators.joins import look_up

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PARTIAL_WRAPPER_SCHEMA = "host string, first_page long, n_pages long, wrapper string"
_NUM_SALT_BUCKETS = 256

# A slot is treated as template text when it has at least this many distinct pages per distinct value.
_PAGES_PER_TEMPLATE_TEXT = 3

# Keywords in a class, id or role attribute that suggest article content.
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

# Headings that introduce comment sections. The boilerplate pattern also matches ads and related content.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? |user )?comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    rf"{_COMMENTS_HEADING_PATTERN.pattern}|(?:advertisement|sponsored(?: content| links)?|anzeige|publicité|publicidad"
    r"|related(?: articles| posts| stories)?|read next|most read|you m(?:ay|ight) also like|share this):?",
    re.IGNORECASE,
)
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with ``n_pages``, the inferred ``wrapper`` as JSON, and its regular ``expression``.

    All pages are used, without sampling. Each task pre-aggregates its own pages; the partial wrappers are merged by
    salt bucket, leaving at most 256 per host for the final merge. This avoids collecting a large host in one task or
    shuffling HTML by host. A second pass over the pages counts each slot's distinct texts and pages.
    """

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches, "html"):
            sorted_batch = batch.sort_by(
                [("host", "ascending"), ("page_id", "ascending")]
            )
            for (host,), rows in iter_row_groups([sorted_batch], ["host"]):
                yield _merge_wrappers(
                    host,
                    (
                        (row["page_id"], 1, pattern_of(parse_page(row["html"])))
                        for row in rows
                    ),
                )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (host, _), rows in iter_row_groups(batches, ["host", "salt"]):
            yield _merge_wrappers(
                host,
                (
                    (row["first_page"], row["n_pages"], from_json(row["wrapper"])[0])
                    for row in rows
                ),
            )

    def finalize_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (host, n_pages), (row,) in iter_row_groups(batches, ["host", "n_pages"]):
            slot_stats = [list(stats.values()) for stats in row["tallies"] or ()]
            wrapper = Site(from_json(row["wrapper"])[0], slot_stats).wrapper
            yield host, n_pages, to_json(wrapper, slot_stats), expression(wrapper)

    def repartition_with_salt(partials: DataFrame, n_buckets: int) -> DataFrame:
        salted = partials.withColumn(
            "salt", F.pmod(F.xxhash64("first_page"), F.lit(n_buckets))
        )
        return salted.repartition("host", "salt").sortWithinPartitions(
            "host", "salt", "first_page", "wrapper"
        )

    partials = map_to_rows(
        ensure_parallelism(_with_hosts(pages).drop("url")),
        build_partials,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    partials = map_to_rows(
        repartition_with_salt(partials, _NUM_SALT_BUCKETS),
        merge_partials,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    wrappers = stored(
        map_to_rows(
            repartition_with_salt(partials, 1), merge_partials, _PARTIAL_WRAPPER_SCHEMA
        )
    )
    with_stats = wrappers.join(_aggregate_slot_stats(pages, wrappers), "host", "left")
    return map_to_rows(
        with_stats,
        finalize_wrappers,
        "host string, n_pages long, wrapper string, expression string",
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return page_id, url, ``host`` and the article ``text`` for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. The headline is included. ``wrappers`` may come from an earlier crawl; if omitted, they are
    inferred from ``pages``. If a host has no wrapper, extraction falls back to the page's own structure.

    Pages are parsed in full, including malformed markup. Null HTML and pages without an article produce empty text.
    URLs that are null or have no host share the host "". Ties between candidate containers go to the outer or earlier
    one. Duplicate rows and null ids are preserved, and empty input gives empty output. Other columns are ignored.
    """

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for site, rows in _group_by_site(split_text_batches(batches, "html")):
            for row in rows:
                pattern = pattern_of(parse_page(row["html"]))
                yield row["page_id"], row["url"], row["host"], _PageAnalysis(
                    pattern, site or Site(pattern)
                ).main_text()

    joined = _join_wrappers(
        pages, stored(infer_wrappers(pages)) if wrappers is None else wrappers
    )
    return map_to_rows(
        joined, extract_partition, "page_id long, url string, host string, text string"
    )


def _aggregate_slot_stats(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Compute per-host statistics (``tallies``) for slots used by multiple distinct pages, partitioning by value hash."""

    def count_slot_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches, "html"):
            counts = Counter()
            for site, rows in _group_by_site([batch]):
                for row in rows:
                    pattern = pattern_of(parse_page(row["html"]))
                    host = row["host"]
                    page_digest = page_hash(pattern)
                    for slot, path in site.locate(pattern)[1].items():
                        if slot.blocks:
                            counts[host, path, True, page_digest] += 1
                            for text in {block.text for block in slot.blocks}:
                                counts[host, path, False, text_hash(text)] += 1
            yield from ((*key, count) for key, count in counts.items())

    slot_keys = ["host", "path"]
    is_page = F.col("is_page")
    schema = "host string, path long, is_page boolean, value long, uses long"
    value_counts = map_to_rows(
        _join_wrappers(pages, wrappers).drop("url"), count_slot_values, schema
    )
    value_counts = stored(
        value_counts.groupBy(*slot_keys, "is_page", "value").agg(
            F.sum("uses").alias("uses")
        )
    )
    distinct_counts = F.count_if(~is_page).alias("texts"), F.count_if(is_page).alias(
        "pages"
    )
    slots = value_counts.groupBy(*slot_keys).agg(
        *distinct_counts, F.sum(F.when(is_page, F.col("uses"))).alias("uses")
    )
    slots = stored(slots.filter(F.col("pages") > 1))

    # A literal is a text value that appears on every page that populates its slot.
    literals = look_up(
        value_counts.filter(~is_page & (F.col("uses") > 1)),
        slots,
        [*slot_keys, "uses"],
        "value",
    )
    literals = literals.groupBy(*slot_keys).agg(
        F.sort_array(F.collect_list("value")).alias("literals")
    )
    stats = F.struct(
        "path", "texts", "pages", F.coalesce("literals", F.array()).alias("literals")
    )
    return (
        slots.join(literals, slot_keys, "left")
        .groupBy("host")
        .agg(F.collect_list(stats).alias("tallies"))
    )


def _join_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    return look_up(
        ensure_parallelism(_with_hosts(pages)),
        wrappers.select("host", "wrapper"),
        ["host"],
        "page_id",
        "left",
    )


def _group_by_site(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Site | None, Iterator[dict]]]:
    for (_, wrapper), rows in iter_row_groups(
        (batch.sort_by("host") for batch in batches), ["host", "wrapper"]
    ):
        yield wrapper and Site(*from_json(wrapper)), rows


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(or_empty("url")), _HOST_PATTERN, 1).alias("host")
    return pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        host,
        or_empty("html"),
    )


def _merge_wrappers(host: str, wrappers: Iterator[tuple[int, int, Term]]) -> tuple:
    first_page, n_pages, wrapper = next(wrappers)
    for _, other_n_pages, other_wrapper in wrappers:
        wrapper = prune_wrapper(generalize(wrapper, other_wrapper))
        n_pages = n_pages + other_n_pages
    return host, first_page, n_pages, to_json(prune_wrapper(wrapper))


class _PageAnalysis:
    """Extracts a page's main text using the wrapper's statistics for each term in the page's pattern."""

    def __init__(self, pattern: Term, site: Site):
        self.page = pattern
        self.known = site.locate(pattern)[0]
        self.parent = {child: term for term in self.known for child in term.parts}

    def main_text(self) -> str:
        candidates = [self.page]
        for term in candidates:
            candidates += (
                child
                for child in term.parts
                if child.label != SLOT and not self._is_furniture(child)
            )
        body = max(
            (term for term in candidates if term.tag not in PROSE_TAGS),
            key=self._appeal,
        )
        region = self._region(body)
        body_path = set(self._ancestry(body))
        blocks = _drop_comment_sections(
            sorted(self._blocks(region, body_path)), candidates
        )
        if blocks and not any(term.tag == "h1" for term in region.walk()):
            # Start at the headline, even if it and the lead paragraph are outside the body's container.
            headlines = (
                block
                for term in candidates
                if term.tag == "h1"
                for block in self._blocks(term, body_path)
            )
            start = max(
                (block for block in headlines if block < blocks[0]), default=blocks[0]
            )
            blocks[:0] = sorted(
                block
                for block in self._blocks(self.page, body_path)
                if start <= block < blocks[0]
            )
        return "\n".join(block.text for block in blocks)

    def _ancestry(self, term: Term) -> Iterator[Term]:
        while term:
            yield term
            term = self.parent.get(term)

    def _appeal(self, term: Term) -> float:
        """Score a container by its average prose length, boosted when the markup suggests an article."""
        wrapper_term = self.known[term]
        ancestors = list(self._ancestry(term))
        has_keyword = any(map(_has_article_label, ancestors))
        has_headline = any(child.tag == "h1" for child in wrapper_term.parts)
        in_article = any(
            node.tag == "article" and not self._recurs(node) for node in ancestors
        )
        return (_count_prose_chars(wrapper_term) / wrapper_term.count + 1) * (
            1 + has_keyword + 2 * has_headline + 4 * in_article
        )

    def _region(self, body: Term) -> Term:
        """Return the article element enclosing ``body``, falling back to the container of its sections or headline."""
        for term in self._ancestry(body):
            if term.tag == "article":
                return term
        parent = self.parent.get(body, self.page)
        headline_in_parent = any(
            child.tag == "h1" for child in parent.parts
        ) and not any(child.tag == "h1" for child in body.parts)
        return (
            parent
            if parent is not self.page and (self._recurs(body) or headline_in_parent)
            else body
        )

    def _recurs(self, term: Term) -> bool:
        return (
            term in self.parent
            and self.known[term].count > self.known[self.parent[term]].count
        )

    def _is_furniture(self, term: Term) -> bool:
        """Check if a term is marked as boilerplate, exempting containers of the whole article (e.g. a page-wide form)."""
        if not term.label.startswith("!") and not _has_boilerplate_caption(
            term, _SUBHEADINGS
        ):
            return False
        if term.tag not in ("div", "form", "section", "article", "main"):
            return True
        subtree = self.known[term].walk()
        has_landmark = any(node.tag in ("h1", "main") for node in subtree)
        if not has_landmark and not _has_article_label(term):
            return True
        max_content_ratio = 0.5 if has_landmark else 0.9
        page_terms = (
            node
            for child in self.known[self.page].parts
            if child.tag != "title"
            for node in child.walk()
        )
        return sum(map(_count_content_chars, subtree)) <= max_content_ratio * sum(
            map(_count_content_chars, page_terms)
        )

    def _is_record(self, term: Term) -> bool:
        """Check for a repeated multi-field container with no section heading or table, such as a comment or teaser."""
        if term.tag not in ("div", "article") or not self._recurs(term):
            return False
        subtree = self.known[term].walk()
        return sum(node.label == SLOT for node in subtree) > 1 and not any(
            node.tag in ("h2", "table") for node in subtree
        )

    def _blocks(self, term: Term, body_path: set[Term]) -> Iterator[Block]:
        """Yield the content blocks under ``term``.

        ``body_path`` holds the article body and its ancestors. If the body is the page root, only paragraphs are kept.
        """
        has_container = len(body_path) > 1
        for child in term.parts:
            if child.label == SLOT:
                yield from self._slot_blocks(child, term.tag, has_container)
            elif child in body_path:
                yield from self._blocks(child, body_path)
            elif self._is_furniture(child):
                if "header" in child.label:
                    yield from (
                        block
                        for node in child.walk()
                        if node.tag == "h1"
                        for block in self._blocks(node, body_path)
                    )
            elif has_container or _is_paragraph(self.known[child]):
                if not _has_boilerplate_caption(child, [SLOT]) and not any(
                    map(self._is_record, [child, *child.parts])
                ):
                    yield from self._blocks(child, body_path)

    def _slot_blocks(
        self, slot: Term, tag: str, has_container: bool
    ) -> Iterator[Block]:
        """Yield a slot's non-template blocks.

        Link-only blocks are kept in prose, but link lists are kept only if the article has its own container.
        """
        wrapper_slot = self.known[slot]
        n_texts, n_pages, literals = wrapper_slot.tally
        # A heading shared by every page must not exclude article-specific headings in the same slot.
        is_static = _is_template(wrapper_slot) and not (
            tag in _SUBHEADINGS and n_texts > len(literals) > 0
        )
        if (
            is_static
            or 2 * wrapper_slot.link_chars > wrapper_slot.chars
            and tag not in ("h1", "h2")
        ):
            return
        literals = literals if n_pages > _PAGES_PER_TEMPLATE_TEXT else ()
        allow_links = (
            has_container if tag == "li" else tag in PROSE_TAGS or tag in ("td", "th")
        )
        for block in slot.blocks:
            is_excluded_link = not allow_links and 4 * block.link_chars > 3 * len(
                block.text
            )
            if not is_excluded_link and not (
                literals and text_hash(block.text) in literals
            ):
                yield block


def _has_article_label(term: Term) -> bool:
    return not _ARTICLE_KEYWORDS.isdisjoint(term.label.split("."))


def _has_boilerplate_caption(container: Term, tags: Container[str]) -> bool:
    """Check if every occurrence of ``container`` on the page starts with a boilerplate caption in one of ``tags``."""
    if (
        container.tag not in ("div", "section")
        or not container.parts
        or container.parts[0].tag not in tags
    ):
        return False
    blocks = sorted(
        block for slot in container.parts[0].walk() for block in slot.blocks
    )
    captions = [
        block for block in blocks if _BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text)
    ]
    return len(captions) >= container.count and captions[0] == blocks[0]


def _drop_comment_sections(blocks: list[Block], terms: list[Term]) -> list[Block]:
    """Drop comments that follow the article in its container, from their heading to the next of equal or higher rank."""
    tag_by_block = {
        block: term.tag
        for term in terms
        for slot in term.parts
        for block in slot.blocks
    }
    candidates = set(blocks)
    content_blocks = []
    seen_paragraph = False
    comments_tag = None
    for block in sorted(candidates.union(tag_by_block)):
        tag = tag_by_block.get(block)
        if seen_paragraph and tag in _SUBHEADINGS and tag <= (comments_tag or tag):
            comments_tag = (
                tag
                if not block.link_chars
                and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
                else None
            )
        if block in candidates and not comments_tag:
            content_blocks.append(block)
            seen_paragraph |= tag == "p"
    return content_blocks


def _is_template(slot: Term) -> bool:
    return slot.tally.texts * _PAGES_PER_TEMPLATE_TEXT <= slot.tally.pages


def _count_content_chars(term: Term) -> int:
    """Count the characters in a slot, excluding links and template text."""
    n_texts, n_pages, literals = term.tally
    is_static = (
        _is_template(term)
        or n_pages > _PAGES_PER_TEMPLATE_TEXT
        and n_texts <= len(literals)
    )
    return 0 if is_static else term.chars - term.link_chars


def _is_paragraph(term: Term) -> bool:
    """Check if a term is a prose element or a repeated text-only container, and not marked as boilerplate."""
    is_text_container = term.repeated and [child.label for child in term.parts] == [
        SLOT
    ]
    return not term.label.startswith("!") and (
        term.tag in PROSE_TAGS or is_text_container
    )


def _count_prose_chars(term: Term) -> int:
    """Count the content characters in a term's own paragraphs and lists."""
    return _count_content_chars(term) + sum(
        map(_count_prose_chars, filter(_is_paragraph, term.parts))
    )
