"""Tests for wrapper inference and article extraction on synthetic sites."""

import re
from functools import reduce
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm.html_extraction import extract_main_text, infer_wrappers
from clickflow.llm.markup import Block, parse_page
from clickflow.llm.wrappers import expression, generalize, pattern_of
from clickflow.sources.tables import create_local_df
from tests.llm.support import prose, with_conflicting_columns
from tests.support import collect_sorted_rows

COOKIE_NOTICE = (
    "We use cookies and similar things on this site to remember who you are. " * 6
)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>{title}<p>By {name}</p></header>"
    "{body}<aside>{teaser}</aside><footer>{name}</footer></article><section id=comments>{articles}</section></main>"
    "<form><label>Mail</label><button>Go</button></form><footer>{notice}</footer>",
    "named": "<div class='page has-sidebar'><div class=cookie-bar>{notice}</div><div id=post-{no} class=entry>{title}"
    "{body}<div class=share>Share {name}</div></div><div class=sidebar><p>{teaser}</p></div></div>",
    "obscure": "<div class=q1>{menu}</div><div class=zx><p>{notice}</p></div><div class=kk>{title}{body}"
    "<p>Subscribe for more!</p></div><div class=vv><p>{teaser}</p></div><div class=ww>{records}</div>",
    "bare": "<div>{menu}</div>{banner}<div>{title}{body}</div><div><h3>More</h3>{menu}</div><div>{notice}</div>",
    "table": "<table><tr><td>{menu}<td>{title}{body}<tr><td>{notice}</table>",
    "framed": "<form id=all><div class=top>{menu}</div><div class=a>{title}</div>"
    "<div class=b>{body}{records}</div></form>",
    "sections": "<div>{menu}</div><div class=x>{title}{sections}</div><div class=y>{records}</div><p>{notice}</p>",
    "flat": "{menu}{title}{body}<div class=z>{teaser}</div><p>{notice}</p>",
    "split": "<div class=m>{menu}</div><div class=c><div class=h>{title}</div><div class=p1>{opening}</div>"
    "<div class=zz><a href=/buy>{teaser}</a></div><div class=rest>{remainder}</div></div><div class=f>{notice}</div>",
    "boxes": "<div class=m>{menu}</div><div class=c>{title}{boxes}</div><div class=r><h3>Readers</h3>{remarks}</div>",
    "numbered": "<div class=c1>{menu}</div><div class='c2 post-{no}'>{title}{body}</div><div class=c3><p>{teaser}",
    "grid": "<div class=row><div class=col-md-8>{title}{body}</div><div class=col-md-4><p>{teaser}</p></div></div>",
    "generated": "<div class=e1f7>{menu}</div><div class=b9c2>{title}<div class='c3ad91 kAdQ'>{body}</div></div>",
    "camel": "<div class=topNav>{menu}</div><div class=mainText>{title}{opening}<div class=adSlot>{teaser}</div>"
    "{remainder}<div class=shareBar>{name}</div><div id=userComments>{remarks}</div></div>",
    "states": "<article class='post comments-open'>{title}<div class='entry-content ad-free'>{body}</div></article>",
    "wrapped": "<div class=content-sidebar-wrap><div class=t><h2>{headline}</h2>{body}</div><aside>{teaser}</aside>",
    "attributes": "<article>{title}{opening}<div aria-hidden=true>{name}</div><ins class=adsbygoogle>{name}</ins>"
    "<div aria-label=Advertisement>{teaser}</div><div data-ad-slot=3>{teaser}</div>{remainder}</article>",
    "captioned": "<article>{title}{opening}<div class=j><span>Advertisement</span><p>{teaser}</p></div>{remainder}"
    "<div class=k><h2>Read next</h2><p>{teaser}</p></div><section><h3>Comments</h3>{remarks}</section></article>",
    "listed": "<main>{title}{body}<h2>Comments</h2><ol><li><b>{name}</b><p>{teaser}</p></ol></main>",
    "thread": "<div>{menu}</div><div>{title}{body}<h3>{no} comments</h3>{remarks}</div>",
}


def page(layout, page_id):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = Random(f"{layout}{page_id}")

    def random_words(count):
        return prose(rng.random(), count)

    texts = [random_words(rng.randrange(8, 60)) for _ in range(rng.randrange(2, 9))]
    tags = ["<p>{}</p>"] * 5 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
        "<p><em>{}</em>",
    ]
    blocks = [
        (rng.choice(tags) if i else tags[0]).format(text)
        for i, text in enumerate(texts)
    ]
    comments = [random_words(rng.randrange(5, 50)) for _ in range(rng.randrange(12))]
    title = random_words(5)
    parts = {
        "headline": title,
        "title": f"<h1>{title}</h1>",
        "body": "".join(blocks),
        "opening": blocks[0],
        "remainder": "".join(blocks[1:]),
        "sections": "".join(f"<section>{block}</section>" for block in blocks),
        "boxes": "".join(f"<div class=t>{text}</div>" for text in texts),
        "menu": "<ul>"
        + "".join(
            f"<li><a href='/{word}'>{word}</a>" for word in random_words(5).split()
        )
        + "</ul>",
        "banner": rng.choice(["", f"<div><b>{random_words(4)}</b></div>"]),
        "articles": "".join(
            f"<article><p>{comment}</p></article>" for comment in comments
        ),
        "records": "".join(
            f"<div class=u><div class=n>{random_words(1)}</div><p>{comment}</p></div>"
            for comment in comments
        ),
        "remarks": "".join(f"<p>{comment}</p>" for comment in comments),
    }
    html = LAYOUTS[layout].format(
        no=page_id,
        name=random_words(2),
        teaser=random_words(25),
        notice=COOKIE_NOTICE,
        **parts,
    )
    return (
        f"<!doctype html><html><head><title>{title}</title></head><body>{html}",
        "\n".join([title, *texts]),
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def extracted(at_scale):
    rows = [
        (page_id, f"https://{layout}.example/{page_id}", page(layout, page_id)[0])
        for layout in LAYOUTS
        for page_id in range(40)
    ]
    articles_df = extract_main_text(pages(at_scale(), rows).repartition(5))
    return {(row.host, row.page_id): row.text for row in articles_df.collect()}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(extracted, layout):
    for page_id in range(40):
        assert extracted[f"{layout}.example", page_id] == page(layout, page_id)[1]


def make_article(page_id, trailing_html):
    """Return the HTML of an article ending in ``trailing_html``, and its text without that suffix."""
    return (
        f"<article><h1>Story {page_id}</h1><p>{prose(page_id, 30)}</p>{trailing_html}</article>",
        f"Story {page_id}\n{prose(page_id, 30)}",
    )


def test_removes_rotating_notices_only_with_at_least_three_pages_per_variant(spark):
    rows, expected = [], {}
    for n_variants in (20, 200, 201):
        for page_id in range(600):
            html, text = make_article(
                page_id, f"<div class=k>Offer {page_id % n_variants}</div>"
            )
            rows.append((page_id, f"//host{n_variants}", html))
            expected[f"host{n_variants}", page_id] = (
                text if n_variants <= 200 else f"{text}\nOffer {page_id % n_variants}"
            )
    articles = extract_main_text(pages(spark, rows).repartition(5)).collect()
    assert sum(row.text == expected[row.host, row.page_id] for row in articles) == len(
        rows
    )


def test_removes_boilerplate_on_host_with_many_distinct_blocks(spark):
    def make_boilerplate(section):
        return "".join(
            f"<div class=s{section}x{i}>Note {i} of section {section}</div>"
            for i in range(30)
        )

    rows = [
        (page_id, "//host", make_article(page_id, make_boilerplate(page_id % 50))[0])
        for page_id in range(200)
    ]
    articles = extract_main_text(pages(spark, rows)).collect()
    assert sum(row.text == make_article(row.page_id, "")[1] for row in articles) == len(
        rows
    )


def test_mismatches_become_slots_optional_parts_and_repeated_groups(spark):
    htmls = [
        "<nav>Home</nav><h1>A</h1><p>1<p>2",
        "<nav>Home</nav><h1>B</h1><figure>x</figure><p>3",
    ]
    htmls = [
        f"{html}<dl><dt>a<dd>b<dt>c<dd>{page_id}</dl>"
        for page_id, html in enumerate(htmls)
    ]
    wrappers_df = infer_wrappers(
        pages(
            spark,
            [
                (page_id, "HTTP://u@A.example:80/", html)
                for page_id, html in enumerate(htmls)
            ],
        )
    )
    prefix = "<nav>#const</nav><h1>#text</h1>(<figure>#text</figure>)?(<p>#text</p>)+"
    expected = f"<page>{prefix}<dl>((<dt>#const</dt>)?(<dd>#text</dd>)?)+</dl></page>"
    assert collect_sorted_rows(wrappers_df, "host", "n_pages", "expression") == [
        ("a.example", 2, expected)
    ]


def token_stream(node):
    if isinstance(node, Block):
        return "#text"
    label = node.label.lstrip("!")
    return (
        f"<{label}>{''.join(map(token_stream, node.parts))}</{label.partition('.')[0]}>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_inferred_wrapper_matches_all_source_pages(layout):
    trees = [parse_page(page(layout, page_id)[0]) for page_id in range(30)]
    partial_patterns = (
        reduce(generalize, map(pattern_of, trees[start::2])) for start in (0, 1)
    )
    wrapper = re.compile(
        expression(generalize(*partial_patterns)).replace("#const", "#text")
    )
    assert all(wrapper.fullmatch(token_stream(tree)) for tree in trees)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <b> </b> <br> <td> </table> <!--x--> word".split()
        )
    )
)
def test_preserves_text_in_malformed_html(tokens):
    blocks = [
        block
        for term in pattern_of(parse_page(" ".join(tokens))).walk()
        for block in term.blocks
    ]
    assert " ".join(block.text for block in blocks).split() == [
        token for token in tokens if token == "word"
    ]


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(seed, 50) for seed in range(5000)]
    cases = {
        None: "",
        "<nav>Menu</nav><footer>Only furniture</footer>": "",
        "plain 1 < 2": "plain 1 < 2",
        f"&#{'9' * 5000};": "\ufffd",
        "<p title='a>b'> a&amp;lt;\n&nbsp;b<i>c</i>&#x1F600;<br>d<span hidden>e</span><script>'</p>'": "a&lt; bc😀\nd",
        "<div>" * 3000 + "deep": "deep",
        "<article><h1>a</h1><h4>2 comments</h4><p>b<p>Comments<p>c": "a\n2 comments\nb\nComments\nc",
        "<article><h1>a</h1><p>b<aside><h3>Comments</h3></aside><p>c<h2>Comments</h2><p>x<h2>d</h2>": "a\nb\nc\nd",
        "<article>"
        + "".join(f"<p>{text}" for text in paragraphs)
        + "<a href='": "\n".join(paragraphs),
    }
    rows = [
        (page_id, f"//host{page_id}", html) for page_id, html in enumerate(cases)
    ] + [(None, None, "<p>copy</p>")] * 9
    expected = [*enumerate(cases.values()), *[(None, "copy")] * 9]
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )
