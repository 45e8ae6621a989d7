"""Tests for main text extraction from synthetic web pages."""

import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm.articles import ArticleExtractor
from reelfit.llm.markup import parse, extract_text
from reelfit.llm.site_templates import count_subtrees, extract_main_text, subtree_hashes
from reelfit.session import BROADCAST_BYTES_KEY, temporary_settings
from tests.llm.corpora import generate_words, with_conflicting_columns
from tests.llm.sites import SyntheticSite
from tests.support import to_multiset, make_df, get_query_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAGS = "p div a li ul td tr h1 h2 b br table article main header section form".split()


def generate_sentences(seed, n):
    rng = random.Random(seed)
    return [" ".join(generate_words(rng, 25)) for _ in range(n)]


def extract_texts(spark, pages, **options):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA), **options).select(
        "page_id", "text"
    )
    return [text for _, text in sorted(result_df.collect())]


def make_unmarked_page(blocks):
    """Build a page whose first and last blocks are boilerplate with no identifying tag or class."""
    title, *body = blocks
    paragraphs = "".join(f"<p>{text}</p>" for text in body)
    return (
        f"<div><div class=x1>Welcome to <b>our</b> site</div><h1>{title}</h1>{paragraphs}"
        "<p>All our stories are free to read.</p></div>"
    )


def test_removes_host_boilerplate_and_keeps_shared_article_text(spark, at_any_size):
    articles = [generate_sentences(seed, 3) for seed in range(12)]
    for blocks in articles[:4]:
        blocks.append("A much quoted paragraph.")
    articles += [articles[-1]] * 30
    pages = [
        (f"https://One.example/{i}", make_unmarked_page(article))
        for i, article in enumerate(articles)
    ]
    *site_texts, standalone_text = extract_texts(
        spark, [*pages, ("http://two.example", pages[0][1])]
    )
    assert site_texts == ["\n".join(blocks) for blocks in articles]
    assert standalone_text == "\n".join(
        [*articles[0], "All our stories are free to read."]
    )


def test_markup_rules_remove_page_specific_boilerplate(spark):
    title, first, second, noise = generate_sentences(1, 4)
    article = f"<h1>{title}</h1><p>{first}<div class='ad-slot'>{noise}</div><p>{second}"
    boilerplate = (
        f"<header>{noise}</header><nav>{noise}</nav><div id=cookieNotice>{noise}</div>"
        f"<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul><aside>{noise}</aside>"
        f"<form>{noise}</form><script>document.write('<p>{noise}</p>')</script><!-- {noise} -->"
        f"<section class=comments><article>{noise * 5}</article></section><footer>{noise}</footer>"
    )
    wrappers = [
        "<article>{}</article>",
        "<main>{}</main>",
        "<div class=has-sidebar>{}</div>",
        "{}",
    ]
    pages = [
        (None, boilerplate + wrapper.format(article) + boilerplate)
        for wrapper in wrappers
    ]
    assert extract_texts(spark, pages) == [f"{title}\n{first}\n{second}"] * len(
        wrappers
    )


def test_extracts_articles_without_class_or_id_hints(spark):
    layouts = [
        "<div>{menu}</div><div><div><h1>{title}</h1>{text}</div><div>{comments}</div></div>",
        "<div><div><h1><a href=/>{title}</a></h1></div><div>{text}</div>{comments}</div>",
        "<div>{advert}</div><h1>{title}</h1>{text}<div>{comments}</div>",
        "<div><h1>{title}</h1><div><a href=/>{advert}</a></div>{text}</div>{menu}",
        "<title>{title} - Site</title><h1>Site</h1><div><h2>{title}</h2>{text}</div>{comments}",
        "<table><tr><td>{menu}<td><h2>{title}</h2>{text}<td>{advert}</table>",
        "<div><h1>{title}</h1>{lines}</div><div>{advert}</div>",
        "<main><h1>{title}</h1>{sections}</main><article><p>{advert}</article>",
        "<article><h1>{title}</h1>{text}<article><p>{advert}</article></article>",
        "<form><div><h1>{title}</h1>{text}</div><div>{advert}</div></form>",
    ]
    title, advert, *blocks = generate_sentences(3, 5)
    parts = {
        "title": title,
        "advert": advert,
        "menu": "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>",
        "comments": "<h3>Replies</h3>"
        + f"<div class=k><b>Name</b><p>{advert}</div>" * 6,
        "text": "".join(f"<p>{block}</p>" for block in blocks),
        "lines": "<br><br>".join(blocks),
        "sections": "".join(f"<section><p>{block}</section>" for block in blocks),
    }
    texts = extract_texts(spark, [(None, layout.format(**parts)) for layout in layouts])
    assert texts == ["\n".join([title, *blocks])] * len(layouts)


ARTICLE_TEMPLATES = [
    "<main><h1>{0}</h1><div><p>{1}</div><div><p>{2}<p>{3}</div></main>",
    "<main><h1>{0}</h1><div class=lead><p>{1}<p>{2}</div><div class=more><p>{3}</div></main>",
    "<main><div><h1>{0}</h1><p>{1}</div><div><p>{2}<p>{3}</div></main>",
    "<article><h1>{0}</h1><p>{1}<section id=related-work><p>{2}</section><p>{3}</article>",
    "<article><h1>{0}</h1><p>{1}<p>{2}<section id=social-life><p>{3}</section></article>",
    "<h1>{0}</h1><article class='post comments-open'><p>{1}<p>{2}<p>{3}</article>",
    "<div><h1>{0}</h1><p>{1}<h1>{2}</h1><p>{3}</div>",
    "<h1>{0}</h1><p>{1}<h1>{2}</h1><p>{3}</p>",
    "<div><h1>{0}</h1><p>{1}</div><div><h1>{2}</h1><p>{3}</div>",
    "<form><h2>{0}</h2><p>{1}<p>{2}<p>{3}</form>",
    "<form><h2>{0}</h2><div><p>{1}<p>{2}<p>{3}</div></form>",
    "<div><h1>{0}</h1><p>{1}<pre><span class=hljs-comment>{2}</span></pre><p>{3}</div>",
    "<div><h1>{0}</h1><div>{1}</div><div>{2}</div><div>{3}</div></div>",
    "<div><h1>{0}</h1><p>{1}<ul><li>{2}</ul><div class=note>{3}</div></div>",
    "<header><h1>{0}</h1><p>{1}</p></header><article><p>{2}<p>{3}</article>",
    "<div class=post><header><h1>{0}</h1></header><div><p>{1}<p>{2}<p>{3}</div></div>",
    "<section><h1>{0}</h1><p>{1}</section><section><header><h2>{2}</h2></header><p>{3}</section>",
    "<main><h1>{0}</h1><article><p>{1}</article><article><p>{2}<p>{3}</article></main>",
    "<article><h1>{0}</h1><article class=body><p>{1}<p>{2}<p>{3}</article></article>",
    "<article><h1>{0}</h1><div class='widget text'><p>{1}<p>{2}<p>{3}</div></article>",
    "<h1>{0}</h1><div class=a><p>{1}</div><div class=b><p>{2}</div><div class=c><p>{3}</div>",
    "<div class=hero><h1>{0}</h1><p>{1}</div><div class=text><p>{2}<p>{3}</div>",
    "<main><p>{0}<h1>{1}</h1><div><p>{2}</div><div class=note>{3}</div></main>",
    "<div><h2>{0}</h2><div><p>{1}</div><div><p>{2}</div><div><p>{3}</div></div>",
    "<div class=title>{0}</div><div class=text><p>{1}<p>{2}<p>{3}</div>",
    "<table><tr><td><h1>{0}</h1><tr><td><p>{1}<tr><td><p>{2}<tr><td>{3}</table>",
    "<h1>{0}</h1><div class=content-sidebar-wrap><p>{1}<p>{2}<p>{3}</div>",
    "<h1>{0}</h1><div class='content sidebar-right'><p>{1}<p>{2}<p>{3}</div>",
    "<h1>{0}</h1><form><div><p>{1}<p>{2}<p>{3}</div></form>",
    "<div class=sidebar-left><main><p>{0}<p>{1}<p>{2}<p>{3}</main></div>",
    "<article><h1>{0}</h1><p>{1}<div class=ads-enabled><p>{2}<p>{3}</div></article>",
    "<article><h1>{0}</h1><p>{1}<section id=ad-hoc-networks><h2>{2}</h2><p>{3}</section></article>",
    "<article><h1>{0}</h1><p>{1}<blockquote><p>{2}<footer>{3}</footer></blockquote></article>",
]


def menu(rng):
    links = (
        f"<li><a href=/{word}>{word}</a>"
        for word in generate_words(rng, rng.randint(3, 7))
    )
    return f"<div><ul>{''.join(links)}</ul></div>"


@pytest.mark.parametrize("markup_rules", [True, False])
def test_extracts_full_articles_across_site_layouts(spark, markup_rules):
    rng, pages, expected = random.Random(4), [], []
    for site, layout in enumerate(ARTICLE_TEMPLATES):
        for _ in range(12):
            blocks = [" ".join(generate_words(rng, n)) for n in (4, 40, 20, 30)]
            html = f"{menu(rng)}{layout.format(*blocks)}<div class=z>Printed by site {site}</div>"
            pages.append((f"http://site{site}.example/", html))
            expected.append("\n".join(blocks))
    assert extract_texts(spark, pages, markup_rules=markup_rules) == expected


@pytest.mark.parametrize("layout", ARTICLE_TEMPLATES)
def test_extracts_full_article_from_standalone_page(layout):
    blocks = ["Short title", *generate_sentences(5, 3)]
    assert [
        line.text for line in ArticleExtractor(layout.format(*blocks)).article()
    ] == blocks


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post newsletter'>{head}{text}</article><div class=comments>{noise}</div>",
        "<div class=content-sidebar-wrap><article>{head}{text}</article></div><nav>{noise}</nav>",
        "{head}<div class=content-sidebar-wrap><div class=sidebar>{noise}</div>{text}</div>",
        "<form>{head}{text}</form><footer>{noise}</footer>",
        "{head}{text}<form>{noise}</form>",
        "{head}{text}<div class='post sponsored'>{noise}</div>",
        "{head}<div class=sidebar-content>{noise}</div>{text}",
        "{head}<div class=post-comments-wrap>{noise}</div>{text}",
        "{head}{text}<section id=newsletter-signup><h2>Join us</h2>{noise}</section>",
    ],
)
def test_resolves_ambiguous_markup_by_location_of_text_after_headline(layout):
    title, noise, *blocks = generate_sentences(8, 5)
    text = "".join(f"<p>{block}</p>" for block in blocks)
    html = layout.format(
        head=f"<h1>{title}</h1>", text=text, noise=f"<p>{noise}</p>" * 9
    )
    assert [line.text for line in ArticleExtractor(html).article()] == [title, *blocks]


@pytest.mark.parametrize(("n_inside", "n_kept"), [(1, 6), (4, 4), (5, 5)])
def test_keeps_trailing_paragraphs_when_longer_than_article_element(n_inside, n_kept):
    blocks = generate_sentences(9, 6)
    paragraphs = [f"<p>{block}</p>" for block in blocks]
    paragraphs.insert(n_inside, "</article>")
    extractor = ArticleExtractor(
        f"<main><article><h1>Title</h1>{''.join(paragraphs)}</main>"
    )
    assert [line.text for line in extractor.article()] == ["Title", *blocks[:n_kept]]


def test_large_host_avoids_shuffle_when_templates_exceed_broadcast_threshold(spark):
    hosts = ["large"] * 300 + [f"small{i}" for i in range(40)] * 3
    articles = [generate_sentences(seed, 3) for seed in range(len(hosts))]
    rows = [
        (i, f"http://{host}.example", make_unmarked_page(articles[i]))
        for i, host in enumerate(hosts)
    ]
    pages_df = make_df(spark, [*rows, (-1, None, "<p>plain")], PAGES_SCHEMA)
    with temporary_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        result_df = extract_main_text(
            with_conflicting_columns(pages_df, "host host_pages template")
        )
        assert re.search(r"BroadcastHashJoin[^\n]*LeftAnti", get_query_plan(result_df))
        texts = dict(result_df.select("page_id", "text").collect())
    assert texts == {-1: "plain"} | dict(enumerate(map("\n".join, articles)))


@pytest.mark.parametrize(
    ("marks", "n_pages"),
    [("tags", 1), ("classes", 1), ("classes", 20), ("nothing", 20)],
)
def test_removes_common_boilerplate_by_markup_or_frequency(spark, marks, n_pages):
    sites = {
        f"http://{seed}.example": SyntheticSite(seed, marks)
        for seed in range(600 // n_pages)
    }
    pages = [(url, *site.page()) for url, site in sites.items() for _ in range(n_pages)]
    assert extract_texts(spark, [page[:2] for page in pages]) == [
        text for *_, text in pages
    ]


def make_dynamic_boilerplate_page(rng, blocks, comments):
    """Build a page with randomized boilerplate text and uninformative class names."""
    title, *body = blocks
    advert, footer = (" ".join(generate_words(rng, 12)) for _ in range(2))
    comments_html = "".join(
        f"<div class=k><b>{generate_words(rng, 1)[0]}</b><p>{x}</div>" for x in comments
    )
    return (
        f"{menu(rng)}<div class=a{rng.randrange(99)}>{advert}</div><div><h1>{title}</h1>"
        f"<div>{''.join(f'<p>{text}' for text in body)}</div><div class=c>{comments_html}</div></div>"
        f"<div class=f>{footer}</div>"
    )


@pytest.mark.parametrize("markup_rules", [True, False])
def test_site_template_removes_comment_misclassified_as_article(spark, markup_rules):
    rng = random.Random(6)
    articles = [
        ["Brief", "A few words."],
        *(generate_sentences(seed, 4) for seed in range(9)),
    ]
    comments = [
        [" ".join(generate_sentences(20, 9))],
        *(generate_sentences(30 + n, 2 + n % 3) for n in range(9)),
    ]
    htmls = [
        make_dynamic_boilerplate_page(rng, *page)
        for page in zip(articles, comments, strict=True)
    ]
    pages = [
        *(("http://a.example", html) for html in htmls),
        ("http://b.example", htmls[0]),
    ]
    *site_texts, standalone_text = extract_texts(
        spark, pages, markup_rules=markup_rules
    )
    assert site_texts == ["\n".join(blocks) for blocks in articles]
    assert comments[0][0] in standalone_text


def test_keeps_headings_and_table_cells_shared_by_all_site_articles(spark):
    layout = "<div><h1>{}</h1><p>{}<h2>{}</h2><table><tr><th>{}<tr><td>{}</table></div>"
    articles = [
        [*generate_sentences(n, 2), "Ingredients", "Amount", f"{n} grams"]
        for n in range(6)
    ]
    pages = [("http://a.example", layout.format(*blocks)) for blocks in articles]
    assert extract_texts(spark, pages) == ["\n".join(blocks) for blocks in articles]


def test_subtree_counts_match_python_reference(spark, at_any_size):
    def to_tuple(block):
        return block.tag, block.text, tuple(map(to_tuple, block.inner))

    rng, rows, counts_by_key, counts_by_hash, hash_by_key = (
        random.Random(7),
        [],
        Counter(),
        Counter(),
        {},
    )
    for page_id in range(40):
        host = rng.choice(["a.example", "a.example", "b.example"])
        notices = "".join(f"<div><p>Notice {rng.randrange(4)}</div>" for _ in range(2))
        html = notices + make_dynamic_boilerplate_page(
            rng, generate_sentences(page_id, 3), generate_sentences(-page_id - 1, 2)
        )
        rows += [
            (page_id, f"http://{host}/{copy}", html) for copy in range(1 + page_id % 2)
        ]
        blocks, hashes = (
            ArticleExtractor(html).blocks[1:],
            subtree_hashes(ArticleExtractor(html))[1:],
        )
        subtree_keys = [
            (tuple(node.tag for node in block.lineage()), to_tuple(block))
            for block in blocks
        ]
        hash_by_key |= {
            key: content_hash
            for key, (content_hash, _) in zip(subtree_keys, hashes, strict=True)
        }
        counts_by_key.update({(host, key) for key in subtree_keys})
        containers = {
            (host, structure_hash)
            for (tag_path, _), (_, structure_hash) in zip(
                subtree_keys, hashes, strict=True
            )
            if tag_path in [("div", "body"), ("div", "div", "body")]
        }
        counts_by_hash.update({(host, None), *containers})
    expected = counts_by_hash | Counter(
        {(x, hash_by_key[key]): n for (x, key), n in counts_by_key.items()}
    )
    counts = count_subtrees(make_df(spark, rows, PAGES_SCHEMA)).collect()
    assert {(row.host, row.subtree): row.n_pages for row in counts} == expected
    assert len(set(hash_by_key.values())) == len(hash_by_key)


@pytest.mark.parametrize(
    "piece", ["<b>word<p>text</p>", "<div><p>text", "<h2>title</h2>"]
)
def test_unclosed_and_repeated_tags_take_linear_time(piece):
    def time_extraction(n):
        start = time.process_time()
        ArticleExtractor(
            f"<h1>Title</h1><p>{'Lead. ' * 9}</p>{piece * n}<nav>menu</nav>"
        ).article()
        return time.process_time() - start

    assert min(time_extraction(16_000) for _ in range(2)) < 30 * time_extraction(2000)


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    blocks = generate_sentences(2, 5000)
    pages = ["".join(f"<p>{text}" for text in blocks), "<div>" * 20_000 + blocks[0]]
    texts = extract_texts(spark, [("http://a.example", html) for html in pages])
    assert texts == ["\n".join(blocks), blocks[0]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, None),
        (2, "no address", ""),
        (3, "http://a.example", "<nav>menu</nav>"),
    ]
    rows += [(None, "http://a.example", "<p>plain")] * 4
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "text host _host Template article"
    )
    result_df = extract_main_text(pages_df)
    expected = {(1, ""): 1, (2, ""): 1, (3, ""): 1, (None, "plain"): 4}
    assert to_multiset(result_df, "page_id", "text") == expected
    assert (
        result_df.select("host", "_host", "Template", "article").first()
        == ({"kept": True},) * 4
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a \n\t b </p><p>c<b>d</b> e", "a b\ncd e"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F3AC; &copy &unknown;",
            "<p> &amp; é🎬 © &unknown;",
        ),
        ("<p title='a > b'>1 < 2<br>x", "1 < 2\nx"),
        ("<STYLE>p{}</STYLE><title>t</title><script>'</p>'</script>a<!-- <p>b", "a"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("</div><svg><text>drawn</text></svg><svg/>a&#" + "9" * 5000 + ";", "a�"),
    ],
)
def test_extracts_visible_text(html, text):
    assert extract_text(parse(html)[0]) == text


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(TAGS), max_size=30), st.randoms())
def test_preserves_text_for_any_tag_order(tags, rng):
    html = "".join(f"<{rng.choice(['', '/'])}{tag}> {i} " for i, tag in enumerate(tags))
    assert extract_text(parse(html)[0]).split() == [str(i) for i in range(len(tags))]
    extractor = ArticleExtractor(html)
    assert "\n".join(line.text for line in extractor.lines()) == extract_text(
        parse(html)[0]
    )
    assert set(extractor.article()) <= set(extractor.lines())
