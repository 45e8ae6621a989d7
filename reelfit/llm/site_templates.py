"""Extract the main text of web pages by removing boilerplate that repeats across their site.

Every element subtree gets two hashes, both of which include its DOM path (following Bar-Yossef and
Rajagopalan, WWW 2002). The *content* hash matches static blocks such as a footer across pages. The
*structure* hash ignores text, so it also matches rotating menus, ads and reader comments. Spark
counts how many of a host's pages contain each hash. The recurring hashes form the host's template,
and the matching subtrees are removed.

The article container recurs too. To protect it, each page votes on which of its subtrees appear to
hold its own prose, and a hash is exempt if at least half of the pages containing it vote for it. A
misclassified page, such as one with a comment longer than its article, is outvoted by the rest of
the site.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelfit.llm.articles import ArticleExtractor
from reelfit.llm.corpus import unique_column_name
from reelfit.llm.markup import HEADING_TAGS
from reelfit.llm.outline import PROSE_TAGS, Block
from reelfit.llm.workspace import Workspace
from reelfit.operators.lookup import Lookup

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)

_PAGE_HASHES_SCHEMA = (
    "host string, article long, spared array<long>, others array<long>"
)
_EXTRACTED_FIELDS = {"text": "string", "template_chars": "long", "markup_chars": "long"}

# Within an article, these elements are kept or removed together with their list or table.
_LIST_TABLE_PART_TAGS = frozenset("caption dd dt li tbody td tfoot th thead tr".split())

# Tables and their cells are excluded because they are also used for page layout.
_NON_TABLE_PROSE_TAGS = PROSE_TAGS - {"table", "td", "tr"}


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.1,
    sitewide_share: float = 0.7,
    markup_rules: bool = True,
) -> DataFrame:
    """Add or replace `text` in `pages` (url, html) with the article text, one block per line.

    A subtree is part of the template if it occurs on at least `min_pages` and `min_share` of its
    host's pages and is not exempt as prose. Prose is also removed if the same text occurs on at
    least `sitewide_share` of the pages, but an article is never removed entirely. `template_chars`
    is the amount of text removed as template.

    Frequency counts cannot detect boilerplate in rare blocks, on hosts with few pages, or on pages
    whose url is null or has no host. With `markup_rules`, the remaining text is filtered using the
    page's own markup, which removes a further `markup_chars`. Without it, tag and class names are
    never used to flag boilerplate.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Every row gets a text, including duplicates; it is empty if html is null or contains no article.
    There is no limit on page length or nesting depth. Other columns are preserved, and empty input
    produces empty output.
    """
    with Workspace(pages.sparkSession) as workspace:
        counts_df = workspace.stage(
            count_subtrees(pages, markup_rules).filter(f"n_pages >= {min_pages}")
        )
        templates = _build_site_templates(counts_df, min_share, sitewide_share)
    host_col = unique_column_name(pages, "host")
    temp_col = unique_column_name(pages, "template")
    joined_df = templates.rename(host=host_col, template=temp_col).join(
        pages.withColumn(host_col, _host())
    )

    def extract(htmls: pa.Array, template_hashes: pa.Array) -> pa.Array:
        return _extract_main_texts(htmls, template_hashes, markup_rules)

    schema = ", ".join(map(" ".join, _EXTRACTED_FIELDS.items()))
    extracted = F.arrow_udf(extract, schema).asNondeterministic()(
        _html_as_utf8(), temp_col
    )
    columns = {name: F.col(temp_col)[name] for name in _EXTRACTED_FIELDS}
    return (
        joined_df.withColumn(temp_col, extracted)
        .withColumns(columns)
        .drop(host_col, temp_col)
    )


def count_subtrees(pages: DataFrame, markup_rules: bool = True) -> DataFrame:
    """Per `host` and `subtree` hash, count the pages that contain it and that mark it as prose.

    Pages are deduplicated by title and article, so an article served under many URLs counts once.
    Structure hashes are counted for containers inside, around and next to an article. Every page
    also emits a null subtree, whose `n_pages` is therefore the host's page count.
    """
    html_df = pages.select(_host().alias("host"), _html_as_utf8().alias("html")).dropna(
        subset="host"
    )
    hashed_df = html_df.mapInArrow(
        partial(_hash_pages, markup_rules=markup_rules), _PAGE_HASHES_SCHEMA
    )
    deduped_df = hashed_df.groupBy("host", "article").agg(
        F.expr("min((spared, others)) AS own")
    )
    occurrences_df = deduped_df.selectExpr(
        "host",
        "size(own.spared) AS n_spared",
        "posexplode(array_append(own.spared || own.others, NULL)) AS (place, subtree)",
    )
    aggregates = F.count("*").alias("n_pages"), F.expr(
        "count_if(place < n_spared) AS n_spared"
    )
    return occurrences_df.groupBy("host", "subtree").agg(*aggregates)


def subtree_hashes(page: ArticleExtractor) -> list[tuple[int, int]]:
    """Return a content hash (always even) and a structure hash (always odd) for each block."""
    path_hashes = [0] * len(page.blocks)
    relative_positions = [0] * len(page.blocks)
    for parent in page.blocks:
        prose_starts = [x.start for x in parent.inner if x.text and x.tag in PROSE_TAGS]
        for block in parent.inner:
            path_hashes[block.start] = xxh3_64_intdigest(
                block.tag, path_hashes[parent.start]
            )
            if prose_starts and block.tag not in PROSE_TAGS:
                relative_positions[block.start] = (
                    1
                    + (block.start > prose_starts[0])
                    + (block.start > prose_starts[-1])
                )
    content_hashes = path_hashes.copy()
    structure_hashes = path_hashes.copy()
    for block in reversed(page.blocks):
        idx, child_indices = block.start, [x.start for x in block.inner]
        content = block.text or str([content_hashes[x] for x in child_indices])
        # Deduplicate child structures so that menus with five and six items hash the same.
        child_structures = sorted({structure_hashes[x] for x in child_indices})
        structure = f"{block.kind} {relative_positions[idx]} {block.is_links} {child_structures}"
        content_hashes[idx] = xxh3_64_intdigest(content, path_hashes[idx]) >> 2 << 1
        structure_hashes[idx] = xxh3_64_intdigest(structure, path_hashes[idx]) >> 1 | 1
    return list(zip(content_hashes, structure_hashes, strict=True))


def _host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1)),
        F.lit(""),
    )


def _html_as_utf8() -> Column:
    return F.make_valid_utf8(F.col("html").cast("string"))


def _build_site_templates(
    counts_df: DataFrame, min_share: float, sitewide_share: float
) -> Lookup:
    """Build a lookup from each host to its `template` hashes.

    Regardless of a host's page count, its hash list is at most 1 / `min_share` times as long as a
    page's. If the full lookup is too large to broadcast, the entries for the largest hosts may
    still be broadcast, so most pages avoid a shuffle.
    """
    host_sizes_df = counts_df.filter("subtree IS NULL").selectExpr(
        "host", "n_pages AS host_pages"
    )
    joined_df = Lookup.of(host_sizes_df, "host").join(
        counts_df.dropna(subset="subtree"), "inner"
    )
    recurring_df = joined_df.filter(f"n_pages >= {min_share} * host_pages").filter(
        f"2 * n_spared < n_pages OR (subtree % 2 = 0 AND n_pages >= {sitewide_share} * host_pages)"
    )
    template_agg = F.collect_list("subtree").alias("template")
    templates = Lookup.build(
        recurring_df.groupBy("host", "host_pages").agg(template_agg), "host"
    )
    return templates.with_head("host_pages").select("template")


def _hash_pages(
    batches: Iterator[pa.RecordBatch], markup_rules: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        article_hashes, prose_hashes, other_hashes = [], [], []
        for html in batch["html"]:
            page = ArticleExtractor(html.as_py(), markup_rules)
            votes = _classify_subtrees(page, article := page.article())
            # The longest line distinguishes pages that mistake the same boilerplate for their article.
            key_blocks = [*article, max(page.blocks, key=lambda block: len(block.text))]
            article_hashes.append(
                xxh3_64_intdigest(f"{page.title}\n{_text(key_blocks)}") >> 1
            )
            prose_hashes.append(
                [subtree for subtree, is_prose in votes.items() if is_prose]
            )
            other_hashes.append(
                [subtree for subtree, is_prose in votes.items() if not is_prose]
            )
        hash_arrays = (
            pa.array(hashes, pa.list_(pa.int64()))
            for hashes in (prose_hashes, other_hashes)
        )
        columns = [batch["host"], pa.array(article_hashes, pa.int64()), *hash_arrays]
        yield pa.record_batch(columns, ["host", "article", "spared", "others"])


def _classify_subtrees(
    page: ArticleExtractor, article: Sequence[Block]
) -> dict[int, bool]:
    """Map each subtree hash to whether the subtree appears to be the page's own prose."""
    sizes = [0] * (len(page.blocks) + 1)
    for line in article:
        sizes[line.end] = line.size
    prefix_sums = list(accumulate(sizes))
    votes = defaultdict(bool)
    for block, (content, structure) in zip(
        page.blocks[1:], subtree_hashes(page)[1:], strict=True
    ):
        article_chars = prefix_sums[block.end] - prefix_sums[block.start]
        # Paragraphs and blocks nested in boilerplate have generic structures, so skip those hashes.
        is_outermost = (
            prefix_sums[block.outer.end] > prefix_sums[block.outer.start]
            or not block.outer.start
        )
        if is_outermost and (block.kind not in _NON_TABLE_PROSE_TAGS or block.is_links):
            votes[structure] |= article_chars > 0
        is_subheading = (
            block.tag in HEADING_TAGS
            and 0 < prefix_sums[block.start] < prefix_sums[-1] - article_chars
        )
        if not (
            article_chars and (is_subheading or block.tag in _LIST_TABLE_PART_TAGS)
        ):
            # Many articles may quote the same paragraph, which may also be marked up as a plain container.
            is_plain = block.tag in PROSE_TAGS or not (block.inner or block.attributes)
            votes[content] |= article_chars > 0 and (
                is_plain or 2 * article_chars > prefix_sums[-1]
            )
    return votes


def _extract_main_texts(
    htmls: pa.Array, templates: pa.Array, markup_rules: bool
) -> pa.StructArray:
    texts, template_chars, markup_chars = [], [], []
    for html, template in zip(htmls, templates, strict=True):
        page = ArticleExtractor(html.as_py(), markup_rules)
        hashes = set(template.values.to_numpy().tolist()) if template.is_valid else ()
        lines = page.lines(
            template_blocks := _find_template_blocks(page, hashes) if hashes else ()
        )
        article = page.article(template_blocks) if markup_rules else lines
        texts.append(_text(article))
        template_chars.append(page.blocks[0].size - _total_size(lines))
        markup_chars.append(_total_size(lines) - _total_size(article))
    sizes = (
        pa.array(removed, pa.int64()) for removed in (template_chars, markup_chars)
    )
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), *sizes], list(_EXTRACTED_FIELDS)
    )


def _find_template_blocks(page: ArticleExtractor, template: set[int]) -> set[Block]:
    """Return the blocks that match `template`, except those needed to leave an article."""
    hashed_blocks = list(zip(page.blocks, subtree_hashes(page), strict=True))
    static_blocks = {
        block: structure
        for block, (content, structure) in hashed_blocks
        if content in template
    }
    # A structure that recurs because of a static block is not evidence against others that share it.
    dynamic_hashes = template - {*static_blocks.values()}
    matched = {
        *static_blocks,
        *(
            block
            for block, (_, structure) in hashed_blocks
            if structure in dynamic_hashes
        ),
    }
    if any(line.tag not in HEADING_TAGS for line in page.lines(matched)):
        return matched
    article = page.article(static_blocks)
    if (
        not article
        and len(full_article := page.article()) > 1
        and full_article[0].tag in HEADING_TAGS
    ):
        article = full_article
    protected: set[Block] = set()
    for line in article:
        for block in line.lineage():
            if block in protected:
                break
            protected.add(block)
    return matched - protected


def _text(lines: Sequence[Block]) -> str:
    return "\n".join(line.text for line in lines)


def _total_size(lines: Sequence[Block]) -> int:
    return sum(line.size for line in lines)
