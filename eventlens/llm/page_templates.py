"""Extract the main text of web pages by inferring host templates (Arasu and Garcia-Molina, 2003).

A page's tokens are its elements and text blocks, each qualified by its role. A token's *occurrence
vector* holds its count on every page of the host. Tokens generated by the same part of a template
have identical vectors and form an equivalence class. Frequent classes with consistent ordering and
nesting make up the template, and the remaining text is variable content.

Vectors are never materialized. Each is represented by a hash that supports partial aggregation, so
work stays distributed across all tasks even when one host has most of the pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    flatten,
    posexplode,
    row_number,
    size,
    some,
    sort_array,
    struct,
    xxhash64,
)

from eventlens.folders import materialize
from eventlens.llm.columns import (
    bounded_slices,
    text_or_empty,
    sliced_udf,
    temp_column_name,
    with_struct_fields,
)
from eventlens.llm.lookup import Lookup, build_lookup_entries
from eventlens.llm.page_blocks import Page
from eventlens.llm.page_regions import article_blocks, prose_by_role, visible_blocks
from eventlens.llm.tables import materialize_compacted
from eventlens.llm.urls import url_host

# A page's distinct tokens in order of appearance. ``prose`` is null for text blocks.
OUTLINE_SCHEMA = "array<struct<token long, parent long, n long, prose long>>"
ARROW_OUTLINE_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["token", "parent", "n", "prose"], pa.int64()))
)

# Tokens on at least this share of a host's pages are joined to all of them; rarer ones only to the
# pages that contain them. This bounds the data joined per page without affecting the extracted text.
HOST_WIDE_SHARE = 0.1


@dataclass(frozen=True)
class TemplateRule:
    """Template inference settings. An equivalence class is frequent if it appears on at least
    ``min_pages`` distinct pages of a host, regardless of the host's total page count.
    """

    min_pages: int = 3


def infer_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return one row per token in each host's template.

    The columns are ``host``; ``token`` and ``parent``, the enclosing element's token;
    ``token_class`` and ``parent_class``, the enclosing class; the token's ``position`` in its
    class; ``n_pages``; ``is_text``; and, for elements, ``mean_prose``, the mean non-link text length.

    A token is valid if it has the same position in its class on every page. Text tokens must also
    be properly nested: their class must contain an element, and their parent must be in that class
    or occur equally often on all pages. A sentence that happens to appear as a paragraph in every
    article fails this check.
    """
    return _templates_and_uses(pages, rule)[0]


def _page_key() -> Column:
    return struct(
        url_host(text_or_empty("url")).alias("host"), xxhash64("html").alias("page")
    )


def _templates_and_uses(
    pages: DataFrame, rule: TemplateRule
) -> tuple[DataFrame, DataFrame]:
    """Return the templates and the (``host``, ``page``, ``token``) occurrences of frequent tokens."""
    outline = sliced_udf(OUTLINE_SCHEMA, lambda: _outlines)(text_or_empty("html"))
    parsed_pages = pages.select(_page_key().alias("key"), outline.alias("tokens"))
    outlines = materialize(
        parsed_pages.dropDuplicates(["key"]).select("key.*", "tokens")
    )
    occurrences = (
        outlines.select("host", "page", posexplode("tokens"))
        .select("*", "col.*")
        .drop("col")
    )
    host_token = struct("host", "token")

    token_counts = build_lookup_entries(
        occurrences, host_token, some(col("prose").isNotNull()).alias("is_element")
    )
    token_counts = materialize_compacted(
        token_counts.filter(col("load") >= rule.min_pages)
    )
    # A text token can only share a class with an element that has the same support (page count).
    support_key = struct("key.host", "load")
    support_lookup = Lookup(
        build_lookup_entries(
            token_counts, support_key, some("is_element").alias("has_element")
        )
    )
    frequent_tokens = support_lookup.attach(token_counts, support_key, "peers").filter(
        "peers.has_element"
    )
    occurrences = materialize(
        Lookup(frequent_tokens.select("key", "load")).matching(
            occurrences, host_token, "n_pages"
        )
    )

    vector_hash = bit_xor(xxhash64("page", "n")).alias("token_class")
    count_varies = (F.min("n") < F.max("n")).alias("varies")
    classes = Lookup(
        build_lookup_entries(occurrences, host_token, vector_hash, count_varies)
    )
    occurrences = classes.attach(occurrences, host_token, "own").select(
        "*", "own.token_class"
    )
    position = row_number().over(
        Window.partitionBy("host", "page", "token_class").orderBy("pos")
    )
    tokens = (
        occurrences.withColumn("position", position)
        .groupBy("host", "token", "parent", "token_class")
        .agg(
            F.min("position").alias("position"),
            F.max("position").alias("last_position"),
            count("*").alias("n_pages"),
            avg("prose").alias("mean_prose"),
        )
        .withColumn("is_text", col("mean_prose").isNull())
    )
    tokens = classes.attach(
        tokens, struct("host", col("parent").alias("token")), "around"
    )
    has_element = some(~col("is_text")).over(Window.partitionBy("host", "token_class"))
    tokens = tokens.withColumns(
        {"parent_class": col("around.token_class"), "has_element": has_element}
    )
    is_nested = col("has_element") & (
        (col("parent_class") == col("token_class")) | ~col("around.varies")
    )
    is_valid = (col("position") == col("last_position")) & (~col("is_text") | is_nested)
    return (
        tokens.filter(is_valid).drop("last_position", "around", "has_element"),
        occurrences,
    )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one line per block.

    Character references are decoded, and whitespace within a block is collapsed. A null or empty
    page yields an empty string. Pages with no host in their ``url`` are grouped as one host, and
    duplicate pages within a host count once. All of a page's text is treated as variable content
    if the host has too few pages to infer a template, or if the template would remove everything,
    as when all of a host's pages show the same article.
    """
    host = url_host(text_or_empty("url"))
    tokens = sort_array(collect_list(struct("token", "mean_prose"))).alias("tokens")
    templates, occurrences = _templates_and_uses(pages, rule)
    hosts = Lookup(build_lookup_entries(pages, host))
    templates = materialize_compacted(hosts.attach(templates, col("host"), "pages"))
    is_host_wide = col("n_pages") >= HOST_WIDE_SHARE * col("pages.load")
    host_wide_tokens = (
        templates.filter(is_host_wide)
        .groupBy(col("host").alias("key"), "pages.load")
        .agg(tokens)
    )
    host_tokens_col = temp_column_name()
    page_tokens_col = temp_column_name()
    rows = Lookup(host_wide_tokens, 32 * size("tokens"), demand=hosts.entries).attach(
        pages, host, host_tokens_col
    )
    template = col(host_tokens_col)["tokens"]

    host_token = struct("host", "token")
    rare_tokens = templates.filter(~is_host_wide)
    if not rare_tokens.isEmpty():
        rare_tokens = rare_tokens.select(
            host_token.alias("key"), col("n_pages").alias("load"), "mean_prose"
        )
        page_tokens = (
            Lookup(rare_tokens)
            .matching(occurrences, host_token, "rare")
            .select("*", "rare.mean_prose")
        )
        page_tokens = page_tokens.groupBy(struct("host", "page").alias("key")).agg(
            tokens
        )
        page_counts = build_lookup_entries(pages, _page_key())
        by_page = Lookup(
            page_tokens.join(page_counts, "key"),
            32 * size("tokens"),
            demand=page_counts,
        )
        rows = by_page.attach(rows, _page_key(), page_tokens_col)
        template = flatten(
            array_compact(array(template, col(page_tokens_col)["tokens"]))
        )

    text = arrow_udf(_main_texts, "string")(text_or_empty("html"), template)
    return with_struct_fields(rows, struct(text.alias("text"))).drop(
        host_tokens_col, page_tokens_col
    )


def _outlines(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [_outline(Page(html)) for html in htmls.to_pylist()], ARROW_OUTLINE_TYPE
    )


def _outline(page: Page) -> list[tuple]:
    prose = prose_by_role(page, visible_blocks(page))
    elements = page.elements
    occurrences = [
        (index, element.role, elements[element.parent].role if index else None)
        for index, element in enumerate(elements)
    ]
    occurrences += [
        (b.n_before - 1, page.token_of(b), elements[b.element].role)
        for b in page.blocks
    ]
    counts: dict[tuple, int] = {}
    for _, token, parent in sorted(occurrences, key=lambda occurrence: occurrence[0]):
        counts[token, parent] = counts.get((token, parent), 0) + 1
    return [
        (token, parent, n, prose.get(token)) for (token, parent), n in counts.items()
    ]


def _main_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for htmls, templates in batches:
        for row_slice in bounded_slices(htmls, templates):
            texts = map(_main_text, htmls[row_slice].to_pylist(), templates[row_slice])
            yield pa.array(texts, pa.string())


def _main_text(html: str, tokens: pa.ListScalar) -> str:
    fields = tokens.values.flatten() if tokens.is_valid else []
    template = dict(zip(*(field.to_pylist() for field in fields)))
    return "\n".join(block.text for block in article_blocks(Page(html), template))
