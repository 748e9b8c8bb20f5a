"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

Each page is parsed into a sequence of blocks (see ``dom``). Block features are ancestor tags and
roles, word count, link density and punctuation. The CRF also learns that content and boilerplate
occur in runs, and Viterbi decoding labels the whole page jointly, so a short line between
paragraphs is kept while a sentence between menus is dropped. Extraction requires no shuffle.

Null or empty HTML and pages without main content produce an empty string. Malformed HTML is parsed
on a best-effort basis. Rows are processed independently, so ids may be null or duplicated.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, octet_length

from tickloom.llm.arrays import rebatch_by_size
from tickloom.llm.corpus import sanitize_utf8
from tickloom.llm.crf import LinearChainCRF, fit_crf
from tickloom.llm.dom import Block, leaf_blocks
from tickloom.llm.rows import hash_sample
from tickloom.llm.seed_pages import generate_seed_pages

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 256 << 10

_TRAINING_CHAIN_BLOCKS = 64
_BYTES_PER_BATCH = 4 << 20
_WORD_COUNT_BINS = (2, 4, 8, 16, 32)
_LINK_DENSITY_BINS = (0.01, 0.3, 0.7)

Example = tuple[list[Block], list[bool]]


def train_extractor(
    pages: DataFrame,
    *,
    html_col: str = "html",
    text_col: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> LinearChainCRF:
    """Train the CRF on the seed pages plus at most ``max_pages`` of up to ``max_page_bytes`` each.

    ``text_col`` holds each page's expected main text, one block per line; null rows are skipped.
    If it is omitted, labels are inferred from the ``<article>`` element of pages that have one.
    """
    labelled_df = (
        pages.select(html_col, text_col or lit("")).toDF("html", "text").dropna()
    )
    sample_df = hash_sample(labelled_df, max_pages)
    training_df = sample_df.where(
        octet_length(concat("html", "text")) <= max_page_bytes
    )
    rows = training_df.select(sanitize_utf8("html"), sanitize_utf8("text")).collect()
    if text_col:
        examples = [_label_by_text(html, text.split("\n")) for html, text in rows]
    else:
        examples = list(_label_by_markup(html for html, _ in rows))
    for html, article in generate_seed_pages():
        examples.append(
            _label_by_text(html, [block.text for block in leaf_blocks(article)])
        )
    sequences = [
        chunk for blocks, _ in examples for chunk in _pieces(_extract_features(blocks))
    ]
    return fit_crf(
        sequences, [chunk for _, labels in examples for chunk in _pieces(labels)]
    )


def extract_main_text(html: Column | str, model: LinearChainCRF) -> Column:
    """Return content blocks in page order, one per line, decoded and with whitespace collapsed."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for batch in rebatch_by_size(
            [pa.record_batch({"html": pages})], "html", _BYTES_PER_BATCH
        ):
            parsed = [leaf_blocks(page) for page in batch["html"].to_pylist()]
            for blocks, labels in zip(
                parsed, model.decode([_extract_features(page) for page in parsed])
            ):
                texts.append(
                    "\n".join(block.text for block in compress(blocks, labels))
                )
        return pa.array(texts, pa.string())

    return extract(sanitize_utf8(html))


def _extract_features(blocks: Sequence[Block]) -> list[tuple[str, ...]]:
    """Build each block's features, crossed with its page region since their meaning depends on it.

    A block is in marked-up boilerplate, or inside or outside the marked-up main content. If no main
    content is marked up, the region indicates whether the page has a link menu or is plain text.
    """
    max_content = max((block.context.content for block in blocks), default=0)
    default_region = (
        "linked"
        if any(block.link_share > _LINK_DENSITY_BINS[-1] for block in blocks)
        else "plain"
    )
    features = []
    for text, link_density, (tags, roles, content) in blocks:
        region = (
            default_region
            if not max_content
            else "inside" if content == max_content else "outside"
        )
        region = (
            "clutter" if roles and not _is_headline(tags, roles, content) else region
        )
        features.append(
            (
                region,
                f"{region} words {bisect(_WORD_COUNT_BINS, text.count(' ') + 1)}",
                f"{region} links {bisect(_LINK_DENSITY_BINS, link_density)}",
                f"{region} sentence {text[-1] in '.!?…。'}",
                f"{region} copyright {'©' in text}",
                *(f"{region} tag {tag}" for tag in sorted(tags)),
                *(f"{region} role {role}" for role in sorted(roles)),
            )
        )
    return features


def _is_headline(tags: frozenset[str], roles: frozenset[str], content: int) -> bool:
    return roles == {"header"} and "h1" in tags and content > 1


def _label_by_text(html: str, lines: Iterable[str]) -> Example:
    blocks = leaf_blocks(html)
    content_lines = {" ".join(line.split()) for line in lines}
    return blocks, [block.text in content_lines for block in blocks]


def _label_by_markup(pages: Iterable[str]) -> Iterator[Example]:
    for blocks in map(leaf_blocks, pages):
        contexts = [block.context for block in blocks]
        labels = [
            "article" in c.tags and (not c.roles or _is_headline(*c)) for c in contexts
        ]
        if any(labels):
            yield blocks, labels


def _pieces(sequence: Sequence) -> list[Sequence]:
    """Split a sequence into short chunks so one long page does not slow every training pass."""
    starts = range(0, len(sequence), _TRAINING_CHAIN_BLOCKS)
    return [sequence[start : start + _TRAINING_CHAIN_BLOCKS] for start in starts]
