"""Extract the main text of web pages using a graphical model over each page's DOM tree.

A node is labelled positive if it contains main text. Message passing between parents and children
lets the model reject a menu's items together and keep an article's one-word paragraphs.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, regexp_count, xxhash64

from recordlake.llm.arrays import segment_bounds, to_list_array
from recordlake.llm.page_features import PageNodes
from recordlake.llm.page_layouts import made_up_page
from recordlake.llm.page_tree import Page, block_text
from recordlake.llm.tasks import Columns, map_partitions, map_text_batches
from recordlake.llm.tree_model import Forest, fit_weights, compute_joint_marginals

_LABELLED_SCHEMA = "html string, main_text string"
_EXAMPLE_SCHEMA = """rank bigint, parents array<int>, depths array<int>, features array<float>,
    labels array<boolean>"""
_EXTRACTED_SCHEMA = (
    "page_id bigint, url string, text string, n_chars bigint, confidence double"
)


def label_by_markup(
    pages: DataFrame, max_pages: int = 100, max_page_bytes: int = 1 << 17
) -> DataFrame:
    """Build labelled pages `(html, main_text)` from a bounded sample of single-article pages.

    The article must contain a headline; otherwise it may be a teaser or a comment. The main text
    is the article's content, excluding elements marked as boilerplate. A page is skipped if an
    element id makes its labels ambiguous.
    """

    def label_batch(batch: pa.RecordBatch) -> Columns:
        nodes = _parse_pages(batch)
        in_article = nodes.within(nodes.kind["article"])
        boilerplate = nodes.within(nodes.suspect & in_article & ~nodes.kind["article"])
        headline = in_article & nodes.within(nodes.kind["title"])
        valid_pages = np.setdiff1d(
            nodes.page_of[headline], nodes.page_of[in_article & nodes.anchored]
        )
        texts = pa.array(
            _concat_block_texts(nodes, headline | in_article & ~boilerplate)
        )
        return {
            "html": batch["html"].take(valid_pages),
            "main_text": texts.take(valid_pages),
        }

    has_one_article = regexp_count("html", lit("<article")) == 1
    articles = pages.select(col("html").cast("string")).filter(has_one_article)
    return map_text_batches(
        _sample_pages(articles, max_pages, max_page_bytes),
        label_batch,
        _LABELLED_SCHEMA,
    )


def generate_synthetic_pages(spark: SparkSession, count: int = 400) -> DataFrame:
    """Generate synthetic labelled pages `(html, main_text)` to supplement crawled ones."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for seeds in batches:
            yield dict(
                zip(
                    ("html", "main_text"),
                    zip(*map(made_up_page, seeds["id"].to_pylist())),
                )
            )

    return map_partitions(spark.range(count), generate_batches, _LABELLED_SCHEMA)


def fit_content_model(
    labelled: DataFrame, max_pages: int = 500, max_page_bytes: int = 1 << 17
) -> np.ndarray:
    """Fit the model weights on pages `(html, main_text)` whose main text has one line per block.

    Training uses a bounded sample: the `max_pages` pages with the smallest hashes among those of
    at most `max_page_bytes`. Rows with nulls are ignored. Raises `ValueError` if no rows remain.
    """

    def build_examples(batch: pa.RecordBatch) -> Columns:
        nodes = _parse_pages(batch)
        forest = nodes.forest()
        sizes = np.diff(nodes.bounds)
        is_main = np.zeros(len(nodes.texts), bool)
        for blocks, main_text in zip(
            _split_blocks_by_page(nodes, True), batch["main_text"].to_pylist()
        ):
            lines = main_text.split("\n")
            for block in blocks:
                if nodes.pieces[block] and block_text(nodes.pieces[block]) in lines:
                    is_main[block + 1 : block + 1 + len(nodes.pieces[block]) // 2] = (
                        True
                    )
            texts = [nodes.shown(block, is_main) for block in blocks]
            for start, _, count in SequenceMatcher(
                None, texts, lines, False
            ).get_matching_blocks():
                is_main[blocks[start : start + count]] = True
        return {
            "rank": batch["rank"],
            "parents": to_list_array(
                sizes, forest.parents - nodes.bounds[nodes.page_of]
            ),
            "depths": to_list_array(sizes, forest.depths),
            "features": to_list_array(
                sizes * forest.features.shape[1], forest.features.ravel()
            ),
            "labels": to_list_array(sizes, nodes.holding(is_main)),
        }

    sample = _sample_pages(
        labelled.select("html", "main_text").dropna(), max_pages, max_page_bytes
    )
    table = (
        map_text_batches(sample, build_examples, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("rank")
        .drop_columns("rank")
    )
    if not table.num_rows:
        raise ValueError("there is no labelled page to learn from")
    columns = [column.combine_chunks() for column in table.columns]
    parents, depths, features, labels = (
        np.asarray(column.flatten()) for column in columns
    )
    sizes = columns[0].value_lengths().to_numpy()
    parents = parents + np.repeat(segment_bounds(sizes)[:-1], sizes)
    return fit_weights(
        Forest(parents, depths, features.reshape(len(parents), -1)), labels
    )


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Map each `(page_id, url, html)` row to `page_id`, `url`, `text`, `n_chars` and `confidence`.

    `text` holds the blocks with a content probability above 0.5, in page order and one per line,
    with character references decoded and whitespace collapsed to single spaces. `<br>` ends a
    block. `confidence` is the mean probability of the predicted labels, weighted by block length.

    Pages are parsed in full, however long, deeply nested or malformed. A null page or one with no
    visible text gives empty text and confidence 1; a boilerplate-only page gives empty text. Ids
    and URLs are passed through, even if null or duplicated. Other columns are not read, and empty
    input gives no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        nodes = _parse_pages(batch)
        content_prob = compute_joint_marginals(nodes.forest(), weights).sum(axis=1)
        texts = _concat_block_texts(nodes, content_prob > 0.5)
        expected_errors = np.bincount(
            nodes.page_of, nodes.chars * np.minimum(content_prob, 1 - content_prob)
        )
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
            "confidence": (
                1 - expected_errors / np.bincount(nodes.page_of, nodes.chars).clip(1)
            ).round(4),
        }

    string_cols = (col(name).cast("string") for name in ("url", "html"))
    return map_text_batches(
        pages.select(col("page_id").cast("bigint"), *string_cols),
        extract_batch,
        _EXTRACTED_SCHEMA,
    )


def _sample_pages(pages: DataFrame, max_pages: int, max_page_bytes: int) -> DataFrame:
    """Sample the `max_pages` pages with the smallest hashes (`rank`) within `max_page_bytes`."""
    eligible = pages.filter(octet_length("html") <= max_page_bytes)
    ranked = eligible.withColumn("rank", xxhash64("html"))
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    return ranked.orderBy("rank").limit(max_pages).repartition(parallelism)


def _parse_pages(batch: pa.RecordBatch) -> PageNodes:
    contents = batch["html"].cast(pa.binary()).fill_null(b"").to_pylist()
    return PageNodes(
        [Page.parse(content.decode(errors="replace")) for content in contents]
    )


def _split_blocks_by_page(
    nodes: PageNodes, mask: np.ndarray | bool
) -> list[np.ndarray]:
    blocks = np.flatnonzero(nodes.kind["text"] & mask)
    return np.split(blocks, np.searchsorted(blocks, nodes.bounds[1:-1]))


def _concat_block_texts(nodes: PageNodes, mask: np.ndarray) -> list[str]:
    pages = _split_blocks_by_page(nodes, mask)
    return [
        "\n".join([nodes.shown(block, mask) for block in blocks.tolist()])
        for blocks in pages
    ]
