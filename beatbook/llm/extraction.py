"""Extract the main text of web pages using per-host suffix arrays.

A site's template is the content its pages have in common. The token streams of a host's pages are concatenated, a
suffix array finds long substrings repeated across distinct pages, and the text blocks they cover are removed.
The unique runs between them are kept unless they fill a template slot, such as an advert or comment slot.

Repetition cannot detect a menu or advert that differs on every page, so anything the markup itself identifies as
boilerplate is removed first (see :mod:`beatbook.llm.markup`). This also reduces the shuffle size.

Large hosts are hash-partitioned into shards, purely to bound memory. Each shard computes partial counts, Spark sums
them per host, and every decision uses those totals, so the output does not depend on how a host was sharded.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatbook.llm.arrays import (
    group_batches_by_key,
    factorize_hashes,
    is_run_start,
    lengths_to_run_ids,
    ranges,
    mix64,
)
from beatbook.llm.frequent import TokenTable, summed
from beatbook.llm.markup import ARTICLE, HEADLINE, PageParser
from beatbook.llm.packing import bucket_count
from beatbook.llm.suffixes import (
    max_covering_count,
    count_distinct_pages,
    fits_page,
    substring_intervals,
)
from beatbook.llm.totals import (
    BUCKET_RECORDS,
    COUNTS_SCHEMA,
    to_count_rows,
    truncate_hashes,
    to_token_table,
    totals,
)
from beatbook.llm.words import CASE_SENSITIVE_TABLE, ngram_hashes, split_words
from beatbook.operators.joins import join_lookup
from beatbook.runtime.scratch import materialise

SHARD_PAGES = 256
SHARD_BYTES = 8 << 20

_ANCHOR_BITS = 32
_BYTES_PER_TOKEN = 8

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_CONTENT_SCHEMA = pa.schema(
    [
        ("blocks", pa.binary()),
        ("settings", pa.list_(pa.int64())),
        ("is_article", pa.bool_()),
    ]
)
_OUTPUT_SCHEMA = (
    "page_id bigint, url string, text string, n_chars bigint, template_blocks bigint"
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying repeated text as boilerplate.

    A substring of ``tokens`` tokens is boilerplate if it occurs on ``pages`` pages of a host, regardless of host size.

    Articles quote each other, so the threshold is higher inside the main content or a marked-up article. There, a
    repeat must occur on ``quoting_pages`` pages and, if it has the same layout position as the main content, on a
    ``share`` of the pages that have such an element. Occurring on a ``share`` of all the host's pages
    (``article_share`` in a marked-up article) is always sufficient.

    Repeats in the host's usual content position may be an article published on several pages. They are treated as
    content if the page has no unique text there, or if they are longer than that text and have at least
    ``story_words`` words.
    """

    tokens: int = 8
    pages: int = 3
    share: float = 0.25
    article_share: float = 0.6
    quoting_pages: int = 20
    story_words: int = 40


def extract_main_text(
    pages_df: DataFrame,
    rule: TemplateRule = TemplateRule(),
    *,
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Transform each ``page_id, url, html`` row into ``page_id, url, text, n_chars, template_blocks``.

    ``text`` contains the retained blocks in page order, one per line, with character references decoded and
    whitespace collapsed. ``template_blocks`` counts the blocks removed because repeats cover more than half of their
    words, or because they fill a template slot on a page with no article markup.

    Null or empty HTML produces empty text. Pages with a null or hostless URL are treated as one host. Pages with
    identical text, including duplicate rows, are counted once so that copies of an article are not mistaken for a
    template; every row is still returned. A marked-up article consisting mostly of repeats is treated as a
    near-duplicate and kept intact, as is any page that would otherwise be left empty. Other columns are ignored.
    Empty input produces an empty result.
    """
    shards_df, html_bytes = _shard_pages(pages_df, shard_pages)
    num_buckets = bucket_count(
        pages_df.sparkSession, html_bytes / _BYTES_PER_TOKEN, BUCKET_RECORDS
    )

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in group_batches_by_key(batches, "shard"):
            yield pa.record_batch(
                _Shard(pa.Table.from_batches(shard_batches), rule).count_anchors()
            )

    def map_shards(
        func: Callable[[_Shard, TokenTable], dict],
        totals_df: DataFrame,
        schema: str = COUNTS_SCHEMA,
    ) -> DataFrame:
        def process_shard(rows: pa.Table, counts: pa.Table) -> pa.Table:
            return pa.table(func(_Shard(rows, rule), to_token_table(counts)))

        return (
            shards_df.groupBy("shard")
            .cogroup(totals_df.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )

    duplicates_df = _find_duplicate_variants(shards_df)
    anchors_df = totals(
        shards_df.mapInArrow(count_anchors, COUNTS_SCHEMA),
        num_buckets,
        rule.pages,
        _ANCHOR_BITS,
    )
    repeats_df = totals(
        map_shards(_Shard.count_substrings, anchors_df.union(duplicates_df)),
        num_buckets,
        rule.pages,
    )
    positions_df = totals(
        map_shards(_Shard.count_places, repeats_df.union(duplicates_df)), num_buckets, 1
    )
    return map_shards(_Shard.texts, repeats_df.union(positions_df), _OUTPUT_SCHEMA)


def _shard_pages(pages_df: DataFrame, shard_pages: int) -> tuple[DataFrame, int]:
    """Return the parsed pages, partitioned by shard, and their total HTML size. All steps reuse this one shuffle."""

    @arrow_udf(from_arrow_schema(_CONTENT_SCHEMA))
    def parse_html(html: pa.Array) -> pa.Array:
        parser = PageParser()
        return pa.array(
            [_parse_content(parser, page.as_py() or "") for page in html],
            pa.struct(_CONTENT_SCHEMA),
        )

    host = xxhash64(
        lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    ).alias("host")
    input_df = pages_df.select(
        col("page_id").cast("bigint"), "url", col("html").cast("string"), host
    )
    size = octet_length("html")
    load = F.sum(greatest(size, lit(SHARD_BYTES // shard_pages)))
    hosts_df = materialise(
        input_df.groupBy("host").agg(
            ceil(load / SHARD_BYTES).alias("shards"), F.sum(size).alias("size")
        )
    )

    parsed_df = input_df.select(
        "page_id", "url", "host", parse_html("html").alias("content")
    )
    salt = pmod(xxhash64("page_id", "url", "content.blocks"), "shards")
    salted_df = join_lookup(
        parsed_df,
        hosts_df.where("shards > 1").drop("size"),
        ["host"],
        "left",
        keys_from=input_df,
    ).select(
        "page_id", "url", "host", "content.*", xxhash64("host", salt).alias("shard")
    )
    digests = {
        "wording": xxhash64("host", "blocks"),
        "variant": xxhash64("host", *_CONTENT_SCHEMA.names),
    }
    shards_df = (
        salted_df.repartition("shard")
        .sortWithinPartitions("shard")
        .withColumns(digests)
    )
    return shards_df, hosts_df.agg(F.sum("size")).first()[0] or 0


def _parse_content(parser: PageParser, html: str) -> dict:
    """Parse a page into blocks, compressing the text with zlib because Spark's fast codec does poorly on prose."""
    blocks = parser.blocks(html)
    return {
        "blocks": zlib.compress(
            "".join(f"{block.text}\n" for block in blocks).encode(errors="replace"), 1
        ),
        "settings": [block.setting for block in blocks],
        "is_article": any(block.zone == ARTICLE for block in blocks),
    }


def _find_duplicate_variants(shards_df: DataFrame) -> DataFrame:
    """Return the variants each shard must exclude from its counts because their text is already counted."""
    # Project inside mapInArrow: with a plain select of fewer columns, Spark would parse and shuffle the pages again.
    variants_df = shards_df.mapInArrow(
        lambda batches: (
            batch.select(["shard", "wording", "variant"]) for batch in batches
        ),
        "shard bigint, wording bigint, variant bigint",
    )
    rank = row_number().over(Window.partitionBy("wording").orderBy("variant", "shard"))
    duplicates_df = variants_df.distinct().withColumn("rank", rank).where("rank > 1")
    return duplicates_df.selectExpr(
        "shard", "array(variant) AS token", "array(1L) AS count"
    )


class _Shard:
    """A subset of one host's pages, deduplicated by text and markup and stored as blocks and as one token stream.

    In the stream, each block is a token for its element followed by its words. Short blocks are padded with the
    element token, so even a two-word notice forms a long enough substring when it is repeated in full in the same
    kind of element. Every token is salted with the host hash to keep the counts of different hosts separate.
    """

    def __init__(self, rows: pa.Table, rule: TemplateRule):
        self.rows, self.rule = rows, rule
        self.host = rows["host"].to_numpy()[:1].view(np.uint64)
        first_indices, self.copy_of = factorize_hashes(
            rows["variant"].to_numpy().view(np.uint64)
        )
        self.pages = rows.take(first_indices)
        lines = [
            zlib.decompress(page).decode().split("\n")[:-1]
            for page in self.pages["blocks"].to_pylist()
        ]
        self.blocks = pa.array(lines, pa.list_(pa.string()))
        self.page = self.blocks.value_parent_indices().to_numpy()
        self.settings = (
            pc.list_flatten(self.pages["settings"]).to_numpy().view(np.uint64)
        )

        words = split_words(self.blocks.flatten(), CASE_SENSITIVE_TABLE)
        self.words = words.counts
        self.lengths = np.maximum(self.words + 1, rule.tokens)
        self.word_at = ranges(np.cumsum(self.lengths) - self.words, self.words)
        self.stream = np.repeat(mix64(self.settings), self.lengths)
        self.stream[self.word_at] = words.hashes
        self.stream ^= self.host

    def count_anchors(self) -> dict:
        """Return an upper bound on the number of pages containing each anchor."""
        page_ids = np.repeat(self.page, self.lengths)
        anchors = self._anchors()
        anchors = anchors[
            is_run_start(page_ids, anchors) & fits_page(page_ids, self.rule.tokens)
        ]
        return self._counts(
            **summed({"token": anchors, "count": np.ones(len(anchors), np.int64)})
        )

    def count_substrings(self, host_counts: TokenTable) -> dict:
        """Count distinct pages per suffix array interval, skipping intervals whose anchor is too rare on the host.

        Duplicate pages add nothing to the counts, but still emit their substrings so the shard receives their totals.
        """
        page_ids = np.repeat(self.page, self.lengths)
        is_counted = self._is_counted(host_counts)
        starts, intervals = substring_intervals(self.stream, page_ids, self.rule.tokens)
        first_starts = starts[is_run_start(intervals)]
        counted_mask = is_counted[page_ids[starts]]
        page_counts = count_distinct_pages(
            intervals[counted_mask], page_ids[starts[counted_mask]], len(first_starts)
        )
        is_candidate = (
            host_counts.of(truncate_hashes(self._anchors()[first_starts], _ANCHOR_BITS))
            > 0
        )
        tokens = ngram_hashes(self.stream, self.rule.tokens)[first_starts[is_candidate]]
        return self._counts(
            np.append(tokens, self.host),
            np.append(page_counts[is_candidate], is_counted.sum()),
        )

    def count_places(self, host_counts: TokenTable) -> dict:
        """Count the pages where each layout position holds any text, the most text, page-specific or central text."""
        rule = self.rule
        repeat_counts = self._sharing(host_counts)
        is_rare = ~self._is_covered(
            repeat_counts,
            np.minimum(rule.share * host_counts.of(self.host), rule.quoting_pages),
        )
        rare_words = self._place_words(is_rare)
        is_main = is_rare & (rare_words == self._page_maximum(rare_words))
        is_page_specific = is_main | ~self._is_covered(repeat_counts, rule.pages)
        masks = {
            "present": True,
            "main": is_main,
            "filled": is_page_specific,
            "central": self._is_central(is_page_specific),
        }
        first_indices, position_ids = factorize_hashes(mix64(self.settings))
        counted_masks = [
            mask & self._is_counted(host_counts)[self.page] for mask in masks.values()
        ]
        return self._counts(
            np.concatenate([self._places(metric)[first_indices] for metric in masks]),
            np.concatenate(
                [
                    count_distinct_pages(
                        position_ids[mask], self.page[mask], len(first_indices)
                    )
                    for mask in counted_masks
                ]
            ),
        )

    def texts(self, host_counts: TokenTable) -> dict:
        """Remove template blocks and return the output columns for every input row."""
        is_template = self._is_template(host_counts)
        retained_counts = np.bincount(
            self.page[~is_template], minlength=len(self.pages)
        )
        lines = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(retained_counts)),
            self.blocks.flatten().filter(~is_template),
        )
        text = pc.binary_join(lines, "\n").take(self.copy_of)
        return {
            "page_id": self.rows["page_id"],
            "url": self.rows["url"],
            "text": text,
            "n_chars": pc.utf8_length(text).cast(pa.int64()),
            "template_blocks": (
                self.blocks.value_lengths().to_numpy() - retained_counts
            )[self.copy_of],
        }

    def _is_template(self, host_counts: TokenTable) -> np.ndarray:
        """Return a mask of the boilerplate blocks."""
        rule = self.rule
        repeat_counts = self._sharing(host_counts)
        is_article = self.pages["is_article"].to_numpy()[self.page]
        is_headline = self.settings == HEADLINE
        present_pages, main_pages = (
            host_counts.of(self._places(metric)) for metric in ("present", "main")
        )
        min_host_share = np.where(is_article, rule.article_share, rule.share)
        is_host_wide = self._is_covered(
            repeat_counts, min_host_share * host_counts.of(self.host)
        )
        is_repeat, is_common = (
            self._is_covered(repeat_counts, min_pages)
            for min_pages in (rule.pages, rule.quoting_pages)
        )

        is_content_area = main_pages >= rule.share * present_pages
        is_page_specific = ~is_repeat | self._is_copied(
            is_content_area & is_repeat & ~is_host_wide, is_content_area & ~is_repeat
        )
        is_central = self._is_central(is_page_specific)
        is_content = is_page_specific & (
            self._place_words(is_central & ~is_headline) > 0
        )
        fills_slot = (
            self._is_slot(host_counts, self._page_maximum(present_pages * is_content))
            & ~is_central
            & ~is_article
        )

        has_content_layout = (
            self._place_words(
                np.where(is_article, ~is_common | is_headline, is_content)
            )
            > 0
        )
        is_inserted = is_common & self._is_covered(
            repeat_counts, rule.share * present_pages * has_content_layout
        )
        is_peripheral = is_repeat & ~(
            is_article | is_headline | self._is_amid(is_content)
        )

        def exempt_near_duplicates(drop_mask: np.ndarray) -> np.ndarray:
            dropped_words = self._page_words(drop_mask)
            total_words = self._page_words(True)
            return drop_mask & ~np.where(
                is_article,
                2 * dropped_words > total_words,
                dropped_words == total_words,
            )

        is_boilerplate = fills_slot | (
            (is_inserted | is_peripheral) & (is_article | ~is_page_specific)
        )
        return exempt_near_duplicates(is_host_wide) | exempt_near_duplicates(
            is_host_wide | is_boilerplate
        )

    def _is_copied(self, is_repeat: np.ndarray, is_unique: np.ndarray) -> np.ndarray:
        """Flag repeated blocks that are their page's main content, based on word counts against the unique blocks."""
        repeated_words = self._place_words(is_repeat)
        unique_words = self._page_words(is_unique)
        return is_repeat & (
            (unique_words == 0)
            | (
                (repeated_words > unique_words)
                & (repeated_words >= self.rule.story_words)
            )
        )

    def _is_slot(self, host_counts: TokenTable, layout_pages: np.ndarray) -> np.ndarray:
        """Flag blocks in a template slot: a layout position that the template fills differently on each page.

        A slot holds page-specific text on ``quoting_pages`` pages, or on a ``share`` of the ``layout_pages`` that
        use the same content layout as this page, but holds central text on less than a ``share`` of those pages.
        """
        rule = self.rule
        filled_pages, central_pages = (
            host_counts.of(self._places(metric)) for metric in ("filled", "central")
        )
        min_pages = np.maximum(
            np.minimum(rule.share * layout_pages, rule.quoting_pages), rule.pages
        )
        return (filled_pages >= min_pages) & (central_pages < rule.share * filled_pages)

    def _is_central(self, is_page_specific: np.ndarray) -> np.ndarray:
        """Flag page-specific blocks that are headlines or belong to their page's longest page-specific run."""
        run_ids = np.cumsum(is_run_start(self.page, is_page_specific))
        run_words = np.bincount(run_ids, self.words * is_page_specific)[run_ids]
        return is_page_specific & (
            (run_words == self._page_maximum(run_words)) | (self.settings == HEADLINE)
        )

    def _is_amid(self, mask: np.ndarray) -> np.ndarray:
        """Flag blocks between the first and last selected block of their page, inclusive."""
        ascending = np.arange(1, len(mask) + 1)
        descending = ascending[::-1]
        return (ascending <= self._page_maximum(ascending * mask)) & (
            descending <= self._page_maximum(descending * mask)
        )

    def _sharing(self, host_counts: TokenTable) -> np.ndarray:
        """Return, per word, the highest host-wide page count of any substring covering it, or 0 if below threshold."""
        length = self.rule.tokens
        ngram_counts = host_counts.of(ngram_hashes(self.stream, length)) * fits_page(
            np.repeat(self.page, self.lengths), length
        )
        return max_covering_count(ngram_counts, length)[self.word_at]

    def _is_covered(
        self, repeat_counts: np.ndarray, min_pages: np.ndarray | int
    ) -> np.ndarray:
        """Flag blocks where over half the words are repeated on at least ``max(min_pages, rule.pages)`` pages."""
        block_ids = lengths_to_run_ids(self.words)
        is_shared = (
            repeat_counts
            >= np.broadcast_to(np.maximum(min_pages, self.rule.pages), len(self.words))[
                block_ids
            ]
        )
        return (
            2 * np.bincount(block_ids[is_shared], minlength=len(self.words))
            > self.words
        )

    def _anchors(self) -> np.ndarray:
        """Return the anchor (minimizer) of the substring at each token: the minimum hash of its half-length n-grams.

        Equal substrings have equal anchors, so a substring never occurs on more pages than its anchor. Adjacent
        substrings usually share an anchor, which makes anchors a much cheaper way to prune infrequent substrings.
        """
        half_length = (self.rule.tokens + 1) // 2
        hashes = ngram_hashes(self.stream, half_length)
        min_hashes = hashes.copy()
        for offset in range(1, self.rule.tokens - half_length + 1):
            np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
        return mix64(min_hashes)

    def _places(self, metric: str) -> np.ndarray:
        """Return the token that keys the ``metric`` page count for each block's layout position."""
        return mix64(
            mix64(self.settings ^ self.host) + np.uint64(zlib.crc32(metric.encode()))
        )

    def _is_counted(self, host_counts: TokenTable) -> np.ndarray:
        return host_counts.of(self.pages["variant"].to_numpy().view(np.uint64)) == 0

    def _page_words(self, mask: np.ndarray | bool) -> np.ndarray:
        """Return, per block, the total word count of the selected blocks on its page."""
        return np.bincount(self.page, self.words * mask)[self.page]

    def _place_words(self, mask: np.ndarray) -> np.ndarray:
        """Return, per block, the total word count of the selected blocks with the same page and layout position."""
        group_ids = factorize_hashes(
            mix64(mix64(self.settings) + self.page.astype(np.uint64))
        )[1]
        return np.bincount(group_ids, self.words * mask)[group_ids]

    def _page_maximum(self, values: np.ndarray) -> np.ndarray:
        page_max = np.zeros(len(self.pages), values.dtype)
        np.maximum.at(page_max, self.page, values)
        return page_max[self.page]

    def _counts(self, token: np.ndarray, count: np.ndarray) -> dict:
        return to_count_rows(
            {
                "shard": np.full(len(token), self.rows["shard"][0].as_py()),
                "token": token,
                "count": count,
            }
        )
