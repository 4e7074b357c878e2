"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents that share too few shingles with the rest of the corpus cannot link and are pruned.
2. Documents with identical shingle sets are collapsed into a single node.
3. Each node's shingles are sorted rarest first. Two sets can link only if their prefixes overlap.
4. Each shingle is assigned to the cell of the first node that contains it, and each node is
   replicated to the cells of its prefix. Near-duplicates share most of their prefix, so they are
   paired in a few cells instead of once per shingle. A pair is verified only in the cell of its
   first common shingle.
5. Large cells are split into blocks, and each pair of blocks is a tile for ``prefix_join``.
6. Tiles return spanning links and link counts, from which connected components are computed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hushroute.llm import sieve
from hushroute.llm.arrays import RaggedArray, lengths_to_offsets, run_start_mask
from hushroute.llm.components import find_component_roots
from hushroute.llm.corpus import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    Materializer,
    join_doc_results,
    to_keyed_texts,
    scratch_tables,
    unique_column_name,
)
from hushroute.llm.prefix_join import LINK_SCHEMA, similarity_join_tile
from hushroute.llm.texts import (
    BYTES_PER_WORD,
    TextBlock,
    iter_block_slices,
    hash_word_shingles,
)
from hushroute.session import checkpoint_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are linked as near-duplicates.

    A document's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words``
    words, with ASCII letters lowercased; a shorter text is a single shingle. Two sets are linked
    if their intersection is at least ``percent`` percent of their union. ``block_shingles`` bounds
    a task's memory and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.block_shingles) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"impossible settings: {self}")


def with_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` to each row.

    ``component_id`` is the smallest id in the row's connected component. Counting links takes time
    quadratic in the size of a group of distinct near-duplicates. Without counting, pairs already
    known to be connected are skipped.

    Null texts and texts without words have no links. Texts are never truncated. Duplicate rows
    link to each other. Rows with a null id are processed normally; a component with only null ids
    gets a null ``component_id``. Empty input gives empty output. The added columns overwrite
    columns of the same name, and all others pass through.
    """
    results = _link_documents(docs, similarity, count_links)
    component_id = nullif(col("first.doc"), lit(NULL_ID_SENTINEL)).alias("component_id")
    count_cols = ["n_links"] if count_links else []
    return join_doc_results(
        docs, results.select(*DOC_KEY_COLUMNS, "n_shingles", component_id, *count_cols)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per component of ``with_components``: its first document."""
    results = _link_documents(docs, similarity, count_links=False)
    keep_col = unique_column_name(docs, "stays")
    keep_flags = results.select(
        *DOC_KEY_COLUMNS, (col("first") == struct(*DOC_KEY_COLUMNS)).alias(keep_col)
    )
    return join_doc_results(docs, keep_flags, once=True).where(keep_col).drop(keep_col)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    block = TextBlock(texts, lower_ascii=True)
    words = block.hashes(block.words())
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    shingles, _ = hash_word_shingles(
        RaggedArray(padded, lengths_to_offsets(words.lengths + padding)), width
    )
    for start, end in pairwise(shingles.offsets.tolist()):
        shingles.values[start:end].sort()
    return shingles.where(run_start_mask(shingles.values, shingles.owners()))


def _link_documents(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each document's ``n_shingles``, ``n_links`` and the ``first`` key in its component."""
    width = similarity.shingle_words
    percent = similarity.percent
    with scratch_tables(docs.sparkSession) as store:
        sets = store(_build_candidate_sets(to_keyed_texts(docs), width, percent, store))
        candidates = sets.where(col("digest").isNotNull())
        nodes = store(
            candidates.groupBy("digest", "size")
            .agg(
                count("*").alias("copies"),
                F.min(struct(*DOC_KEY_COLUMNS)).alias("first"),
                first("shingles").alias("shingles"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        join = _CellJoin(
            store(_order_shingles_by_frequency(nodes, percent, store)),
            similarity,
            store,
        )
        links = join.all_links() if count_links else join.spanning_links()
        columns = [*DOC_KEY_COLUMNS, col("size").alias("n_shingles")]
        linked = candidates.join(store(_summarise_links(nodes, links, store)), "digest")
        isolated = sets.where(col("digest").isNull()).select(
            *columns, struct(*DOC_KEY_COLUMNS), lit(0)
        )
        return checkpoint_table(
            linked.select(*columns, "first", "n_links").union(isolated).distinct()
        )


def _build_candidate_sets(
    texts: DataFrame, width: int, percent: int, store: Materializer
) -> DataFrame:
    """Return each row's set ``size``, plus shared ``shingles`` and ``digest`` if it could link."""

    @arrow_udf("size bigint, digest binary, shingles array<bigint>")
    def build_candidate_set(contents: pa.Array, tags: pa.Array) -> pa.Array:
        blocks = (
            (shingle_sets(contents[rows], width), tags[rows])
            for rows in iter_block_slices(contents)
        )
        return pa.concat_arrays(
            [_summarize_shingle_sets(*block, percent) for block in blocks]
        )

    shared_tags = store(
        sieve.find_shared_tags(
            texts, partial(shingle_sets, width=width), BYTES_PER_WORD
        )
    )
    return (
        texts.withColumn("owner", sieve.owner())
        .join(shared_tags, "owner", "left")
        .select(*DOC_KEY_COLUMNS, build_candidate_set("text", "tags").alias("set"))
        .select(*DOC_KEY_COLUMNS, "set.*")
    )


def _summarize_shingle_sets(
    sets: RaggedArray, tags: pa.Array, percent: int
) -> pa.StructArray:
    shared = RaggedArray(sets.values.view(np.int64), sets.offsets).where(
        sieve.is_shared(sets, tags)
    )
    is_candidate = 100 * shared.lengths >= np.maximum(percent * sets.lengths, 1)
    digests = [
        blake2b(packed.as_buffer(), digest_size=16).digest() if needs_digest else None
        for packed, needs_digest in zip(sets.to_binary(), is_candidate)
    ]
    shingles = shared.where(is_candidate[shared.owners()]).to_arrow()
    fields = [sets.lengths, pa.array(digests, pa.binary()), shingles]
    return pa.StructArray.from_arrays(fields, ["size", "digest", "shingles"])


def _order_shingles_by_frequency(
    nodes: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Sort each node's shared ``shingles`` by frequency (``holders``) and add prefix ``cells``."""
    postings = nodes.select("node", explode("shingles").alias("shingle"))
    shared_shingles = store(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("cell"))
        .where(col("holders") > 1)
    )
    ordered = (
        postings.join(shared_shingles, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("holders", "shingle", "cell"))).alias(
                "order"
            )
        )
    )
    # Prefix filter: in a linked pair, at least min_overlap - 1 shingles follow the first match.
    min_overlap = floor((col("size") * percent + 99) / 100)
    prefix_length = (size("order") - min_overlap + 1).cast("int")
    return (
        ordered.join(nodes.select("node", "size", "copies"), "node")
        .where(prefix_length > 0)
        .select(
            "node",
            "size",
            "copies",
            col("order.shingle").alias("shingles"),
            col("order.holders").alias("holders"),
            F.slice("order.cell", 1, prefix_length).alias("cells"),
        )
    )


class _CellJoin:
    """A tiled self-join of each cell's members that skips pairs where both are ``settled``."""

    def __init__(
        self, ordered: DataFrame, similarity: SimilarityConfig, store: Materializer
    ) -> None:
        self._ordered = ordered
        self._similarity = similarity
        self._store = store
        cells = explode(array_distinct("cells")).alias("cell")
        self._members = ordered.select(
            "node", "size", cells, lit(False).alias("settled")
        )

    def all_links(self) -> DataFrame:
        """Return links whose counts include every linked pair exactly once."""
        return self._join(self._members, self._layouts(self._members))

    def spanning_links(self) -> DataFrame:
        """Return enough links to produce the same connected components as ``all_links``.

        Takes linear time for a group of close duplicates. A large cell is first compared with only
        one of its blocks, which connects most of its members. Only the members outside its largest
        component then need to be compared with all the others.
        """
        layouts = self._layouts(self._members)
        links = self._join(self._members, layouts.withColumn("indexed", lit(1)))
        large_cells = layouts.where(col("open") > 1).select("cell")
        if large_cells.isEmpty():
            return links
        roots = find_component_roots(links.select("node", "linked_to"), self._store)
        members = self._store(
            self._members.join(large_cells, "cell")
            .join(roots, "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        sizes = members.groupBy("cell", "root").count()
        largest = self._store(
            sizes.groupBy("cell").agg(max_by("root", "count").alias("core"))
        )
        members = members.join(largest, "cell").withColumn(
            "settled", col("root") == col("core")
        )
        return links.union(self._join(members, self._layouts(members)))

    def _layouts(self, members: DataFrame) -> DataFrame:
        """Count each cell's ``open`` (unsettled) and ``closed`` (settled) blocks."""

        def count_blocks(predicate: Column) -> Column:
            shingles = F.sum(when(predicate, col("size")))
            return least(
                ceil(shingles / self._similarity.block_shingles), count_if(predicate)
            )

        settled = col("settled")
        return self._store(
            members.groupBy("cell")
            .agg(
                count_blocks(~settled).alias("open"),
                count_blocks(settled).alias("closed"),
                count("*").alias("members"),
            )
            .where((col("members") > 1) & (col("open") > 0))
            .withColumn("indexed", col("open"))
        )

    def _join(self, members: DataFrame, layouts: DataFrame) -> DataFrame:
        """Join each of a cell's first ``indexed`` blocks with itself and with every later block."""
        node_hash = xxhash64("node")
        percent = self._similarity.percent
        closed_block = col("open") + pmod(node_hash, col("closed"))
        block = when(col("settled"), closed_block).otherwise(
            pmod(node_hash, col("open"))
        )
        num_blocks = col("open") + col("closed")
        num_tiles = when(block < col("indexed"), num_blocks).otherwise(col("indexed"))
        tile_assignments = (
            members.join(layouts, "cell")
            .withColumn("other", explode(sequence(lit(0).cast("long"), num_tiles - 1)))
            .select("node", "cell", "other", block.alias("block"))
        )
        tile_cols = {
            "low_block": least("block", "other"),
            "high_block": greatest("block", "other"),
            "owned": transform("cells", lambda cell: cell == col("cell")),
        }
        return self._store(
            self._ordered.join(tile_assignments, "node")
            .withColumns(tile_cols)
            .drop("cells", "other")
            .groupBy("cell", "low_block", "high_block")
            .applyInArrow(lambda tile: similarity_join_tile(tile, percent), LINK_SCHEMA)
        )


def _summarise_links(
    nodes: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """For each ``digest``, return ``n_links`` per document and its component's ``first`` key."""
    roots = find_component_roots(links.select("node", "linked_to"), store)
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_roots = store(
        nodes.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    first_keys = store(
        nodes_with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    return nodes_with_roots.drop("first").join(first_keys, "root")
