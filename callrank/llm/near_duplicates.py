"""Near-duplicate detection by a Jaccard similarity join on word shingles, using an LSH forest.

1. Documents with the same shingle set are deduplicated into one *node* and compared only once.
2. Nodes that share a prefix in some tree share a *subtree* (an LSH bucket). Only these nodes are
   candidates for comparison.
3. Each candidate is assigned a primary bucket (`home`), the largest of its subtrees. Large buckets
   are split into blocks. A task processes one *tile*, a pair of blocks that share a subtree. Any
   two nodes are compared in at most one tile, however many trees they match in, and a large group
   is spread over many tiles of bounded size.
4. Each tile sorts its nodes' paths, matches prefixes from longest to shortest, and verifies each
   match against the full shingle sets. A pair that meets the threshold is a *link*.
5. The number of links found by only one tree is used to estimate how many were missed. While the
   estimated recall is below the target, the prefixes are shortened by another level.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    struct,
)

from callrank.frames import Store, scratch_space, scratch_table
from callrank.functions.sql import named_columns
from callrank.llm import ragged
from callrank.llm.chunks import arrow_schema, chunked_udf, normalise_text
from callrank.llm.components import find_connected_components
from callrank.llm.minhash import LEVELS, Shingles, prefix_shift
from callrank.llm.row_keys import bloom_might_contain, row_key
from callrank.llm.tiles import Links, find_links

_ALL_PARTNER_BLOCKS = """flatten(transform(partners, p ->
    transform(sequence(0, p.blocks - 1), n -> named_struct('home', p.home, 'number', n))))"""
_TO_OR_FROM_FIRST_BLOCK = """transform(sequence(0, if(block.number = 0, blocks - 1, 0)),
    n -> named_struct('home', home, 'number', n))"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for the similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity of a link.
        shingle_words: Number of words per shingle.
        target_recall: Minimum probability of finding a link exactly at the threshold, and minimum
            estimated recall. Links above the threshold are much more likely to be found.
        trees: Number of tries in the forest. More trees reach the recall with longer prefixes.
        block_shingles: Approximate number of shingles per block.
        block_nodes: Approximate maximum number of nodes per block, regardless of text length.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32
    block_shingles: int = 1 << 18
    block_nodes: int = 1 << 10

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.trees < 128):
            raise ValueError(
                "the threshold must be in (0, 1], and there must be 1 to 127 trees"
            )
        if self.expected_recall(1) < self.target_recall:
            raise ValueError(
                "so few trees can't reach the target recall at this threshold"
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides in any tree at `depth`."""
        return 1 - (1 - self.threshold**depth) ** self.trees


class _TileOutput(NamedTuple):
    """The column builder and schema for a tile's output.

    `found` sums to the total number of links, and `lone` to the number found by only one tree.
    """

    columns: Callable[[pa.Table, Links], dict]
    ddl: str


def _emit_pairs(tile: pa.Table, links: Links) -> dict:
    nodes = tile["node"].to_numpy()
    return {
        "a": nodes[links.one],
        "b": nodes[links.other],
        "similarity": links.similarity,
        "found": np.ones_like(links.one),
        "lone": links.is_lone.astype(int),
    }


def _emit_nodes(tile: pa.Table, links: Links) -> dict:
    """Aggregate links into each node's linked document count and component representative."""
    size = len(tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = links.one, links.other
    link_counts = np.bincount(left, copies[right], size) + np.bincount(
        right, copies[left], size
    )
    columns = {
        "node": nodes,
        "leader": nodes[links.leaders(size)],
        "linked": link_counts.astype(np.int64),
        "found": np.bincount(left, minlength=size),
        "lone": np.bincount(left[links.is_lone], minlength=size),
    }
    return {name: column[link_counts > 0] for name, column in columns.items()}


_PAIR_OUTPUT = _TileOutput(
    _emit_pairs, "a long, b long, similarity double, found long, lone long"
)
_NODE_OUTPUT = _TileOutput(
    _emit_nodes, "node long, leader long, linked long, found long, lone long"
)


class _LshForest:
    """An LSH forest over documents. `rows` maps each to a `fingerprint`, which identifies a node.

    Aggregates over potentially skewed keys are materialised before being joined back. Both sides
    are then shuffled only for the join, which lets adaptive execution split the skewed partitions.
    """

    def __init__(self, docs: DataFrame, settings: SimilarityConfig, store: Store):
        def compute_signatures(texts: pa.Array) -> dict:
            shingles = Shingles.of(texts, settings.shingle_words)
            paths = list(shingles.paths(settings.trees))
            return {"fingerprint": shingles.fingerprints(), "paths": paths}

        self._settings, self._store = settings, store
        self._texts = docs.select(row_key(), normalise_text().alias("text"))
        signature = chunked_udf(
            compute_signatures, "fingerprint binary, paths array<long>"
        )("text")
        rows = store(
            self._texts.withColumn("signed", signature).select("row_key", "signed.*")
        )
        nodes = rows.groupBy("fingerprint").agg(
            F.min("row_key").alias("row_key"),
            F.min("row_key.doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("paths").alias("paths"),
        )
        self.rows = rows.select("row_key", "fingerprint")
        self.nodes = store(nodes.withColumn("node", monotonically_increasing_id()))

    def _sharers(self, depth: int) -> DataFrame:
        """Return the candidate nodes with their shared `subtrees`, `shingles` and `home` bucket."""
        shingle_size = self._settings.shingle_words

        def compute_shingles(texts: pa.Array) -> dict:
            sets = Shingles.of(texts, shingle_size)
            return {
                "shingles": ragged.pack(sets.hashes, sets.offsets),
                "n": np.diff(sets.offsets),
            }

        prefixes = f"transform(paths, path -> shiftright(path, {prefix_shift(depth)}))"
        members = self.nodes.selectExpr("node", f"explode({prefixes}) AS subtree")
        shared_subtrees = self._store(
            members.groupBy("subtree").count().filter("count > 1")
        )
        largest_subtree = "max(struct(count, subtree)).subtree"
        candidates = self._store(
            members.join(shared_subtrees, "subtree")
            .groupBy("node")
            .agg(*named_columns(subtrees="collect_list(subtree)", home=largest_subtree))
            .join(self.nodes, "node")
        )
        texts = self._texts.filter(bloom_might_contain(candidates)).dropDuplicates(
            ["row_key"]
        )
        shingled = chunked_udf(compute_shingles, "shingles binary, n long")("text")
        joined = candidates.join(texts, "row_key").withColumn("shingled", shingled)
        return self._store(joined.select(*candidates.columns, "shingled.*"))

    def _seats(self, candidates: DataFrame) -> DataFrame:
        """Assign each node a `block`, along with the number of `blocks` in its primary bucket."""
        settings = self._settings
        load = f"greatest(sum(n) / {settings.block_shingles}, count(*) / {settings.block_nodes})"
        block_counts = candidates.groupBy("home").agg(
            *named_columns(blocks=f"least(count(*), ceil({load}))")
        )
        block = (
            "named_struct('home', home, 'number', pmod(xxhash64(fingerprint), blocks))"
        )
        joined = candidates.join(self._store(block_counts), "home")
        return self._store(
            joined.select(
                "node", "subtrees", "home", "blocks", *named_columns(block=block)
            )
        )

    def _meetings(self, candidates: DataFrame) -> DataFrame:
        """Return one row per node and `partner` block that it must be compared with."""
        assignments = self._seats(candidates)
        members = assignments.selectExpr(
            "node", "struct(home, blocks) home", "explode(subtrees) subtree"
        )
        buckets = self._store(
            members.groupBy("subtree").agg(collect_set("home").alias("homes"))
        )
        partners = (
            members.join(buckets, "subtree")
            .groupBy("node")
            .agg(*named_columns(partners="array_distinct(flatten(collect_set(homes)))"))
        )
        assigned = candidates.join(
            assignments.select("node", "block").join(partners, "node"), "node"
        )
        return assigned.withColumn("partner", explode(expr(_ALL_PARTNER_BLOCKS)))

    def _compare(
        self, comparisons: DataFrame, depth: int, output: _TileOutput
    ) -> DataFrame:
        """Group nodes by tile and return each tile's links in the given `output` format."""
        schema = arrow_schema(output.ddl)
        threshold = self._settings.threshold

        def compare_tile(tile: pa.Table) -> pa.Table:
            return pa.table(
                output.columns(tile, find_links(tile, depth, threshold)), schema
            )

        tile_columns = named_columns(
            tile="struct(least(block, partner), greatest(block, partner))",
            side="int(block > partner) - int(block < partner)",
        )
        tiles = comparisons.select(
            *tile_columns, "node", "copies", "paths", "shingles"
        ).groupBy("tile")
        return self._store(tiles.applyInArrow(compare_tile, output.ddl))

    def _shortening(self, search: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
        """Shorten the prefixes until both the expected and estimated recall reach the target."""
        settings = self._settings
        for depth in range(LEVELS, 0, -1):
            if settings.expected_recall(depth) < settings.target_recall:
                continue
            links = search(self._sharers(depth), depth)
            n_found, n_single_tree = (
                links.groupBy().sum("found", "lone").fillna(0).first()
            )
            # Leaving one tree out would lose n_single_tree / trees links; about as many are missed.
            if n_found >= settings.target_recall * (
                n_found + n_single_tree / settings.trees
            ):
                break
        return links

    def all_links(self, output: _TileOutput) -> DataFrame:
        """Return all links in the given `output` format."""

        def search(candidates: DataFrame, depth: int) -> DataFrame:
            return self._compare(self._meetings(candidates), depth, output)

        return self._shortening(search)

    def connecting_links(self) -> DataFrame:
        """Return per-node summaries of enough links to identify every connected component.

        The blocks of a large bucket are first compared only with its first block. Each resulting
        component becomes its own bucket, with a negative id, and needs no further internal
        comparisons. A huge group of near duplicates thus takes linear rather than quadratic time.
        """

        def search(candidates: DataFrame, depth: int) -> DataFrame:
            large_bucket_nodes = (
                self._seats(candidates)
                .filter("blocks > 1")
                .select("node", "block", "blocks")
            )
            if large_bucket_nodes.count() == 0:
                return self._compare(self._meetings(candidates), depth, _NODE_OUTPUT)
            partner = explode(expr(_TO_OR_FROM_FIRST_BLOCK))
            first_pass = candidates.join(large_bucket_nodes, "node").withColumn(
                "partner", partner
            )
            initial_links = self._compare(first_pass, depth, _NODE_OUTPUT)
            components = self._store(self._roots(initial_links).select("node", "root"))
            labelled = candidates.join(components, "node", "left")
            comparisons = self._meetings(
                labelled.withColumn("home", expr("coalesce(-1 - root, home)"))
            )
            remaining = comparisons.filter("home >= 0 OR home != partner.home")
            return initial_links.union(self._compare(remaining, depth, _NODE_OUTPUT))

        return self._shortening(search)

    def _roots(self, summaries: DataFrame) -> DataFrame:
        """Return each linked `node` with its `linked` document count and component `root`."""
        nodes = summaries.groupBy("node").agg(
            *named_columns(a="min(leader)", linked="sum(linked)")
        )
        # Most components lie within one tile. Only nodes with several leaders add edges to follow.
        edges = summaries.selectExpr("node", "leader AS b").join(nodes, "node")
        roots = find_connected_components(edges, self._store).withColumnRenamed(
            "node", "a"
        )
        return nodes.join(roots, "a", "left").selectExpr(
            "node", "linked", "nvl(root, a) AS root"
        )

    def classes(self, summaries: DataFrame) -> DataFrame:
        """Return each row's `row_key`, `n_links` and `first_row` (its class's lowest-id key)."""
        nodes = self.nodes.join(self._roots(summaries), "node", "left").select(
            "fingerprint",
            *named_columns(
                root="nvl(root, node)", n_links="copies - 1 + nvl(linked, 0)"
            ),
        )
        rows = self._store(self.rows.join(nodes, "fingerprint").drop("fingerprint"))
        first_row = named_columns(
            first_row="min(struct(row_key.doc_id IS NULL, row_key)).row_key"
        )
        return rows.join(self._store(rows.groupBy("root").agg(*first_row)), "root")


def similar_pairs(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return links between distinct shingle sets: `doc_id`, the larger `other_id`, `similarity`.

    Each set is identified by its smallest document id. See `similarity_classes` for edge cases.
    """
    with scratch_space(docs.sparkSession) as store:
        forest = _LshForest(docs, settings, store)
        links = forest.all_links(_PAIR_OUTPUT)
        for side in "ab":
            links = links.join(
                forest.nodes.selectExpr(f"node {side}", f"first_id {side}_id"), side
            )
        pairs = links.selectExpr("sort_array(array(a_id, b_id)) AS ids", "similarity")
        return scratch_table(
            pairs.selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "similarity")
        )


def similarity_classes(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `class_id` and `n_links`.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates.
    A class is a connected component, identified by its smallest id. Links are counted within the
    tiles and never emitted, so the output for a large group is no larger than the group.

    Shingling follows `Shingles.of`: null, empty and blank texts are duplicates of each other, and a
    text shorter than a shingle matches only its duplicates. Rows with duplicate or null ids are
    treated like any other. Other columns are ignored, and empty input gives empty output.
    """
    with scratch_space(docs.sparkSession) as store:
        forest = _LshForest(docs, settings, store)
        rows = forest.classes(forest.all_links(_NODE_OUTPUT))
        columns = ("row_key.doc_id", "first_row.doc_id AS class_id", "n_links")
        return scratch_table(rows.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each of the `similarity_classes`, unchanged.

    If several rows share that id and text, an arbitrary one is kept.
    """
    with scratch_space(docs.sparkSession) as store:
        forest = _LshForest(docs, settings, store)
        linked = forest.classes(forest.connecting_links()).filter("n_links > 0")
        key_counts = linked.groupBy(
            "row_key", *named_columns(stays="row_key = first_row")
        ).count()
        duplicate_keys = scratch_table(
            key_counts.filter("NOT stays OR count > 1").drop("count")
        )
    rows = docs.select(row_key(), struct("*").alias("row"))
    is_candidate = bloom_might_contain(duplicate_keys)
    candidates = rows.filter(is_candidate).dropDuplicates(["row_key"])
    deduplicated = candidates.join(
        duplicate_keys.filter("NOT stays"), "row_key", "left_anti"
    )
    return rows.filter(~is_candidate).union(deduplicated).select("row.*")
