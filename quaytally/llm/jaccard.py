"""Exact Jaccard similarity self-join on document shingle sets, using prefix trees.

1. Identical sets are deduplicated to one representative, and sets that can't match are filtered
   out. The rest are sorted in one global shingle order, rarest first (see `shingles`).
2. Sets that share an anchor form a family. Each family is split into blocks of bounded size, and
   each block is indexed in a prefix tree by a single task (see `set_blocks`).
3. Each tree is probed by the block's own sets, and by sets from other blocks that share a prefix
   shingle with the family at a position where the threshold is still reachable.

Connected components take two passes. In the first, a set probes only one block per target family.
Most families have just one block, and one is enough to connect a large cluster of near-duplicates.
The second pass probes every block of the remaining families, but skips probes between sets in the
same large component. The cost of a huge cluster is therefore roughly linear in its size rather than
quadratic, regardless of how it is distributed across families.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, greatest, lit

from quaytally.llm.batches import map_slices
from quaytally.llm.columns import named, text_of
from quaytally.llm.components import connected_components
from quaytally.llm.phases import checkpoint_and_release_shuffles
from quaytally.llm.set_blocks import BLOCK_KEY, all_links, search_blocks, spanning_links
from quaytally.llm.shingles import (
    SimilarityConfig,
    ordered_candidates,
    summarize_shingle_sets,
)
from quaytally.llm.skew import salted_join
from quaytally.operators.frames import broadcast_if_small, union_all
from quaytally.session import get_task_count

MAX_SETS_PER_BLOCK = 256
_MAX_SHINGLES_PER_BLOCK = 1_000_000
_FAMILY_KEY = ["anchor", "connected"]
_SET_COLUMNS = ("id", "version", "size", "shingles")


def jaccard_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    The similarity threshold is inclusive. Texts that are null or have no words match nothing, and
    long texts are compared in full. Ids must be integers. Rows that share an id are treated as one
    document with the matches of all its texts; a row with a null id has no component and matches
    nothing. Other columns are ignored, and empty input produces empty output. `block_sets` only
    tunes task size and does not affect the result.
    """
    join = _SimilarityJoin(docs, config, id_col, text_col, block_sets)
    blocked_sets = join.place(join.candidates)
    probes = join.visits(blocked_sets)
    components = join.connect(
        join.membership(), blocked_sets, _route_to_one_block(probes)
    )

    multi_block_probes = probes.filter("host.slices > 1")
    if not multi_block_probes.isEmpty():
        pending_ids = multi_block_probes.select("id").union(
            blocked_sets.filter("slices > 1").select("id")
        )
        sets = join.candidates.join(
            broadcast_if_small(pending_ids.distinct()), "id", "left_semi"
        )
        blocked_sets = join.place(join.regroup(sets, components))
        components = join.connect(
            components,
            blocked_sets,
            _replicate_to_all_blocks(join.visits(blocked_sets)),
        )
    return join.summaries.join(components, expr("id = node"), "left").selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(component, id) AS component_id"
    )


def jaccard_links(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first DataFrame has pairs of representatives, `a` < `b`, and their `similarity`. The second
    maps each `doc_id` to its `representative`, the smallest id with the same set. Edge cases are
    handled as in `jaccard_components`, which is preferable if near-duplicate clusters can be large.
    """
    join = _SimilarityJoin(docs, config, id_col, text_col, block_sets)
    blocked_sets = join.place(join.candidates)
    probes = _replicate_to_all_blocks(join.visits(blocked_sets))
    pairs = join.search(
        blocked_sets, probes, all_links, "a long, b long, similarity double"
    )
    return (
        pairs.groupBy("a", "b").agg(F.max("similarity").alias("similarity")),
        join.membership(),
    )


def count_links(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Add `n_links` to each row of `membership`, given the outputs of `jaccard_links`.

    `n_links` is the number of other rows that the row matches, including exact duplicates, which
    are counted without enumerating their pairs. It is zero for rows with a null id or no words.
    """
    group_sizes = membership.groupBy("representative").agg(count("*").alias("copies"))
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (representative, partner)"
    )
    partial_counts = [
        group_sizes.withColumn("copies", col("copies") - 1),
        symmetric_pairs.join(group_sizes.toDF("partner", "copies"), "partner"),
    ]
    counts = (
        union_all(partial_counts)
        .groupBy("representative")
        .agg(F.sum("copies").alias("n_links"))
    )
    joined = salted_join(membership, counts, "representative", col("doc_id"), "left")
    return joined.selectExpr(
        "doc_id", "representative", "coalesce(n_links, 0) AS n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each of the `jaccard_components`.

    All columns are preserved. Every row with a retained id is kept, as are rows with a null id.
    """
    components = jaccard_components(docs, config, id_col=id_col, text_col=text_col)
    duplicate_ids = broadcast_if_small(
        components.filter("doc_id <> component_id").select("doc_id")
    )
    is_duplicate = col("surplus.doc_id") == docs[id_col]
    return docs.join(duplicate_ids.alias("surplus"), is_duplicate, "left_anti")


class _SimilarityJoin:
    """Join stages shared by `jaccard_components` and `jaccard_links`.

    A family is keyed by `anchor` and `connected`, a flag indicating that its sets are known to be
    in one component. `slices` is the family's block count, and `slice` is a block index.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: SimilarityConfig,
        id_col: str,
        text_col: str,
        block_sets: int,
    ):
        self._ratio = config.ratio
        self._block_sets = block_sets
        texts = docs.select(
            named(id_col).cast("long").alias("id"),
            text_of(text_col).cast("binary").alias("text"),
        )
        self.summaries = summarize_shingle_sets(texts, config)
        valid_summaries = self.summaries.filter("id IS NOT NULL AND size > 0")
        self._classes = checkpoint_and_release_shuffles(
            valid_summaries.groupBy("digest").agg(F.min("id").alias("id"))
        )
        candidates = ordered_candidates(texts, valid_summaries, self._classes, config)
        self.candidates = candidates.withColumn("connected", lit(False))

    def membership(self) -> DataFrame:
        """Map each document to its representative, the smallest id with the same shingle set.

        Adaptive query execution handles the join skew caused by heavily duplicated texts.
        """
        representatives = self._classes.withColumnRenamed("id", "first")
        return self.summaries.join(representatives, "digest", "left").selectExpr(
            "id AS doc_id",
            "IF(id IS NULL, NULL, coalesce(first, id)) AS representative",
        )

    def place(self, sets: DataFrame) -> DataFrame:
        """Hash-partition each family's sets into blocks."""
        block_counts = sets.groupBy(_FAMILY_KEY).agg(
            self._blocks_needed().alias("slices")
        )
        joined = sets.join(
            broadcast_if_small(block_counts.filter("slices > 1")), _FAMILY_KEY, "left"
        )
        block_index = expr("int(pmod(xxhash64(id, version), slices))")
        return joined.fillna(1, "slices").withColumn("slice", block_index)

    def regroup(self, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Reassign each component larger than one block to its own `connected` family."""
        members = sets.join(components, expr("id = node"), "left").selectExpr(
            "id", "stored", "coalesce(component, id) AS component"
        )
        block_counts = members.groupBy("component").agg(
            self._blocks_needed().alias("slices")
        )
        large_components = broadcast_if_small(block_counts.filter("slices > 1"))
        assignments = (
            members.join(large_components, "component")
            .select("id", "component")
            .distinct()
        )
        return checkpoint_and_release_shuffles(
            sets.join(broadcast_if_small(assignments), "id", "left")
            .withColumn("connected", col("component").isNotNull())
            .withColumn("anchor", coalesce("component", "anchor"))
            .drop("component")
        )

    def visits(self, blocked_sets: DataFrame) -> DataFrame:
        """Pair each set with every target family (`host`) that may hold a match in another block.

        Uses prefix filtering: the first common shingle of two matching sets is in both prefixes.
        For each pair of families, only the smaller probes the other. When a set probes its own
        family, `home` is the index of its own block.
        """
        p, q = self._ratio.as_integer_ratio()
        explode_prefix_sql = "posexplode(slice(shingles, 1, leading)) AS (at, shingle)"
        prefix_shingles = blocked_sets.selectExpr("*", explode_prefix_sql).selectExpr(
            "id",
            "version",
            "size",
            "shingle",
            "slice",
            "struct(slices, anchor, connected) AS family",
            # Positional filter: the maximum size of a match if this is the first common shingle.
            f"({p + q} * bigint(stored - at) - {p} * size) div {p} AS reach",
        )
        inverted_index = checkpoint_and_release_shuffles(
            prefix_shingles.groupBy("shingle", col("family").alias("host")).agg(
                F.min("size").alias("host_size"), F.max("reach").alias("host_reach")
            )
        )
        return checkpoint_and_release_shuffles(
            prefix_shingles.join(inverted_index, "shingle")
            .filter("reach >= host_size AND host_reach >= size")
            .filter(
                "family < host OR (family = host AND host.slices > 1 AND NOT host.connected)"
            )
            .selectExpr(
                "id", "version", "host", "IF(family = host, slice, NULL) AS home"
            )
            .distinct()
        )

    def search(
        self, blocked_sets: DataFrame, probes: DataFrame, report: Callable, schema: str
    ) -> DataFrame:
        """Apply `report` to each block's prefix tree and the sets that probe it."""
        build_side = blocked_sets.select(
            *BLOCK_KEY, lit(False).alias("visits"), *_SET_COLUMNS, "frequency"
        )
        probe_side = probes.join(
            blocked_sets.select(*_SET_COLUMNS), ["id", "version"]
        ).select(
            "host.anchor",
            "host.connected",
            "slice",
            lit(True).alias("visits"),
            *_SET_COLUMNS,
        )
        # Assign a family's blocks to consecutive partitions; hashing would put several in one task.
        num_partitions = get_task_count(blocked_sets.sparkSession)
        partition_id = expr(f"pmod(hash(anchor, connected), {num_partitions}) + slice")
        partitioned_df = union_all([build_side, probe_side]).repartitionById(
            num_partitions, partition_id % num_partitions
        )
        processor = partial(search_blocks, threshold=self._ratio, report=report)
        return map_slices(
            partitioned_df.sortWithinPartitions(*BLOCK_KEY, "visits"), processor, schema
        )

    def connect(
        self, known_edges: DataFrame, blocked_sets: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Compute connected components over `known_edges` and the edges found by a block search."""
        new_edges = checkpoint_and_release_shuffles(
            self.search(blocked_sets, probes, spanning_links, "a long, b long")
        )
        return connected_components(new_edges.union(known_edges))

    def _blocks_needed(self) -> Column:
        load_factor = greatest(
            count("*") / self._block_sets, F.sum("stored") / _MAX_SHINGLES_PER_BLOCK
        )
        return ceil(load_factor).cast("int")


def _route_to_one_block(probes: DataFrame) -> DataFrame:
    """Route each probe to one block (`slice`) of its target family, chosen by hash."""
    block_index = expr("int(pmod(xxhash64(id, version, host), host.slices))")
    return probes.withColumn("slice", block_index).filter("slice IS DISTINCT FROM home")


def _replicate_to_all_blocks(probes: DataFrame) -> DataFrame:
    """Replicate each probe to every target block; within its own family, only to later blocks."""
    block_index = expr("explode(sequence(0, host.slices - 1))")
    return probes.withColumn("slice", block_index).filter(
        "home IS NULL OR slice > home"
    )
