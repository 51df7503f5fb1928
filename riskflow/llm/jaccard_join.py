"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Prefix filtering reduces the similarity threshold to an overlap of two shingles between short prefixes. That overlap
join is size-aware (Deng, Tao and Li, 2018): light prefixes enumerate their two-shingle subsets, heavy prefixes scan
posting lists, and the size boundary between them is chosen to minimise the estimated cost.

For the smaller of two matching sets, the overlap lies in the head of its prefix, roughly the rarer half (Xiao et al.,
2008). Only heads probe for candidates, so texts that share a template but are not near-duplicates are never paired.

Exact duplicates collapse into one set. Sets with the same anchor form a family, which is partitioned into blocks of
bounded size. Postings reference blocks, and each candidate block pair (a tile) is verified as a whole, so document
pairs are never materialized as rows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.batches import unique_column_name
from riskflow.llm.components import connected_components
from riskflow.llm.jaccard_tiles import (
    POSTINGS_SCHEMA,
    LINK_SUMMARY_SCHEMA,
    compare_tiles,
    build_postings,
)
from riskflow.llm.shingle_sets import PREFIX_OVERLAP, build_shingle_sets
from riskflow.operators.joins import join_lookup, broadcast_if_small
from riskflow.runtime import materialize
from riskflow.sources.workspace import Workspace

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_SETS_SETTING = "spark.riskflow.blockSets"

_BLOCK_SETS = 512
# A set with more shingles than this occupies multiple slots in its block.
_SHINGLES_PER_SLOT = 512
_LARGE_FAMILY_BLOCKS, _TREE_FAN_OUT = 4, 16
# Longer prefixes are treated as heavy regardless of cost, which bounds the number of subsets per block.
_MAX_BOUNDARY = 128


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent`` (51 to 100).

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected
    component. Large families of near-duplicates are first connected along a tree of their blocks. The join then skips
    pairs that are already connected, so these families take roughly linear time and the components remain exact.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than ``shingle_size`` words
    forms one shingle; a null or blank text has no shingles and matches nothing. Texts are never truncated. Rows are
    deduplicated by id, keeping the maximum text. Rows with a null id are dropped and other columns are ignored.
    Empty input produces empty output.
    """
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        join = _SetSimilarityJoin(docs, shingle_size, percent, workspace)
        assignments, link_summaries = join.deal(join.sets), []
        large_families = assignments.filter(F.col("n_blocks") >= _LARGE_FAMILY_BLOCKS)
        if not large_families.isEmpty():
            tree_edges = (
                large_families.filter("part > 0")
                .select("block", "parent_block")
                .distinct()
            )
            link_summaries.append(
                join.check(
                    large_families,
                    join.propose(large_families.filter("part = 0")).union(tree_edges),
                )
            )
            assignments = join.deal(
                _ungroup_small_groups(join.grouped(*link_summaries))
            )
        link_summaries.append(join.check(assignments, join.propose(assignments)))
        return materialize(join.documents(join.grouped(*link_summaries)))


def jaccard_join(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the rows of ``near_duplicate_groups`` plus ``n_links``, the number of other documents matched directly.

    Counting links means no pair can be skipped: every block pair in a family of distinct near-duplicates is verified.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        join = _SetSimilarityJoin(docs, shingle_size, percent, workspace)
        assignments = join.deal(join.sets)
        link_summary = join.check(assignments, join.propose(assignments))
        link_counts = link_summary.groupBy(F.col("node").alias("set_id")).agg(
            F.sum("n_links").alias("n_links")
        )
        sets = join.grouped(link_summary).join(link_counts, "set_id", "left")
        total_links = (
            F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        )
        return materialize(join.documents(sets, total_links.alias("n_links")))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_groups`` group, preserving all columns.

    Null and blank texts belong to no group and are kept, as are rows with a null id. Rows that share an id are
    deduplicated to the one with the maximum text. Ties are broken by a hash of the whole row, so the result is
    deterministic across partitionings and retries.
    """
    docs = _deduplicate_by_id(docs)
    join_key = unique_column_name(docs, "dropped_id")
    groups = near_duplicate_groups(docs, shingle_size, percent)
    duplicate_ids = groups.filter("doc_id != component_id").select(
        F.col("doc_id").alias(join_key)
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        F.col("doc_id") == F.col(join_key),
        "left_anti",
    )


def choose_boundary(assignments: DataFrame) -> int:
    """Return the prefix length up to which enumerating subsets is cheaper overall than scanning posting lists.

    Cost is the number of postings a set visits, amortised over the sets in its block. The estimate assumes that a
    subset's posting list contains the set's own family, and that documents containing a shingle fill their blocks
    as densely as that family does.
    """
    enumeration_cost = (
        F.col("n_prefix") * (F.col("n_prefix") - 1) / 2 * F.col("n_blocks")
    )
    scan_cost = F.col("scan_length") / F.col("block_documents")
    savings = np.zeros(_MAX_BOUNDARY + 1)
    by_length = assignments.filter(F.col("n_prefix") <= _MAX_BOUNDARY).groupBy(
        "n_prefix"
    )
    for length, saving in by_length.agg(
        F.sum((scan_cost - enumeration_cost) / F.col("block_sets"))
    ).collect():
        savings[length] = saving
    return int(np.argmax(np.cumsum(savings)))


class _SetSimilarityJoin:
    """Intermediate tables for one join. ``sets`` has one narrow row per candidate set, keyed by its smallest doc id."""

    def __init__(
        self, docs: DataFrame, shingle_size: int, percent: int, workspace: Workspace
    ):
        if not 50 < percent <= 100:
            raise ValueError(
                f"the similarity must be from 51 to 100 percent, not {percent}"
            )
        self._percent, self._work = percent, workspace
        self._documents = workspace.store(
            build_shingle_sets(
                _deduplicate_by_id(docs.select("doc_id", "text")), shingle_size, percent
            )
        )
        dedup_keys = "twin_key", "n_shingles", "n_prefix", "scan_length", "anchor"
        by_set = self._documents.filter("n_prefix > 0").groupBy(*dedup_keys)
        self.sets = workspace.store(
            by_set.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
        )

    def deal(self, sets: DataFrame) -> DataFrame:
        """Hash-partition each family by set id into as many blocks as its size requires.

        Sets with an existing ``group`` share blocks only within that group. Every other block becomes its own group.
        """
        if "group" not in sets.columns:
            sets = sets.withColumn("group", F.lit(None).cast("long"))
        n_blocks = F.least(F.ceil(_estimate_block_count(sets)), F.count("*"))
        family_stats = sets.groupBy("group", "anchor").agg(
            n_blocks.alias("n_blocks"),
            (F.count("*") / n_blocks).alias("block_sets"),
            (F.sum("copies") / n_blocks).alias("block_documents"),
        )
        bucket = F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))
        block, parent = (
            F.xxhash64("group", "anchor", index)
            for index in (bucket, F.floor(bucket / _TREE_FAN_OUT))
        )
        block_cols = {
            "part": bucket,
            "block": block,
            "parent_block": parent,
            "group": F.coalesce("group", block),
        }
        return self._work.store(
            join_lookup(
                sets.drop("twin_key"), family_stats, ["group", "anchor"]
            ).withColumns(block_cols)
        )

    def propose(self, assignments: DataFrame) -> DataFrame:
        """Return candidate block pairs that share a subset, or two scanned posting lists, within a prefix head."""
        boundary = choose_boundary(assignments)
        percent = self._percent

        def build_partition_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return build_postings(batches, boundary, percent)

        prefix = F.slice("shared", 1, F.col("n_prefix").cast("int"))
        postings = self._work.store(
            self._blocks(assignments, prefix).mapInArrow(
                build_partition_postings, POSTINGS_SCHEMA
            )
        )
        other_cols = (
            F.col(name).alias(f"other_{name}")
            for name in ("group", "block", "scans", "in_head")
        )
        other_postings = postings.select("list", *other_cols)
        group_keys = ["list", "other_group", "other_in_head"]
        # Join on each posting list's groups before expanding to blocks, so blocks in the same group are never paired.
        head_postings = postings.filter("in_head")
        group_matches = head_postings.join(
            other_postings.select(*group_keys).distinct(), "list"
        )
        deduplicated = group_matches.filter(
            "other_group < group OR (other_group > group AND NOT other_in_head)"
        )
        cross_pairs = deduplicated.join(other_postings, group_keys).filter(
            "scans OR other_scans"
        )
        self_pairs = head_postings.filter(
            "group = block AND scans AND repeated"
        ).withColumn("other_block", F.col("block"))
        pair_key = F.greatest("block", "other_block").alias("block"), F.least(
            "block", "other_block"
        ).alias("other_block")
        by_pair = cross_pairs.unionByName(self_pairs, allowMissingColumns=True).groupBy(
            *pair_key
        )
        overlaps = by_pair.agg(F.sum("evidence").alias("evidence"))
        return overlaps.filter(F.col("evidence") >= PREFIX_OVERLAP).drop("evidence")

    def check(self, assignments: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate block pairs with ``compare_tiles``. Hot blocks are salted to replicate in two stages."""
        percent = self._percent

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return compare_tiles(batches, percent)

        block_ids = F.array_distinct(F.array("block", "other_block"))
        block_refs = self._work.store(pairs).select(
            F.struct("*").alias("tile"), F.explode(block_ids).alias("block")
        )
        salt_counts = block_refs.groupBy("block").agg(
            F.ceil(F.sqrt(F.count("*") / _TREE_FAN_OUT)).alias("n_salts")
        )
        salted_refs = join_lookup(block_refs, salt_counts, ["block"]).withColumn(
            "salt", F.pmod(F.xxhash64("tile"), F.col("n_salts"))
        )
        salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
        salted_blocks = (
            self._blocks(assignments, F.col("shared"))
            .join(salt_counts, "block")
            .withColumn("salt", salts)
        )
        tiles = (
            salted_refs.join(salted_blocks, ["block", "salt"])
            .groupBy("tile")
            .agg(F.collect_list("sets").alias("sides"))
        )
        block_pairs = tiles.select(
            F.get("sides", 0).alias("sets"), F.get("sides", 1).alias("other_sets")
        )
        return self._work.store(
            block_pairs.mapInArrow(verify_pairs, LINK_SUMMARY_SCHEMA)
        )

    def grouped(self, *link_summaries: DataFrame) -> DataFrame:
        """Return the sets with ``group``, the smallest set id in each set's connected component."""
        edges = (
            reduce(lambda acc, more: acc.union(more), link_summaries)
            .filter("root < node")
            .select("node", "root")
        )
        roots = connected_components(edges, self._work).withColumnRenamed(
            "node", "set_id"
        )
        return (
            self.sets.join(roots, "set_id", "left")
            .withColumn("group", F.coalesce("root", "set_id"))
            .drop("root")
        )

    def documents(self, grouped_sets: DataFrame, *more: Column) -> DataFrame:
        """Return every document with its set's group as ``component_id``, falling back to its own id."""
        docs = self._documents.select("doc_id", "n_shingles", "twin_key")
        # Give unmatchable documents a unique join key so that null keys do not skew a single task.
        keyed = docs.withColumn(
            "twin_key", F.coalesce("twin_key", F.unhex(F.hex("doc_id")))
        )
        joined = join_lookup(keyed, grouped_sets.drop("n_shingles"), ["twin_key"])
        return joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("group", "doc_id").alias("component_id"),
            *more,
        )

    def _blocks(self, assignments: DataFrame, shingles: Column) -> DataFrame:
        """Collect the sets into one row per block, each with the given slice of its shared shingles."""
        block_lookup = assignments.select(
            F.col("set_id").alias("doc_id"), "copies", "group", "block"
        )
        members = self._documents.filter("n_prefix > 0").join(
            broadcast_if_small(block_lookup), "doc_id"
        )
        sets = F.collect_list(
            F.struct("doc_id", "n_shingles", "copies", shingles.alias("shingles"))
        )
        return members.groupBy("block").agg(
            F.first("group").alias("group"), sets.alias("sets")
        )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``. Texts are shuffled only if an id-only check finds duplicates."""
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    max_row = F.max_by(
        F.struct("*"), F.struct("text", F.xxhash64(F.struct("*").cast("string")))
    ).alias("row")
    return (
        docs_with_id.groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
        .union(docs.filter(F.isnull("doc_id")))
    )


def _estimate_block_count(sets: DataFrame) -> Column:
    """Return an aggregate expression for the fractional number of blocks the sets would fill."""
    sets_per_block = int(
        sets.sparkSession.conf.get(BLOCK_SETS_SETTING, str(_BLOCK_SETS))
    )
    return F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)) / sets_per_block


def _ungroup_small_groups(grouped_sets: DataFrame) -> DataFrame:
    """Null out groups smaller than one block; re-verifying their sets is cheaper than keeping them separate."""
    group_sizes = grouped_sets.groupBy("group").agg(
        _estimate_block_count(grouped_sets).alias("filled")
    )
    joined = join_lookup(grouped_sets, group_sizes.filter("filled >= 1"), ["group"])
    return joined.withColumn(
        "group", F.when(F.isnotnull("filled"), F.col("group"))
    ).drop("filled")
