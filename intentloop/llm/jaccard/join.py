"""Jaccard similarity self-join on word shingles, and clustering of the matching documents.

Text is split into words on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds
its distinct n-grams of `width` words, or a single shingle if it has fewer words. Two documents
match if 100 * intersection >= `percent` * union. The join is exact up to 64-bit hash collisions.

A null or blank text has an empty set and matches nothing. Rows with a null id are ignored, and
duplicate ids are resolved by keeping the row with the greatest text. Empty input gives an empty
result, and texts are never truncated.

Candidates are found by prefix filtering: matching documents share one of their rarest posting
lists, so each document is assigned only to the *anchors* (the smallest members) of those lists. An
anchor with many documents is split into blocks, and a *cell*, the input of one UDF call, never
holds more than two blocks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloop.llm.components import find_connected_components
from intentloop.llm.corpus import deduplicate_by_id, repartition_texts
from intentloop.llm.jaccard.index import index_documents
from intentloop.llm.jaccard.search import Cell
from intentloop.operators.joins import join_summary, skew_join
from intentloop.operators.salting import explode_salts
from intentloop.operators.sizing import get_shuffle_partitions
from intentloop.scratch import materialize

SHINGLE_WIDTH = 5
MIN_JACCARD_PERCENT = 75

# Minimum and maximum posting list entries per block, including a fixed overhead per document.
# Blocks are hash-partitioned, so within these bounds each task gets several to balance the load.
BLOCK_ENTRIES = (4_000, 200_000)
_BLOCKS_PER_TASK = 4
_ENTRIES_PER_DOCUMENT = 100

# Expected number of sampled pivots per anchor. They are replicated to all of its blocks, along
# with its most typical document and its smallest one.
_N_PIVOTS = 4

# Set sizes within one band differ by less than this factor.
_BAND_FACTOR = 1.03


def find_similar_groups(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its component.

    Documents already known to be connected are not compared, so the cost of a large group of near
    duplicates is linear in its size. Each block is searched on its own first; then every document
    outside its anchor's largest component probes all of that anchor's documents of compatible size.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text")), width, percent
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep one row for each group's smallest id and all rows with a null id, with all columns."""
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _assign_components(unique_docs, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduplicated = unique_docs.join(materialize(duplicate_ids), "doc_id", "left_anti")
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = MIN_JACCARD_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to sets.

    Pairs have `left_id` < `right_id`, `overlap` and `jaccard`; a set is identified by its smallest
    document id. The second DataFrame maps each `doc_id` to that `representative`. The pair count is
    quadratic in the number of near duplicates, so prefer `find_similar_groups` if groups suffice.
    """
    members, sets = _find_candidate_sets(
        deduplicate_by_id(docs.select("doc_id", "text")), width, percent
    )
    anchored = _join_anchors(sets, _summarise_anchors(sets, _block_count(sets)))
    own_block = _hash_to_block("blocks")
    index_rows = _assign_to_cells(
        anchored, own_block, explode_salts(own_block + 1), asks=False
    )
    target_block = F.explode(F.sequence(own_block, F.col("blocks") - 1))
    probe_rows = _assign_to_cells(anchored, target_block, own_block, answers=False)

    def find_cell_pairs(rows: pa.Table) -> pa.Table:
        cell = Cell(rows, percent)
        probes, matches, overlap = np.fromiter(cell.links(), np.dtype((np.int64, 3))).T
        left, right = np.sort([cell.ids[probes], cell.ids[matches]], axis=0)
        jaccard = overlap / (cell.sizes[probes] + cell.sizes[matches] - overlap)
        names = ["left_id", "right_id", "overlap", "jaccard"]
        return pa.table([left, right, overlap, jaccard], names)

    schema = "left_id long, right_id long, overlap long, jaccard double"
    return (
        _per_cell(
            index_rows.unionByName(probe_rows), find_cell_pairs, schema
        ).distinct(),
        members,
    )


def count_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute `n_links` per document from `find_similar_pairs` output, including identical sets."""
    key = ["representative"]
    member_counts = materialize(members.groupBy(*key).agg(F.count("*").alias("n")))
    forward = pairs.select("left_id", "right_id")
    reverse = pairs.select("right_id", "left_id")
    edges = skew_join(
        materialize(forward.union(reverse).toDF("asking", *key)), member_counts, key
    )
    counts = member_counts.withColumn("n", F.col("n") - 1).union(
        edges.select("asking", "n")
    )
    totals = counts.groupBy(*key).agg(F.sum("n").alias("n_links"))
    return skew_join(members, totals, key).select("doc_id", "n_links")


def _assign_components(unique_docs: DataFrame, width: int, percent: int) -> DataFrame:
    members, sets = _find_candidate_sets(unique_docs, width, percent)
    anchors = _summarise_anchors(sets, block_count := _block_count(sets))
    roots = find_connected_components(
        _find_component_merges(
            _build_intra_block_cells(_join_anchors(sets, anchors)), percent
        )
    )
    if not (split_anchors := anchors.filter("blocks > 1")).isEmpty():
        doc_roots = roots.select(F.col("node").alias("doc_id"), "root")
        labelled = sets.join(doc_roots, "doc_id", "left").withColumn(
            "label", F.nvl("root", "doc_id")
        )
        anchored = materialize(
            _join_anchors(labelled, materialize(split_anchors)).drop("blocks")
        )
        cells = _build_cross_block_cells(anchored, block_count, percent)
        if not (
            cross_block_edges := materialize(_find_component_merges(cells, percent))
        ).isEmpty():
            roots = find_connected_components(roots.unionByName(cross_block_edges))
    members_with_roots = skew_join(
        members,
        roots.withColumnRenamed("node", "representative"),
        ["representative"],
        "left",
    )
    component = F.coalesce("root", "representative").alias("component_id")
    return members_with_roots.select("doc_id", "n_shingles", component)


def _find_candidate_sets(
    unique_docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative, and the sets with enough shared shingles to match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    profiles, shared = index_documents(repartition_texts(unique_docs), width)
    duplicate_digests = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    members = materialize(
        skew_join(
            profiles.drop("frequent"), duplicate_digests, ["digest"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("first", "doc_id").alias("representative"),
        )
    )
    representatives = profiles.join(
        members.filter("doc_id = representative"), "doc_id", "left_semi"
    )
    posting_lists = F.coalesce(F.concat("lists", "frequent"), "frequent")
    sets = representatives.join(shared, "doc_id", "left").withColumn(
        "lists", posting_lists
    )
    sets = sets.withColumn(
        "shared", F.expr("aggregate(lists.weight, 0L, (a, b) -> a + b)")
    )
    sets = sets.filter(f"100 * shared >= {percent} * n_shingles AND shared > 0")
    # A posting list is in the prefix if it and the longer lists could still reach the threshold.
    prefix_length = f"""aggregate(lists.weight, named_struct('lists', 0, 'left', shared), (so, weight) ->
        named_struct('lists', so.lists + int(100 * so.left >= {percent} * n_shingles),
                     'left', so.left - weight)).lists"""
    sets = sets.withColumn("lists", F.sort_array("lists")).selectExpr(
        "doc_id",
        "n_shingles",
        "doc_id AS label",
        f"shared * {100 + percent} DIV {percent} - n_shingles AS largest_partner",
        "aggregate(lists, 0L, (sum, one) -> sum + one.length * one.weight) / n_shingles AS company",
        "lists.list_id AS list_ids",
        "lists.weight AS weights",
        f"array_distinct(slice(lists.anchor, 1, {prefix_length})) AS anchors",
        f"size(lists) + {_ENTRIES_PER_DOCUMENT} AS entries",
    )
    return members, materialize(sets)


def _explode_anchors(sets: DataFrame) -> DataFrame:
    return sets.withColumn("anchor", F.explode("anchors")).drop("anchors")


def _block_count(sets: DataFrame) -> Column:
    """Return an aggregate expression for the number of blocks that a group of sets needs."""
    total_entries = (
        sets.agg(F.sum(F.size("anchors").cast("long") * F.col("entries"))).first()[0]
        or 0
    )
    block_size = int(
        np.clip(
            total_entries / get_shuffle_partitions(sets) / _BLOCKS_PER_TASK,
            *BLOCK_ENTRIES,
        )
    )
    return F.least(
        F.ceil(F.sum("entries") / block_size), F.ceil(F.count("*") / _N_PIVOTS)
    ).cast("int")


def _hash_to_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "anchor"), F.col(count_col)).cast("int")


def _summarise_anchors(sets: DataFrame, block_count: Column) -> DataFrame:
    """Return the anchors that have multiple documents, with their block count and two pivots."""
    groups = _explode_anchors(sets).groupBy("anchor")
    anchors = groups.agg(
        F.count("*").alias("documents"),
        block_count.alias("blocks"),
        F.min(F.struct("n_shingles", "doc_id")).alias("smallest"),
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("typical"),
    )
    return materialize(anchors.filter("documents > 1"))


def _join_anchors(sets: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join documents to their anchors, skipping those whose smallest set is too large to match."""
    anchored = skew_join(_explode_anchors(sets), anchors, ["anchor"])
    return anchored.filter("largest_partner >= smallest.n_shingles")


def _assign_to_cells(
    df: DataFrame,
    block: Column,
    probe_block: Column,
    asks: bool = True,
    answers: bool = True,
) -> DataFrame:
    """Assign rows to cells, each of which pairs an indexed `block` with a `probe_block`."""
    role_flags = F.lit(asks).alias("asks"), F.lit(answers).alias("answers")
    cell_key = "anchor", block.alias("block"), probe_block.alias("party")
    return df.select(
        *cell_key, *role_flags, "doc_id", "label", "n_shingles", "list_ids", "weights"
    )


def _build_intra_block_cells(anchored: DataFrame) -> DataFrame:
    """Build one cell per block, replicating each anchor's pivots to connect its blocks."""
    sample_bucket = F.pmod(F.xxhash64("anchor", "doc_id"), "documents")
    is_pivot = (sample_bucket < _N_PIVOTS) | F.expr(
        "doc_id IN (smallest.doc_id, typical)"
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.array(_hash_to_block("blocks"))
    return _assign_to_cells(
        anchored, F.explode(F.when(is_pivot, all_blocks).otherwise(own_block)), F.lit(0)
    )


def _build_cross_block_cells(
    anchored: DataFrame, block_count: Column, percent: int
) -> DataFrame:
    """Build cells to find matches for the documents outside an anchor's largest component.

    These probe all of the anchor's documents of compatible size. Each size band becomes a separate
    anchor, with its own indexed blocks and probe blocks.
    """

    def get_band(size: Column) -> Column:
        return F.floor(F.log(_BAND_FACTOR, F.greatest(size, F.lit(1))))

    def rekey_by_band(df: DataFrame, bands: Column) -> DataFrame:
        return df.withColumn("band", bands).withColumn(
            "anchor", F.xxhash64("anchor", "band")
        )

    size = F.col("n_shingles")
    max_match_size = F.col("largest_partner")
    component_sizes = anchored.groupBy("anchor", "label").count().groupBy("anchor")
    largest_components = component_sizes.agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )
    unmerged = materialize(
        join_summary(anchored, largest_components, ["anchor"]).filter("label != main")
    )
    probes = rekey_by_band(
        unmerged,
        F.explode(F.sequence(get_band(size * percent / 100), get_band(max_match_size))),
    )
    indexed = rekey_by_band(anchored, get_band(size))
    blocks = indexed.groupBy("anchor").agg(
        block_count.alias("blocks"), F.min(size).alias("low")
    )
    probes = materialize(
        join_summary(probes, blocks, ["anchor"]).filter(max_match_size >= F.col("low"))
    )
    probe_blocks = materialize(
        probes.groupBy("anchor", "blocks").agg(block_count.alias("parties"))
    )
    probes = skew_join(probes.drop("blocks"), probe_blocks, ["anchor"])
    indexed = skew_join(indexed, probe_blocks, ["anchor"])
    index_rows = _assign_to_cells(
        indexed, _hash_to_block("blocks"), explode_salts(F.col("parties")), asks=False
    )
    probe_rows = _assign_to_cells(
        probes, explode_salts(F.col("blocks")), _hash_to_block("parties"), answers=False
    )
    return index_rows.union(probe_rows)


def _find_component_merges(cells: DataFrame, percent: int) -> DataFrame:
    """Return an edge from `node` to `root` for each label that a cell merges into a smaller one."""

    def find_cell_merges(rows: pa.Table) -> pa.Table:
        before = rows["label"].to_numpy()
        after = Cell(rows, percent).connect(before)
        return pa.table({"node": before[after < before], "root": after[after < before]})

    return _per_cell(cells, find_cell_merges, "node long, root long")


def _per_cell(
    cells: DataFrame, search: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `search` to each cell.

    Cells are small in bytes but expensive to search, so an explicit repartition stops Spark from
    coalescing them into a few tasks.
    """
    cell_key = "anchor", "block", "party"
    repartitioned = cells.repartition(get_shuffle_partitions(cells), *cell_key)
    return repartitioned.groupBy(*cell_key).applyInArrow(search, schema)
