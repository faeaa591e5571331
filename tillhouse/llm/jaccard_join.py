"""Self-join of documents on the Jaccard similarity of their word shingles.

1. A single scan computes LSH forest labels for every text. Exact duplicates collapse into one weighted text.
2. Texts that share a top-level node in any tree are partitioned into bounded blocks, keeping similar texts
   together. Two blocks that share a node form a tile, and only the texts involved are shuffled to it. This
   spreads a large cluster of near duplicates over many tasks without materializing candidate pairs as rows.
3. Tiles are searched with decreasing prefix lengths, and each new candidate pair is verified exactly. The
   edges found so far give an estimate of how many are missing, and the search stops at the target recall.
4. Tiles emit edge counts and a spanning forest, from which the connected components are computed.

A large cluster is first compared with its consensus shingle set. Jaccard distance obeys the triangle inequality,
so texts within half the maximum distance of it form a clique, whose edges are counted without pairwise comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain, compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    returning_memory,
    run_start_mask,
    make_struct_array,
    sanitize_text,
)
from tillhouse.llm.lsh_forest import Forest, Tries
from tillhouse.llm.rows import filter_by_ids, with_struct_fields
from tillhouse.llm.words import Words, hash_ngrams
from tillhouse.operators.components import connected_components, find_component_roots
from tillhouse.operators.joins import join_null_safe
from tillhouse.session import ship_with_tasks
from tillhouse.storage.scratch import Stage, materialize, staging

ship_with_tasks(__name__)

# Approximate maximum text size of a block. ``JoinSettings.block_texts`` also limits its number of texts.
BLOCK_BYTES = 2 << 20
# Up to this many blocks per home node, comparing all block pairs is cheaper than a second search.
SKEW_THRESHOLD_BLOCKS = 8

_EDGE_COLUMNS = {
    "id": "bigint",
    "root": "bigint",
    "n_links": "bigint",
    "n_texts": "bigint",
    "weakest": "double",
}


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. ``recall`` is the target fraction of edges between distinct texts to find."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    block_texts: int = 256

    @property
    def forest(self) -> Forest:
        return Forest.reaching(self.recall, self.threshold, self.trees)


class _Text(NamedTuple):
    tile: tuple[int, int]
    block: int
    id: int
    copies: int
    labels: np.ndarray
    text: pa.StringScalar


def _padded_words(text: str, width: int) -> list[str]:
    """Split a text into lowercase words, padded to at least ``width`` with a token that is never a word."""
    words = text.lower().split()
    return words + ["\t"] * (width - len(words))


def shingle_hashes(
    texts: list[str], width: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the normalized texts, a flat array of their shingle hashes, and each text's offset into it."""
    normalized = [" ".join(_padded_words(text, width)) for text in texts]
    words = Words(normalized)
    sizes = np.diff(words.offsets) - width + 1
    return (
        normalized,
        hash_ngrams(words.hashes, width)[concat_ranges(words.offsets[:-1], sizes)],
        sizes_to_offsets(sizes),
    )


def _sketch(forest: Forest, width: int, texts: pa.Array) -> pa.Array:
    normalized, shingles, offsets = shingle_hashes(texts.to_pylist(), width)
    digests = [
        None if text[0] == "\t" else xxhash.xxh3_128_digest(text.encode())
        for text in normalized
    ]
    labels = forest.labels(shingles, offsets)
    return make_struct_array(
        digest=pa.array(digests, pa.binary()),
        labels=pa.ListArray.from_arrays(
            np.arange(len(labels) + 1) * forest.trees, labels.ravel()
        ),
    )


def _shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles, dictionary-encoded to rule out hash collisions."""
    words = pa.array(
        [_padded_words(text, width) for text in texts], pa.list_(pa.string())
    )
    windows = sliding_window_view(
        words.values.dictionary_encode().indices.to_numpy(), width
    ).copy()
    shingles = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
    )
    codes = shingles.dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_pylist()
    sorted_codes = (
        np.sort(codes[start : end - width + 1])
        for start, end in zip(offsets, offsets[1:])
    )
    return [codes[run_start_mask(codes)] for codes in sorted_codes]


def _similarities(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of sets. Pairs must be sorted by ``left``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_left = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, np.int32)
    run_starts = np.flatnonzero(run_start_mask(left))
    overlaps = []
    for left_idx, right_indices in zip(
        left[run_starts], np.split(right, run_starts[1:])
    ):
        in_left[shingle_sets[left_idx]] = 1
        right_shingles = np.concatenate(
            [shingle_sets[right_idx] for right_idx in right_indices.tolist()]
        )
        overlaps.append(
            np.add.reduceat(
                in_left.take(right_shingles),
                sizes_to_offsets(sizes[right_indices])[:-1],
                dtype=np.int32,
            )
        )
        in_left[shingle_sets[left_idx]] = 0
    overlaps = np.concatenate(overlaps)
    return overlaps / (sizes[left] + sizes[right] - overlaps)


def _search_block_pair(
    settings: JoinSettings, forest: Forest, depth: int, texts: list[_Text]
) -> Iterator[tuple]:
    """Verify pairs whose longest common prefix has length ``depth``. Yield ``_EDGE_COLUMNS`` per matched text."""
    blocks = np.array([text.block for text in texts])
    labels = np.stack([text.labels for text in texts])
    probe_side, build_side = (
        np.flatnonzero(blocks == block) for block in texts[0].tile
    )
    tries = Tries(forest, labels[build_side])
    is_new = tries.sharing_prefix(labels[probe_side], depth) & ~tries.sharing_prefix(
        labels[probe_side], depth + 1
    )
    rows, columns = np.nonzero(
        np.triu(is_new, 1) if len(set(texts[0].tile)) == 1 else is_new
    )
    if not len(rows):
        return
    candidate_indices, pairs = np.unique(
        [probe_side[rows], build_side[columns]], return_inverse=True
    )
    texts, pairs = [texts[i] for i in candidate_indices], pairs.reshape(2, -1)
    similarity = _similarities(
        _shingle_sets([text.text.as_py() for text in texts], settings.shingle_words),
        *pairs,
    )
    is_edge = similarity >= settings.threshold
    src, dst = np.hstack([pairs[:, is_edge], pairs[::-1, is_edge]])

    roots = find_component_roots(src, dst, len(texts))
    min_similarity = np.ones(len(texts))
    np.minimum.at(min_similarity, src, np.tile(similarity[is_edge], 2))
    n_texts = np.bincount(src)
    n_links = np.bincount(src, np.array([text.copies for text in texts])[dst])
    for n in np.flatnonzero(n_texts):
        yield texts[n].id, texts[roots[n]].id, int(n_links[n]), int(n_texts[n]), float(
            min_similarity[n]
        )


def _search(
    settings: JoinSettings, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = settings.forest

    def unpack_batch(batch: pa.RecordBatch) -> Iterator[_Text]:
        low, high, *int_columns = (
            batch[name].to_numpy().tolist()
            for name in ("low", "high", "block", "id", "copies")
        )
        labels = batch["labels"].flatten().to_numpy().reshape(-1, forest.trees)
        return map(_Text, zip(low, high), *int_columns, labels, batch["text"])

    tiles = groupby(
        chain.from_iterable(map(unpack_batch, batches)), lambda text: text.tile
    )
    edges = chain.from_iterable(
        _search_block_pair(settings, forest, depth, list(texts)) for _, texts in tiles
    )
    with returning_memory():
        for rows in batched(edges, 10_000):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], list(_EDGE_COLUMNS)
            )


def _filter_near_consensus(settings: JoinSettings, texts: pa.Table) -> pa.Table:
    """Keep a block's own texts within half the maximum distance of the consensus (majority-vote) shingle set."""
    with returning_memory():
        shingle_sets = _shingle_sets(texts["text"].to_pylist(), settings.shingle_words)
        voters = list(compress(shingle_sets, texts["is_voter"].to_pylist()))
        votes = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, np.int32)
        for shingles in voters:
            votes[shingles] += 1
        in_consensus = 2 * votes > len(voters)
        sizes, overlaps = np.array(
            [(len(shingles), in_consensus[shingles].sum()) for shingles in shingle_sets]
        ).T
    # Leave texts exactly on the boundary to the search, so that rounding cannot create a false edge.
    is_near = (
        overlaps / (sizes + in_consensus.sum() - overlaps)
        > (1 + settings.threshold) / 2 + 1e-9
    )
    return texts.filter(is_near & texts["is_own"].to_numpy()).select(
        ["id", "copies", "crowd"]
    )


def _block_id(number: Column | int) -> Column:
    """Return the id of the block at index ``number`` within a ``home``."""
    return F.xxhash64("home", F.lit(number).cast("bigint"))


def _assign_blocks(with_home: DataFrame) -> DataFrame:
    """Hash-partition the texts of each ``home`` into ``n_blocks``, based on total ``load``, and add ``block``."""
    block_counts = with_home.groupBy("home").agg(
        F.ceil(F.sum("load") / BLOCK_BYTES).alias("n_blocks")
    )
    return join_null_safe(with_home, block_counts, ["home"]).withColumn(
        "block", _block_id(F.pmod(F.xxhash64("id"), "n_blocks"))
    )


def _assign_home_nodes(distinct: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each text's shared top-level ``nodes``, with the largest as ``home``. Drop texts that share none."""
    forest = settings.forest
    load = F.greatest("n_bytes", F.lit(BLOCK_BYTES // settings.block_texts)).alias(
        "load"
    )
    text_nodes = distinct.select("id", load, F.explode("labels").alias("label"))
    text_nodes = text_nodes.select(
        "id",
        "load",
        F.shiftright("label", forest.bits_below(forest.top_depth)).alias("node"),
    )
    node_stats = text_nodes.groupBy("node").agg(
        F.sum("load").alias("total"), F.count("*").alias("size")
    )
    members = join_null_safe(
        text_nodes, node_stats.filter("size > 1"), ["node"]
    ).groupBy("id", "load")
    return members.agg(
        F.max(F.struct("total", "node")).node.alias("home"),
        F.collect_list("node").alias("nodes"),
    )


def _node_members(assignments: DataFrame, component: Column | None = None) -> DataFrame:
    """Explode block assignments to one row per text and node, with the known component, if any, as ``crowd``."""
    component = F.lit(None).cast("bigint") if component is None else component
    return assignments.select(
        "id", "block", component.alias("crowd"), F.explode("nodes").alias("node")
    )


def _reblock_by_component(with_component: DataFrame, stage: Stage) -> DataFrame:
    """Reassign blocks so that each component (``crowd``) has its own, and return the node members."""
    home = F.when(F.isnull("crowd"), F.col("home")).otherwise(F.xxhash64("crowd"))
    reassigned = stage(
        with_component.drop("n_blocks", "block").withColumn("home", home)
    )
    return _node_members(stage(_assign_blocks(reassigned)), F.col("crowd"))


def _candidate_blocks(members: DataFrame) -> DataFrame:
    """Return each text's ``block`` and the blocks it shares a node with (``met``), excluding its own component."""
    blocks = members.groupBy("node", F.col("crowd").alias("other")).agg(
        F.collect_set("block").alias("met")
    )
    candidates = (
        join_null_safe(members, blocks, ["node"])
        .filter("crowd IS NULL OR NOT crowd <=> other")
        .groupBy("id", "block")
    )
    return candidates.agg(
        F.array_distinct(F.flatten(F.collect_list("met"))).alias("met")
    )


def _tiles(texts: DataFrame, distinct: DataFrame, visits: DataFrame) -> DataFrame:
    """Replicate each text once per candidate block in ``visits``, then partition and sort by tile."""
    rows = (
        visits.join(distinct, "id")
        .join(texts, ["id", "text_hash"])
        .withColumn("met", F.explode("met"))
    )
    tile_key = F.least("block", "met").alias("low"), F.greatest("block", "met").alias(
        "high"
    )
    rows = rows.select(*tile_key, "block", "id", "copies", "labels", "text")
    return rows.repartition("low", "high").sortWithinPartitions("low", "high")


def _search_until_recall(
    tiles: DataFrame, settings: JoinSettings, stage: Stage
) -> DataFrame:
    """Search with decreasing prefix lengths until the estimated recall reaches the target.

    An edge found with probability ``p`` represents ``1 / p`` edges. To keep the estimate conservative, all
    of a text's edges use its minimum similarity, and one extra edge is assumed exactly at the threshold.
    """
    forest, edge_dfs = settings.forest, []
    schema = ", ".join(map(" ".join, _EDGE_COLUMNS.items()))
    for depth in forest.depths:
        edge_dfs.append(
            stage(tiles.mapInArrow(partial(_search, settings, depth), schema))
        )
        edges = reduce(DataFrame.union, edge_dfs)
        if depth == forest.top_depth:
            break
        observed, expected = edges.agg(
            F.sum("n_texts"), F.sum(edges.n_texts / forest.chance(edges.weakest, depth))
        ).first()
        if observed and observed + 1 >= settings.recall * (
            expected + 1 / forest.chance(settings.threshold, depth)
        ):
            break
    return edges


def _component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges.filter("id != root").select("id", "root")).toDF(
        "id", "root"
    )


def _find_spanning_edges(
    assignments: DataFrame, search: Callable[[DataFrame], DataFrame], stage: Stage
) -> DataFrame:
    """Find enough edges to recover the connected components, in time linear in a near-duplicate cluster's size.

    A skewed home node is represented by its first block, and its overflow blocks are compared only with that one.
    This connects most of a cluster. A second search covers the skipped pairs that are not yet connected.
    """
    is_skewed = F.col("n_blocks") > SKEW_THRESHOLD_BLOCKS
    is_overflow = is_skewed & (F.col("block") != _block_id(0))
    if (overflow := assignments.filter(is_overflow)).isEmpty():
        return search(_candidate_blocks(_node_members(assignments)))
    overflow_blocks = F.transform(
        F.sequence(F.lit(1), F.col("n_blocks") - 1), _block_id
    )
    target_blocks = F.when(is_overflow, F.array(_block_id(0))).otherwise(
        overflow_blocks
    )
    skewed_candidates = assignments.filter(is_skewed).select(
        "id", "block", target_blocks
    )
    edges = search(
        _candidate_blocks(_node_members(assignments.filter(~is_overflow))).union(
            skewed_candidates
        )
    )

    with_root = assignments.join(_component_roots(edges), "id", "left")
    large_components = (
        with_root.groupBy("root")
        .agg(F.sum("load").alias("total"))
        .filter(F.col("total") > BLOCK_BYTES)
    )
    with_component = join_null_safe(
        with_root,
        large_components.selectExpr("root", "root AS crowd"),
        ["root"],
        "left",
    )
    members = _reblock_by_component(with_component, stage)
    pending_nodes = _node_members(overflow).select("node").distinct()
    return edges.union(
        search(
            _candidate_blocks(
                join_null_safe(members, pending_nodes, ["node"], "left_semi")
            )
        )
    )


def _gather_skewed_texts(assignments: DataFrame, crowded: DataFrame) -> DataFrame:
    """Group the texts of skewed home nodes with variants whose home is another node of the same cluster."""
    hub_counts = (
        crowded.select(F.col("home").alias("hub"), F.explode("nodes").alias("node"))
        .groupBy("node", "hub")
        .count()
    )
    hubs = (
        hub_counts.groupBy("node")
        .agg(F.max(F.struct("count", "hub")).hub)
        .toDF("home", "hub")
    )
    return join_null_safe(assignments, hubs, ["home"]).selectExpr(
        "id", "load", "hub AS home"
    )


def _find_cliques(
    texts: DataFrame, distinct: DataFrame, settings: JoinSettings, crowded: DataFrame
) -> DataFrame:
    """Return the texts of each skewed home node that are guaranteed to form a clique, identified by ``crowd``.

    The node's first block determines the consensus, and is replicated to every block so that all compute the same one.
    """
    is_voter = F.col("block") == _block_id(0)
    all_blocks = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), _block_id)
    rows = crowded.join(distinct, "id").join(texts, ["id", "text_hash"])
    rows = rows.withColumn(
        "met", F.explode(F.when(is_voter, all_blocks).otherwise(F.array("block")))
    )
    flags = is_voter.alias("is_voter"), F.expr("block = met AS is_own")
    blocks = rows.select(
        "met", "id", "copies", "text", F.col("home").alias("crowd"), *flags
    ).groupBy("met")
    return blocks.applyInArrow(
        lambda block: _filter_near_consensus(settings, block),
        "id bigint, copies bigint, crowd bigint",
    )


def _count_all_edges(
    assignments: DataFrame,
    search: Callable[[DataFrame], DataFrame],
    find_cliques: Callable[[DataFrame], DataFrame],
    stage: Stage,
) -> DataFrame:
    """Count all edges. Counts within a clique are derived from its size, and only the other pairs are searched."""
    if (
        skewed := assignments.filter(F.col("n_blocks") > SKEW_THRESHOLD_BLOCKS)
    ).isEmpty():
        return search(_candidate_blocks(_node_members(assignments)))
    cliques = stage(
        find_cliques(_assign_blocks(stage(_gather_skewed_texts(assignments, skewed))))
    )
    totals = cliques.groupBy("crowd").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    clique_edges = join_null_safe(cliques, totals, ["crowd"]).selectExpr(
        "id", "root", "total - copies AS n_links"
    )
    members = _reblock_by_component(
        assignments.join(cliques.select("id", "crowd"), "id", "left"), stage
    )
    return search(_candidate_blocks(members)).unionByName(
        clique_edges, allowMissingColumns=True
    )


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings, id_col: str, text_col: str, all_links: bool
) -> DataFrame:
    """Compute the result of :func:`jaccard_join`. ``n_links`` is reliable only when ``all_links`` is true."""
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.filter("id IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    sketch = partial(_sketch, settings.forest, settings.shingle_words)
    sketch = map_texts(sketch, "text", "digest binary, labels array<bigint>")
    sketches = with_struct_fields(texts, sketch, ["digest", "labels"])
    metadata = F.struct(
        "text_hash", F.octet_length("text").alias("n_bytes"), "labels", "digest"
    )

    with staging(docs.sparkSession) as stage:
        sketches = stage(
            sketches.groupBy("id")
            .agg(F.min(metadata).alias("facts"))
            .select("id", "facts.*")
        )
        representative = F.min(F.struct("id", "text_hash", "n_bytes", "labels")).alias(
            "first"
        )
        distinct = (
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(representative, F.count("*").alias("copies"))
        )
        distinct = stage(distinct.select("digest", "copies", "first.*"))
        assignments = stage(
            _assign_blocks(stage(_assign_home_nodes(distinct, settings)))
        )
        candidate_texts = filter_by_ids(
            texts, "id", assignments.select("id"), keep=True
        ).dropDuplicates(["id", "text_hash"])

        def search(visits: DataFrame) -> DataFrame:
            return _search_until_recall(
                materialize(_tiles(candidate_texts, distinct, visits)), settings, stage
            )

        if all_links:
            edges = _count_all_edges(
                assignments,
                search,
                partial(_find_cliques, candidate_texts, distinct, settings),
                stage,
            )
        else:
            edges = _find_spanning_edges(assignments, search, stage)
        counts = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        clusters = distinct.join(_component_roots(edges), "id", "left").join(
            counts, "id", "left"
        )
        clusters = clusters.selectExpr(
            "digest",
            "coalesce(root, id) AS root",
            "copies - 1 + nvl(n_links, 0) AS n_links",
        )
        result = join_null_safe(
            sketches.select("id", "digest"), clusters, ["digest"], "left"
        )
        result = result.selectExpr("id", "coalesce(root, id)", "nvl(n_links, 0)")
        return materialize(result.toDF(id_col, "class_id", "n_links"))


def jaccard_join(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster similar documents and return one row for each: its integer id, ``class_id`` and ``n_links``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Text is lowercased and split on whitespace. ``n_links`` counts a document's matches, including exact
    duplicates, and ``class_id`` is the smallest id in its connected component.

    A text shorter than the shingle width is treated as one shingle. Null and blank texts match nothing.
    Rows with the same id are deduplicated, choosing the text by hash, and rows with a null id are
    dropped. Other columns are not read, and empty input returns no rows.
    """
    return _cluster_documents(docs, settings, id_col, text_col, all_links=True)


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep rows with the smallest id in each cluster and rows with a null id, preserving all columns.

    Clustering and edge cases follow :func:`jaccard_join`. Matches are not counted, so texts already
    known to be in the same large cluster are not compared.
    """
    clusters = _cluster_documents(docs, settings, id_col, text_col, all_links=False)
    return filter_by_ids(
        docs,
        id_col,
        clusters.filter(F.col(id_col) != F.col("class_id")).select(id_col),
        keep=False,
    )
