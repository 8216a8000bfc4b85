"""An exact self-join of documents on the Jaccard similarity of their word shingles, using count-vector R-trees.

Links (similar pairs) are found by searching R-trees (see ``count_tree``) and verifying the candidate pairs. A corpus
is too large for one tree, so Spark partitions it into tiles with one tree each, and routes a text only to the tiles
that may contain a match. None of these steps introduces false negatives:

1. Deduplicate identical texts, and prune texts with too many shingles that occur in no other text.
2. Keep only shared shingles, sorted rarest first. Similar texts must then share a prefix shingle (prefix filtering).
3. Assign each text to a tile by ``family``, its minimum shingle hash, which most of its near-duplicates share.
   Large families are split across several tiles.
4. Probe the tiles that contain one of the text's prefix shingles. Tiles with many probes are replicated.
5. Emit link counts and a spanning forest per tile, never the pairs, and merge the forests into connected components.

Counting a family's links is quadratic in its size. When only components are needed, all texts first probe trees that
index a few hubs (representative texts) of each large family. This yields partial components, identified by
``circle``. Step 4 then skips pairs within a partial component, since they cannot change the result.

Texts and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import find_connected_components, union_components
from riskframe.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from riskframe.llm.tasks import (
    BatchColumns,
    with_batch_columns,
    to_list_array,
    unused_column_name,
    sanitize_text,
)
from riskframe.llm.texts import (
    TextBatch,
    as_bytes,
    counts_to_offsets,
    sorted_distinct,
    window_hashes,
)
from riskframe.operators.joins import lookup_join
from riskframe.workspace import Materializer, materialize, temporary_materializer

# A text's weight is its shingle count, floored at this value so that the number of texts per tile is also bounded.
_MIN_WEIGHT = 256
_VISITORS_PER_RESIDENT = 4
_HUBS_PER_FAMILY = 8
# Sentinel bucket id for a set that probes tiles but is not indexed in any. It sorts below all real bucket ids.
_NO_HOME = -1
_SCREEN_MARGIN = 0.1
_FILTER_WORDS = 1 << 21
_PAIRS_AT_ONCE = 1 << 15
_BITSET_WORDS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words forms a
    single shingle. ``tile_shingles`` controls the work per task and does not affect the result.
    """

    threshold: float = 0.75
    width: int = 5
    tile_shingles: int = 1 << 17

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def classes(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Assign each row of ``docs`` to a connected component, reading only ``doc_id`` and the full ``text``.

        Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in the component),
        ``n_links`` (the number of other rows it is similar to) and ``is_first`` (whether it is the component's
        representative). Null texts and texts without words match nothing. Duplicate rows match each other. Null ids
        sort last, and rows that share an id are distinguished by their text.

        With ``count_links=False``, ``n_links`` is omitted. Components are the same, and large families cost far less.
        """
        texts = docs.select("doc_id", F.xxhash64(sanitize_text()).alias("key"), "text")
        with temporary_materializer(docs.sparkSession, "jaccard") as keep:
            rows = keep(self._shingled(texts, 0.0).select("doc_id", "key", "size"))
            deduped = rows.filter("size > 0").groupBy("key")
            deduped = keep(
                deduped.agg(
                    *[F.min(name).alias(name) for name in ("doc_id", "size")],
                    _count_as("copies"),
                )
            )
            sets = keep(
                self._with_rare_shingles_first(
                    keep(self._suspects(texts, deduped, keep)), keep
                )
            )
            links = (
                self._all_links(sets, keep)
                if count_links
                else self._connecting_links(sets, keep)
            )
            components = _join_components_to_docs(
                rows, keep(_summarize_linked_texts(deduped, links, keep))
            )
            return materialize(
                components if count_links else components.drop("n_links"),
                "similar-classes",
            )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, unchanged. Ties on id and text break arbitrarily."""
        join_key = unused_column_name(docs, "document")
        components = self.classes(docs, count_links=False)
        representatives = components.filter("is_first").select(
            F.struct("doc_id", "text_hash").alias(join_key)
        )
        keyed = docs.withColumn(
            join_key, F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash"))
        )
        return (
            keyed.join(representatives.distinct(), join_key, "left_semi")
            .dropDuplicates([join_key])
            .drop(join_key)
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _least_overlap(self, size: str) -> Column:
        """Return the minimum overlap a set of this size needs for a match, which is also the match's minimum size."""
        numerator, denominator = self._fraction.as_integer_ratio()
        return F.expr(f"({size} * {numerator} + {denominator - 1}) div {denominator}")

    def _shingled(self, texts: DataFrame, share: float) -> DataFrame:
        shingle_fn = partial(build_shingle_sets, width=self.width, share=share)
        return with_batch_columns(
            texts, sanitize_text(), shingle_fn, "size long, shingles array<long>"
        ).drop("text")

    def _suspects(
        self, texts: DataFrame, deduped: DataFrame, keep: Materializer
    ) -> DataFrame:
        """Return the shingle sets of the distinct texts, pruning those that cannot have a match.

        A shingle unique to one text cannot be in any intersection. For a typical text, sampling slightly more than
        1 - threshold of the hash range finds enough unique shingles to prune it.
        """
        sampled = self._shingled(texts, 1 - self.threshold + _SCREEN_MARGIN)
        key_ranges = (
            _build_postings(sampled)
            .groupBy("shingle")
            .agg(F.min("key").alias("key"), F.max("key").alias("other"))
        )
        unique_counts = (
            key_ranges.filter("key = other").groupBy("key").agg(_count_as("n_own"))
        )
        is_candidate = F.col("size") - F.coalesce(
            "n_own", F.lit(0)
        ) >= self._least_overlap("size")
        doc_key = F.struct("doc_id", "key").alias("document")
        candidates = keep(
            deduped.join(unique_counts, "key", "left")
            .filter(is_candidate)
            .select(doc_key, "copies")
        )
        filtered = _prefilter_by_bitmap(texts, candidates.select("document.key"))
        joined = (
            filtered.select(doc_key, "text")
            .join(candidates, "document")
            .select("document.key", "copies", "text")
        )
        return self._shingled(joined.dropDuplicates(["key"]), 1.0)

    def _with_rare_shingles_first(
        self, sets: DataFrame, keep: Materializer
    ) -> DataFrame:
        """Keep only shared shingles, sorted by ascending document frequency, and drop sets with too few to match."""
        frequencies = (
            _build_postings(sets)
            .groupBy("shingle")
            .agg(_count_as("n_texts"))
            .filter("n_texts > 1")
        )
        postings = lookup_join(
            _build_postings(sets), frequencies, "shingle", "key", "inner"
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("n_texts", "shingle")))[
            "shingle"
        ]
        grouped = postings.groupBy("key").agg(
            sorted_shingles.alias("shingles"), F.sum("n_texts").alias("n_holders")
        )
        shared = sets.drop("shingles").join(grouped, "key")
        return shared.filter(
            F.size("shingles") >= self._least_overlap("size")
        ).withColumns(
            {
                "family": F.array_min("shingles"),
                "weight": F.greatest(F.size("shingles"), F.lit(_MIN_WEIGHT)),
            }
        )

    def _all_links(self, sets: DataFrame, keep: Materializer) -> DataFrame:
        """Partition the sets into tiles and search for links, skipping pairs in the same ``circle`` if present."""
        return keep(self._search_tiles(keep(self._housed(sets)), keep))

    def _connecting_links(self, sets: DataFrame, keep: Materializer) -> DataFrame:
        """Find enough links to connect each component: links to hubs, then all links between partial components."""
        hubs = keep(self._hubs(sets))
        if hubs.isEmpty():
            return self._all_links(sets, keep)
        hub_links = keep(
            self._search_tiles(
                keep(sets.join(hubs, "key", "left").fillna(_NO_HOME, "home")), keep
            )
        )
        roots = find_connected_components(hub_links.select("key", "root"), keep)
        components = keep(
            roots.selectExpr(
                "explode(array(node, root)) AS key", "root AS circle"
            ).distinct()
        )
        regrouped = sets.join(components, "key", "left").withColumn(
            "family", F.coalesce("circle", "family")
        )
        return self._all_links(regrouped, keep).union(
            components.selectExpr("key", "circle AS root", "1L AS n_links")
        )

    def _hubs(self, sets: DataFrame) -> DataFrame:
        """Return ``key`` and ``home`` for a few sets with the most frequent shingles per family larger than a tile."""
        hub_key = F.expr("max(struct(n_holders / size AS typicality, key)).key AS key")
        shards = sets.groupBy(
            "family", F.pmod("key", F.lit(_HUBS_PER_FAMILY)).alias("share")
        )
        families = shards.agg(hub_key, F.sum("weight").alias("weight")).groupBy(
            "family"
        )
        families = families.agg(
            F.collect_list("key").alias("hubs"), F.sum("weight").alias("weight")
        )
        bucket = F.shiftrightunsigned(F.xxhash64("family"), 1).alias("home")
        return families.filter(F.col("weight") > self.tile_shingles).select(
            F.explode("hubs").alias("key"), bucket
        )

    def _housed(self, sets: DataFrame) -> DataFrame:
        """Add the bucket id ``home`` by salting each family into tile-sized buckets. Larger families get higher ids."""
        families = sets.groupBy("family").agg(F.sum("weight").alias("family_weight"))
        salt = F.pmod("key", F.ceil(F.col("family_weight") / self.tile_shingles))
        bucket = F.shiftleft(
            F.ceil(F.log2("family_weight")), 56
        ) + F.shiftrightunsigned(F.xxhash64("family", salt), 8)
        joined = lookup_join(sets, families, "family", "key", "inner")
        return joined.withColumn("home", bucket).drop(
            "family", "family_weight", "n_holders"
        )

    def _visits(self, sets: DataFrame, n_tiles: int, keep: Materializer) -> DataFrame:
        """Return the tiles each set must probe for matches. In each pair, the set with the lower bucket id probes."""
        prefix = F.slice(
            "shingles",
            1,
            (F.size("shingles") - self._least_overlap("size") + 1).cast("int"),
        )
        group_cols = ["circle"] if "circle" in sets.columns else []
        postings = sets.select(
            "key",
            "size",
            "weight",
            "home",
            *group_cols,
            F.explode(prefix).alias("shingle"),
        )
        index = _filter_assigned_sets(postings).groupBy(
            "shingle", F.col("home").alias("host"), *group_cols
        )
        index = index.agg(F.min("size").alias("least"), F.max("size").alias("most"))
        if group_cols:
            postings, index = _exclude_same_group_pairs(postings, keep(index))
        size_filter = (F.col("most") >= self._least_overlap("size")) & (
            F.col("size") >= self._least_overlap("least")
        )
        candidates = lookup_join(postings, index, "shingle", "key", "inner").filter(
            size_filter & F.expr("host >= home")
        )
        return candidates.select(
            "key", "weight", (F.col("host") % n_tiles).alias("tile")
        ).distinct()

    def _search_tiles(self, sets: DataFrame, keep: Materializer) -> DataFrame:
        """Search every tile replica and return ``key``, ``root`` and ``n_links`` for the linked sets in each."""
        n_tiles = (
            1
            + (_filter_assigned_sets(sets).agg(F.sum("weight")).first()[0] or 0)
            // self.tile_shingles
        )
        probes = keep(self._visits(sets, n_tiles, keep))
        n_replicas = F.ceil(
            F.sum("weight") / (_VISITORS_PER_RESIDENT * self.tile_shingles)
        )
        tiles = probes.groupBy("tile").agg(n_replicas.alias("n_copies"))
        probe_side = lookup_join(probes, tiles, "tile", "key", "inner").selectExpr(
            "key", "tile", "pmod(xxhash64(key), n_copies) AS copy", "true AS visits"
        )
        build_side = (
            _filter_assigned_sets(sets)
            .select("key", (F.col("home") % n_tiles).alias("tile"))
            .join(tiles, "tile")
        )
        build_side = build_side.selectExpr(
            "key", "tile", "explode(sequence(0, n_copies - 1))", "false"
        )
        grouped = (
            probe_side.union(build_side)
            .repartition("key")
            .groupBy("key", "tile", "copy")
        )
        tile_rows = grouped.agg(
            F.max("visits").alias("visits"), (~F.min("visits")).alias("resides")
        ).join(sets, "key")
        threshold = self._fraction
        return tile_rows.groupBy("tile", "copy").applyInArrow(
            lambda tile: search_tile(tile, threshold),
            "key long, root long, n_links long",
        )


def build_shingle_sets(texts: pa.Array, width: int, share: float) -> BatchColumns:
    """Return each text's full shingle set ``size`` and its ``shingles`` in the lowest ``share`` of the hash range."""
    batch = TextBatch([text.lower() for text in as_bytes(texts)])
    words = batch.words()
    hashes, is_shingle = window_hashes(batch.hashes(words), words, width)
    is_shingle[words.offsets[:-1][words.counts > 0]] = True
    hashes, offsets = hashes[is_shingle], counts_to_offsets(is_shingle)[words.offsets]
    sets = [
        sorted_distinct(hashes[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    sizes = [len(shingle_set) for shingle_set in sets]
    shingles = np.concatenate(sets)
    in_sample = shingles >> np.uint64(32) < np.uint64(share * 2**32)
    sampled = to_list_array(
        shingles[in_sample].view(np.int64),
        counts_to_offsets(in_sample)[counts_to_offsets(sizes)],
    )
    return {"size": sizes, "shingles": sampled}


def search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Index a tile's build-side sets, query the tree with its probe-side sets, and verify the candidate pairs."""
    tile = tile.sort_by([("home", "ascending"), ("key", "ascending")])
    keys, sizes, copies = (tile[name].to_numpy() for name in ("key", "size", "copies"))
    build_ids, probe_ids = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("resides", "visits")
    )
    shingles = pc.list_flatten(tile["shingles"]).to_numpy()
    set_ids = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["shingles"]).to_numpy()
    )
    vectors = build_count_vectors(shingles, set_ids, len(tile))
    bitsets = _build_bitsets(shingles, set_ids, len(tile))
    tree = CountTree(vectors[build_ids], sizes[build_ids])

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for probe_batch in np.array_split(
        probe_ids, 1 + len(probe_ids) * len(build_ids) // _PAIRS_AT_ONCE
    ):
        probe_hits, build_hits = tree.search(
            vectors[probe_batch], sizes[probe_batch], threshold
        )
        pairs = np.stack([probe_batch[probe_hits], build_ids[build_hits]])
        pairs = pairs[:, pairs[0] < pairs[1]]
        pairs = pairs[
            :,
            meets_jaccard_threshold(
                _compute_overlaps(bitsets, pairs), sizes[pairs].sum(axis=0), threshold
            ),
        ]
        np.add.at(n_links, pairs.ravel(), copies[pairs[::-1].ravel()])
        union_components(roots, *pairs)
    return pa.table({"key": keys, "root": keys[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _build_bitsets(
    shingles: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Encode each set as a bitset, with one bit per shingle that occurs in at least two sets."""
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = frequencies > 1
    bits = (np.cumsum(is_shared) - 1)[codes][is_shared[codes]]
    set_ids = set_ids[is_shared[codes]]
    bitsets = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (set_ids, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitsets


def _compute_overlaps(bitsets: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        pairs, 1 + pairs.shape[1] * bitsets.shape[1] // _BITSET_WORDS_AT_ONCE, axis=1
    )
    overlaps = [
        np.bitwise_count(bitsets[left] & bitsets[right]).sum(axis=1, dtype=np.int64)
        for left, right in chunks
    ]
    return np.concatenate(overlaps)


def _count_as(name: str) -> Column:
    return F.count("*").alias(name)


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select("key", F.explode("shingles").alias("shingle"))


def _filter_assigned_sets(sets: DataFrame) -> DataFrame:
    return sets.filter(F.col("home") != _NO_HOME)


def _exclude_same_group_pairs(
    postings: DataFrame, index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rehash shingles per group (``circle``), and map each new join key only to index entries outside that group.

    A join on ``shingle`` then never pairs a group with itself. Filtering such pairs after the join would be quadratic.
    """
    join_key = F.when(F.isnull("circle"), F.col("shingle")).otherwise(
        F.xxhash64("shingle", "circle")
    )
    group_shingles = (
        index.filter("circle IS NOT NULL").select("shingle", "circle").distinct()
    )
    index = index.withColumnRenamed("circle", "host_circle")
    cross_group = lookup_join(index, group_shingles, "shingle", "host", "inner").filter(
        "NOT host_circle <=> circle"
    )
    cross_group = cross_group.withColumn("shingle", join_key).drop("circle")
    return postings.withColumn("shingle", join_key), index.unionByName(cross_group)


def _prefilter_by_bitmap(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Use a fixed-size broadcast bitmap to drop most rows whose ``key`` is not in ``keys`` before they are shuffled.

    The false positive rate grows with the number of keys; the exact join that follows removes the false positives.
    """
    word = F.pmod(F.shiftright("key", 6), F.lit(_FILTER_WORDS))
    bit = F.expr("shiftleft(1L, int(key & 63))")
    bitmap = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.join(
        F.broadcast(bitmap),
        (word == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _summarize_linked_texts(
    deduped: DataFrame, links: DataFrame, keep: Materializer
) -> DataFrame:
    """Return ``key``, ``n_links`` and the component's ``first`` document for each text with a duplicate or match."""
    roots = find_connected_components(
        links.select("key", "root"), keep
    ).withColumnRenamed("node", "key")
    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    texts = deduped.join(link_counts, "key", "left").join(roots, "key", "left")
    texts = texts.selectExpr(
        "key",
        "doc_id",
        "coalesce(root, key) AS root",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    texts = keep(texts.filter("n_links > 0"))
    representatives = texts.groupBy("root").agg(
        F.expr("min(struct(doc_id IS NULL AS last, doc_id, key)) AS first")
    )
    return lookup_join(texts, representatives, "root", "key", "inner").select(
        "key", "n_links", "first"
    )


def _join_components_to_docs(rows: DataFrame, linked_texts: DataFrame) -> DataFrame:
    return lookup_join(rows, linked_texts, "key", "doc_id").selectExpr(
        "doc_id",
        "key AS text_hash",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "first IS NULL OR first.key = key AND first.doc_id <=> doc_id AS is_first",
    )
