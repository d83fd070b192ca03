"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

Documents that share a band key are grouped into a neighbourhood keyed by their minimum id, the hub. Neighbourhoods
are verified in tiles of bounded size, each of which returns a spanning forest of its similarity graph, so candidate
pairs are never materialized. Only the texts of candidates are shuffled.

In a neighbourhood too large for one tile, a member's unique shingles give an upper bound on its similarity to any
other. This is used to pick the most representative member as the hub and to prune most pairs without comparing them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    every,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from daycast.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    offsets_to_row_indices,
    slice_ranges,
    rebatch_by_size,
)
from daycast.llm.components import connected_components, union_find
from daycast.llm.frames import bloom_prefilter, stored, select_texts
from daycast.llm.superminhash import (
    compute_band_keys,
    choose_band_width,
    build_shingle_sets,
    compute_signatures,
)
from daycast.session import materialize

SKETCH_BYTES = 8 * 1024**2
# Fixed weight added to each document's shingle count. Bounds the documents per tile, and so the intersection matrix.
DOCUMENT_OVERHEAD_WEIGHT = 500
SHINGLES_PER_PRODUCT = 2048

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# A member's kind is a bitmask of these flags. Two members that share a flag do not need to be compared.
_ON_FRINGE, _IN_CORE, _KINDS = 1, 2, 4


@dataclass(frozen=True)
class DedupSettings:
    """Deduplication settings. Documents match if their shingle sets have Jaccard similarity >= ``similarity``.

    Bands are sized so that the false negative rate is at most ``miss_rate`` for pairs exactly at the threshold, and
    far lower for more similar pairs. ``block_weight`` is the approximate number of shingles per block (half a tile).
    """

    similarity: float = 0.8
    shingle_words: int = 5
    signature_size: int = 256
    miss_rate: float = 1e-5
    seed: int = 0
    block_weight: int = 500_000

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")

    @property
    def threshold(self) -> tuple[int, int]:
        """The similarity as (numerator, denominator), so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.similarity).limit_denominator(1_000_000).as_integer_ratio()


def find_near_duplicate_groups(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    ``component_id`` is the minimum id in the connected component, and that document is flagged as ``kept``. Every
    match is verified on the full sets of 64-bit shingle hashes, and the threshold is inclusive. Rows with a null id,
    null text or no words match nothing and are kept. Rows that share an id are treated as one document, which can
    match on any of their texts. Other columns are ignored.
    """
    texts = select_texts(documents)
    sketches = stored(_build_sketches(texts, settings))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )

    # Documents with identical shingle sets are linked directly, and only the lowest id is compared with others.
    id_ranges = valid_sketches.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = materialize(id_ranges.filter("first < last"))
    exact_duplicates = materialize(
        valid_sketches.drop("bands")
        .join(duplicate_digests, _DIGEST_COLUMNS)
        .filter("first < doc_id")
    )
    distinct_sketches = valid_sketches.join(
        exact_duplicates, ["doc_id", *_DIGEST_COLUMNS], "anti"
    )

    members = materialize(
        _assign_blocks(
            _build_neighbourhoods(valid_sketches, distinct_sketches), settings
        )
    )
    tiles = _build_hub_tiles(members.filter("blocks = 1"))
    oversized = members.filter("blocks > 1")
    if has_oversized := not oversized.isEmpty():
        oversized = _recentre_neighbourhoods(
            oversized,
            _filter_candidates(oversized, valid_sketches, texts, settings),
            settings,
        )
        tiles = tiles.union(_build_hub_tiles(oversized))
    components = connected_components(
        _verified_links(tiles, texts, settings).union(
            exact_duplicates.select("first", "doc_id")
        )
    )
    if has_oversized:
        tiles = _build_cross_block_tiles(
            oversized.filter("doc_id != hub"), components, settings
        )
        components = connected_components(
            _verified_links(tiles, texts, settings).union(components)
        )

    component = coalesce("component", "doc_id")
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for arrays of distinct values. The diagonal is undefined."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_row_indices(
        lengths_to_offsets([len(elements) for elements in sets])
    )[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)), np.int64)
    starts = np.flatnonzero(run_start_mask(columns // SHINGLES_PER_PRODUCT))
    for start, stop in zip(starts, [*starts[1:], len(columns)]):
        incidence_matrix = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence_matrix[rows[start:stop], columns[start:stop] - columns[start]] = 1
        counts += (incidence_matrix @ incidence_matrix.T).astype(np.int32)
    return counts


def _build_sketches(texts: DataFrame, settings: DedupSettings) -> DataFrame:
    """Compute the size, 128-bit digest and LSH band keys of each document's shingle set."""
    band_width = choose_band_width(
        settings.similarity, settings.signature_size, settings.miss_rate
    )

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, size=SKETCH_BYTES):
            sets = _shingle_texts(batch["text"], settings)
            keys = compute_band_keys(
                compute_signatures(sets, settings.signature_size, settings.seed),
                band_width,
            )
            bands = pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * keys.shape[1], keys.ravel()
            )
            columns = [
                batch["doc_id"],
                pa.array(map(len, sets), pa.int64()),
                *_compute_digests(sets),
                bands,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", *_DIGEST_COLUMNS, "bands"]
            )

    schema = "doc_id long, n_shingles long, digest_high long, digest_low long, bands array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _shingle_texts(texts: pa.Array, settings: DedupSettings) -> list[np.ndarray]:
    chunks = (
        build_shingle_sets(texts[start:stop], settings.shingle_words)
        for start, stop in slice_ranges(texts)
    )
    return [elements for sets in chunks for elements in sets]


def _compute_digests(sets: list[np.ndarray]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _build_neighbourhoods(
    sketches: DataFrame, distinct_sketches: DataFrame
) -> DataFrame:
    """Return ``hub, doc_id, n_shingles`` for members of LSH buckets with multiple distinct sets, including the hubs."""
    hubs = materialize(
        sketches.select("doc_id", "digest_low", explode("bands").alias("band"))
        .groupBy("band")
        .agg(
            F.min("doc_id").alias("hub"),
            (F.min("digest_low") != F.max("digest_low")).alias("mixed"),
        )
        .filter("mixed")
        .select("band", "hub")
    )
    doc_bands = bloom_prefilter(
        distinct_sketches.select(
            "doc_id", "n_shingles", explode("bands").alias("band")
        ),
        hubs,
        "band",
    )
    return materialize(
        doc_bands.join(hubs, "band").select("hub", "doc_id", "n_shingles").distinct()
    )


def _assign_blocks(members: DataFrame, settings: DedupSettings) -> DataFrame:
    """Add the number of ``blocks`` each neighbourhood needs and assign each member a ``block`` by id hash."""
    block_counts = materialize(
        members.groupBy("hub").agg(
            _required_block_count(lit(True), settings).alias("blocks")
        )
    )
    return members.join(block_counts, "hub").withColumn(
        "block", pmod(xxhash64("doc_id"), "blocks")
    )


def _required_block_count(counts: Column, settings: DedupSettings) -> Column:
    return ceil(
        F.sum(when(counts, col("n_shingles") + DOCUMENT_OVERHEAD_WEIGHT).otherwise(0))
        / settings.block_weight
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub to each. Covers small neighbourhoods and all matches with a hub."""
    is_hub = col("doc_id") == col("hub")
    blocks = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(array("block"))
    return members.select("doc_id", "hub", explode(blocks).alias("tile"))


def _filter_candidates(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return ``doc_id, private_share, on_fringe`` for members with enough shared shingles to reach the threshold.

    This prunes, in linear time, the many documents that collide in a band only because they quote the same passage.

    A set of n shingles, p of them unique to it, has similarity at most (n - p) / (n + p) to any set with p or more
    unique shingles. ``on_fringe`` is true if that bound is below the threshold, so two such sets can never match.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            sets = _shingle_texts(batch["text"], settings)
            owner_digests = np.repeat(
                _compute_digests(sets)[1], [len(elements) for elements in sets]
            )
            yield pa.record_batch(
                {"shingle": np.concatenate(sets).view(np.int64), "owner": owner_digests}
            )

    member_ids = materialize(members.select("doc_id").distinct())
    unique_shingle_counts = (
        bloom_prefilter(texts, member_ids, "doc_id")
        .join(member_ids, "doc_id", "semi")
        .mapInArrow(explode_shingles, "shingle long, owner long")
        .groupBy("shingle")
        .agg(F.min("owner").alias("digest_low"), F.max("owner").alias("other"))
        .filter("digest_low = other")
        .groupBy("digest_low")
        .count()
    )
    n_shingles, n_unique, (numerator, denominator) = (
        col("n_shingles"),
        coalesce("count", lit(0)),
        settings.threshold,
    )
    return (
        sketches.join(member_ids, "doc_id", "semi")
        .join(unique_shingle_counts, "digest_low", "left")
        .filter((n_shingles - n_unique) * denominator >= n_shingles * numerator)
        .groupBy("doc_id")
        .agg(
            F.min(n_unique / n_shingles).alias("private_share"),
            every(
                (n_shingles - n_unique) * denominator
                < (n_shingles + n_unique) * numerator
            ).alias("on_fringe"),
        )
    )


def _recentre_neighbourhoods(
    members: DataFrame, candidates: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Filter members to ``candidates``, make the one with the lowest ``private_share`` the hub, and reassign blocks.

    Edited copies may all match their original but not each other, and the original may not have the minimum id.
    """
    candidate_members = materialize(members.join(candidates, "doc_id"))
    centres = candidate_members.groupBy("hub").agg(
        F.min(struct("private_share", "doc_id")).doc_id.alias("centre")
    )
    reassigned = candidate_members.join(materialize(centres), "hub").selectExpr(
        "centre AS hub", "doc_id", "n_shingles", "on_fringe"
    )
    return materialize(_assign_blocks(materialize(reassigned.distinct()), settings))


def _build_cross_block_tiles(
    members: DataFrame, components: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Build tiles covering every pair in an oversized neighbourhood that could still merge two components.

    A pair is skipped if both members are in the core (the largest component so far) or both are ``on_fringe``. Close
    copies therefore add no work here, however many there are, and neither do texts with unique edits to a template.
    """
    joined = members.drop("blocks", "block").join(
        components, col("doc_id") == col("node"), "left"
    )
    with_components = materialize(
        joined.withColumn("component", coalesce("component", "doc_id"))
    )
    largest_component = max_by("component", struct("count", "component")).alias("core")
    cores = materialize(
        with_components.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(largest_component)
    )
    in_core = col("component") == col("core")
    kind = in_core.cast("int") * _IN_CORE + col("on_fringe").cast("int") * _ON_FRINGE
    with_cores = with_components.join(cores, "hub")
    blocks_by_kind = array(
        *(_required_block_count(kind == k, settings) for k in range(_KINDS))
    )
    block_counts = with_cores.groupBy("hub").agg(blocks_by_kind.alias("blocks"))

    # Each block holds a single kind, encoded as the block id modulo _KINDS.
    blocks = col("blocks")
    other_kind = col("other_kind")
    other_block = col("other")
    block = pmod(xxhash64("doc_id"), blocks[kind]) * _KINDS + kind
    is_only_block = sum(blocks[k] for k in range(_KINDS)) == 1
    kinds_to_compare = F.filter(
        lit(list(range(_KINDS))), lambda k: (k.bitwiseAND(kind) == 0) & (blocks[k] > 0)
    )
    return (
        with_cores.join(materialize(block_counts), "hub")
        .withColumn("other_kind", explode(kinds_to_compare))
        .withColumn(
            "other",
            explode(sequence(other_kind, blocks[other_kind] * _KINDS - 1, lit(_KINDS))),
        )
        .filter((block != other_block) | is_only_block)
        .select(
            "doc_id",
            "hub",
            (
                shiftleft(least(block, other_block), 32) + greatest(block, other_block)
            ).alias("tile"),
        )
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return ``left, right`` edges forming a spanning forest of each tile's matches by exact Jaccard similarity."""
    numerator, denominator = settings.threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sets = _shingle_texts(tile["text"].combine_chunks(), settings)
        sizes = np.array([len(elements) for elements in sets])
        intersection_sizes = pairwise_intersection_sizes(sets)
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        is_match = (intersection_sizes > 0) & (
            intersection_sizes * denominator >= union_sizes * numerator
        )
        ids = tile["doc_id"].to_numpy()
        roots = ids[union_find(len(ids), *np.nonzero(np.triu(is_match, 1)))]
        return pa.table({"left": roots[roots != ids], "right": ids[roots != ids]})

    with_texts = tiles.join(bloom_prefilter(texts, tiles, "doc_id"), "doc_id")
    return with_texts.groupBy("hub", "tile").applyInArrow(
        verify_tile, "left long, right long"
    )
