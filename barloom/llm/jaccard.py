"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao et al., 2008).

When all sets are sorted by ascending shingle frequency, similar sets must share a shingle in their prefixes,
so only the prefixes are joined. Length, positional and suffix filters prune the candidates, and each remaining
pair is verified once. Exact duplicates are treated as one text throughout. Buckets and candidate lists are
never capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.components import connected_components
from barloom.llm.frames import lookup, save, get_temp_column_name
from barloom.llm.shingles import (
    Similarity,
    deduplicate_texts,
    build_sorted_shingle_sets,
    text_digest,
)
from barloom.llm.words import (
    sizes_to_offsets,
    find_runs,
    assign_slice_ids,
    to_struct_array,
)

# The suffix filter hash-partitions a suffix's shingles into cells. Each cell stores a count and a 64-bit parity
# bitmap of its 64 sub-buckets. Both give a lower bound on the symmetric difference of two suffixes.
_CELLS = range(4)

# Fields of a prefix index entry. ``skipped`` counts the set's preceding shingles; all others form the suffix.
_ENTRY_FIELDS = (
    "skipped",
    "size",
    "node",
    *(f"{kind}_{cell}" for cell in _CELLS for kind in ("count", "odd")),
)

_TOKENS_PER_SLICE = 1 << 19
_ENTRIES_PER_BLOCK = 256
_REACH_GROWTH = 16
_PAIRS_PER_SALT = 100


def _build_prefix_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a (``token``, ``entry``) row for each shingle that could be the first one shared with a similar set."""

    def build_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = batch["tokens"].flatten().to_numpy()
        lengths = pc.list_value_length(batch["tokens"]).to_numpy()
        row_idx = np.repeat(np.arange(len(batch)), lengths)
        ends = sizes_to_offsets(lengths)[1:][row_idx]
        sizes = batch["size"].to_numpy()[row_idx]
        suffix_sizes = ends - np.arange(len(tokens))
        prefix_idx = np.flatnonzero(similarity.reaches(suffix_sizes, sizes))
        fields = {
            "skipped": (sizes - suffix_sizes)[prefix_idx],
            "size": sizes[prefix_idx],
            "node": batch["node"].take(row_idx[prefix_idx]),
        }
        cells = (tokens >> 6) % len(_CELLS)
        bits = 1 << (tokens & 63)
        for cell in _CELLS:
            counts = sizes_to_offsets(cells == cell)
            parity = np.bitwise_xor.accumulate(np.append(0, bits * (cells == cell)))
            fields[f"count_{cell}"] = counts[ends[prefix_idx]] - counts[prefix_idx]
            fields[f"odd_{cell}"] = parity[ends[prefix_idx]] ^ parity[prefix_idx]
        # Spark matches struct fields by position.
        entry = to_struct_array(**{name: fields[name] for name in _ENTRY_FIELDS})
        return pa.record_batch({"token": tokens[prefix_idx], "entry": entry})

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in find_runs(
                assign_slice_ids(
                    pc.list_value_length(batch["tokens"]), _TOKENS_PER_SLICE
                )
            ):
                yield build_entries(batch[row_slice])

    entry_type = ", ".join(f"{name} bigint" for name in _ENTRY_FIELDS)
    return sets.mapInArrow(index_batches, f"token bigint, entry struct<{entry_type}>")


def _suffix_size(entry: Column) -> Column:
    return entry["size"] - entry["skipped"]


def _in_indexing_prefix(entry: Column, similarity: Similarity) -> Column:
    """Check if the entry is in the prefix needed to match an equal-sized set. A pair's smaller set must match there."""
    return similarity.links(_suffix_size(entry), entry["size"], entry["size"])


def _filter_candidate_pairs(
    matches: DataFrame, x: Column, y: Column, similarity: Similarity
) -> DataFrame:
    """Return distinct pairs ``a < b`` that could be similar, assuming the matched shingle is the first they share."""
    sizes = (x["size"], y["size"])
    nodes = (x["node"], y["node"])
    length_filter = similarity.reaches(F.least(*sizes), F.greatest(*sizes))
    positional_filter = similarity.links(
        F.least(_suffix_size(x), _suffix_size(y)), *sizes
    )
    n_differing = sum(
        F.greatest(
            F.abs(x[f"count_{n}"] - y[f"count_{n}"]),
            F.bit_count(x[f"odd_{n}"].bitwiseXOR(y[f"odd_{n}"])),
        )
        for n in _CELLS
    )
    suffix_filter = similarity.links(
        F.shiftright(_suffix_size(x) + _suffix_size(y) - n_differing, 1), *sizes
    )
    candidates = matches.filter(
        (x["node"] != y["node"]) & length_filter & positional_filter & suffix_filter
    )
    return candidates.select(
        F.least(*nodes).alias("a"), F.greatest(*nodes).alias("b")
    ).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the materialized candidate ``pairs`` that meet the threshold, with their exact ``similarity``.

    The joins are salted so that a set with many candidates is replicated across several tasks.
    """
    degrees = save(
        pairs.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("n"))
    )
    salts = F.sequence(F.lit(0), F.ceil(F.col("n") / _PAIRS_PER_SALT) - 1)
    salted_sets = sets.join(degrees, "node").select(
        "node", F.explode(salts).alias("salt"), "size", "tokens"
    )
    for side, other in ("ab", "ba"):
        salt = F.pmod(F.xxhash64(other), F.ceil(F.col("load.n") / _PAIRS_PER_SALT))
        pairs = (
            lookup(pairs, F.col(side), degrees, "load", weight="n")
            .withColumn(f"salt_{side}", salt)
            .drop("load")
        )
    for side in "ab":
        pairs = pairs.join(
            salted_sets.toDF(side, f"salt_{side}", f"size_{side}", f"tokens_{side}"),
            [side, f"salt_{side}"],
        )
    overlap = F.col("overlap")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    intersection_size = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    return (
        save(pairs.select("a", "b", size_a, size_b, intersection_size.alias("overlap")))
        .filter(similarity.links(overlap, size_a, size_b))
        .select("a", "b", (overlap / (size_a + size_b - overlap)).alias("similarity"))
    )


def _with_hubs(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Add each shingle's ``hub`` to its entries: the most central entry, which has the fewest rarer shingles.

    Drops entries whose suffix is too short to match even the smallest candidate set for that shingle.
    """
    entry = F.col("entry")
    min_size = F.min(F.when(_in_indexing_prefix(entry, similarity), entry["size"]))
    buckets = save(
        prefixes.groupBy("token")
        .agg(
            F.min(entry).alias("hub"),
            min_size.alias("smallest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        lookup(prefixes, F.col("token"), buckets, "bucket", weight="n")
        .filter(
            similarity.links(
                _suffix_size(entry), entry["size"], F.col("bucket.smallest")
            )
        )
        .select("token", entry, "bucket.hub")
    )


def _buckets(entries: DataFrame) -> DataFrame:
    """Compute each shingle's entry count (``n``), most common ``root``, and count with other roots (``outside``)."""
    return save(
        entries.groupBy("token", "root")
        .agg(F.count("*").alias("n"))
        .groupBy("token")
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest"))
        .select(
            "token",
            "n",
            "largest.root",
            (F.col("n") - F.col("largest.n")).alias("outside"),
        )
    )


def _find_cross_component_pairs(
    entries: DataFrame,
    buckets: DataFrame,
    similarity: Similarity,
    block_limit: int | None = None,
):
    """Return candidate pairs of entries that share a shingle but have a different ``root``.

    Entries in a shingle's largest component are never compared with each other. The remaining comparisons use
    a grid of blocks to spread large buckets across tasks. If ``block_limit`` is set, only that many leading
    rows and columns of the grid are joined.
    """
    n_total = F.col("bucket.n")
    n_outside = F.col("bucket.outside")
    mixed_entries = lookup(
        entries, F.col("token"), buckets, "bucket", weight="n"
    ).filter(n_outside > 0)
    in_largest = F.col("root") == F.col("bucket.root")
    smaller_inside = F.col("smaller_inside")
    grid_dims = {
        "row": F.ceil(
            F.when(smaller_inside, n_total).otherwise(n_outside) / _ENTRIES_PER_BLOCK
        ),
        "column": F.ceil(
            F.when(smaller_inside, n_outside).otherwise(n_total) / _ENTRIES_PER_BLOCK
        ),
    }
    join_keys = ["token", "smaller_inside", *grid_dims]

    def assign_blocks(
        df: DataFrame, hash_axis: str, replica_axis: str, alias: str
    ) -> DataFrame:
        n_replicas = F.least(
            grid_dims[replica_axis],
            F.when(F.col(hash_axis) >= F.lit(block_limit), block_limit),
        )
        return (
            df.withColumn(
                hash_axis, F.pmod(F.xxhash64("entry.node"), grid_dims[hash_axis])
            )
            .withColumn(replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .select(
                *join_keys,
                F.col("entry").alias(alias),
                F.col("root").alias(f"root_{alias}"),
            )
        )

    smaller = mixed_entries.filter(
        _in_indexing_prefix(F.col("entry"), similarity)
    ).withColumn("smaller_inside", in_largest)
    larger = mixed_entries.withColumn(
        "smaller_inside",
        F.explode(F.array_distinct(F.array(F.lit(False), ~in_largest))),
    )
    matches = assign_blocks(smaller, "row", "column", "x").join(
        assign_blocks(larger, "column", "row", "y"), join_keys
    )
    ordered_matches = matches.filter(
        "root_x != root_y AND (x.size, x.node) < (y.size, y.node)"
    )
    return _filter_candidate_pairs(ordered_matches, F.col("x"), F.col("y"), similarity)


def _find_component_roots(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Find the similarity graph's connected components without enumerating all edges within each one.

    Each entry is first compared with its hub, which connects a near-duplicate group using one pair per member.
    After that, only cross-component pairs can change the result. These are checked in passes with a growing
    block limit, so most remaining nodes are merged before the final, exhaustive pass.
    """
    entries = save(_with_hubs(save(_build_prefix_index(sets, similarity)), similarity))
    checked_pairs = save(
        _filter_candidate_pairs(entries, F.col("hub"), F.col("entry"), similarity)
    )
    roots = connected_components(_verify(checked_pairs, sets, similarity))
    node = F.col("entry.node")
    block_limit = 1
    while True:
        root = F.coalesce("known.root", node).alias("root")
        rooted_entries = save(
            lookup(entries, node, roots, "known").select("token", "entry", root)
        )
        buckets = _buckets(rooted_entries)
        new_pairs = save(
            _find_cross_component_pairs(
                rooted_entries, buckets, similarity, block_limit
            ).join(checked_pairs, ["a", "b"], "left_anti")
        )
        if not new_pairs.isEmpty():
            roots = connected_components(
                _verify(new_pairs, sets, similarity).select("a", "b").union(roots)
            )
        if buckets.filter(
            F.col("outside") > block_limit * _ENTRIES_PER_BLOCK
        ).isEmpty():
            return roots
        checked_pairs = checked_pairs.union(new_pairs)
        block_limit = block_limit * _REACH_GROWTH


def _groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each text ``digest`` with ``size``, ``copies``, and its group's ``leader`` and row count ``n_members``."""
    texts = deduplicate_texts(docs, similarity)
    roots = _find_component_roots(
        build_sorted_shingle_sets(docs, texts, similarity), similarity
    )
    doc_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")
    groups = save(
        texts.join(roots, "node")
        .groupBy("root")
        .agg(
            F.min(doc_key).alias("leader"),
            F.sum("copies").alias("n_members"),
            F.count("*").alias("n_texts"),
        )
    )
    node_groups = lookup(roots, F.col("root"), groups, "group", weight="n_texts")
    return save(
        texts.join(node_groups, "node", "left").select(
            "digest",
            "size",
            "copies",
            F.coalesce("group.leader", doc_key).alias("leader"),
            F.when(F.col("size") == 0, 1)
            .otherwise(F.coalesce("group.n_members", "copies"))
            .alias("n_members"),
        )
    )


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``n_members``.

    A text that is null or has no words has no shingles and forms its own component. A null ID is only chosen
    if the component has no other ID. Duplicate rows are grouped like any other exact duplicates. Empty input
    returns no rows, and existing columns with the same name as an output column are replaced.
    """
    temp_name = get_temp_column_name(docs, "_group")
    group = F.col(temp_name)
    output_cols = {
        "n_shingles": group["size"],
        "component_id": F.when(group["size"] > 0, group["leader"]["doc_id"]).otherwise(
            F.col("doc_id")
        ),
        "n_members": group["n_members"],
    }
    return (
        lookup(
            docs, text_digest(), _groups(docs, similarity), temp_name, weight="copies"
        )
        .withColumns(output_cols)
        .drop(temp_name)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest ID in each component found by :func:`group_near_duplicates`.

    Ties are broken by text digest. If both ID and digest match, an arbitrary row is kept.
    """
    temp_name = get_temp_column_name(docs, "_group")
    group = F.col(temp_name)
    grouped = lookup(
        docs,
        text_digest(),
        _groups(docs, similarity),
        temp_name,
        weight="copies",
        hashed=True,
    )
    is_leader = group["leader"]["doc_id"].eqNullSafe(F.col("doc_id")) & (
        group["leader"]["digest"] == text_digest()
    )
    is_singleton = group["n_members"] == 1
    # Only duplicate IDs can give a component multiple leader rows, and deduplicating those reshuffles the texts.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return grouped.filter(is_singleton | is_leader).drop(temp_name)
    return (
        grouped.filter(is_singleton)
        .union(grouped.filter(~is_singleton & is_leader).dropDuplicates([temp_name]))
        .drop(temp_name)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each document to its text's representative.

    The pairs have ``left_id``, ``right_id`` and ``similarity``, with each text represented by its smallest ID.
    The mapping has each row's ``doc_id`` and that ``representative_id``, or its own ID if it has no words.
    A group of n near duplicates has up to n(n-1)/2 pairs; :func:`group_near_duplicates` avoids enumerating them.
    """
    texts = deduplicate_texts(docs, similarity)
    sets = build_sorted_shingle_sets(docs, texts, similarity)
    entries = _with_hubs(save(_build_prefix_index(sets, similarity)), similarity)
    singletons = save(
        entries.select("token", "entry", F.col("entry.node").alias("root"))
    )
    pairs = _verify(
        save(_find_cross_component_pairs(singletons, _buckets(singletons), similarity)),
        sets,
        similarity,
    )
    for side in "ab":
        pairs = lookup(
            pairs, F.col(side), texts.select("node", "doc_id"), f"text_{side}"
        )
    id_cols = ("text_a.doc_id", "text_b.doc_id")
    members = lookup(
        docs.select("doc_id", "text"),
        text_digest(),
        texts.drop("probes"),
        "first",
        weight="copies",
    )
    representative = F.when(F.col("first.size") > 0, F.col("first.doc_id")).otherwise(
        F.col("doc_id")
    )
    return (
        pairs.select(
            F.least(*id_cols).alias("left_id"),
            F.greatest(*id_cols).alias("right_id"),
            "similarity",
        ),
        members.select("doc_id", representative.alias("representative_id")),
    )
