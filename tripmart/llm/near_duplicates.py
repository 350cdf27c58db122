"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Compute a signature for every text, and keep one representative per distinct shingle set.
2. Index each document by its (coordinate, value) pairs, or *keys*. If two signatures match in t of
   m coordinates, their *prefixes* (the m - t + 1 rarest keys of each) must overlap. Most prefixes
   contain only unique keys rather than boilerplate, so those documents need no further comparison.
3. Group posting lists that start with the same document into a *neighbourhood*, and partition it
   into bounded *cells*, in which ``merge_cell_components`` counts collisions and verifies matches.
   Each cell returns only a spanning forest, so no stage materialises a row per pair.
4. The first pass assigns each document to two cells, connecting most of a large group in linear
   time. The second compares documents outside a neighbourhood's largest component with the whole
   neighbourhood.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripmart.functions.columns import alias_columns
from tripmart.llm.components import connected_components
from tripmart.llm.minhash import (
    SimilarityConfig,
    merge_cell_components,
    compute_signatures,
)
from tripmart.llm.rows import (
    row_key,
    filter_by_keys,
    temp_column_name,
    sanitised_text,
    with_batch_columns,
)
from tripmart.operators.frames import broadcast_if_small
from tripmart.session import scratch_table

BLOCK_WORDS = 2**18

# Minimum word count per document when sizing blocks, which caps the number of documents per cell.
_MIN_WORDS = 256
_BYTES_PER_WORD = 8
# The first pass sends a document to two cells regardless of cell count, so small cells add no cost.
_FIRST_PASS_FRACTION = 1 / 8


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per input row with its near-duplicate group (connected component).

    ``n_shingles`` is the distinct shingle count, ``component_id`` is the group's smallest id, and
    ``kept`` is true for rows with that id. Null texts and texts without words match nothing. Null
    ids sort last, and duplicate rows get identical results. The threshold is inclusive, long texts
    are not truncated, empty input gives empty output, and other columns are ignored.

    ``block_words`` is about half the words a task compares at once; it does not affect the result.
    """
    return _assign_groups(docs, similarity, block_words).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        equal_null("key.doc_id", "first.doc_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each group unchanged.

    Texts without words are all kept, but rows with the same id and text are always deduplicated.
    Null ids, long texts and empty input are handled as in ``near_duplicate_groups``. Other columns
    pass through regardless of their names.
    """
    key_counts = (
        _assign_groups(docs, similarity, BLOCK_WORDS).groupBy("key", "first").count()
    )
    is_first = col("key") == col("first")
    duplicate_keys = scratch_table(
        key_counts.filter(~is_first | (col("count") > 1)), "duplicates"
    )
    key_col = temp_column_name()
    repeated_rows = filter_by_keys(
        docs, duplicate_keys.filter(is_first), "semi"
    ).withColumn(key_col, row_key())
    return filter_by_keys(docs, duplicate_keys, "anti").union(
        repeated_rows.dropDuplicates([key_col]).drop(key_col)
    )


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_words: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the ``first`` key of its group."""
    docs = docs.select("doc_id", "text")
    signatures = _build_signature_table(docs, similarity)
    exact_edges = _find_exact_duplicate_edges(signatures)
    representatives = signatures.filter("n_shingles > 0").join(
        broadcast_if_small(exact_edges), "node", "anti"
    )
    members = _assign_neighbourhoods(
        _build_prefix_postings(representatives, similarity)
    )
    contents = _get_member_contents(docs, signatures, members)
    members = members.join(contents.select("node", "words"), "node")

    n_blocks = least(
        ceil(F.sum("words") / (block_words * _FIRST_PASS_FRACTION)), count("*")
    )
    block_counts = scratch_table(
        members.groupBy("pivot").agg(n_blocks.alias("blocks")), "sizes"
    )
    members = members.join(block_counts, "pivot")
    node_roots = connected_components(
        exact_edges.union(
            _link_cells(_assign_initial_cells(members), contents, similarity)
        )
    )
    if block_counts.filter("blocks > 1").count():
        cells = _assign_remaining_cells(
            members.filter("blocks > 1"), node_roots, block_words
        )
        node_roots = connected_components(
            node_roots.union(_link_cells(cells, contents, similarity))
        )
    return _with_first_keys(
        _with_components(signatures.select("node", "key", "n_shingles"), node_roots)
    )


def _build_signature_table(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's signature and materialise the result to keep ``node`` ids stable."""
    schema = "n_shingles long, digest binary, signature array<int>"
    signatures = with_batch_columns(
        docs, lambda texts: compute_signatures(texts, similarity), schema
    )
    nodes = signatures.withColumns(
        {"key": row_key(), "node": monotonically_increasing_id()}
    )
    return scratch_table(nodes.drop("doc_id", "text"), "signatures")


def _find_exact_duplicate_edges(signatures: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest node with the same shingle set."""
    digests = signatures.filter("n_shingles > 0").select("node", "digest")
    edges = digests.join(
        _aggregate_duplicate_keys(digests, "digest", root=F.min("node")), "digest"
    ).filter("node != root")
    return scratch_table(edges.select("node", "root"), "copies")


def _build_prefix_postings(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a (``node``, ``posting``) row for each prefix key shared with another document."""
    values = signatures.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    posting_key = col("value").cast("long") * similarity.coordinates + col("coordinate")
    postings = values.select("node", posting_key.alias("posting"))
    shared_keys = _aggregate_duplicate_keys(postings, "posting", count=count("*"))
    # Keys unique to a document are its rarest, so they fill the rest of its prefix.
    prefix_length = size("keys") - similarity.min_matches + 1
    prefixes = (
        postings.join(shared_keys, "posting")
        .groupBy("node")
        .agg(collect_list(struct("count", "posting")).alias("keys"))
        .filter(prefix_length > 0)
        .select("node", inline(F.slice(sort_array("keys"), 1, prefix_length)))
    )
    return scratch_table(prefixes.drop("count"), "prefixes")


def _assign_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Group each node's prefix keys by ``pivot``, the smallest node in the key's posting list."""
    members = (
        prefixes.join(
            _aggregate_duplicate_keys(prefixes, "posting", pivot=F.min("node")),
            "posting",
        )
        .groupBy("pivot", "node")
        .agg(collect_list("posting").alias("prefix"))
    )
    return scratch_table(members, "neighbourhoods")


def _get_member_contents(
    docs: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text, signature and estimated word count of each neighbourhood member."""
    nodes = broadcast_if_small(members.select("node"))
    candidates = signatures.join(nodes, "node", "semi").select(
        "node", "key", "signature"
    )
    texts = filter_by_keys(docs, candidates, "semi").select(
        row_key().alias("key"), "text"
    )
    estimated_words = greatest(octet_length("text") / _BYTES_PER_WORD, lit(_MIN_WORDS))
    contents = candidates.join(texts.dropDuplicates(["key"]), "key").drop("key")
    return scratch_table(
        contents.withColumns({"text": sanitised_text(), "words": estimated_words}),
        "candidates",
    )


def _assign_initial_cells(members: DataFrame) -> DataFrame:
    """Hash each member to two cells of its neighbourhood, or to one if they coincide."""
    cells = array_distinct(
        array(*(_hash_to_block(col("blocks"), seed) for seed in range(2)))
    )
    return members.select(
        "pivot", "node", "prefix", explode(cells).alias("cell")
    ).withColumns({"component": col("node"), "posts": lit(True), "probes": lit(True)})


def _assign_remaining_cells(
    members: DataFrame, node_roots: DataFrame, block_words: int
) -> DataFrame:
    """Assign a cell to each pair of blocks, unless both belong to the largest component."""
    members = _with_components(members, node_roots)
    layout = (
        members.groupBy("pivot", "component")
        .agg(F.sum(least(ceil("words"), lit(block_words))).alias("words"))
        .groupBy("pivot")
        .agg(
            max_by("component", "words").alias("largest"),
            ceil(F.max("words") / block_words).alias("inner"),
            ceil((F.sum("words") - F.max("words")) / block_words).alias("outer"),
        )
    )
    n_inner, n_outer = col("inner"), col("outer")
    in_largest = col("component") == col("largest")
    block_id = when(in_largest, n_outer + _hash_to_block(n_inner, 0)).otherwise(
        _hash_to_block(n_outer, 0)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        members.join(scratch_table(layout.filter(n_outer > 0), "layout"), "pivot")
        .withColumn("partner", explode(partner_blocks))
        .select(
            "pivot",
            "node",
            "prefix",
            (
                least(block_id, "partner") * (n_outer + n_inner)
                + greatest(block_id, "partner")
            ).alias("cell"),
            "component",
            (block_id <= col("partner")).alias("posts"),
            (block_id >= col("partner")).alias("probes"),
        )
    )


def _hash_to_block(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("pivot", "node", lit(seed)), n_blocks)


def _link_cells(
    cells: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    min_matches = similarity.min_matches

    def merge_components(cell: pa.Table) -> pa.Table:
        return merge_cell_components(cell, similarity, min_matches)

    cell_contents = cells.join(contents.drop("words"), "node")
    return cell_contents.groupBy("pivot", "cell").applyInArrow(
        merge_components, "node long, root long"
    )


def _with_components(nodes: DataFrame, node_roots: DataFrame) -> DataFrame:
    joined = nodes.join(node_roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _with_first_keys(nodes: DataFrame) -> DataFrame:
    sort_key = struct(isnull("key.doc_id"), "key")
    joined = nodes.join(
        _aggregate_duplicate_keys(nodes, "component", first=F.min(sort_key).key),
        "component",
        "left",
    )
    return joined.select("key", "n_shingles", coalesce("first", "key").alias("first"))


def _aggregate_duplicate_keys(
    df: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Compute aggregates for the keys that occur in more than one row.

    The result is materialised because Spark only applies skew join optimisation when neither side
    of the join is an aggregate.
    """
    groups = df.groupBy(key).agg(
        count("*").alias("sharing"), *alias_columns(aggregates)
    )
    return scratch_table(groups.filter("sharing > 1").drop("sharing"), f"shared_{key}s")
