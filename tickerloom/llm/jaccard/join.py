"""Similarity join based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins".

Identical sets are deduplicated. Each remaining set indexes its subset in every segment, both in full and with each
shingle deleted (the 1-deletion neighbourhood). Probes are then allocated to the shortest inverted lists, and the
resulting candidates are verified against the actual words.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickerloom.llm.components import connected_components
from tickerloom.llm.hot_keys import salted_join
from tickerloom.llm.jaccard.segments import (
    SET_DESCRIPTOR_SCHEMA,
    ENTRIES_SCHEMA,
    JaccardSimilarity,
    describe,
    index_entries,
)
from tickerloom.llm.jaccard.verification import find_verified_edges
from tickerloom.llm.prefilter import bloom_prefilter
from tickerloom.llm.tasks import (
    select_id_and_text,
    map_batches,
    get_shuffle_partitions,
    apply_text_udf,
)
from tickerloom.runtime import materialize, staged

BLOCK_BYTES = 2 << 20
# Node ids are eight bytes each, so this limits the broadcast to a few dozen megabytes.
MAX_BROADCAST_COPIES = 2_000_000


def similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace and ASCII-lowercased; a text with fewer than ``shingle_words`` words forms a
    single shingle. Two rows are connected if the Jaccard similarity of their shingle sets is at least ``percent``
    percent. There are no false negatives. ``block_bytes`` limits how much text a task compares at once and does not
    affect the result.

    Null and blank texts match nothing, and long texts are not truncated. Duplicate rows are preserved. Rows with a null
    id are matched like any other; ``component_id`` is null only if every id in the component is null. Empty input
    returns no rows. Other columns are ignored, regardless of name.
    """
    similarity = JaccardSimilarity(shingle_words, percent)
    texts = select_id_and_text(documents, id_column, text_column)
    texts = texts.withColumn(
        "source", struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    descriptor = apply_text_udf(
        partial(describe, similarity=similarity), SET_DESCRIPTOR_SCHEMA, "text"
    )
    descriptors = texts.select("source", descriptor.alias("set")).select(
        "source", "set.*"
    )

    with staged(descriptors.withColumn("node", monotonically_increasing_id())) as sets:
        rows = materialize(
            sets.selectExpr("source.doc_id", "size AS n_shingles", "digest", "node"),
            "set-rows",
        )
        agg_exprs = [
            count("*").alias("count"),
            F.min("doc_id").alias("first_id"),
            F.min("node").alias("node"),
        ]
        distinct_sets = materialize(
            rows.groupBy("digest").agg(*agg_exprs), "distinct-sets"
        )
        duplicates = materialize(
            rows.select("node").join(distinct_sets, "node", "left_anti"), "equal-sets"
        )
        duplicates = (
            broadcast(duplicates)
            if duplicates.count() <= MAX_BROADCAST_COPIES
            else duplicates
        )
        candidates = _find_candidates(sets.join(duplicates, "node", "left_anti"))
        candidates = _join_texts(
            candidates, texts, sizes=sets.groupBy("source").count()
        )

    entries = map_batches(
        candidates, partial(index_entries, similarity=similarity), ENTRIES_SCHEMA
    )
    with staged(allocate_probes(_match_signatures(entries))) as lookups:
        edges = find_verified_edges(
            _assign_cells(lookups), candidates, similarity, block_bytes
        )
    return _with_component_ids(rows, distinct_sets, connected_components(edges))


def _find_candidates(sets: DataFrame) -> DataFrame:
    """Return the distinct sets that may have a match, with the ``bands`` in which a match is possible.

    Each subset that is unique to a set implies at least one difference from every other set. Most sets have more unique
    subsets than their difference budget allows, so they are pruned before their deletion variants are indexed.
    """
    set_bands = sets.select("node", "source", inline("bands"))
    unique_counts = (
        set_bands.select("node", "band", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("band").alias("band"),
        )
        .filter("holders = 1")
        .groupBy("node", "band")
        .agg(count("*").alias("private"))
    )
    within_budget = set_bands.join(unique_counts, ["node", "band"], "left").filter(
        "coalesce(private, 0) <= budget"
    )
    return materialize(
        within_budget.groupBy("node", "source").agg(
            collect_list("band").alias("bands")
        ),
        "suspects",
    )


def _join_texts(candidates: DataFrame, texts: DataFrame, sizes: DataFrame) -> DataFrame:
    filtered = bloom_prefilter(texts, candidates, "source").withColumn(
        "split", spark_partition_id()
    )
    joined = salted_join(
        filtered, candidates, ["source"], spread_by=["split"], sizes=sizes
    ).select("node", "bands", "text")
    return materialize(
        joined.distinct().repartition(get_shuffle_partitions(joined), "node"),
        "suspect-texts",
    )


def _match_signatures(entries: DataFrame) -> DataFrame:
    """Return matching entries, with per-signature counts of full subsets (``wholes``) and deletions (``shorts``)."""
    full_signatures = materialize(
        entries.filter("NOT shortened").select("signature"), "whole-subsets"
    )
    entries = bloom_prefilter(entries, full_signatures, "signature")
    list_stats = entries.groupBy("signature").agg(
        count("*").alias("count"), count_if("shortened").alias("shorts")
    )
    list_stats = materialize(
        list_stats.filter("count > greatest(shorts, 1)"), "index-lists"
    )
    list_lengths = list_stats.selectExpr(
        "signature", "count - shorts AS wholes", "shorts"
    )
    return salted_join(
        entries, list_lengths, ["signature"], spread_by=["node"], sizes=list_stats
    )


def allocate_probes(hits: DataFrame) -> DataFrame:
    """Return one row per hit and possible lookup ``depth``, with ``probed`` marking the selected probes.

    A probe's cost is the number of entries it would match, and each set skips its ``spare`` most expensive probes. A
    depth-2 probe requires the depth-1 probe and never costs less. Sets whose remaining probes match nothing have no
    similar set and are dropped. ``centrality`` increases with the number of sets that share a set's subsets.
    """
    set_window = Window.partitionBy("node", "band")
    segment_window = Window.partitionBy("node", "band", "segment")
    exact_matches = F.sum(expr("IF(shortened, 0, wholes - 1)")).over(segment_window)
    deletion_matches = F.sum(expr("IF(shortened, wholes, shorts)")).over(segment_window)
    cost_rank = dense_rank().over(
        set_window.orderBy(desc("cost"), desc("depth"), "segment")
    )
    centrality = F.sum(expr("IF(depth = 1, cost, 0)")).over(set_window) / col("spare")
    return (
        hits.repartition("node", "band")
        .withColumns({"equal": exact_matches, "one_apart": deletion_matches})
        .withColumn("depth", explode(expr("IF(shortened, array(2), array(1, 2))")))
        .withColumn("cost", expr("IF(depth = 1, equal, greatest(equal, one_apart))"))
        .withColumn("probed", (cost_rank > col("spare")) & (col("cost") > 0))
        .withColumns(
            {
                "has_candidates": bool_or("probed").over(set_window),
                "centrality": centrality,
            }
        )
        .filter("has_candidates")
        .select("node", "signature", "shortened", "depth", "probed", "centrality")
    )


def _assign_cells(lookups: DataFrame) -> DataFrame:
    """Assign each ``node`` that probes or is found in an inverted list to the list's ``pivot``, its most central set.

    Near-duplicates match in most of their segments. Those lists share a pivot, so they merge into a single cell.
    """
    list_stats = lookups.groupBy("signature").agg(
        count("*").alias("count"),
        max_by("node", struct("centrality", "node")).alias("pivot"),
        bool_or("probed").alias("is_probed"),
        expr("bool_or(probed AND depth = 2 AND NOT shortened) AS finds_shorts"),
    )
    list_stats = materialize(list_stats.filter("is_probed"), "probed-lists")
    matched = salted_join(
        lookups,
        list_stats.drop("count"),
        ["signature"],
        spread_by=["node"],
        sizes=list_stats,
    )
    return (
        matched.filter("probed OR NOT shortened OR finds_shorts")
        .select("pivot", "node")
        .distinct()
    )


def _with_component_ids(
    rows: DataFrame, distinct_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    with_roots = distinct_sets.join(roots, "node", "left").selectExpr(
        "digest", "first_id", "coalesce(root, node) AS root"
    )
    with_roots = materialize(with_roots, "rooted-sets")
    components = with_roots.groupBy("root").agg(
        count("*").alias("count"), F.min("first_id").alias("component_id")
    )
    labelled = salted_join(
        with_roots,
        components.drop("count"),
        ["root"],
        spread_by=["digest"],
        sizes=components,
    )
    joined = salted_join(
        rows,
        labelled.select("digest", "component_id"),
        ["digest"],
        ["node"],
        "left",
        sizes=distinct_sets,
    )
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )
