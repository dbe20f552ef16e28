"""Graph jobs over record links, film casts and audiences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.text import distinct_non_empty
from reelwright.operators.filters import filter_not_null
from reelwright.operators.graphs import find_connected_components, compute_hop_distances
from reelwright.operators.linear import solve_linear_system
from reelwright.operators.overlap import find_nearest_items, find_overlapping_pairs
from reelwright.operators.skew import HotKeys, lookup_join, with_group_aggregates
from reelwright.plans.infoboxes import film_pages, filter_film_records, read_records
from reelwright.plans.ratings import read_ratings
from reelwright.scratch import materialize, release, shuffles_freed
from reelwright.session import compute_task_count_for_rows

# Fraction of a performer's PageRank score that is propagated to their co-stars.
DAMPING_FACTOR = 0.85
RANK_TOLERANCE = 1e-8


def _materialize_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one row per film (keyed by `rec_pos`) and distinct `performer`, with the film's `cast_size`."""
    pages_df = filter_not_null(film_pages(read_records(spark, data_dir)), "imdb_id")
    casts_df = pages_df.withColumn(
        "cast", distinct_non_empty(F.transform("starring", lambda name: F.trim(name)))
    )
    return materialize(
        casts_df.select(
            "rec_pos",
            F.size("cast").alias("cast_size"),
            F.explode("cast").alias("performer"),
        )
    )


def similar_films(
    spark: SparkSession, data_dir: str, n: int = 10, min_shared: int = 3
) -> DataFrame:
    """Find each film's nearest neighbors by exact Jaccard similarity of their audiences, without sampling users."""
    user_films_df = (
        read_ratings(spark, data_dir)
        .select("user_id", "movie_id")
        .dropna()
        .toDF("group", "item")
    )
    with shuffles_freed(spark):
        non_hot_df, hot_df = HotKeys(user_films_df, ["group"]).split(user_films_df)
        # Clustering by user keeps the stored data small and lets per-user film counts aggregate before any shuffle.
        audiences_df = non_hot_df.repartition(
            compute_task_count_for_rows(spark, user_films_df.count()), "group"
        ).distinct()
        audiences_df = (
            audiences_df if hot_df is None else audiences_df.union(hot_df.distinct())
        )
        audiences_df = materialize(audiences_df.sortWithinPartitions("group"))
    nearest_df = find_nearest_items(audiences_df, min_shared, n)
    release(audiences_df)
    return nearest_df.select(
        F.col("item").alias("movie_id"),
        "place",
        F.col("other").alias("other_id"),
        "n_shared",
        "similarity",
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster film records into connected components by shared title id or URL, to expose incorrect links."""
    # Records with the same title id collapse into one node, so only URLs that connect two nodes become edges.
    node_id = F.coalesce("imdb_id", F.col("rec_pos").cast("string")).alias("node")
    films_df = materialize(
        filter_film_records(read_records(spark, data_dir)).select(
            "rec_pos", "imdb_id", "url", node_id
        )
    )
    urls_df = films_df.filter(F.col("url") != "").select("url", "node")
    edges_df = with_group_aggregates(urls_df, ["url"], {"other": F.min("node")}).select(
        "node", "other"
    )

    labeled_df = lookup_join(
        films_df, find_connected_components(edges_df), ["node"], "left"
    )
    labeled_df = materialize(
        labeled_df.select(
            "rec_pos", "imdb_id", F.coalesce("component", "node").alias("component")
        )
    )
    aggregates = {
        "cluster_id": F.min("rec_pos"),
        "n_records": F.count("*"),
        "n_ids": F.count_distinct("imdb_id"),
    }
    clusters_df = labeled_df.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(labeled_df, clusters_df, ["component"]).drop("component")


def _build_repeat_pair_corrections(casts_df: DataFrame) -> DataFrame:
    """Build synthetic casts (`group`, `node`, `cast_size`, multiplicity `times`) that cancel duplicate co-star pairs.

    Performers with the same set of relevant films form an equivalence class, and only classes are compared.
    Two classes that share s + 1 films yield one synthetic cast with multiplicity -s. That also subtracts from
    the pairs within each class, so one more cast per class compensates and cancels the class's own duplicates.
    """
    film_set_fingerprint = F.struct(
        F.count("*").alias("n"),
        *(F.bit_xor(F.xxhash64("rec_pos", F.lit(seed))) for seed in (1, 2))
    )
    # A film can only contribute a duplicate pair if at least two of its performers appear in other films.
    for key in ("node", "rec_pos"):
        casts_df = materialize(
            with_group_aggregates(casts_df, [key], {"n": F.count("*")})
            .filter("n > 1")
            .drop("n")
        )
    fingerprints_df = materialize(
        casts_df.groupBy("node")
        .agg(film_set_fingerprint.alias("films"))
        .filter("films.n > 1")
    )
    class_members_df = materialize(
        with_group_aggregates(
            fingerprints_df, ["films"], {"item": F.min("node"), "size": F.count("*")}
        )
    )
    representatives_df = class_members_df.filter("node = item")
    appearances_df = lookup_join(
        casts_df, representatives_df.select("node"), ["node"], "semi"
    ).select("rec_pos", "node")
    repeat_pairs_df = find_overlapping_pairs(
        materialize(appearances_df.toDF("group", "item")), min_shared=2
    )
    repeat_pairs_df = materialize(
        repeat_pairs_df.join(
            representatives_df.select("item", "size").toDF("other", "other_size"),
            "other",
        )
    )

    overcount = F.col("n_shared") - 1
    pair_key = F.struct(F.least("item", "other"), F.greatest("item", "other"))
    inter_class_df = class_members_df.join(repeat_pairs_df, "item").select(
        pair_key, "node", F.col("size") + F.col("other_size"), -overcount
    )
    compensation_df = repeat_pairs_df.groupBy("item").agg(
        F.sum(overcount).alias("owed")
    )
    intra_class_df = lookup_join(
        class_members_df.filter("size > 1"), compensation_df, ["item"], "left"
    )
    self_pair_key = F.struct("item", F.col("item").alias("other"))
    return inter_class_df.union(
        intra_class_df.select(
            self_pair_key, "node", "size", F.zeroifnull("owed") + 1 - F.col("films.n")
        )
    )


def performer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's PageRank in the co-star graph.

    Scores are aggregated per cast rather than per pair. This counts a co-star once per shared film, so synthetic
    casts correct the overcount. Their number scales with the pairs that share several, but not all, of their films.
    """
    roles_df = _materialize_roles(spark, data_dir).filter(F.col("cast_size") > 1)
    node_ids_df = materialize(
        roles_df.select("performer")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    casts_df = materialize(
        lookup_join(roles_df, node_ids_df, ["performer"]).select(
            "rec_pos", "node", "cast_size"
        )
    )
    weight_exprs = {
        "weight": DAMPING_FACTOR * F.col("times"),
        "partners": (F.col("cast_size") - 1) * F.col("times"),
    }
    members_df = materialize(
        casts_df.select(
            F.struct(F.lit(-1).cast("bigint"), "rec_pos"), "node", "cast_size", F.lit(1)
        )
        .union(_build_repeat_pair_corrections(casts_df))
        .toDF("group", "node", "cast_size", "times")
        .withColumns(weight_exprs)
        .drop("cast_size", "times")
    )
    # Solving for score divided by degree makes the PageRank linear system symmetric.
    equations_df = members_df.groupBy("node").agg(
        F.sum("partners").alias("diagonal"), F.lit(1 - DAMPING_FACTOR).alias("constant")
    )
    solution_df = solve_linear_system(
        materialize(equations_df), members_df.drop("partners"), RANK_TOLERANCE
    )
    return solution_df.join(node_ids_df, "node").select(
        "performer",
        F.col("diagonal").alias("n_partners"),
        (F.col("diagonal") * F.col("solution")).alias("score"),
    )


def performer_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's degrees of separation from the most-credited performer, or null if unreachable."""
    roles_df = _materialize_roles(spark, data_dir)
    performers_df = roles_df.groupBy("performer").agg(F.count("*").alias("n_films"))
    source_node_df = performers_df.orderBy(F.desc("n_films"), "performer").limit(1)
    return performers_df.join(
        compute_hop_distances(roles_df, "performer", "rec_pos", source_node_df),
        "performer",
        "left",
    )
