"""Venue similarity based on shared visitors, and user similarity based on shared venues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from haunts.functions.scores import TOLERANCE, sum_columns, round_score
from haunts.operators.interactions import visited_pairs
from haunts.plans.joins import (
    common_items,
    fan_out_join,
    lookup_join,
    repartition_for_fan_out,
    union_by_name,
)
from haunts.plans.locality import propagate_locality_labels
from haunts.plans.ordering import (
    assign_balanced_partitions,
    ordered_groups,
    parts_needed,
    top_k,
)
from haunts.plans.scratch import materialize
from haunts.plans.twins import get_class_features, find_equivalence_classes

# Users with more venues than this are heavy users. Their venue pairs are enumerated only if the total cost is low.
LONG_HISTORY_THRESHOLD = 1_000
_MAX_COLLECTED_HISTORY = 100_000

# Target number of venue pairs per partition, small enough for a task to aggregate in memory.
PAIRS_PER_PART = 2_000_000

# Venues with more visitors than this are hot keys, too large for a single task.
BUSY_VENUE = 100_000

_VENUE_PAIR_COLUMNS = ["venue_id", "visitors", "other_venue_id", "other_visitors"]
_SCORE_STEP = 1e-6
_SIGNATURE_WORDS = 8


def find_similar_venues(
    checkins: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    long_history: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Return the exact top ``k`` similar venues for each venue, by cosine similarity of their visitor sets.

    Shared visitors are counted directly for users with at most ``long_history`` venues. Users with more venues
    (heavy users) are also counted directly if the visit-weighted mean history length is at most half that
    threshold and no history is too long to collect. Otherwise they are counted per equivalence class of venues
    with the same heavy users and visitor count.
    """
    user_venues = materialize(visited_pairs(checkins))
    visitor_counts = user_venues.groupBy("venue_id").agg(count("*").alias("visitors"))
    visits = lookup_join(
        user_venues, visitor_counts.filter(col("visitors") >= min_shared), "venue_id"
    )
    history_lengths = user_venues.groupBy("user_id").count()
    length = col("count")
    max_length, weighted_mean = (
        history_lengths.agg(F.max(length), F.sum(length**2) / F.sum(length))
        .fillna(0)
        .first()
    )
    heavy_users = history_lengths.filter(length > long_history).select("user_id")
    if max_length <= long_history or (
        weighted_mean <= long_history / 2 and max_length <= _MAX_COLLECTED_HISTORY
    ):
        pair_counts = _count_shared_visitors(visits)
    else:
        pair_counts = _count_shared_visitors(
            lookup_join(visits, heavy_users, "user_id", "anti")
        )
        pair_counts = _add_heavy_user_counts(
            pair_counts,
            materialize(lookup_join(visits, heavy_users, "user_id", "semi")),
            k,
            min_shared,
        )
    return _top_k_similar(pair_counts, k, min_shared).drop("visitors", "other_visitors")


def _count_shared_visitors(visits: DataFrame) -> DataFrame:
    """Count ``shared_visitors`` once per unordered venue pair and return a row for each direction.

    For large inputs, each pair is generated and counted in the partition of its less visited venue to avoid
    shuffling the pairs. Venues with common visitors are co-located. Only pairs of two hot venues are shuffled
    across all partitions.
    """
    visits = materialize(visits.select("user_id", "venue_id", "visitors"))
    is_hot = col("visitors") > BUSY_VENUE
    history_lengths = materialize(visits.groupBy("user_id").count())
    if (
        history_lengths.agg(F.sum(col("count") ** 2 / 2)).first()[0] or 0
    ) <= PAIRS_PER_PART:
        return _count_by_join(visits)
    loads = lookup_join(visits.filter(~is_hot), history_lengths, "user_id").groupBy(
        "venue_id"
    )
    loads = loads.agg(ceil(F.sum("count") / 2).alias("load"))
    venues = materialize(
        loads.join(propagate_locality_labels(visits.filter(~is_hot))[1], "venue_id")
    )
    num_partitions = parts_needed(venues, "load", PAIRS_PER_PART)
    assignments = assign_balanced_partitions(
        venues, ["label", "venue_id"], "load", num_partitions
    ).select("venue_id", "part")
    local_counts = _count_both_ways(
        _generate_pairs_by_partition(
            lookup_join(visits, assignments, "venue_id", "left"), num_partitions
        ),
        _VENUE_PAIR_COLUMNS,
    )
    return local_counts.union(_count_by_join(visits.filter(is_hot)))


def _generate_pairs_by_partition(visits: DataFrame, parts: int) -> DataFrame:
    """Generate each user's venue pairs in the partition (``part``) of the less visited venue.

    A user's history is shuffled only once to each partition that needs it.
    """
    sorted_visits = sort_array(
        collect_list(struct("visitors", "venue_id", "part"))
    ).alias("stops")
    histories = (
        visits.groupBy("user_id")
        .agg(sorted_visits)
        .select("stops.venue_id", "stops.visitors", "stops.part")
    )
    histories = histories.toDF("venues", "audiences", "parts").withColumn(
        "part", explode(array_distinct("parts"))
    )
    histories = histories.dropna().withColumn(
        "first", array_position("parts", col("part")).cast("int")
    )

    def slice_from(start: Column, *columns: str) -> list[Column]:
        return [F.slice(name, start, F.size(name)).alias(name) for name in columns]

    histories = histories.select(
        "part", *slice_from(col("first"), "venues", "audiences", "parts")
    )
    local_indices = array_compact(
        transform("parts", lambda part, index: when(part == col("part"), index))
    )
    partitioned = histories.select(
        "part", "venues", "audiences", local_indices.alias("own")
    ).repartitionById(parts, "part")
    index = col("place")
    left_venues = partitioned.withColumn("place", explode("own")).select(
        "part",
        col("venues")[index].alias("venue_id"),
        col("audiences")[index].alias("visitors"),
        *slice_from(index + 2, "venues", "audiences"),
    )
    right_venues = inline(arrays_zip("venues", "audiences")).alias(
        "other_venue_id", "other_visitors"
    )
    return left_venues.select("part", "venue_id", "visitors", right_venues)


def _count_by_join(visits: DataFrame) -> DataFrame:
    visits = repartition_for_fan_out(visits, "user_id")
    other_visits = visits.toDF("user_id", "other_venue_id", "other_visitors")
    pairs = visits.join(other_visits, "user_id").filter(
        col("venue_id") < col("other_venue_id")
    )
    return _count_both_ways(pairs.select(*_VENUE_PAIR_COLUMNS), _VENUE_PAIR_COLUMNS)


def _add_heavy_user_counts(
    pair_counts: DataFrame, visits: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Add heavy users to ``pair_counts``, including pairs that could reach the top ``k`` on heavy users alone.

    When only heavy users are counted, venues with the same heavy users and visitor count differ only by ID. One
    neighbor list therefore covers a whole equivalence class, and only the smallest IDs in each class can appear
    in it. Each list holds up to ``k + 1`` entries to allow for a self-match.

    The counts from the remaining users give each venue a lower bound (``bar``) on its k-th best score. Heavy users
    are counted only for pairs that could reach this bound with the maximum possible heavy-user overlap.
    """
    pair_counts, classes = materialize(pair_counts), find_equivalence_classes(
        visits, "venue_id", "kind"
    )
    other_classes = classes.toDF("other_venue_id", "other_kind")
    class_visits = materialize(
        get_class_features(visits, classes).select("user_id", "kind", "visitors")
    )
    kth_scores = (
        _top_k_similar(pair_counts, k, min_shared)
        .filter(col("rank") == k)
        .select("venue_id", "score")
    )
    venue_stats = lookup_join(
        classes, class_visits.groupBy("kind").agg(count("*").alias("roamers")), "kind"
    )
    lower_bound = coalesce(col("score") - _SCORE_STEP, lit(0)).alias("bar")
    venue_stats = materialize(
        venue_stats.join(kth_scores, "venue_id", "left").select(
            "venue_id", "kind", "roamers", lower_bound
        )
    )
    class_overlap = _count_class_overlap(class_visits, venue_stats, min_shared)

    candidates = lookup_join(
        lookup_join(pair_counts, venue_stats, "venue_id"),
        _add_other_prefix(venue_stats),
        "other_venue_id",
    )
    candidates = materialize(
        candidates.filter(
            _cosine_similarity(col("shared_visitors") + _max_shared_heavy_users())
            >= col("bar")
        )
    )
    class_keys = ("kind", "other_kind")
    heavy_counts = (
        common_items(
            candidates.select(*class_keys).distinct(),
            class_keys,
            class_visits,
            "kind",
            ["user_id"],
        )
        .groupBy(*class_keys)
        .count()
    )
    total_counts = lookup_join(candidates, heavy_counts, class_keys).withColumn(
        "shared_visitors", col("shared_visitors") + col("count")
    )

    smallest_ids = top_k(other_classes, ["other_kind"], ["other_venue_id"], k + 1).drop(
        "rank"
    )
    class_neighbors = _top_k_similar(
        lookup_join(class_overlap, smallest_ids, "other_kind"),
        k + 1,
        min_shared,
        by="kind",
    )
    heavy_only_counts = lookup_join(classes, class_neighbors, "kind").filter(
        col("venue_id") != col("other_venue_id")
    )
    count_dfs = (
        df.select(*_VENUE_PAIR_COLUMNS, "shared_visitors")
        for df in (pair_counts, total_counts, heavy_only_counts)
    )
    top_pairs = union_by_name(*(_top_k_similar(df, k, min_shared) for df in count_dfs))
    return top_pairs.groupBy(*_VENUE_PAIR_COLUMNS).agg(
        F.max("shared_visitors").alias("shared_visitors")
    )


def _count_class_overlap(
    class_visits: DataFrame, venue_stats: DataFrame, min_shared: int
) -> DataFrame:
    """Count shared heavy users once per unordered class pair and return both directions, plus self-pairs."""
    class_bounds = (
        venue_stats.groupBy("kind", "roamers")
        .agg(F.min("bar").alias("bar"))
        .filter(col("roamers") >= min_shared)
    )
    class_visits = materialize(lookup_join(class_visits, class_bounds, "kind"))
    can_reach_top_k = _cosine_similarity(_max_shared_heavy_users()) >= least(
        "bar", "other_bar"
    )
    cooccurrences = fan_out_join(
        class_visits,
        _add_other_prefix(class_visits).withColumnRenamed("other_user_id", "user_id"),
        "user_id",
    )
    cooccurrences = cooccurrences.filter(
        (col("kind") < col("other_kind")) & can_reach_top_k
    )
    self_pairs = class_visits.select(
        "kind", "visitors", "kind", "visitors", "roamers"
    ).distinct()
    pair_columns = ["kind", "visitors", "other_kind", "other_visitors"]
    return _count_both_ways(cooccurrences.select(*pair_columns), pair_columns).union(
        self_pairs
    )


def _count_both_ways(meetings: DataFrame, pair: list[str]) -> DataFrame:
    swapped_columns = [col(a).alias(b) for a, b in zip(pair[2:] + pair[:2], pair)]
    counts = meetings.groupBy(*meetings.columns).agg(
        count("*").alias("shared_visitors")
    )
    return counts.select(
        inline(array(struct(*pair), struct(*swapped_columns))), "shared_visitors"
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _max_shared_heavy_users() -> Column:
    return least("roamers", "other_roamers")


def _cosine_similarity(shared_visitors: Column) -> Column:
    return shared_visitors / sqrt(
        col("visitors").cast("double") * col("other_visitors")
    )


def _top_k_similar(
    pair_counts: DataFrame, k: int, min_shared: int, by: str = "venue_id"
) -> DataFrame:
    eligible_pairs = pair_counts.filter(col("shared_visitors") >= min_shared)
    scores = eligible_pairs.withColumn(
        "score", round_score(_cosine_similarity(col("shared_visitors")))
    )
    return top_k(scores, [by], [desc("score"), "other_venue_id"], k)


def find_similar_users(
    checkins: DataFrame, min_similarity: float = 0.5, min_venues: int = 5
) -> DataFrame:
    """Return user pairs whose venue sets have a Jaccard similarity of at least ``min_similarity``.

    The result is exact. Identical sets are deduplicated before comparison, and prefix filtering compares two sets
    only if they share one of their rarest venues, as every match must. This keeps popular venues from inflating
    the number of candidate pairs.
    """
    user_venues = visited_pairs(checkins)
    set_sizes = user_venues.groupBy("user_id").agg(count("*").alias("size"))
    sets = materialize(
        lookup_join(user_venues, set_sizes.filter(col("size") >= min_venues), "user_id")
    )
    members = find_equivalence_classes(sets, "user_id", "set_id")
    sets = _rank_by_rarity(get_class_features(sets, members))

    candidates = _filter_by_signature(
        _find_prefix_candidates(sets, min_similarity), sets, min_similarity
    )
    shared_venues = common_items(
        candidates,
        ("set_id", "other_set_id"),
        sets.drop("size", "place"),
        "set_id",
        ["venue_id"],
    )
    overlaps = shared_venues.groupBy(*candidates.columns).agg(
        count("*").alias("shared_venues")
    )
    union_size = col("size") + col("other_size") - col("shared_venues")
    matches = overlaps.select(
        "set_id",
        "other_set_id",
        "shared_venues",
        (col("shared_venues") / union_size).alias("similarity"),
    ).filter(col("similarity") >= min_similarity)
    self_pairs = sets.filter(col("place") == 1).select(
        "set_id", "set_id", "size", lit(1.0)
    )

    pairs = fan_out_join(materialize(matches.union(self_pairs)), members, "set_id")
    pairs = fan_out_join(
        pairs, members.toDF("other_user_id", "other_set_id"), "other_set_id"
    )
    is_unique_pair = (col("set_id") != col("other_set_id")) | (
        col("user_id") < col("other_user_id")
    )
    return pairs.filter(is_unique_pair).select(
        least("user_id", "other_user_id").alias("user_id"),
        greatest("user_id", "other_user_id").alias("other_user_id"),
        "shared_venues",
        "similarity",
    )


def _rank_by_rarity(sets: DataFrame) -> DataFrame:
    """Add each venue's position (``place``) within its set, ordered by ascending global frequency."""
    with_frequency = lookup_join(sets, sets.groupBy("venue_id").count(), "venue_id")
    ranked = (
        ordered_groups(with_frequency, ["set_id"], ["count", "venue_id"])
        .position("place")
        .rows()
    )
    return materialize(ranked.select("venue_id", "set_id", "size", "place"))


def _find_prefix_candidates(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate set pairs, larger set first, using prefix and positional filtering.

    A pair must share a venue early enough in both sets for the remaining venues to allow a match.
    """
    min_overlap_ratio = min_similarity / (1 + min_similarity) - TOLERANCE
    size = col("size")
    other_size = col("other_size")
    sets = sets.select(
        "venue_id", "set_id", "size", (size - col("place") + 1).alias("rest")
    )
    probe_prefixes = sets.filter(col("rest") >= (min_similarity - TOLERANCE) * size)
    index_prefixes = sets.filter(col("rest") >= 2 * min_overlap_ratio * size)
    cooccurrences = fan_out_join(
        probe_prefixes,
        index_prefixes.toDF("venue_id", "other_set_id", "other_size", "other_rest"),
        "venue_id",
    )
    is_ordered = (size > other_size) | (
        (size == other_size) & (col("set_id") < col("other_set_id"))
    )
    can_match = least("rest", "other_rest") >= min_overlap_ratio * (size + other_size)
    return (
        cooccurrences.filter(is_ordered & can_match)
        .select("set_id", "other_set_id", "size", "other_size")
        .distinct()
    )


def _filter_by_signature(
    candidates: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Drop candidate pairs whose bitmap signatures show that they cannot reach ``min_similarity``.

    Each venue flips one bit of its set's signature, so the Hamming distance between two signatures is a lower
    bound on the size of the sets' symmetric difference.
    """
    word_index = pmod(F.hash("venue_id"), lit(_SIGNATURE_WORDS))
    bit_index = pmod(xxhash64("venue_id"), lit(64))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    words = (
        bit_xor(when(word_index == n, bit_mask).otherwise(0))
        for n in range(_SIGNATURE_WORDS)
    )
    signatures = materialize(sets.groupBy("set_id").agg(array(*words).alias("bits")))
    with_signatures = lookup_join(
        lookup_join(candidates, signatures, "set_id"),
        _add_other_prefix(signatures),
        "other_set_id",
    )
    hamming_distance = sum_columns(
        [
            bit_count(col("bits")[n].bitwiseXOR(col("other_bits")[n]))
            for n in range(_SIGNATURE_WORDS)
        ]
    )
    max_distance = ((1 - min_similarity) / (1 + min_similarity) + TOLERANCE) * (
        col("size") + col("other_size")
    )
    return with_signatures.filter(hamming_distance <= max_distance).select(
        *candidates.columns
    )
