"""Nested user profiles, and linked profiles that also embed the friends' histories.

Arrays are paginated to bound row size. A profile is a single row, page 0, unless its history, friend list or
friends' histories exceed the page size. The arrays then overflow into additional pages, which populate only
``user_id``, ``page`` and those arrays. Concatenating them in page order reconstructs the full lists.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    first,
    floor,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from haunts.functions.arrays import collect_in_order
from haunts.functions.scores import discrete_percentile
from haunts.operators.checkins import user_home_locations
from haunts.operators.interactions import PAIR_KEY
from haunts.operators.network import EDGE_KEY, FriendNetwork, count_edges
from haunts.plans.hot_keys import find_hot_keys
from haunts.plans.joins import (
    filter_known_ids,
    join_wide_rows_in_batches,
    lookup_join,
    repeat_rows,
    union_by_name,
)
from haunts.plans.ordering import (
    assign_balanced_partitions,
    ordered_groups,
    parts_needed,
)
from haunts.plans.scratch import materialize, materialize_all
from haunts.session import get_shuffle_partitions

# Maximum number of entries per row for a single history or friend list.
PAGE_SIZE = 20_000

# Target number of visits per task when building linked profiles, small enough to sort in memory.
VISITS_PER_PARTITION = 400_000

# Large sets of linked profiles are built in up to this many batches, each with a few partitions per core.
MAX_BATCHES = 8
_PARTITIONS_PER_CORE = 2

VISIT_FIELDS = (
    "id",
    "venue_id",
    "latitude",
    "longitude",
    "c_latitude",
    "c_longitude",
    "created_at",
    "rating",
    "total_chk",
    "checkin_seq",
    "total_venue_chk",
    "dst",
)

_PAGE_KEY = ["user_id", "page"]
_SOURCE_KEY = ["friend_id", "friend_page"]
_REGION_PREFIX_LENGTH = 3


def compute_activity_counts(visits: DataFrame) -> DataFrame:
    """Count each user's check-ins (``total_chk``) and distinct venues (``distinct_chk``)."""
    return visits.groupBy("user_id").agg(
        count("*").alias("total_chk"), count_distinct("venue_id").alias("distinct_chk")
    )


def compute_profile_percentiles(rated_visits: DataFrame) -> DataFrame:
    """Compute each user's exact displacement and rating percentiles over visits, without interpolation."""
    return rated_visits.groupBy("user_id").agg(*_percentile_aggregates())


def build_checkin_history(
    rated_visits: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``user_id, page, chks``, with each user's numbered and rated visits nested in visit order."""
    return (
        _paginate_visits(rated_visits, page_size)
        .groupBy(*_PAGE_KEY)
        .agg(_collect_history())
    )


def build_friend_sets(socialgraph: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return ``user_id, page, friends``: each user's distinct friend ids, ascending, including unknown ids."""
    edges = count_edges(socialgraph)
    hot_keys = find_hot_keys(socialgraph, ["first_user_id"])
    ranked_edges = (
        ordered_groups(edges, ["user_id"], [asc_nulls_last("friend_id")], hot_keys)
        .position("place")
        .rows()
    )
    pages = ranked_edges.groupBy("user_id", _page_number(col("place") - 1, page_size))
    return pages.agg(sort_array(collect_list("friend_id")).alias("friends"))


def build_user_profiles(
    users: DataFrame,
    rated_visits: DataFrame,
    socialgraph: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build a profile for every known user with a check-in: home, history, counts, percentiles and friends.

    ``rated_visits`` is the fact table with ratings; it is read more than once. ``friends`` is null for a user
    without outgoing edges. Profiles are sorted by check-in count, descending. Range partitioning is applied
    before the visits are nested, so tasks are balanced by visit count rather than profile count.
    """
    # Weight each of a venue's n visits by 1/n to count distinct venues in the same pass as the other aggregates.
    distinct_venues = F.round(
        F.sum(isnotnull("venue_id").cast("int") / col("total_venue_chk"))
    ).cast("long")
    counts = count("*").alias("total_chk"), distinct_venues.alias("distinct_chk")
    user_stats = rated_visits.groupBy("user_id").agg(*counts, *_percentile_aggregates())
    headers, friends = materialize_all(
        user_home_locations(users)
        .join(user_stats, "user_id")
        .withColumn("id", col("user_id")),
        build_friend_sets(socialgraph, page_size),
    )
    header_columns = headers.drop("user_id", "total_chk").columns
    # An unknown user's first page has no header and is filtered out below, so only later pages need a join.
    on_first_page = col("checkin_seq") <= page_size
    visits = union_by_name(
        rated_visits.filter(on_first_page),
        filter_known_ids(rated_visits.filter(~on_first_page), headers, "user_id"),
    )
    combined = union_by_name(
        _paginate_visits(visits, page_size),
        lookup_join(friends, headers.select("user_id", "total_chk"), "user_id"),
        headers.select(
            "user_id",
            "total_chk",
            lit(0).alias("page"),
            struct(*header_columns).alias("header"),
        ),
    )
    sort_keys = [desc("total_chk"), *_PAGE_KEY]
    pages = combined.repartitionByRange(
        get_shuffle_partitions(users.sparkSession), *sort_keys
    ).groupBy("total_chk", *_PAGE_KEY)
    pages = pages.agg(
        _collect_history(), _single_non_null("friends"), _single_non_null("header")
    ).sortWithinPartitions(*sort_keys)
    return pages.filter(isnotnull("header") | (col("page") > 0)).select(
        *(f"header.{name}" for name in ("id", "u_latitude", "u_longitude", "u_gh4")),
        "user_id",
        when(size("chks") > 0, col("chks")).alias("chks"),
        when(col("page") == 0, col("total_chk")).alias("total_chk"),
        *(
            f"header.{name}"
            for name in ("distinct_chk", "median_dst", "median_rating", "p95_rating")
        ),
        "friends",
        "page",
    )


def linked_profiles(
    profiles: DataFrame,
    socialgraph: DataFrame,
    page_size: int = PAGE_SIZE,
    selected_users: DataFrame | None = None,
) -> DataFrame:
    """Add ``friends_profile``: the friend's id and history pages for every edge, including duplicate edges.

    It is null if no friend has a profile. If given, ``selected_users`` limits the result to its ``id`` values.
    """
    (linked,) = iter_linked_profile_batches(
        profiles, socialgraph, page_size, selected_users, most_waves=1
    )
    return linked


def iter_linked_profile_batches(
    profiles: DataFrame,
    socialgraph: DataFrame,
    page_size: int = PAGE_SIZE,
    selected_users: DataFrame | None = None,
    most_waves: int = MAX_BATCHES,
) -> Iterator[DataFrame]:
    """Yield ``linked_profiles`` in batches to write sequentially, each with a fraction of the shuffle files.

    Pages are assigned using only history lengths. Pages with friends in common are co-located in one task,
    which receives each history once, and are output adjacently so that the duplicated histories compress well.
    """
    history_length = coalesce(array_size("chks.id"), lit(0)).alias("length")
    friend_count = coalesce(array_size("friends"), lit(0)).alias("listed")
    source_key_columns = [
        col(name).alias(alias) for name, alias in zip(_PAGE_KEY, _SOURCE_KEY)
    ]
    pages = materialize(
        profiles.select(*_PAGE_KEY, "id", "u_gh4", history_length, friend_count)
    )
    selected_pages = (
        pages
        if selected_users is None
        else filter_known_ids(pages, selected_users, "user_id")
    )
    edges = filter_known_ids(
        count_edges(socialgraph), get_first_pages(selected_pages), "user_id"
    )
    friend_refs = _assign_pages(
        edges,
        pages.filter(col("length") > 0).select(*source_key_columns, "length"),
        page_size,
    )
    self_refs = selected_pages.select(
        *_PAGE_KEY, *source_key_columns, (col("length") + col("listed")).alias("length")
    )
    page_refs = union_by_name(
        friend_refs.withColumn("is_own", lit(False)),
        self_refs.withColumn("is_own", lit(True)),
    )
    page_refs, num_partitions = _partition_by_locality(
        materialize(page_refs), get_first_pages(pages)
    )

    detail_columns = profiles.drop(*_PAGE_KEY, "chks").columns
    source_pages = profiles.select(
        *source_key_columns,
        history_length,
        "chks",
        struct(*detail_columns).alias("details"),
    )
    friend_entry = struct(
        col("friend_id").alias("user_id"), col("friend_page").alias("page"), "chks"
    )
    group_keys = ["part", "anchor", *_PAGE_KEY]
    is_own = col("is_own")
    payload_columns = when(~is_own, friend_entry).alias("entry"), when(
        is_own, struct("chks", "details")
    ).alias("own")
    friend_entries = when(count("entry") > 0, sort_array(collect_list("entry"))).alias(
        "friends_profile"
    )
    num_full_batches = num_partitions // (
        _PARTITIONS_PER_CORE * profiles.sparkSession.sparkContext.defaultParallelism
    )
    num_batches = (
        min(max(num_full_batches, 1), most_waves)
        if num_partitions > get_shuffle_partitions(profiles.sparkSession)
        else 1
    )
    for batch in join_wide_rows_in_batches(
        page_refs, source_pages, _SOURCE_KEY, num_partitions, col("length"), num_batches
    ):
        linked = (
            batch.select(*group_keys, *payload_columns)
            .groupBy(*group_keys)
            .agg(_single_non_null("own"), friend_entries)
        )
        linked = linked.sortWithinPartitions(*group_keys).select(
            "*", "own.chks", "own.details.*"
        )
        yield linked.select(*profiles.columns, "friends_profile")


def get_first_pages(profiles: DataFrame) -> DataFrame:
    """Return page 0 of each profile, which holds the home location, counts and percentiles."""
    return profiles.filter(col("page") == 0)


def unnest_history(profiles: DataFrame) -> DataFrame:
    """Explode ``chks`` into one row per visit, with its ``user_id``."""
    return profiles.select("user_id", inline("chks"))


def unnest_network(linked: DataFrame) -> FriendNetwork:
    """Extract the friend network from linked profiles, so that they can be scored without any other table.

    The network's interactions also include ``last_visit``.
    """
    friend_entries = linked.select(
        col("user_id").alias("owner_id"), inline("friends_profile")
    )
    edges = (
        friend_entries.filter(col("page") == 0)
        .select("owner_id", "user_id")
        .toDF(*EDGE_KEY)
    )
    visits = unnest_history(linked).unionByName(unnest_history(friend_entries))
    pairs = visits.groupBy(*PAIR_KEY).agg(
        F.max("total_venue_chk").alias("visits"),
        F.max("created_at").alias("last_visit"),
        F.max("rating").alias("rating"),
    )
    return FriendNetwork(
        *materialize_all(edges.groupBy(*EDGE_KEY).agg(count("*").alias("votes")), pairs)
    )


def link_sizes(linked: DataFrame) -> DataFrame:
    """Return each user's number of embedded friends and the total length of their embedded histories."""
    friend_entries = linked.select(
        "user_id", explode_outer("friends_profile").alias("entry")
    )
    return friend_entries.groupBy("user_id").agg(
        count_if(col("entry.page") == 0).alias("linked_friends"),
        coalesce(F.sum(array_size("entry.chks.id")), lit(0)).alias("linked_checkins"),
    )


def _percentile_aggregates() -> list[Column]:
    return [
        discrete_percentile("dst", 0.5).alias("median_dst"),
        discrete_percentile("rating", 0.5).alias("median_rating"),
        discrete_percentile("rating", 0.95).alias("p95_rating"),
    ]


def _paginate_visits(rated_visits: DataFrame, page_size: int) -> DataFrame:
    visit = struct(*VISIT_FIELDS).alias("visit")
    return rated_visits.select(
        "user_id", "total_chk", _page_number(col("checkin_seq") - 1, page_size), visit
    )


def _collect_history() -> Column:
    return collect_in_order(col("visit"), "visit.checkin_seq").alias("chks")


def _single_non_null(column: str) -> Column:
    """Return an aggregate that picks the value of a column that is non-null in at most one row per group."""
    return first(column, ignorenulls=True).alias(column)


def _assign_pages(edges: DataFrame, lengths: DataFrame, page_size: int) -> DataFrame:
    """Assign each embedded history page to a ``page`` of the enclosing profile, based on its start offset."""
    repeated_edges = repeat_rows(edges, col("votes"), "copy")
    entries = materialize(
        lookup_join(repeated_edges, lengths, "friend_id").drop("votes")
    )
    by_user = ordered_groups(entries, ["user_id"], ["friend_id", "copy", "friend_page"])
    with_offsets = by_user.running_sum("end", col("length")).rows()
    return with_offsets.select(
        *EDGE_KEY,
        "friend_page",
        "length",
        _page_number(col("end") - col("length"), page_size),
    )


def _partition_by_locality(
    page_refs: DataFrame, homes: DataFrame
) -> tuple[DataFrame, int]:
    """Return ``page_refs`` with each page's ``anchor`` and partition id (``part``), and the partition count.

    The anchor is the user who contributes the page's longest history. Pages with the same home region and anchor
    are likely to reference the same histories, so they are co-located.
    """
    anchor = F.max(struct("length", "friend_id"))["friend_id"].alias("anchor")
    pages = page_refs.groupBy(*_PAGE_KEY).agg(F.sum("length").alias("visits"), anchor)
    regions = homes.select(
        "user_id", substring("u_gh4", 1, _REGION_PREFIX_LENGTH).alias("region")
    )
    pages = materialize(lookup_join(pages, regions, "user_id", "left"))
    num_partitions = parts_needed(pages, "visits", VISITS_PER_PARTITION)
    assignments = assign_balanced_partitions(
        pages, ["region", "anchor", *_PAGE_KEY], "visits", num_partitions
    )
    return (
        lookup_join(
            page_refs.drop("length"), assignments.drop("region", "visits"), _PAGE_KEY
        ),
        num_partitions,
    )


def _page_number(offset: Column, page_size: int) -> Column:
    return floor(offset / page_size).alias("page")
