"""Exact sizes of unions of shared sets.

Joining owners to the members of their sets would replicate a large set once per owner. So *hot* sets, which have both
many members and many owners, are handled separately. Owners with the same hot sets share a *profile*, whose union is
computed once, and only the members of an owner's other sets are looked up in it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, least, lit, struct, xxhash64

from chaintally.operators.joins import fan_out, lookup_join
from chaintally.storage.scratch import materialize, materialize_with_count

# A set is hot if its member and owner counts both exceed this. Joining any other set fans out by at most this factor.
SMALL_SET_THRESHOLD = 8


def compute_union_sizes(
    owner_sets: DataFrame,
    members: DataFrame,
    owner: str,
    set_key: str,
    member: str,
    threshold: int = SMALL_SET_THRESHOLD,
) -> DataFrame:
    """Return the ``union_size`` of each owner's sets, omitting owners with no members.

    ``owner_sets`` must have distinct (owner, set) rows, and ``members`` distinct (set, member) rows.
    """
    owner_sets = owner_sets.select(owner, set_key).toDF("owner", "set")
    members = members.select(set_key, member).toDF("set", "member")
    combined = members.unionByName(owner_sets, allowMissingColumns=True)
    counts = combined.groupBy("set").agg(
        count("member").alias("size"), count("owner").alias("owners")
    )
    hot_sets, num_hot_sets = materialize_with_count(
        counts.filter(least("size", "owners") > threshold).drop("owners")
    )

    cold_owner_sets = (
        lookup_join(owner_sets, hot_sets, "set", "left_anti")
        if num_hot_sets
        else owner_sets
    )
    cold_members = (
        fan_out(members, cold_owner_sets, "set").select("owner", "member").distinct()
    )
    if num_hot_sets:
        partial_counts = _count_with_hot_sets(
            materialize(cold_members),
            lookup_join(owner_sets, hot_sets, "set"),
            lookup_join(members, hot_sets, "set"),
        )
    else:
        partial_counts = cold_members.withColumn("size", lit(1))
    return partial_counts.groupBy("owner").agg(F.sum("size")).toDF(owner, "union_size")


def _count_with_hot_sets(
    cold_members: DataFrame, owner_sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return partial counts ``owner, size`` that sum to the union size of an owner's hot sets and ``cold_members``."""
    owner_sets = materialize(owner_sets)
    members = materialize(members.select("set", "member"))
    # An order-independent 128-bit fingerprint, which avoids collecting the sets into a list.
    profile = struct(
        *(bit_xor(xxhash64(lit(half), "set")).alias(half) for half in ("high", "low"))
    )
    largest_set = F.max(struct("size", "set")).alias("largest")
    owners = materialize(
        owner_sets.groupBy("owner")
        .agg(profile.alias("profile"), largest_set)
        .select("owner", "profile", "largest.*")
    )

    # Pick one representative owner per profile. Its largest set is only counted; the others are expanded into members.
    representatives = owners.groupBy("profile", col("set").alias("largest")).agg(
        F.min("owner").alias("owner")
    )
    other_sets = materialize(
        lookup_join(owner_sets, representatives, "owner")
        .filter("set != largest")
        .drop("owner", "size")
    )
    other_members = fan_out(members, other_sets, "set").select(
        "profile", col("largest").alias("set"), "member"
    )
    extra_members = materialize(
        lookup_join(
            other_members.distinct(), members, ["set", "member"], "left_anti"
        ).drop("set")
    )

    with_profile = lookup_join(cold_members, owners.drop("size"), "owner", "left")
    not_in_largest = lookup_join(with_profile, members, ["set", "member"], "left_anti")
    cold_only = lookup_join(
        not_in_largest,
        extra_members,
        ["profile", "member"],
        "left_anti",
        like=with_profile,
    )
    extra_counts = lookup_join(
        owners, extra_members.groupBy("profile").count(), "profile"
    )
    return (
        owners.select("owner", "size")
        .union(extra_counts.select("owner", "count"))
        .union(cold_only.select("owner", lit(1)))
    )
