"""Identity resolution: link accounts of one person or household, whose scores would otherwise be split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewatch.catalog import query
from stridewatch.functions.text import folded, phone_number
from stridewatch.operators.components import connected_components
from stridewatch.operators.joins import grid_join, skew_join
from stridewatch.operators.similarity import find_similar_pairs
from stridewatch.records.customers import (
    birth_date,
    get_current_profiles,
    profile_writes,
)
from stridewatch.sources.dataset import Dataset
from stridewatch.sources.scratch import stage

MAX_NAME_EDITS = 2


def resolve_identities(writes_df: DataFrame) -> DataFrame:
    """Group emails that are transitively linked by a shared phone number or normalized email.

    Each group is identified by its lexicographically smallest email.
    """
    match_keys = F.create_map(
        F.lit("email"),
        folded(F.col("email")),
        F.lit("phone"),
        phone_number(F.col("phone")),
    )
    keys_df = stage(
        writes_df.select("email", F.explode(match_keys).alias("kind", "mark"))
        .dropna()
        .distinct()
    )
    # Link emails that share a match key to a single hub email to avoid generating all pairwise edges.
    hubs_df = keys_df.groupBy("kind", "mark").agg(F.min("email").alias("b"))
    edges_df = skew_join(
        keys_df.withColumnRenamed("email", "a"), hubs_df, "kind", "mark"
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "email")
    members_df = (
        keys_df.where(F.col("kind") == "email")
        .join(components_df, "email", "left")
        .select("email", F.coalesce("component", "email").alias("component"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("email").alias("group_email"), F.count("*").alias("group_size")
    )
    return skew_join(members_df, groups_df, "component").drop("component")


def find_likely_duplicates(
    profiles_df: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find pairs of current profiles with the same birth date and normalized names within ``max_edits``."""
    normalized_df = stage(
        profiles_df.select(
            "email",
            birth_date(),
            folded(F.col("customerName")).alias("name"),
            phone_number(F.col("phone")).alias("phone"),
        ).where(F.col("birth_date").isNotNull() & (F.col("name") != ""))
    )
    left_df, right_df = (
        normalized_df.toDF(f"email_{s}", "birth_date", f"text_{s}", f"phone_{s}")
        for s in "ab"
    )
    name_pairs_df = find_similar_pairs(normalized_df, "birth_date", "name", max_edits)
    pairs_df = grid_join(
        stage(skew_join(name_pairs_df, left_df, "birth_date", "text_a")),
        right_df,
        "birth_date",
        "text_b",
    )
    return pairs_df.where(
        (F.col("distance") > 0) | (F.col("email_a") < F.col("email_b"))
    ).select(
        F.least("email_a", "email_b").alias("email_a"),
        F.greatest("email_a", "email_b").alias("email_b"),
        "birth_date",
        F.col("distance").alias("name_distance"),
        F.coalesce(F.col("phone_a") == F.col("phone_b"), F.lit(False)).alias(
            "same_phone"
        ),
    )


@query
def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each email to a person or household, matching on phone number and normalized email."""
    return resolve_identities(profile_writes(Dataset(spark, data_dir).change_records()))


@query
def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that likely belong to the same person."""
    change_records = Dataset(spark, data_dir).change_records()
    return find_likely_duplicates(
        get_current_profiles(change_records, "customerName", "phone")
    )
