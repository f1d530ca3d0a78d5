"""Sales verification metrics by team and by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.dates import week_start
from ringback.functions.phones import digits_only, has_min_digits
from ringback.functions.text import null_if_skipped
from ringback.operators.columns import union_by_name
from ringback.operators.joins import lookup_join
from ringback.operators.summaries import aggregate_grouping_sets
from ringback.plans.calls.log import select_dials
from ringback.sources.catalog import Sources


def fill_team_leaders(sales: DataFrame, registrations: DataFrame) -> DataFrame:
    """Backfill missing team leaders from registrations and flag those rows as ``leader_filled``."""
    leaders = registrations.select(
        col("id").alias("survey_id"), col("team_leader").alias("_registered")
    )
    sale_leader = null_if_skipped(col("team_leader"))
    registration_leader = col("_registered")
    updates = {
        "team_leader": coalesce(sale_leader, registration_leader),
        "leader_filled": sale_leader.isNull() & registration_leader.isNotNull(),
    }
    return (
        lookup_join(sales, leaders, "survey_id", ["id"])
        .withColumns(updates)
        .drop("_registered")
    )


def roll_up_teams(sales: DataFrame, registrations: DataFrame) -> DataFrame:
    """Aggregate verification results by seller, team leader and territory manager, and overall."""
    team_sales = fill_team_leaders(sales, registrations).withColumnRenamed(
        "territory_sales_manager", "manager"
    )
    counts = aggregate_grouping_sets(
        team_sales,
        {
            "activator": ["manager", "team_leader", "activator_id"],
            "team": ["manager", "team_leader"],
            "manager": ["manager"],
            "total": [],
        },
        sale_count=count("*"),
        decided_count=count("is_verified"),
        verified_count=count_if("is_verified"),
        filled_count=count_if("leader_filled"),
    )
    return counts.withColumn(
        "verified_rate", try_divide("verified_count", "decided_count")
    )


def build_funnel(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count weekly sales at each successive stage: sold, registered, called, verified, surveyed."""
    respondent_ids = sources.responses.select(col("contact_id").alias("id")).distinct()
    surveyed_phones = (
        sources.contacts.filter(has_min_digits(col("phone")))
        .join(respondent_ids, "id")
        .select(digits_only(col("phone")).alias("phone"), lit(True).alias("responded"))
    )
    # A sale counts as called if the latest call to its phone was at or after the time of sale.
    phone_activity = (
        union_by_name([select_dials(sources.calls), surveyed_phones])
        .groupBy("phone")
        .agg(
            F.max("created_at").alias("last_called_at"),
            F.max("responded").alias("responded"),
        )
    )
    registrations = sources.registrations.select(
        col("id").alias("survey_id"), lit(True).alias("is_registered")
    )
    sales = sources.sales(rules).select(
        "id",
        "survey_id",
        "created_at",
        "is_verified",
        digits_only(col("main_contact")).alias("phone"),
    )
    facts = lookup_join(sales, registrations, "survey_id", ["id"])
    facts = lookup_join(facts, phone_activity, "phone", ["id"], key_source=sales)

    is_registered = col("is_registered")
    is_called = is_registered & (col("last_called_at") >= col("created_at"))
    is_verified = is_called & col("is_verified")
    return facts.groupBy(week_start(col("created_at")).alias("sale_week")).agg(
        count("*").alias("sold"),
        count_if(is_registered).alias("registered"),
        count_if(is_called).alias("called"),
        count_if(is_verified).alias("verified"),
        count_if(is_verified & col("responded")).alias("surveyed"),
    )


def sales_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verification results at each level of the field sales hierarchy."""
    sources = Sources.from_folder(spark, data_dir)
    return roll_up_teams(sources.sales(), sources.registrations)


def team_leader_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's team leader and whether it was backfilled from the registration."""
    sources = Sources.from_folder(spark, data_dir)
    return fill_team_leaders(sources.sales(), sources.registrations).select(
        col("id").alias("sale_id"), "survey_id", "team_leader", "leader_filled"
    )


def verification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly funnel from sale through registration, call, verification and survey."""
    return build_funnel(Sources.from_folder(spark, data_dir))
