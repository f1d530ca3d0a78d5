"""Detect likely duplicate customers recorded under different phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, least, lit, struct, when

from ringback.functions.expressions import all_of
from ringback.functions.phones import digits_only, has_min_digits
from ringback.functions.text import fold
from ringback.operators.joins import many_to_many_join
from ringback.operators.similarity import fuzzy_self_join
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize

_NAME_PARTS = ("first_name", "last_name")
_RESIDENCE = ("residence_level1", "residence_level2", "residence_level3")


def find_similar_customers(sales: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all pairs of sales in the same village with similar names and different phones.

    Names are fuzzy-matched first, then joined to phones and finally to sales, so sales with the
    same name and phone are never paired with each other.
    """
    customers = materialize(_select_customers_with_location(sales), "located-customers")
    phones = customers.drop("id").distinct()

    pairs = materialize(_find_similar_names(customers, max_edits), "name-pairs")
    pairs = many_to_many_join(
        pairs, _side(phones, 1), ["village", "name_1"], "name_2", "phone_1"
    )
    pairs = many_to_many_join(
        pairs, _side(phones, 2), ["village", "name_2"], "phone_1", "phone_2"
    )
    # Exact name matches yield each phone pair in both orders, so keep one. Fuzzy matches do not.
    phone_1 = col("phone_1")
    phone_2 = col("phone_2")
    pairs = pairs.filter(
        when(col("distance") == 0, phone_1 < phone_2).otherwise(phone_1 != phone_2)
    )

    pairs = materialize(pairs, "customer-pairs")
    join_keys_1, join_keys_2 = (
        ["village", f"name_{side}", f"phone_{side}"] for side in (1, 2)
    )
    pairs = many_to_many_join(
        pairs, _side(customers, 1), join_keys_1, "phone_2", "id_1"
    )
    pairs = many_to_many_join(pairs, _side(customers, 2), join_keys_2, "id_1", "id_2")

    is_ordered = col("id_1") < col("id_2")
    return pairs.select(
        least("id_1", "id_2").alias("sale_id_a"),
        greatest("id_1", "id_2").alias("sale_id_b"),
        when(is_ordered, col("name_1")).otherwise(col("name_2")).alias("name_a"),
        when(is_ordered, col("name_2")).otherwise(col("name_1")).alias("name_b"),
        "distance",
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of sales in the same village with similar names and different phones."""
    return find_similar_customers(Sources.from_folder(spark, data_dir).sales())


def _select_customers_with_location(sales: DataFrame) -> DataFrame:
    normalized = {column: fold(col(column)) for column in (*_NAME_PARTS, *_RESIDENCE)}
    is_complete = all_of(~value.isin("", "BLANK") for value in normalized.values())
    return sales.filter(is_complete & has_min_digits(col("main_contact"))).select(
        "id",
        struct(*(normalized[level].alias(level) for level in _RESIDENCE)).alias(
            "village"
        ),
        concat_ws(" ", *(normalized[part] for part in _NAME_PARTS)).alias("name"),
        digits_only(col("main_contact")).alias("phone"),
    )


def _find_similar_names(customers: DataFrame, max_edits: int) -> DataFrame:
    """Return similar name pairs per village, plus a self-pair for names with multiple phones."""
    names = customers.groupBy("village", col("name").alias("text")).agg(
        (F.min("phone") != F.max("phone")).alias("has_several_phones")
    )
    names = materialize(names, "village-names")
    fuzzy_matches = fuzzy_self_join(names, max_edits, ["village"])
    exact_matches = names.filter("has_several_phones").select(
        "village", "text", "text", lit(0)
    )
    return fuzzy_matches.union(exact_matches).toDF(
        "village", "name_1", "name_2", "distance"
    )


def _side(customers: DataFrame, suffix: int) -> DataFrame:
    renames = {name: f"{name}_{suffix}" for name in ("id", "name", "phone")}
    return customers.withColumnsRenamed(renames)
