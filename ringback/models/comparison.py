"""Normalization, blocking and pairwise field comparison for customer record linkage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_size,
    arrays_overlap,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from ringback.functions.expressions import any_of
from ringback.functions.numbers import clean_id
from ringback.functions.phones import digits_only, subscriber_number
from ringback.functions.serials import serial_key
from ringback.functions.text import null_to_empty, empty_to_null
from ringback.operators.columns import union_by_name
from ringback.operators.joins import lookup_join, skew_join
from ringback.operators.similarity import fuzzy_self_join
from ringback.sources.scratch import materialize, materialize_with_count

FIELDS = ("name", "phone", "serial")

# WEAK agreement is common among non-matches: one word of a name, or a widely shared number.
SAME, CLOSE, WEAK, DIFFERENT = LEVELS = ("same", "close", "weak", "different")

# A phone or serial with more distinct names than this belongs to a seller or is a placeholder.
_MAX_NAMES_PER_PRIVATE_VALUE = 3

# Maximum edit distance per field for two values to count as CLOSE.
_MAX_EDIT_DISTANCES = {"name": 2, "phone": 1, "serial": 1}

# A blocking key with more profiles than this is a hot key, too large to collect in one task.
_LARGE_GROUP_THRESHOLD = 64

_ACCENTED = "ÀÁÂÃÄÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜ"
_PLAIN = "AAAAACEEEEIIIINOOOOOUUUU"
_NAME_PLACEHOLDERS = ["", "BLANK", "NAN", "NONE"]


def customer_records(
    sales: DataFrame, contacts: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return one row per source record with the normalized fields that form its profile.

    Archive rows have no id, so they are deduplicated and identified by a content hash.
    """
    full_name = concat_ws(" ", "first_name", "last_name")
    record_id = col("id").cast("string")
    raw_by_source = {
        "sale": sales.select(record_id, full_name, "main_contact", "sn_mod"),
        "contact": contacts.select(
            record_id, full_name, "phone", lit(None).cast("string")
        ),
        "archive": archive.select(
            _hash_columns(*archive.columns), "name", "phone", "sn_mode"
        ).distinct(),
    }
    records = union_by_name(
        df.toDF("record_id", *FIELDS).withColumn("source", lit(source))
        for source, df in raw_by_source.items()
    )
    digits = translate(
        digits_only(clean_id(col("phone"))), "０１２３４５６７８９", "0123456789"
    )
    return records.withColumns(
        {
            "name": _normalize_name(col("name")),
            "phone": subscriber_number(digits),
            "serial": serial_key(col("serial")),
        }
    )


def profile_digest() -> Column:
    """Return a deterministic profile hash. It is larger than the fields, so it is never stored."""
    return _hash_columns(*FIELDS)


def customer_profiles(records: DataFrame) -> DataFrame:
    """Return distinct profiles with a ``records`` count and flags for shared phones and serials.

    ``profile`` is a surrogate key for downstream steps and is only valid within this run.
    """
    distinct = records.groupBy(*FIELDS).agg(count("*").alias("records"))
    with_ids = distinct.withColumn("profile", monotonically_increasing_id())
    profiles = with_ids = materialize(with_ids, "numbered-profiles")
    for field in ("phone", "serial"):
        is_shared = (count_distinct("name") > _MAX_NAMES_PER_PRIVATE_VALUE).alias(
            f"shared_{field}"
        )
        value_flags = with_ids.dropna(subset=field).groupBy(field).agg(is_shared)
        shared_values = materialize(
            value_flags.filter(f"shared_{field}"), "shared-values"
        )
        profiles = lookup_join(
            profiles, shared_values, field, ["profile"], key_source=with_ids
        )
    return profiles


def candidate_pairs(
    profiles: DataFrame, skew_threshold: int = _LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Generate candidate profile pairs ``a`` and ``b`` with the agreement level of each field.

    Profiles are grouped using each field as a blocking key. Within a group, profiles that share
    any field value or a name token are each compared with the first such profile, their anchor.
    The anchors of two values are compared if the values are within the maximum edit distance, or
    are names with the same private phone or serial. A profile with multiple records is also
    paired with itself to represent those duplicates.

    ``skew_threshold`` only controls which groups are split across tasks, not the result.
    """
    members = _explode_blocking_keys(profiles)
    sizes = members.groupBy("given").count()
    hot_keys, num_hot_keys = materialize_with_count(
        sizes.filter(col("count") > skew_threshold), "crowded-values"
    )

    profile_struct = struct(*profiles.columns)
    pair_dfs = [
        profiles.filter(col("records") > 1).select(
            profile_struct.alias("a"), profile_struct.alias("b")
        )
    ]
    if num_hot_keys:
        hot_key_members = skew_join(
            members, hot_keys, ["given"], "left_semi", ["profile"]
        )
        pair_dfs.append(
            _pairs_in_large_groups(materialize(hot_key_members, "crowd-members"))
        )
        members = skew_join(members, hot_keys, ["given"], "left_anti", ["profile"])
    pair_dfs.append(_pairs_in_small_groups(members))
    return union_by_name(map(_compare_pairs, pair_dfs)).distinct()


def estimate_chance_agreement(
    profiles: DataFrame, num_profiles: int
) -> dict[str, dict[str, float]]:
    """Estimate the probability of each agreement level per field for two random profiles.

    Exact matches are too rare to estimate by sampling, so their probability is computed from the
    number of profiles per value.
    """
    # Profiles are distinct and bucketed by hash, so each bucket holds about four of them.
    bucket_window = Window.partitionBy(pmod("rank", num_profiles // 4 + 1)).orderBy(
        "rank"
    )
    ranked = profiles.select(_profile_sort_key(), struct(*profiles.columns).alias("b"))
    random_pairs = ranked.withColumn("a", first("b").over(bucket_window))
    comparisons = _compare_pairs(
        random_pairs.filter(col("a.profile") != col("b.profile"))
    )
    sampled_levels = comparisons.unpivot([], list(FIELDS), "field", "level").dropna()
    level_counts = {
        row[:2]: row["count"]
        for row in sampled_levels.groupBy("field", "level").count().collect()
    }

    def select_private_values(field: str) -> DataFrame:
        private = (
            profiles
            if field == "name"
            else profiles.filter(col(f"shared_{field}").isNull())
        )
        return private.select(
            lit(field).alias("field"), col(field).alias("value")
        ).dropna()

    value_counts = (
        union_by_name(map(select_private_values, FIELDS))
        .groupBy("field", "value")
        .count()
    )
    collision_prob = F.sum(col("count") ** 2) / F.sum("count") ** 2
    exact_match_probs = dict(
        value_counts.groupBy("field").agg(collision_prob).collect()
    )

    level_probs = {}
    for field in FIELDS:
        smoothed = {level: level_counts.get((field, level), 0) + 1 for level in LEVELS}
        level_probs[field] = {
            level: n / sum(smoothed.values()) for level, n in smoothed.items()
        }
        level_probs[field][SAME] = exact_match_probs.get(field, 1.0)
    return level_probs


def _profile_sort_key() -> Column:
    """Return a pseudorandom sort key that is stable across runs."""
    return xxhash64(profile_digest()).alias("rank")


def _words(name: Column) -> Column:
    return split(null_to_empty(name), " ")


def _explode_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and non-null blocking key (``given``), with a ``private`` flag."""

    def build_key_struct(field: str) -> Column:
        is_private = lit(False) if field == "name" else col(f"shared_{field}").isNull()
        blocking_key = concat(lit(f"{field}|"), field)
        return struct(blocking_key.alias("given"), is_private.alias("private"))

    ranked = profiles.drop("records").select(_profile_sort_key(), "*")
    return ranked.select("*", inline(array(*map(build_key_struct, FIELDS)))).dropna(
        subset="given"
    )


def _pairs_in_small_groups(members: DataFrame) -> DataFrame:
    """Generate candidate pairs ``a`` and ``b`` for groups of bounded size in a single shuffle."""
    group, a, b = map(col, ("group", "a", "b"))

    def flag_anchors(member: Column, index: Column) -> Column:
        preceding = F.slice(group, 1, index)

        def is_anchor(field: str) -> Column:
            is_duplicate = exists(
                preceding[field], lambda value: value.eqNullSafe(member[field])
            )
            return (~is_duplicate).alias(field)

        seen_words = flatten(transform(preceding["name"], _words))
        return member.withField("anchors", struct(*map(is_anchor, FIELDS))).withField(
            "anchored_words", array_except(_words(member["name"]), seen_words)
        )

    def is_candidate_on(field: str) -> Column:
        is_comparable = levenshtein(a[field], b[field], _MAX_EDIT_DISTANCES[field]) > 0
        if field == "name":
            is_comparable = a["private"] | is_comparable
        return a["anchors"][field] & (
            (a[field] == b[field]) | (b["anchors"][field] & is_comparable)
        )

    member_struct = struct("rank", *members.drop("rank", "given").columns)
    following = F.slice(group, col("place") + 2, array_size(group))
    shares_anchor_word = arrays_overlap(a["anchored_words"], _words(b["name"]))
    return (
        # Repartition first: map-side aggregation would add a sort without reducing the data.
        members.repartition("given")
        .groupBy("given")
        .agg(sort_array(collect_list(member_struct)).alias("group"))
        .filter(array_size(group) > 1)
        .select(transform(group, flag_anchors).alias("group"))
        # With an inner explode, Spark would re-evaluate the transform just to filter empty arrays.
        .select(group, posexplode_outer(group).alias("place", "a"))
        .select(a, explode(following).alias("b"))
        .filter(any_of(map(is_candidate_on, FIELDS)) | shares_anchor_word)
    )


def _pairs_in_large_groups(members: DataFrame) -> DataFrame:
    """Generate candidate pairs ``a`` and ``b`` for groups of any size by joining on profile ids."""
    pairs = union_by_name([_with_anchor(members), *_pairs_across_cells(members)])
    pairs = pairs.filter(col("anchor") != col("member")).distinct()
    pairs = materialize(pairs, "crowd-pairs")
    profiles = members.drop("given", "private", "rank").distinct()
    profile_lookup = profiles.select("profile", struct(*profiles.columns))
    with_anchors = skew_join(
        pairs, profile_lookup.toDF("anchor", "a"), ["anchor"], spread_by=["member"]
    )
    return with_anchors.join(profile_lookup.toDF("member", "b"), "member")


def _with_anchor(members: DataFrame) -> DataFrame:
    """Pair each ``member`` with the first in its block (the ``anchor``), giving n pairs, not n².

    Blocking on a second field links each sub-block to its anchor. The other blocks add pairs that
    may not agree on any other field, which give the model examples of disagreement.
    """

    def hash_block_key(label: str, value: Column) -> Column:
        return when(value.isNotNull(), xxhash64("given", lit(label), value))

    field_keys = array(*(hash_block_key(field, col(field)) for field in FIELDS))
    word_keys = transform(
        _words(col("name")), lambda word: hash_block_key("word", word)
    )
    is_name_group = col("given").startswith("name|")
    block_keys = array_compact(
        when(is_name_group, field_keys).otherwise(concat(field_keys, word_keys))
    )
    block_members = members.select(explode(block_keys), "profile", "rank").toDF(
        "block", "member", "rank"
    )
    anchors = (
        block_members.groupBy("block")
        .agg(min_by("member", "rank").alias("anchor"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    pairs = skew_join(
        block_members, materialize(anchors, "anchors"), ["block"], spread_by=["member"]
    )
    return pairs.select("anchor", "member")


def _pairs_across_cells(members: DataFrame) -> list[DataFrame]:
    """Pair a group's sub-blocks whose values are close, or are names sharing a private key.

    A sub-block (cell) holds the members that match on a second field; its anchor represents it.
    """

    def build_sub_block_key(field: str) -> Column:
        is_secondary_field = ~col("given").startswith(f"{field}|")
        return struct(
            when(is_secondary_field, concat(lit(f"{field} "), "given")).alias("given"),
            col(field).alias("text"),
            lit(_MAX_EDIT_DISTANCES[field]).alias("slips"),
            (col("private") & lit(field == "name")).alias("private"),
        )

    sub_blocks = (
        members.select(
            inline(array(*map(build_sub_block_key, FIELDS))), "profile", "rank"
        )
        .dropna(subset="given")
        .groupBy("given", "text", "slips", "private")
        .agg(min_by("profile", "rank").alias("member"))
    )
    sub_blocks = materialize(sub_blocks, "profile-cells")
    texts = sub_blocks.filter(col("text").isNotNull())
    fuzzy_pairs = union_by_name(
        fuzzy_self_join(texts.filter(col("slips") == max_edits), max_edits, ["given"])
        for max_edits in set(_MAX_EDIT_DISTANCES.values())
    )
    anchors = sub_blocks.select("given", "text", "member")
    fuzzy_pairs = materialize(fuzzy_pairs, "close-cells").join(
        anchors, ["given", "text"]
    )
    fuzzy_pairs = fuzzy_pairs.join(
        anchors.toDF("given", "match", "anchor"), ["given", "match"]
    )

    # A private value has at most a few names, which bounds the size of this self-join.
    private_anchors = sub_blocks.filter("private").select("given", "member")
    private_pairs = private_anchors.join(
        private_anchors.toDF("given", "anchor"), "given"
    )
    return [pairs.select("anchor", "member") for pairs in (fuzzy_pairs, private_pairs)]


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("a.profile", "b.profile").alias("a"),
        greatest("a.profile", "b.profile").alias("b"),
        _name_agreement_level(col("a.name"), col("b.name")).alias("name"),
        *(_number_agreement_level(field).alias(field) for field in ("phone", "serial")),
    )


def _name_agreement_level(a: Column, b: Column) -> Column:
    words_a = split(a, " ")
    words_b = split(b, " ")
    num_shared_words = array_size(array_intersect(words_a, words_b))
    is_subset = num_shared_words == least(array_size(words_a), array_size(words_b))
    return (
        when(a.isNull() | b.isNull(), None)
        .when(a == b, SAME)
        .when(is_subset | (levenshtein(a, b, _MAX_EDIT_DISTANCES["name"]) > 0), CLOSE)
        .when(num_shared_words > 0, WEAK)
        .otherwise(DIFFERENT)
    )


def _number_agreement_level(field: str) -> Column:
    a, b = col("a")[field], col("b")[field]
    return (
        when(a.isNull() | b.isNull(), None)
        .when((a == b) & col("a")[f"shared_{field}"], WEAK)
        .when(a == b, SAME)
        .when(levenshtein(a, b, _MAX_EDIT_DISTANCES[field]) > 0, CLOSE)
        .otherwise(DIFFERENT)
    )


def _normalize_name(name: Column) -> Column:
    """Uppercase a name, strip accents and placeholders, then deduplicate and sort its words."""
    normalized = translate(upper(name), _ACCENTED + "'", _PLAIN)
    words = array_except(split(normalized, r"\P{L}+"), lit(_NAME_PLACEHOLDERS))
    return empty_to_null(array_join(sort_array(words), " "))


def _hash_columns(*columns: str) -> Column:
    return md5(to_json(struct(*columns)))
