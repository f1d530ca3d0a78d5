"""Tests of the unsupervised models on synthetic data with known ground truth."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

from ringback.models.anomalies import flag_sales, score_sellers
from ringback.models.comparison import (
    candidate_pairs,
    customer_profiles,
    customer_records,
)
from ringback.models.linkage import link_records
from ringback.sources.scratch import materialize
from tests.support.frames import (
    parse_timestamp,
    contact,
    make_registration,
    collect_sorted,
    sale,
    make_sources,
)


def test_fraudulent_seller_ranks_above_seller_with_one_denied_sale(spark, tmp_path):
    rng, cases = random.Random(5), []

    def add_sale(seller, **overrides):
        n = len(cases)
        defaults = {
            "main_contact": f"+2547{n:08d}",
            "sn_mod": f"AB{n:06d}",
            "first_name": f"Customer {n}",
            "survey_id": n,
            "submission_time": parse_timestamp("2025-03-01 10:00") + timedelta(days=n),
            "recent_disposition": (
                "Denies purchase" if rng.random() < 0.03 else "Verified"
            ),
        }
        cases.append(sale(n, activator_id=seller, **defaults | overrides))

    for _ in range(30):
        for seller_index in range(20):
            add_sale(f"honest {seller_index}")
        add_sale("faker", main_contact="+254799999999")
    add_sale("unlucky", recent_disposition="Denies purchase")
    add_sale(None)
    cases.append(sale(-1, activator_id="blank form"))
    registrations = [
        make_registration(c["id"], c["main_contact"], c.get("sn_mod")) for c in cases
    ]

    sources = make_sources(spark, tmp_path, cases=cases, registrations=registrations)
    scores = score_sellers(flag_sales(sources.sales(), sources.registrations))
    ranked = collect_sorted(
        scores, "check_rank", "activator_id", "main_signal", "anomaly_score"
    )
    assert [row[0] for row in ranked] == list(range(1, 24))
    assert ranked[0][1:3] == ("faker", "shared_phone")
    assert ranked[0][3] > 3 * ranked[1][3] >= ranked[-1][3] >= 0


def test_record_linkage_tolerates_typos_and_placeholder_phone(spark, tmp_path):
    rng = random.Random(6)

    def make_name():
        return "".join(
            rng.choice("bdfgklmnrstv") + rng.choice("aeiou") for _ in range(3)
        )

    def maybe_add_typo(text, alphabet):
        index = rng.randrange(len(text))
        mistyped = text[:index] + rng.choice(alphabet) + text[index + 1 :]
        return mistyped if rng.random() < 0.1 else text

    first_names = [make_name() for _ in range(40)]
    cases = []
    contacts = []
    archive = []
    for n in range(600):
        first, last = rng.choice(first_names), make_name()
        phone = str(rng.randrange(10**8, 10**9))
        serial = f"AB{rng.randrange(10**9, 10**10)}"
        sale_phone = "+254500000000" if n % 3 == 0 else f"+254{phone}"
        cases.append(
            sale(n, sale_phone, first_name=first, last_name=last, sn_mod=f"{serial}-01")
        )
        contact_fields = {
            "first_name": first.upper(),
            "last_name": maybe_add_typo(last, "xz"),
        }
        contacts.append(contact(n, f"0{phone}", **contact_fields))
        duplicate_fields = {
            "first_name": last,
            "last_name": first,
            "sn_mod": maybe_add_typo(serial, "0123456789"),
        }
        cases.append(
            sale(
                1000 + n,
                f"254{maybe_add_typo(phone, '0123456789')}.0",
                **duplicate_fields,
            )
        )
    archive += [{"name": first_names[0], "call_agent": agent} for agent in "ab"] + [
        {},
        {},
    ]

    sources = make_sources(
        spark, tmp_path, cases=cases, contacts=contacts, archive=archive
    )
    records = customer_records(sources.sales(), sources.contacts, sources.archive)
    rows = link_records(records).collect()
    assert [row.customer_records for row in rows if row.source == "archive"] == [
        1,
        1,
        1,
    ]

    clusters = defaultdict(list)
    for row in rows:
        if row.source != "archive":
            clusters[row.customer_id].append(int(row.record_id) % 1000)
    is_true_match = [
        a == b for members in clusters.values() for a, b in combinations(members, 2)
    ]
    assert sum(map(len, clusters.values())) == 1800
    assert sum(is_true_match) / len(is_true_match) > 0.99
    assert sum(is_true_match) / 1800 > 0.95


def test_candidate_pairs_include_all_similar_phones_within_name_block(spark, tmp_path):
    phones = [f"7000{n:02}{n:02}{last_digit}" for n in range(50) for last_digit in "01"]
    cases = [
        sale(n, phone, first_name="Ana", last_name="Banda")
        for n, phone in enumerate(phones)
    ]
    sources = make_sources(spark, tmp_path, cases=cases)
    records = customer_records(sources.sales(), sources.contacts, sources.archive)
    assert (
        candidate_pairs(customer_profiles(records)).filter("phone = 'close'").count()
        == 50
    )


def make_ambiguous_profiles(spark):
    """Generate profiles from small alphabets so exact matches, near matches and nulls are common."""
    rng = random.Random(7)

    def make_text(alphabet, length):
        return "".join(rng.choices(alphabet, k=length)) if rng.random() < 0.85 else None

    def make_name():
        return (
            " ".join(sorted({make_text("ABC", 3), make_text("XYZ", 3)} - {None}))
            or None
        )

    rows = [(make_name(), make_text("012", 4), make_text("PQR", 4)) for _ in range(400)]
    records = spark.createDataFrame(rows, "name string, phone string, serial string")
    return materialize(customer_profiles(records), "profiles")


def test_small_blocks_are_compared_without_a_join(spark, plans):
    rows = [
        (0, "ANA BANDA", "700000001"),
        (1, "ANA BANDA", "700000002"),
        (2, "EVA", "700000002"),
    ]
    profiles = spark.createDataFrame(
        [(*row, None, 1, None, None) for row in rows],
        "profile bigint, name string, phone string, serial string, records bigint, "
        "shared_phone boolean, shared_serial boolean",
    )
    pairs = candidate_pairs(profiles)
    assert plans.steps_among(["Join"], pairs) == []
    assert sorted(pairs.collect()) == [
        (0, 1, "same", "close", None),
        (1, 2, "different", "same", None),
    ]


def test_candidate_pairs_are_independent_of_block_size_threshold(spark, no_broadcast):
    profiles = make_ambiguous_profiles(spark)
    joined_pairs, mixed_pairs, grouped_pairs = (
        sorted(candidate_pairs(profiles, threshold).collect())
        for threshold in (1, 4, 400)
    )
    assert len(joined_pairs) > 400
    assert joined_pairs == mixed_pairs == grouped_pairs
