"""Guest identities, cancellation curves, overbooking and unusual rates."""

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import cancellations, guests, offers, overbooking, rate_checks
from lodgeflow.plans import bookings as jobs
from tests import rows
from tests.oracle import assert_same_rows

CARDS = "card_id long, first_name string, last_name string, email string, phone string, birth_date date"


def edits(a, b):
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_patterns_meet_exactly_within_two_edits(spark):
    draw = random.Random(4)
    names = sorted({"".join(draw.choices("abü", k=draw.randint(1, 6))) for _ in range(120)})
    found = spark.createDataFrame([(n,) for n in names], "name string") \
        .select("name", guests.two_gap_patterns(F.col("name")).alias("p")).collect()
    patterns = {r["name"]: set(r["p"]) for r in found}
    for a, b in product(names, names):
        assert bool(patterns[a] & patterns[b]) == (edits(a, b) <= 2), (a, b)


def test_guests_equal_comparing_every_pair(spark):
    # made-up guests
    draw = random.Random(7)
    cards = []
    for k in range(260):
        first, last = draw.choice(["Ana", "Anna", "Ben", "Carla", "Karla", " "]), draw.choice(["Ruiz", "Ruis", "Reed", "O'Neil", None])
        email = draw.choice([None, " ", f"g{draw.randint(0, 60)}@Example.test ", "agency@example.test"])
        phone = draw.choice([None, "-", f"(202) 555-01{draw.randint(10, 60)}", "2025550100"])
        cards.append((k * 7 % 260, first, last, email, phone, draw.choice([None, dt.date(1970, 1, draw.randint(1, 28)), dt.date(1980, 1, 1)])))
    key = lambda t: (t or "").strip().lower()
    plain = {c[0]: (f"{key(c[1])} {key(c[2])}" if key(c[1]) and key(c[2]) else None, key(c[3]),
                    "".join(filter(str.isdigit, c[4] or "")), c[5]) for c in cards}
    root = {k: k for k in plain}
    for a, b in product(plain, plain):
        (name, email, phone, born), (name2, email2, phone2, born2) = plain[a], plain[b]
        if name and name2 and (name == name2 and (email == email2 != "" or phone == phone2 != "")
                               or born and born == born2 and edits(name, name2) <= 2):
            least, most = sorted((root[a], root[b]))
            root = {k: least if r == most else r for k, r in root.items()}
    got = guests.guest_identities(spark.createDataFrame(cards, CARDS).repartition(3)).collect()
    assert {r["card_id"]: r["guest_id"] for r in got} == root
    assert 1 < len(set(root.values())) < len(root)


def plain_extra(units, chances, extra_chance, risk):
    """Try every outcome of the standing and the further stays."""
    def too_many(all_chances):
        total = 0.0
        for gone in product([False, True], repeat=len(all_chances)):
            if gone.count(False) > units:
                p = 1.0
                for cancelled, chance in zip(gone, all_chances, strict=True):
                    p *= chance if cancelled else 1 - chance
                total += p
        return total
    extra = 0
    if too_many(chances) > risk:
        return 0
    while too_many(chances + [extra_chance] * (extra + 1)) <= risk:
        extra += 1
    return extra


@pytest.mark.parametrize("seed", range(12))
def test_extra_stays_equal_every_outcome(seed):
    draw = random.Random(seed)
    stays = [(draw.randint(1, 3), draw.choice([0.0, 0.05, 0.3, 1.0])) for _ in range(draw.randint(1, 3))]
    units, extra_chance = draw.randint(0, 6), draw.choice([0.0, 0.1, 0.25])
    chances = [p for n, p in stays for _ in range(n)]
    assert overbooking.most_extra_stays(units, stays, extra_chance, 0.1) == plain_extra(units, chances, extra_chance, 0.1)


def test_very_many_stays_and_certain_cancellations():
    assert overbooking.most_extra_stays(50, [(2_000_000, 0.1)], 0.1, 0.1) == 0
    assert overbooking.most_extra_stays(3, [(2, 0.5)], 1.0, 0.1) is None


def test_overbooking_counts(spark, sf_mid):
    got = jobs.overbooking_limits(spark, sf_mid).toPandas()
    assert len(got) and (got.extra_stays >= 0).all() and (got.expected_cancelled <= got.standing_stays).all()
    assert not got.duplicated(["property_id", "night"]).any() and got.night.min() >= jobs.SEASON_START
    free = got[got.standing_stays < got.units]
    assert (free.extra_stays >= free.units - free.standing_stays).all()


@pytest.mark.parametrize("job,sql", [(jobs.cancellation_curve, cancellations.CANCELLATION_CURVE_SQL),
                                     (jobs.cheapest_free_windows, offers.CHEAPEST_FREE_WINDOWS_SQL),
                                     (jobs.unusual_rates, rate_checks.UNUSUAL_RATES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)


def test_planted_rates_are_found(spark):
    usual = [(k, 1, dt.date(2026, 1, 5) + dt.timedelta(days=7 * k), Decimal(100 + k % 3), "x", rows.TS) for k in range(20)]
    few = [(100 + k, 2, r[2], Decimal(10 ** (k % 5)), "x", rows.TS) for k, r in enumerate(usual[:9])]
    planted = [(50, 1, dt.date(2026, 6, 1), Decimal("1010.00"), "x", rows.TS), (51, 1, dt.date(2026, 6, 8), Decimal(0), "x", rows.TS)]
    got = rate_checks.unusual_rates(spark.createDataFrame(usual + few + planted, rows.RATES_SCHEMA)).collect()
    assert sorted((r["rate_id"], r["usual_rate"], r["spread"]) for r in got) == [(50, Decimal(101), Decimal(1)), (51, Decimal(101), Decimal(1))]


def test_compared_names_are_those_within_two_edits(spark):
    draw = random.Random(5)
    names = sorted({"".join(draw.choices("abü ", k=draw.randint(3, 9))) for _ in range(250)})
    people = spark.createDataFrame([(k, n, dt.date(1980, 1, 1)) for k, n in enumerate(names)],
                                   "card_id long, name string, birth_date date")
    found = {frozenset((r.a, r.b)) for r in guests.similar_names(people).collect()}
    assert found == {frozenset((i, j)) for i, a in enumerate(names) for j, b in enumerate(names[:i]) if edits(a, b) <= 2}
    # a few keys a name, where patterns take hundreds
    assert people.filter(F.size(guests.name_parts(F.col("name"))) > 15).count() == 0


def test_crowded_birth_dates_give_the_same_guests(spark):
    draw = random.Random(6)  # made-up cards
    cards = spark.createDataFrame([(k, "".join(draw.choices("abc", k=4)), "".join(draw.choices("xyz", k=5)), None, None,
                                    dt.date(1980, 1, 1 + k % 3)) for k in range(150)], CARDS)
    one, other = (sorted(guests.guest_identities(cards, most).collect()) for most in (0, 2000))
    assert one == other and len({r.guest_id for r in one}) < 150
