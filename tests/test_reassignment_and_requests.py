"""Interval choices: free units for double bookings, the best set of requests, cheapest windows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from lodgeflow.operators import offers, reassignment, request_choice
from tests import rows

DAY = dt.date(2026, 1, 1)


def at(day):
    return DAY + dt.timedelta(days=day)


def random_units(draw, n_properties):
    """Per property up to five units, some inactive; unit ids tell the property."""
    return [(p * 10 + u, p, str(u), draw.random() < 0.8, rows.TS) for p in range(n_properties) for u in range(draw.randint(1, 5))]


def nights(stay):
    return {stay[0] + dt.timedelta(days=k) for k in range((stay[1] - stay[0]).days)}


@pytest.mark.parametrize("seed", [1, 2])
def test_reassigned_stays_keep_every_law(spark, seed):
    draw = random.Random(seed)
    units = random_units(draw, 60)
    made = []
    for unit, prop, *_ in units:
        for k in range(draw.choice([0, 2, 6, 25])):
            start = draw.randint(0, 40)
            made.append(rows.booking(f"{unit}-{k}", unit, at(start), at(start + draw.choice([1, 1, 2, 3, 9])), "10.00"))
    made += [rows.booking("deleted", 0, at(0), at(40), "1.00", deleted=True), rows.booking("none", 0, at(3), at(3), "1.00"),
             rows.booking("elsewhere", 99999, at(3), at(5), "1.00")]
    frame = spark.createDataFrame(made + made[:20], rows.BOOKINGS_SCHEMA)
    got = reassignment.reassign_double_bookings(frame, spark.createDataFrame(units, rows.UNITS_SCHEMA)).collect()

    stays = {b[0]: (b[2], b[3]) for b in made if b[0] not in ("deleted", "none", "elsewhere")}
    assert sorted(r["booking_id"] for r in got) == sorted(stays)
    own, placed = {r["booking_id"]: r["unit_id"] for r in got}, {r["booking_id"]: r["assigned_unit_id"] for r in got}
    used, wanted = defaultdict(list), defaultdict(list)
    for b, unit in placed.items():
        used[unit] += nights(stays[b])
        wanted[own[b]] += nights(stays[b])
    active = defaultdict(set)
    for unit, prop, _, is_active, _ in units:
        if is_active:
            active[prop].add(unit)
    moved = 0
    for b, unit in placed.items():
        if unit is not None and unit != own[b]:
            moved += 1
            assert unit in active[own[b] // 10]
        if unit != own[b]:
            assert nights(stays[b]) & set(used[own[b]])
        if unit is None:
            assert all(nights(stays[b]) & set(used[u]) for u in active[own[b] // 10])
        if not any(wanted[own[b]].count(n) > 1 for n in nights(stays[b])):
            assert unit == own[b]
    assert all(len(n) == len(set(n)) for unit, n in used.items() if unit is not None)
    assert moved > 20 and None in used


@pytest.mark.parametrize("seed", range(30))
def test_best_earning_equals_every_subset(seed):
    draw = random.Random(seed)
    stays = []
    for _ in range(9):
        start = draw.randint(0, 12)
        stays.append((start, start + draw.randint(1, 5), draw.choice([0, 100, 250, 999])))
    stays.sort(key=lambda s: s[1])
    fits = lambda some: all(a[1] <= b[0] or b[1] <= a[0] for a, b in combinations(some, 2))
    best = max(sum(s[2] for s in some) for n in range(10) for some in combinations(stays, n) if fits(some))
    chosen = [stays[k] for k in request_choice.best_earning(*zip(*stays, strict=True))]
    assert fits(chosen) and sum(s[2] for s in chosen) == best


def test_best_request_set(spark):
    judged = [(k, 1 + k % 3, at(d), at(d + n), k % 2 == 0, Decimal(p) if p else None) for k, (d, n, p) in enumerate(
        [(random.Random(k).randint(0, 25), random.Random(k).randint(1, 6), [None, "50.25", "0.00", "120.00"][k % 4]) for k in range(60)])]
    frame = spark.createDataFrame([(*r, "POST", "ok") for r in judged] + [(900, 1, at(0), at(30), True, Decimal(9999), "POST", "bad dates"),
                                                                         (901, 1, at(0), at(30), True, Decimal(9999), "PUT", "ok")],
                                  "seq long, unit_id long, check_in date, check_out date, is_admin boolean, "
                                  "override_price decimal(10,2), method string, verdict string")
    stored = spark.createDataFrame([rows.booking("a", 1, at(5), at(8), "1.00"), rows.booking("b", 2, at(0), at(30), "1.00", deleted=True)],
                                   rows.BOOKINGS_SCHEMA)
    daily = [(u * 100 + d, u, at(d), Decimal(10 + d), "x", rows.TS) for u in (1, 2, 3) for d in range(0, 30, 2)]
    got = {r["seq"]: r for r in request_choice.best_request_set(frame, stored, spark.createDataFrame(daily, rows.RATES_SCHEMA)).collect()}
    free = [r for r in judged if r[1] != 1 or r[3] <= at(5) or r[2] >= at(8)]
    assert sorted(got) == sorted(r[0] for r in free)
    for unit in (1, 2, 3):
        own = []
        for seq, u, start, end, is_admin, override in free:
            if u == unit:
                price = override if is_admin and override is not None else sum(
                    (r[3] for r in daily if r[1] == u and start <= r[2] < end), Decimal(0))
                assert got[seq]["price"] == price
                own.append((start, end, int(price * 100), got[seq]["accepted"]))
        accepted = [s for s in own if s[3]]
        assert all(a[1] <= b[0] or b[1] <= a[0] for a, b in combinations(accepted, 2))
        # the most that stays leaving by each day can earn
        most = [0] * 40
        for day in range(1, 40):
            most[day] = max([most[day - 1]] + [most[(s[0] - DAY).days] + s[2] for s in own if s[1] == at(day)])
        assert sum(s[2] for s in accepted) == most[-1]


def test_cheapest_windows_skip_gaps_and_take_the_earliest(spark):
    units = rows.units(spark)
    priced = {1: {0: 5, 1: 5, 2: 5, 4: 1, 5: 1, 7: 5, 8: 5, 9: 5}, 2: {0: 9, 1: 9, 2: 0, 3: 9}, 4: {0: 1, 1: 1, 2: 1}}
    rates = [(u * 100 + d, u, at(d), Decimal(p), "x", rows.TS) for u, days in priced.items() for d, p in days.items()]
    rates += [(1, 1, at(0), Decimal(1), "x", rows.TS), (2, 1, at(-1), Decimal(1), "x", rows.TS)]
    frame = spark.createDataFrame(rates, rows.RATES_SCHEMA)
    none = spark.createDataFrame([], rows.BOOKINGS_SCHEMA)
    assert [tuple(r) for r in offers.cheapest_free_windows(units, none, frame, DAY).collect()] == [(1, 1, at(0), at(3), Decimal(15))]
    booked = spark.createDataFrame([rows.booking("a", 1, at(-5), at(1), "1.00")], rows.BOOKINGS_SCHEMA)
    assert [r["check_in"] for r in offers.cheapest_free_windows(units, booked, frame, DAY).collect()] == [at(7)]
