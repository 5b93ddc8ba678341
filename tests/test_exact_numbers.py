"""Sums, means and differences of doubles of any size, against Python's fractions."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from hourcast.operators import batches, reports
from tests.builders import UTC, batch_rows, table_rows

SIZES = [1e24, 9.96921e36, 1e308, 1e-20, 2e23, 8.41e21, -1e24, -9.96921e36, -1e-20, 0.30000000000000004,
         1e9, -0.05, 0.25, 14.2, 1e-300, 123456789.125, float("nan"), float("inf")]


def exact(x: float) -> Fraction | None:
    return Fraction(repr(x)) if x is not None and abs(x) < float("inf") else None


def rounded(x: Fraction | None, digits: int) -> float | None:
    if x is None:
        return None
    units = (abs(x) * 10 ** digits * 2 + 1) // 2
    return nearest(Fraction(units if x >= 0 else -units, 10 ** digits))


def nearest(x: Fraction) -> float:
    try:
        return float(x)
    except OverflowError:
        return float("inf") if x > 0 else float("-inf")


def known(rows, column):
    return [e for r in rows if (e := exact(r[column])) is not None]


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(4), []
    for place in range(12):
        start = dt.datetime(2026, 6, 1, tzinfo=UTC)
        for hour in range(9):
            out.append({"location_name": f"P{place}", "time": start + dt.timedelta(hours=hour),
                        "temperature_2m": rng.choice(SIZES), "relative_humidity_2m": rng.choice(SIZES),
                        "precipitation": rng.choice(SIZES), "wind_speed_10m": rng.choice(SIZES)})
    # Means that differ by less than the spacing of doubles still rank apart.
    out += [{"location_name": n, "time": start, "temperature_2m": t} for n, t in (("A", 14.2), ("B", 14.2))]
    out.append({"location_name": "B", "time": start + dt.timedelta(hours=1), "temperature_2m": 14.2 + 2e-15})
    return out


def by_place(rows):
    places = {}
    for r in rows:
        places.setdefault(r["location_name"], []).append({"precipitation": None, "relative_humidity_2m": None, **r})
    return places


def test_sums_and_means_of_groups(spark, rows):
    table, places = table_rows(spark, rows), by_place(rows)
    for r in reports.location_summary(table).collect():
        own = places[r["location_name"]]
        temps, humid, rain = (known(own, c) for c in ("temperature_2m", "relative_humidity_2m", "precipitation"))
        assert r["avg_temp_c"] == rounded(sum(temps) / len(temps) if temps else None, 1)
        assert r["avg_humidity_pct"] == rounded(sum(humid) / len(humid) if humid else None, 1)
        assert r["total_precip_mm"] == rounded(sum(rain) if rain else None, 2)
    for r in reports.daily_summary(table).collect():
        rain = known(places[r["location_name"]], "precipitation")
        assert r["daily_precip_mm"] == (nearest(sum(rain)) if rain else None)


def test_ranks_follow_exact_values(spark, rows):
    table, places = table_rows(spark, rows), by_place(rows)
    means = {n: sum(t) / len(t) for n, own in places.items() if (t := known(own, "temperature_2m"))}
    found = {r["location_name"]: r["temp_rank"] for r in reports.daily_temperature_rank(table).collect()}
    missing = len(places) - len(means)
    assert found["B"] < found["A"]
    assert {n: found[n] for n in means} == {n: 1 + missing + sum(m > means[n] for m in means.values()) for n in means}
    sums = {n: sum(t) for n, own in places.items() if (t := known(own, "precipitation"))}
    found = {r["location_name"]: r["precip_rank"] for r in reports.monthly_precipitation_rank(table).collect()}
    assert {n: found[n] for n in sums} == {n: 1 + sum(m > sums[n] for m in sums.values()) for n in sums}


def test_moving_sums_and_means(spark, rows):
    table, places = table_rows(spark, rows), by_place(rows)
    for r in reports.moving_average(table).collect():
        own = places[r["location_name"]]
        at = next(i for i, o in enumerate(own) if o["time"].hour == r["time"].hour)
        temps = known(own[max(0, at - 6):at + 1], "temperature_2m")
        assert r["moving_avg_temp"] == rounded(sum(temps) / len(temps) if temps else None, 1)
    for r in reports.rolling_24h_precip(table).collect():
        rain = known([o for o in places[r["location_name"]] if o["time"].hour <= r["time"].hour], "precipitation")
        assert r["precip_24h"] == rounded(sum(rain) if rain else None, 2)


def test_differences(spark, rows):
    table = table_rows(spark, rows)
    changes = reports.hourly_temperature_change(table, k=500, skip_nulls=True).collect()
    sizes = [abs(exact(r["temperature_2m"]) - exact(r["prev_temp"])) for r in changes]
    assert len(sizes) > 50 and [float(s) for s in sizes] == sorted(map(float, sizes), reverse=True)
    for r in changes:
        assert r["temp_change_1h"] == rounded(exact(r["temperature_2m"]) - exact(r["prev_temp"]), 1)
    made = [{"batch_id": b, "seq": b, "pos": 0, "location_name": f"P{i}", "time": rows[0]["time"],
             "fetched_at": rows[0]["time"], "temperature_2m": t}
            for i in range(len(SIZES) - 3) for b, t in ((1, SIZES[i]), (2, SIZES[i + 1]))]
    for r in batches.forecast_revisions(batch_rows(spark, made)).collect():
        assert r["temp_spread"] == rounded(exact(r["max_temp"]) - exact(r["min_temp"]), 1)
