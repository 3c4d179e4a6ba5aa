"""Pickups near a dropoff anywhere on earth, and the demand forecast against an hour's own mean."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest

from sessionflow.plans import fleet
from sessionflow.schemas import RIDE_EVENT

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _write(spark, folder, rows):
    """Rows of (ride, latitude, longitude, seconds, status)."""
    points = [(r, 1, lat, lon, T0 + dt.timedelta(seconds=s), 1.0, 0.0, status, 1) for r, lat, lon, s, status in rows]
    spark.createDataFrame(points, RIDE_EVENT).write.parquet(f"{folder}/ride_points.parquet")
    return str(folder)


def test_pickups_are_found_across_the_date_line_and_at_the_poles(spark, tmp_path):
    rnd = random.Random(4)
    rows = []
    for i in range(600):
        lat, lon = rnd.choice([(0.0, 180.0), (89.99, 0.0), (-90.0, 10.0), (52.5, 13.4)])
        lat = min(max(lat + rnd.uniform(-0.05, 0.05), -90.0), 90.0)
        lon = (lon + rnd.uniform(-0.05, 0.05) * (1000 if abs(lat) > 89 else 1) + 180) % 360 - 180
        rows.append((f"r{i % 200}", lat, lon, rnd.randrange(3000), rnd.choice(["pickup", "dropoff"])))
    rows += [("r1", 95.0, 0.0, 5, "pickup"), (None, 0.0, 180.0, 5, "dropoff"), ("alone", 30.0, 30.0, 5, "dropoff")]

    def km(a, b):
        la, lb = math.radians(a[1]), math.radians(b[1])
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1)))

    expected = {}
    for d in set(rows):
        if d[4] == "dropoff" and d[0]:
            near = [(km(d, p), p[3], p[0]) for p in set(rows) if p[4] == "pickup" and p[1] <= 90 and p[0] != d[0] and 0 <= p[3] - d[3] <= 900]
            near = sorted(x for x in near if x[0] <= 5)
            expected[d[0], d[1], d[2], d[3]] = (len(near), near[0][2] if near else None)
    found = fleet.next_pickup_near_dropoff(spark, _write(spark, tmp_path, rows + rows[:50])).selectExpr(
        "*", "unix_seconds(dropoff_time) AS s").collect()
    assert len(found) == len(expected)
    assert {(r.ride_id, r.latitude, r.longitude, r.s - int(T0.timestamp())): (r.candidates, r.next_ride_id) for r in found} == expected
    assert len({n for n, _ in expected.values()}) > 5


def _errors(spark, folder):
    """The forecast's error, that of the hour's own mean, and the rows; all counts are made anew here."""
    points = {tuple(r) for r in spark.read.parquet(os.path.join(folder, "ride_points.parquet")).selectExpr(
        "*", "unix_micros(timestamp) AS us").collect() if r.ride_status == "pickup"}
    counts = Counter()
    for p in points:
        if p[2] is not None and p[3] is not None and abs(p[2]) <= 90 and abs(p[3]) <= 180:
            hour = p[-1] // 3_600_000_000
            counts[math.floor(p[2] * 10), math.floor(p[3] * 10), hour // 24, hour % 24] += 1
    first, last = min(k[2] for k in counts), max(k[2] for k in counts)
    rows = {(r.area_lat, r.area_lon, r.hour): r for r in fleet.pickup_demand_forecast(spark, folder).collect()}
    assert set(rows) == {(a, b, h) for a, b, day, _ in counts if day < last for h in range(24)}
    own = plain = 0.0
    for (a, b, h), r in rows.items():
        assert r.actual_pickups == counts[a, b, last, h] and r.expected_pickups >= 0
        mean = sum(counts[a, b, day, h] for day in range(first, last)) / (last - first)
        own += (r.expected_pickups - r.actual_pickups) ** 2
        plain += (mean - r.actual_pickups) ** 2
    return own, plain


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_the_hours_own_mean(spark, data_dir, folder):
    own, plain = _errors(spark, os.path.join(data_dir, folder))
    print(folder, own, plain)
    assert own <= 1.1 * plain


def test_forecast_keeps_to_areas_with_hours_of_their_own(spark, tmp_path):
    # Each of ten areas has all its pickups in one hour, the same every day.
    rows = [(f"{a}-{d}-{i}", 10.05 + a, 20.05, d * 86400 + a * 7200 + i, "pickup") for a in range(10) for d in range(12) for i in range(12)]
    own, plain = _errors(spark, _write(spark, tmp_path, rows))
    assert own <= 1.1 * plain + 1e-9


def test_one_day_gives_no_forecast(spark, tmp_path):
    assert fleet.pickup_demand_forecast(spark, _write(spark, tmp_path, [("a", 1.0, 1.0, 5, "pickup")])).count() == 0
