"""Closing of gaps in series, against a plain version that looks at every row."""

import datetime as dt
import random
from collections import Counter

import pytest

from tessera.plans.forecast import clean_series
from tessera.plans.series_repair import repaired_series, write_repaired_series

LIMIT = dt.timedelta(hours=72)


def repair(rows):
    """``rows``: times and their lists of values, of one series."""
    times = sorted(rows)
    counts = Counter(b - a for a, b in zip(times, times[1:]))
    step = min(counts, key=lambda d: (-counts[d], d)) if counts else None
    wanted = {t: False for t in times}
    for a, b in zip(times, times[1:]):
        t = a + step
        while b - a <= LIMIT and t < b:
            wanted[t] = True
            t += step
    width = len(rows[times[0]])
    known = [[t for t in times if rows[t][c] is not None] for c in range(width)]
    out = {}
    for t, added in wanted.items():
        values, filled = [], 0
        for c in range(width):
            v = None if added else rows[t][c]
            before, after = [k for k in known[c] if k < t][-1:], [k for k in known[c] if k > t][:1]
            if v is None and before and after and after[0] - before[0] <= LIMIT:
                a, b = rows[before[0]][c], rows[after[0]][c]
                v, filled = a + (b - a) * ((t - before[0]) / (after[0] - before[0])), filled + 1
            values.append(v)
        out[t] = (values, added, filled)
    return out


def compare(series, repaired, channels):
    given = {}
    for r in series.collect():
        given.setdefault(r["series_id"], {})[r["ts"]] = [r[c] for c in channels]
    found = {(r["series_id"], r["ts"]): ([r[c] for c in channels], r["is_added"], r["n_filled"]) for r in repaired.collect()}
    wanted = {(s, t): row for s, rows in given.items() for t, row in repair(rows).items()}
    assert found.keys() == wanted.keys()
    for key, (values, *marks) in wanted.items():
        assert found[key][0] == [v if v is None else pytest.approx(v, rel=1e-12, abs=1e-12) for v in values]
        assert list(found[key][1:]) == marks
    return wanted


def test_gaps_equal_the_plain_version(spark):
    """Made-up series: holes of many lengths, one over the limit, times off the grid, steps longer than the limit."""
    rng, start, rows = random.Random(5), dt.datetime(2020, 3, 1), []
    for series, step, n in (("a-h1", 60, 2500), ("b-q1", 15, 4000), ("long", 5000, 30), ("two", 45, 2), ("one", 60, 1)):
        t = start
        for _ in range(n):
            t += dt.timedelta(minutes=step * (rng.choice([1, 2, 3, 40, 72, 73, 200]) if rng.random() < 0.03 else 1))
            off_grid = dt.timedelta(seconds=rng.choice([0] * 50 + [7, 0.25]))
            rows.append((series, t + off_grid, *(rng.gauss(0, 9) if rng.random() > 0.1 else None for _ in "xy")))
    rows += [("empty", start + dt.timedelta(hours=h), None, float(h) if h in (0, 72, 145) else None) for h in range(146)]
    series = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, x double, y double")
    repaired = repaired_series(series, channels=["x", "y"])
    wanted = compare(series, repaired, ["x", "y"])
    assert sum(added for _, added, _ in wanted.values()) > 500
    assert wanted["empty", start + dt.timedelta(hours=71)][0][1] == 71 and wanted["empty", start + dt.timedelta(hours=73)][0][1] is None


def test_whole_series_change_nothing(spark, tmp_path):
    rows = [("s", dt.datetime(2021, 3, 27) + dt.timedelta(hours=h), float(h % 7)) for h in range(2000)]
    series = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, x double")
    found = write_repaired_series(series, str(tmp_path / "r"), channels=["x"]).collect()
    assert sorted((r["series_id"], r["ts"], r["x"]) for r in found) == rows and not any(r["is_added"] or r["n_filled"] for r in found)


def test_meter_series(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/meter_series.parquet")
    series = clean_series(raw, ["hv_load", "oil_temp"]).cache()
    assert compare(series, repaired_series(series, channels=["hv_load", "oil_temp"]), ["hv_load", "oil_temp"])
