"""Repaired histories against the winner of every single day, and changes between snapshots.

All carriers here are made up for the test.
"""

import datetime
import random

from feedcheck.operators.history import changed_columns, history_integrity, repair_history

DAY0 = datetime.date(2024, 1, 1)
SCHEMA = "carrier_code string, carrier_name string, effective_from date, effective_upto date, record_hash string"
LAST = 60


def day(n):
    return None if n is None else DAY0 + datetime.timedelta(n)


def random_history():
    rng, rows = random.Random(5), []
    for i in range(60):
        for v in range(rng.randint(1, 9)):
            start = rng.randint(0, 30)
            end = rng.choice([None, start + rng.randint(-3, 25), start])
            rows.append((f"C{i}", f"name {v}", start, end))
    # A long version that several short ones interrupt, and equal rows.
    return rows + [("N", "long", 0, None), ("N", "a", 3, 4), ("N", "b", 4, 4), ("N", "c", 9, 12), ("N", "c", 9, 12)]


def winners(rows):
    """Carrier and day with the start, end and number of names of the version that counts on it."""
    out = {}
    for carrier, _, start, end in rows:
        for d in range(start, LAST if end is None else end + 1):
            out[carrier, d] = max(out.get((carrier, d), (-1, -1)), (start, LAST if end is None else end))
    return out


def test_repair_keeps_the_winner_of_every_day(spark):
    rows = random_history()
    history = spark.createDataFrame([(c, n, day(a), day(b), "stale") for c, n, a, b in rows], SCHEMA)
    fixed = repair_history(history)
    found = [(r["carrier_code"], r["carrier_name"], (r["effective_from"] - DAY0).days,
              r["effective_upto"] and (r["effective_upto"] - DAY0).days) for r in fixed.collect()]
    expected, names, covered = winners(rows), {}, {}
    for carrier, name, start, end in rows:
        names.setdefault((carrier, start, LAST if end is None else end), set()).add(name)
    for carrier, name, start, end in found:
        for d in range(start, LAST if end is None else end + 1):
            assert (carrier, d) not in covered
            covered[carrier, d] = name
            assert name in names[(carrier, *expected[carrier, d])]
    assert covered.keys() == expected.keys()
    assert sorted(x for x in found if x[0] == "N") == [
        ("N", "a", 3, 3), ("N", "b", 4, 4), ("N", "c", 9, 12), ("N", "long", 0, 2), ("N", "long", 5, 8), ("N", "long", 13, None)]
    assert history_integrity(fixed).count() == 0
    assert sorted(map(repr, repair_history(fixed).collect())) == sorted(map(repr, fixed.collect()))


def test_changes_tell_trailing_spaces_from_others(spark):
    a, b, c = day(0), day(31), day(60)
    rows = [(a, "X", "Fast", 1), (b, "X", "Fast ", 1), (c, "X", "fast", 2), (c, "X", "fast", 2),
            (a, "Y", None, 1), (b, "Y", "", 1), (c, "Z", "new", 1), (a, "W", "gone", 1), (c, "W", "back", 1)]
    snapshots = spark.createDataFrame(rows, "snapshot_date date, carrier_code string, carrier_name string, credit_limit bigint")
    found = changed_columns(snapshots, ["carrier_name", "credit_limit"])
    assert sorted(map(tuple, found.collect())) == [
        (b, "X", "carrier_name", True, ["Fast"], ["Fast "]), (b, "Y", "carrier_name", False, [], [""]),
        (c, "X", "carrier_name", False, ["Fast "], ["fast"]), (c, "X", "credit_limit", False, ["1"], ["2"])]
