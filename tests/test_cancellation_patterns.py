"""Cancellation patterns against every combination counted in plain Python."""

import datetime
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from lodgestar.plans.cancellation_patterns import ATTRIBUTES, cancellation_patterns
from lodgestar.sources.extract import EXTRACT_NAMES, EXTRACT_SCHEMA


def _extract(spark, lines):
    base = {"extract_file": "f", "extracted_at": datetime.datetime(2024, 1, 1)}
    rows = [base | {"source_line": i} | line for i, line in enumerate(lines)]
    return spark.createDataFrame([tuple(row.get(c) for c in EXTRACT_NAMES) for row in rows], EXTRACT_SCHEMA)


def _expected(lines, share, lift):
    counts, canceled = Counter(), Counter()
    for values, flag in lines:
        present = [(i, v) for i, v in enumerate(values) if v is not None]
        for size in range(len(present) + 1):
            for chosen in combinations(present, size):
                counts[chosen] += 1
                canceled[chosen] += flag
    rate = {c: Fraction(canceled[c], n) for c, n in counts.items()}
    return {tuple(dict(c).get(i) for i in range(len(ATTRIBUTES))): (
                n, canceled[c], float(rate[c]), float(max(rate[c[:i] + c[i + 1:]] for i in range(len(c)))))
            for c, n in counts.items() if c and n >= share * len(lines) and rate[c] >= lift * rate[()]}


def test_patterns_equal_every_combination_counted(spark):
    chance = random.Random(5)
    lines, plain = [], []
    for _ in range(120):
        hotel, country, agent = chance.choice(["City", "city  ", None]), chance.choice(["PRT", "", "FRA"]), chance.choice(["9", " null ", "14"])
        repeated, lead, flag = chance.choice([0, 1, None]), chance.choice([-1, 0, 30, 31, 400, None]), chance.choice([0, 0, 1])
        lines.append({"hotel": hotel, "country": country, "agent": agent, "is_repeated_guest": repeated,
                      "lead_time": lead, "is_canceled": flag})
        band = {0: "0-30", 30: "0-30", 31: "31-90", 400: "over 365"}.get(lead)
        plain.append(((hotel and "city", None, None, None, None, None, country.lower(),
                       None if "null" in agent else agent, repeated, band), flag))
    found = cancellation_patterns(_extract(spark, [*lines, {"hotel": "City"}]), "0.05", "1.2").collect()
    expected = _expected(plain, Fraction("0.05"), Fraction("1.2"))
    assert len(found) == len(expected) > 10
    assert {tuple(row)[:10]: tuple(row)[10:] for row in found} == expected


def test_lines_delivered_again_count_once_and_no_lines_give_no_patterns(spark):
    lines = _extract(spark, [{"hotel": "City", "is_canceled": 1}, {"hotel": "Resort", "is_canceled": 0}])
    found = cancellation_patterns(lines.union(lines.where("source_line = 1"))).collect()
    assert [(row["hotel"], row["lines"], row["cancellation_rate"], row["simpler_rate"]) for row in found] == [("city", 1, 1.0, 0.5)]
    assert cancellation_patterns(lines.limit(0)).count() == 0
