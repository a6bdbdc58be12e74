"""The warehouse by arrival year: replacing a year, failed runs, reading one year."""

import pytest
from pyspark.sql import functions as F

from lodgestar.plans import yearly
from lodgestar.plans.dimensions import SPECS
from lodgestar.sources.extract import read_extract
from lodgestar.sources.warehouse import DIMENSIONS
from tests.conftest import data_dir
from tests.helpers import duck
from tests.test_load import ADATE

REVENUE_BY_YEAR = f"""
SELECT arrival_date_year AS year, count(*) AS bookings,
       sum(CAST(round(adr, 4) AS DECIMAL(24, 4)) * (stays_in_week_nights + stays_in_weekend_nights)) AS total_revenue
FROM bookings
WHERE {ADATE} IS NOT NULL AND reservation_status_date IS NOT NULL AND hotel IS NOT NULL AND market_segment IS NOT NULL
  AND distribution_channel IS NOT NULL AND deposit_type IS NOT NULL AND reserved_room_type IS NOT NULL
  AND assigned_room_type IS NOT NULL AND booking_changes IS NOT NULL AND stays_in_week_nights IS NOT NULL
  AND stays_in_weekend_nights IS NOT NULL AND required_car_parking_spaces IS NOT NULL
  AND total_of_special_requests IS NOT NULL AND reservation_status IS NOT NULL AND is_canceled IS NOT NULL
  AND customer_type IS NOT NULL AND is_repeated_guest IS NOT NULL AND previous_cancellations IS NOT NULL
  AND previous_bookings_not_canceled IS NOT NULL AND adults IS NOT NULL AND {{}}
GROUP BY 1"""


def _by_year(rows):
    return {r[0]: (r[1], r[2]) for r in rows}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    extract = read_extract(spark, f"{data_dir('sf0.001')}/bookings.parquet")
    root = str(tmp_path_factory.mktemp("yearly"))
    yearly.build_warehouse(spark, extract.where("extracted_at < timestamp'2023-07-01 00:00:00'"), root)
    return extract, root


def test_one_year_is_replaced_and_a_rerun_changes_nothing(spark, warehouse):
    extract, root = warehouse
    con = duck(data_dir("sf0.001"))
    early = _by_year(con.execute(REVENUE_BY_YEAR.format("extracted_at < TIMESTAMP '2023-07-01'")).fetchall())
    full = _by_year(con.execute(REVENUE_BY_YEAR.format("true")).fetchall())
    assert _by_year(yearly.bookings_by_year(yearly.read_star(spark, root)).collect()) == early
    others = yearly.read_star(spark, root, [2022, 2024]).fact
    files = set(others.inputFiles())
    assert _by_year(yearly.reload_arrival_year(spark, extract, root, 2023).collect()) == {**early, 2023: full[2023]}
    star = yearly.read_star(spark, root)
    assert files == set(yearly.read_star(spark, root, [2022, 2024]).fact.inputFiles())
    assert star.fact.count() == star.fact.select("booking_id").distinct().count()
    for table, key in DIMENSIONS:
        dim = star.table(table)
        attributes = [a.name for a in SPECS[table].attributes]
        assert dim.count() == dim.select(key).distinct().count() == dim.select(attributes).distinct().count()
        assert star.fact.join(dim, key, "left_anti").isEmpty()
    facts = star.fact.collect()
    yearly.reload_arrival_year(spark, extract, root, 2023)
    assert sorted(yearly.read_star(spark, root).fact.collect()) == sorted(facts)


def test_a_failed_reload_leaves_the_old_facts(spark, warehouse, monkeypatch):
    extract, root = warehouse
    before = sorted(yearly.read_star(spark, root).fact.collect())
    monkeypatch.setattr(yearly, "_publish", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        yearly.reload_arrival_year(spark, extract.limit(10), root, 2022)
    monkeypatch.undo()
    monkeypatch.setattr(yearly, "loadable", lambda lines: lines.unionAll(lines))
    with pytest.raises(yearly.LoadError):
        yearly.reload_arrival_year(spark, extract, root, 2022)
    assert sorted(yearly.read_star(spark, root).fact.collect()) == before


def test_a_year_without_bookings_disappears(spark, warehouse):
    extract, root = warehouse
    found = yearly.reload_arrival_year(spark, extract.where(F.lit(False)), root, 2022)
    assert 2022 not in _by_year(found.collect())
