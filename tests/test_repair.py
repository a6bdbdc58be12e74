"""Merging duplicate dimension rows, and counting what they would multiply."""

from lodgestar.plans import checks, repair
from lodgestar.plans.dimensions import SPECS
from lodgestar.sources.extract import read_extract
from lodgestar.sources.warehouse import DIMENSIONS, MEASURES, read_star
from tests.conftest import data_dir


def test_no_duplicates_remain_and_a_second_repair_changes_nothing(spark, tmp_path):
    star = read_star(spark, data_dir("odd"))
    once = repair.repair_duplicate_dimensions(spark, star, str(tmp_path / "once"))
    assert spark.read.parquet(str(tmp_path / "once" / repair.KEY_MAP)).count() > 0
    for table, key in DIMENSIONS:
        assert repair.merged_keys(once.table(table), SPECS[table]).isEmpty()
        assert once.table(table).exceptAll(star.table(table)).isEmpty()
    kept = ["booking_id", *MEASURES]
    assert once.fact.select(kept).exceptAll(star.fact.select(kept)).isEmpty()
    twice = repair.repair_duplicate_dimensions(spark, once, str(tmp_path / "twice"))
    assert sorted(twice.fact.collect(), key=str) == sorted(once.fact.collect(), key=str)


def test_planted_duplicates_show_up_with_their_exact_number(spark):
    root = data_dir("sf0.001")
    extract, star = read_extract(spark, f"{root}/bookings.parquet"), read_star(spark, root)

    def audit(table, dim):
        return {r["lookup"]: r for r in checks.lookup_fanout_audit(extract, star.replace(table, dim)).collect()}
    for table, key in DIMENSIONS:
        name, dim = table.removeprefix("dim_"), star.table(table)
        plain, doubled = audit(table, dim), audit(table, dim.unionAll(dim))
        assert doubled[name].matched_rows == 2 * plain[name].matched_rows > 0
        assert doubled[name].extra_rows == plain[name].extra_rows + plain[name].matched_rows
        assert doubled["all"].matched_rows == 2 * plain["all"].matched_rows
        assert all(doubled[other] == plain[other] for other in plain if other not in (name, "all"))
