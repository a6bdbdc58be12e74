"""Combinations of booking attributes that are common and cancel unusually often.

A combination can only be common if all its parts are. So the common combinations
of each half of the attributes are found first. There are few of them: for any choice
of attributes, at most 1 / share combinations can hold that share of the lines. Each
line then only counts for pairs of them, summed before the shuffle.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.text import group_key, null_sentinel_to_null
from lodgestar.operators.graph import StateStore
from lodgestar.plans.analytics import lead_time_band
from lodgestar.sources.extract import LINE_KEY

TEXT_ATTRIBUTES = ["hotel", "market_segment", "distribution_channel", "deposit_type", "customer_type",
                   "reserved_room_type", "country", "agent"]
ATTRIBUTES = [*TEXT_ATTRIBUTES, "is_repeated_guest", "lead_time_band"]
SUMS = ["lines", "cancellations"]


def _summed(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(*[F.sum(name).alias(name) for name in SUMS])


def _parts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Every row once for each choice of its values; 0 stands for a value left out."""
    for name in columns:
        rows = rows.withColumn(name, F.explode(F.when(F.col(name) == 0, F.array(F.lit(0)))
                                               .otherwise(F.array(F.lit(0), F.col(name)))))
    return rows


def common_values(counted: DataFrame, columns: list[str], least: int) -> dict[str, list[str]]:
    """Per column the values, as text, that at least ``least`` lines have: 1 / share of them at most."""
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value"))
                                for name in columns]))
    found = {name: [] for name in columns}
    for name, value in (counted.select(values, "lines").where("value is not null").groupBy("name", "value")
                        .agg(F.sum("lines").alias("lines")).where(F.col("lines") >= least)
                        .select("name", "value").orderBy("name", "value").collect()):
        found[name].append(value)
    return found


def _place(name: str, values: list[str]) -> Column:
    """Where a column's value stands in a list, counted from 1; 0 if it is not there."""
    return F.coalesce(F.array_position(F.lit(values).cast("array<string>"), F.col(name).cast("string")), F.lit(0)).cast("int")


def common_combinations(coded: DataFrame, columns: list[str], least: int) -> DataFrame:
    """Combinations of values that at least ``least`` lines have, the empty one included, with their sums.

    ``coded`` has the ``columns`` as whole numbers, 0 for no value, and is read three times.
    """
    rows = coded
    middle = len(columns) // 2
    for half in (columns[:middle], columns[middle:]):
        common = _summed(_parts(_summed(coded, half), half), half).where(F.col("lines") >= least).select(*half)
        rows = _parts(rows, half).join(F.broadcast(common), half, "left_semi")
    return _summed(rows, columns).where(F.col("lines") >= least)


def cancellation_patterns(extract: DataFrame, share: str = "0.01", lift: str = "1.5") -> DataFrame:
    """Combinations that at least ``share`` of all lines have and that cancel ``lift`` times as often as all.

    Attributes that a combination leaves open are null. ``simpler_rate`` is the highest
    rate among the combinations with one value fewer, so a combination that cancels no
    more often than a simpler one is easy to tell. Shares are given as text, which keeps
    the bounds exact. Lines delivered again count once; those without a cancellation flag don't.
    """
    store = StateStore(extract.sparkSession, "cancellation-patterns")
    text = {name: group_key(name) for name in TEXT_ATTRIBUTES} | {"agent": group_key(null_sentinel_to_null("agent"))}
    lines = (extract.where("is_canceled is not null")
             .select(*LINE_KEY, *[text[name].alias(name) for name in TEXT_ATTRIBUTES], "is_repeated_guest",
                     lead_time_band().alias("lead_time_band"), (F.col("is_canceled") == 1).alias("canceled"))
             .dropDuplicates(LINE_KEY))
    counted = store.put(lines.groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("canceled").alias("cancellations")))
    total, canceled = counted.agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in SUMS]).first()
    least = max(1, ceil(Fraction(share) * total))

    values = common_values(counted, ATTRIBUTES, least)
    coded = store.put(_summed(counted.select(*[_place(c, values[c]).alias(c) for c in ATTRIBUTES], *SUMS), ATTRIBUTES))
    common = store.put(common_combinations(coded, ATTRIBUTES, least)
                       .withColumn("cancellation_rate", F.col("cancellations") / F.col("lines")))
    bound = Fraction(lift) * Fraction(canceled, max(1, total))
    whole = "decimal(38,0)"
    unusual = common.where((F.greatest(*ATTRIBUTES) > 0) & (
        F.col("cancellations") * F.lit(bound.denominator).cast(whole) >= F.col("lines") * F.lit(bound.numerator).cast(whole)))

    # Each combination meets those with one of its values left out; all of them are common too.
    fewer = [F.when(F.col(left_out) > 0, F.struct(*[(F.lit(0) if c == left_out else F.col(c)).alias(c) for c in ATTRIBUTES]))
             for left_out in ATTRIBUTES]
    simpler = unusual.select(F.struct(*ATTRIBUTES).alias("pattern"),
                             F.explode(F.array_compact(F.array(*fewer))).alias("fewer")).select("pattern", "fewer.*")
    rates = (simpler.join(common, ATTRIBUTES).groupBy("pattern")
             .agg(F.max("cancellation_rate").alias("simpler_rate")).select("pattern.*", "simpler_rate"))
    shown = [F.get(F.lit(values[c]).cast("array<string>"), F.col(c) - 1).cast(counted.schema[c].dataType).alias(c)
             for c in ATTRIBUTES]
    return unusual.join(rates, ATTRIBUTES).select(*shown, *SUMS, "cancellation_rate", "simpler_rate")
