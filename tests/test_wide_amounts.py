"""The fee ladder against exact fractions, for amounts of 1 to 38 digits."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from chainfold.functions.columns import sum0, tier_of, utilisation_bps

MID, HIGH, CRITICAL = 5000, 7500, 9000


def expected(liquid: int, exposure: int) -> tuple[int, str]:
    capital = liquid + exposure
    if capital <= 0:
        return 0, "BASE"
    ratio = Fraction(exposure * 10000, capital)
    tier = next((t for t, least in (("CRITICAL", CRITICAL), ("HIGH", HIGH), ("MID", MID)) if ratio >= least), "BASE")
    return (round(ratio) if abs(round(ratio)) < 2**63 else None), tier


def test_ladder_is_exact_for_every_width(spark):
    rnd = random.Random(7)
    cases = [(0, 0), (-5, 5), (10**38 - 1, 10**38 - 1), (1 - 10**38, 10**38 - 1), (10**38 - 1, 0)]
    # little capital under a large exposure, and capital just around what leaves room
    cases += [(1 - 10**20, 10**20), (7 - 10**37, 10**37), (3 - 10**13, 10**13), (9 - 10**38, 10**38 - 1)]
    cases += [(10**33 - 5 * 10**32 + d, 5 * 10**32) for d in (-1, 0, 1)] + [(10**38 - 1, -10**37), (10**33, -10**32)]
    for digits in range(1, 39):
        top = 10**digits - 1
        for _ in range(12):
            exposure = rnd.randint(0, top)
            cases.append((rnd.randint(0, top), exposure))
            cases.append((-rnd.randint(0, exposure // 2), exposure))
        part = top // 40000  # exact ties and thresholds
        cases += [(part * 5000, part * 5000), (part * 19999, part * 20001), (part * 1000, part * 9000), (part * 1000 + 1, part * 9000)]
    rows = [(Decimal(a), Decimal(b)) for a, b in cases]
    df = spark.createDataFrame(rows, "liquid decimal(38,0), exposure decimal(38,0)")
    liquid, exposure = F.col("liquid"), F.col("exposure")
    found = df.select(
        "liquid", "exposure", utilisation_bps(liquid, exposure).alias("bps"),
        tier_of(liquid, exposure, F.lit(MID), F.lit(HIGH), F.lit(CRITICAL)).alias("tier"),
    ).collect()
    assert len(found) == len(cases)
    for r in found:
        assert (r.bps, r.tier) == expected(int(r.liquid), int(r.exposure)), r


def test_a_sum_beyond_38_digits_is_unknown_and_stops_nothing(spark):
    rows = [("a", Decimal(10**38 - 1)), ("a", Decimal(1)), ("b", Decimal(3)), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "vault string, amount decimal(38,0)")
    sums = {r.vault: r.total for r in df.groupBy("vault").agg(sum0(F.col("amount")).alias("total")).collect()}
    assert sums == {"a": None, "b": 3, "c": 0}
