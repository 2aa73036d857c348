"""Scalar column expressions shared by the views and reports."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the numeric companion of an unsigned value: 38 decimal digits.
NUM_TYPE = "decimal(38,0)"
# uint64 values (deadlines) fit 20 digits.
UINT64_TYPE = "decimal(20,0)"
# Multiplier packing (block_number, log_index) into one sortable long.
SEQ_FACTOR = 1_000_000
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


def num(c: Column | str) -> Column:
    """Exact decimal text to decimal(38,0); NULL when it needs more than 38 digits."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(NUM_TYPE)


def seq(block: Column | str = "block_number", log_index: Column | str = "log_index") -> Column:
    """Chain position packed into one long; order-preserving while log_index < 10^6."""
    block = F.col(block) if isinstance(block, str) else block
    log_index = F.col(log_index) if isinstance(log_index, str) else log_index
    return block * F.lit(SEQ_FACTOR) + log_index


def text_flag(c: Column | str) -> Column:
    """Text boolean ('true'/'false') to a real one; absent means false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c == F.lit("true"), F.lit(False))


def event_id(tx_hash: Column | str = "tx_hash", log_index: Column | str = "log_index") -> Column:
    """`tx_hash-log_index`, the id of a fill or settlement row."""
    tx_hash = F.col(tx_hash) if isinstance(tx_hash, str) else tx_hash
    log_index = F.col(log_index) if isinstance(log_index, str) else log_index
    return F.concat(tx_hash, F.lit("-"), log_index.cast("string"))


def entity_id(block: Column | str = "block_number", log_index: Column | str = "log_index") -> Column:
    """Position id: block padded to 12 digits, a hyphen, log index padded to 6."""
    block = F.col(block) if isinstance(block, str) else block
    log_index = F.col(log_index) if isinstance(log_index, str) else log_index
    return F.format_string("%012d-%06d", block, log_index)


def negated(c: Column) -> Column:
    """-c to the last digit: Spark's unary minus rounds decimals to 34 digits."""
    return F.lit(0) - c


def sum0(c: Column) -> Column:
    """Exact sum that skips NULLs and is 0 over no values; NULL when it needs more than 38 digits."""
    return F.when(F.count(c) == 0, F.lit(0).cast(NUM_TYPE)).otherwise(F.try_sum(c)).cast(NUM_TYPE)


def plus(*amounts: Column) -> Column:
    """Their sum, NULL if one is unknown or the sum needs more than 38 digits."""
    return reduce(F.try_add, amounts).cast(NUM_TYPE)


def minus(amount: Column, *less: Column) -> Column:
    """`amount` without the others, NULL if one is unknown or the result needs more than 38 digits."""
    return reduce(F.try_subtract, less, amount).cast(NUM_TYPE)


def share_of(amount: Column, bps: Column) -> Column:
    """`bps` basis points of `amount`, rounded down; NULL when it needs more than 38 digits."""
    parts = amount * F.lit(Decimal("0.0001"))
    whole = F.when(amount < 0, F.ceil(parts)).otherwise(F.floor(parts))
    rest = (amount - whole * 10_000).cast("bigint")
    return plus(F.try_multiply(whole, bps), F.floor(rest * bps / 10_000))


# Capital up to this leaves room in 38 digits for the products of the ladder; more is
# compared in two parts of 19 digits.
ROOMY, PART = Decimal(10**33), Decimal(10**19)
# Stands for every utilisation that does not fit.
HUGE = Decimal(10**37)


def _parts(n: Column) -> tuple[Column, Column]:
    """n as high * 10^19 + low, both of n's sign."""
    digits, sign = F.lpad(F.ltrim(n.cast("string"), F.lit("-")), 38, "0"), F.when(n < 0, -1).otherwise(1)
    return tuple(F.substring(digits, at, 19).cast(UINT64_TYPE) * sign for at in (1, 20))


def _sign(high: Column, low: Column) -> Column:
    """Sign of high * 10^19 + low, where low may exceed 19 digits."""
    carry = F.call_function("div", low, F.lit(PART))
    return F.signum(F.when(high + carry != 0, high + carry).otherwise(low - carry * F.lit(PART)))


def _wide(liquid: Column, exposure: Column, f: Callable) -> Column:
    """`f` of the parts of exposure and capital (liquid + exposure), each computed once."""
    (lh, ll), (eh, el) = _parts(liquid), _parts(exposure)
    parts = F.struct(eh.alias("eh"), el.alias("el"), (lh + eh).alias("ch"), (ll + el).alias("cl"))
    return F.transform(F.array(parts), lambda p: f((p["eh"], p["el"]), (p["ch"], p["cl"])))[0]


def _roomy_capital(liquid: Column, exposure: Column) -> Column:
    """liquid + exposure where it is positive and leaves room, else NULL."""
    capital = F.try_add(liquid, exposure)
    return F.when(capital.between(1, ROOMY), capital)


def _is_wide(liquid: Column, exposure: Column) -> Column:
    """Whether capital is positive without room; a sum past 38 digits has the sign of its parts."""
    return F.coalesce(F.try_add(liquid, exposure) > ROOMY, liquid > 0)


def utilisation_floor(liquid: Column, exposure: Column) -> Column:
    """Exposure as whole basis points of capital, rounded down; NULL without positive capital.

    A ratio is at or above a whole threshold exactly when its floor is.
    """
    capital = _roomy_capital(liquid, exposure)
    rest = F.pmod(exposure, capital)
    left = F.pmod(rest * 10000, capital)
    # both divisions leave nothing over, so their decimal quotients are exact
    whole = F.try_multiply(F.try_divide(F.try_subtract(exposure, rest), capital).try_cast(NUM_TYPE), F.lit(10000))
    near = F.try_add(whole, ((rest * 10000 - left) / capital).cast(NUM_TYPE))
    beyond = F.when(capital.isNotNull(), F.when(exposure < 0, -HUGE).otherwise(HUGE))

    def wide(exposed: tuple, total: tuple) -> Column:
        ratio = exposure.cast("double") * 10000 / (liquid.cast("double") + exposure.cast("double"))
        guess = F.floor(ratio).cast("decimal(14,0)")  # off by one at most
        return guess - 1 + sum(
            (_sign(*(e * F.lit(10000) - q * c for e, c in zip(exposed, total))) >= 0).cast("int") for q in (guess, guess + 1)
        )

    return F.when(_is_wide(liquid, exposure), _wide(liquid, exposure, wide)).otherwise(F.coalesce(near, beyond)).cast(NUM_TYPE)


def rounded_utilisation(liquid: Column, exposure: Column, floor: Column) -> Column:
    """The utilisation whose `utilisation_floor` is `floor`, rounded half to even.

    0 when capital is not positive or unknown; NULL past a bigint.
    """
    capital = _roomy_capital(liquid, exposure)
    twice = F.pmod(F.pmod(exposure, capital) * 10000, capital) * 2

    def beyond_half(exposed: tuple, total: tuple) -> Column:
        return _sign(*(e * F.lit(20000) - (floor.cast("decimal(14,0)") * 2 + 1) * c for e, c in zip(exposed, total)))

    side = F.when(_is_wide(liquid, exposure), _wide(liquid, exposure, beyond_half)).otherwise(F.signum(twice - capital))
    up = (side > 0) | ((side == 0) & (F.pmod(floor, F.lit(2)) == 1))
    return F.when(floor.isNull(), 0).otherwise(F.try_add(floor, up.cast("int")).try_cast("bigint")).cast("bigint")


def tier_at(floor: Column, mid_t: Column, high_t: Column, crit_t: Column) -> Column:
    """The ladder rung that applies at a `utilisation_floor`: CRITICAL, HIGH, MID or BASE.

    Rungs are tested highest first with >= on the unrounded ratio, even when the
    thresholds are out of order; no positive capital means BASE.
    """
    return (
        F.when(floor >= crit_t, F.lit("CRITICAL")).when(floor >= high_t, F.lit("HIGH"))
        .when(floor >= mid_t, F.lit("MID")).otherwise(F.lit("BASE"))
    )


def utilisation_bps(liquid: Column, exposure: Column) -> Column:
    """Exposure as basis points of capital; see `rounded_utilisation`."""
    return rounded_utilisation(liquid, exposure, utilisation_floor(liquid, exposure))


def tier_of(liquid: Column, exposure: Column, mid_t: Column, high_t: Column, crit_t: Column) -> Column:
    """The ladder rung that applies to these balances; see `tier_at`."""
    return tier_at(utilisation_floor(liquid, exposure), mid_t, high_t, crit_t)


def fee_for_tier(tier: Column, base: Column, mid: Column, high: Column, crit: Column) -> Column:
    """Fee in basis points charged by a ladder rung."""
    return (
        F.when(tier == "CRITICAL", crit)
        .when(tier == "HIGH", high)
        .when(tier == "MID", mid)
        .otherwise(base)
        .cast("bigint")
    )
