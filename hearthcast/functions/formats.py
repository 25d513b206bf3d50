"""Format prices, percentages and times for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    concat_ws,
    convert_timezone,
    floor,
    format_number,
    get,
    greatest,
    least,
    lit,
    log2,
    lpad,
    ltrim,
    make_dt_interval,
    minute,
    replace,
    second,
    sequence,
    transform,
    unix_millis,
    when,
)

from hearthcast.functions.numbers import round_half_up
from hearthcast.functions.times import SECOND_MS, time_bucket
from hearthcast.profiles import THOUSANDS_PER_UNIT

UNSET_TIME_TEXT = "N/A"

# At or above this magnitude, a double's shortest round-trip representation may not be exact to two decimals.
_LARGE_DOUBLE_THRESHOLD = 1e12
_LONG_LIMIT = 2.0**63

# The largest double has 309 digits, which fit in 35 nine-digit limbs.
_LIMB, _LIMBS, _STEP_BITS = 10**9, 35, 28


def format_integer(value: Column, grouped: bool = True) -> Column:
    """Round half up and format as ``1,235``, or ``1235`` if ``grouped`` is false."""
    text = format_number(round_half_up(value), 0)
    return text if grouped else _strip_thousands_separators(text)


def whole_dollars(dollars: Column) -> Column:
    """Format a dollar amount as ``$412,301``."""
    return concat(lit("$"), format_integer(dollars))


def dollars_and_cents(dollars: Column) -> Column:
    """Format a dollar amount as ``$187,240.50``."""
    return concat(lit("$"), format_number(dollars, 2))


def thousands_of_dollars(price: Column) -> Column:
    """Format a price given in units of $100,000 as ``$317.10K``."""
    return concat(lit("$"), two_decimals(price * THOUSANDS_PER_UNIT), lit("K"))


def percentage(value: Column) -> Column:
    """Format a percentage as ``-4.08%``."""
    return concat(two_decimals(value), lit("%"))


def two_decimals(value: Column) -> Column:
    """Format as ``-1234.50``, rounding the exact binary value half to even and preserving the sign of ``-0.00``."""
    magnitude = F.abs(value)
    fraction = format_number(magnitude % 1, 2)
    rounded = magnitude.cast("long") + fraction.startswith("1").cast("long")
    integer_part = when(magnitude < _LONG_LIMIT, rounded.cast("string")).otherwise(
        _format_large_double(magnitude)
    )
    exact_text = concat(
        when(value < 0, "-").otherwise(""), integer_part, fraction.substr(2, 3)
    )
    is_large = (magnitude >= _LARGE_DOUBLE_THRESHOLD) & (magnitude < float("inf"))
    return when(is_large, exact_text).otherwise(
        _strip_thousands_separators(format_number(value, 2))
    )


def _format_large_double(size: Column) -> Column:
    """Return the exact digits of a double too large for a long, computing mantissa * 2^exponent in base 10^9."""

    def get_carry(number: Column) -> Column:
        return call_function("div", number, lit(_LIMB))

    def multiply_limbs(limbs: Column, step: Column) -> Column:
        factor = F.pow(
            2.0, greatest(least(exponent - step * _STEP_BITS, lit(_STEP_BITS)), lit(0))
        ).cast("long")
        return transform(
            limbs,
            lambda limb, i: limb * factor % _LIMB
            + get_carry(coalesce(get(limbs, i + 1), lit(0)) * factor),
        )

    exponent = floor(log2(size)) - 56
    mantissa = (size / F.pow(2.0, exponent)).cast("long")
    initial = concat(
        array_repeat(lit(0).cast("long"), _LIMBS - 2),
        array(get_carry(mantissa), mantissa % _LIMB),
    )
    # Carries propagate one limb per step, so run twice as many steps to resolve them all.
    limbs = aggregate(sequence(lit(0), lit(2 * _LIMBS)), initial, multiply_limbs)
    return ltrim(
        array_join(
            transform(limbs, lambda limb: lpad(limb.cast("string"), 9, "0")), ""
        ),
        lit("0"),
    )


def format_time_of_day(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Format as ``9:05:07 PM`` in ``time_zone``, or ``N/A`` if the timestamp is unset (null or epoch zero)."""
    since_epoch = make_dt_interval(secs=lit(1)) * time_bucket(timestamp, SECOND_MS)
    utc_time = lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    local_time = convert_timezone(lit("UTC"), lit(time_zone), utc_time)
    hour = F.hour(local_time)
    text = concat_ws(
        ":",
        ((hour + 11) % 12 + 1).cast("string"),
        lpad(minute(local_time).cast("string"), 2, "0"),
        lpad(second(local_time).cast("string"), 2, "0"),
    )
    am_pm = when(hour < 12, " AM").otherwise(" PM")
    return when(unix_millis(timestamp) != 0, concat(text, am_pm)).otherwise(
        UNSET_TIME_TEXT
    )


def _strip_thousands_separators(text: Column) -> Column:
    return replace(text, lit(","), lit(""))
