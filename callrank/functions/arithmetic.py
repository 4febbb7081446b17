"""SQL expressions for safe division, exact rounding and comparison, and deterministic sampling."""

from collections.abc import Sequence

from callrank.functions.sql import literal


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return safe_divide(f"100D * ({part})", total)


def lift(conversions: str, count: str, total_conversions: str, total_count: str) -> str:
    """Return a segment's conversion rate divided by the overall conversion rate."""
    return safe_divide(
        safe_divide(conversions, count), safe_divide(total_conversions, total_count)
    )


def divide_up(numerator: str, denominator: str | int) -> str:
    """Divide non-negative integers, rounding up (ceiling division)."""
    return f"((({numerator}) + ({denominator}) - 1) div ({denominator}))"


def divide_half_up(numerator: str, denominator: str | int) -> str:
    """Divide non-negative integers, rounding half up."""
    return f"((2 * ({numerator}) + ({denominator})) div (2 * ({denominator})))"


def divide_half_even(numerator: str, denominator: str | int) -> str:
    """Divide non-negative integers, rounding half to even (banker's rounding)."""
    is_tie_above_even = f"(2 * ({numerator})) % (4 * ({denominator})) = ({denominator})"
    return f"({divide_half_up(numerator, denominator)} - int({is_tie_above_even}))"


def leading_bits(fraction: str) -> str:
    """Round a double in [0, 1] to a multiple of 2^-30.

    These multiples can be added and scaled by small integers exactly, and the residual is small
    enough that its own rounding error is negligible.
    """
    scale = literal(2.0**30)
    return f"(rint(({fraction}) * {scale}) / {scale})"


def sign_of_sum(terms: Sequence[tuple[str, str]]) -> str:
    """Return the sign of a sum of (small integer, double in [0, 1]) products, correct at ties."""
    high_sum = " + ".join(f"({factor}) * {leading_bits(x)}" for factor, x in terms)
    low_sum = " + ".join(
        f"({factor}) * (({x}) - {leading_bits(x)})" for factor, x in terms
    )
    return f"signum(({high_sum}) + ({low_sum}))"


def random_key(row_id: str, seed: int, salt: str) -> str:
    """Hash the row ID, seed and salt to a uniformly distributed non-negative bigint.

    Unlike `rand()`, the result is stable across repartitioning and task retries.
    """
    return f"shiftrightunsigned(xxhash64({literal(salt)}, {int(seed)}L, {row_id}), 1)"


def random_fraction(row_id: str, seed: int, salt: str) -> str:
    """Return a deterministic, uniformly distributed double in [0, 1)."""
    return f"(shiftright({random_key(row_id, seed, salt)}, 10) / {literal(2.0**53)})"
