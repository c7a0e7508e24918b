"""Input validation shared by the operators and jobs."""

from numbers import Integral


class NoPointsError(ValueError):
    """Raised when the input contains no valid points."""


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError`` unless every named value is an integer of at least ``minimum``."""
    for name, value in values.items():
        if (
            isinstance(value, bool)
            or not isinstance(value, Integral)
            or value < minimum
        ):
            raise ValueError(
                f"{name} must be an integer of at least {minimum}, got {value!r}"
            )
