"""Job argument validation, run before any data is read."""

from __future__ import annotations


def require_text(**values: object) -> None:
    """Raise ``ValueError`` unless every argument is a non-empty string."""
    for name, value in values.items():
        if not isinstance(value, str) or not value:
            raise ValueError(f"{name} must be non-empty text, got {value!r}")


def require_integer(**values: object) -> None:
    """Raise ``ValueError`` unless every argument is an integer."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int):
            raise ValueError(f"{name} must be an integer, got {value!r}")


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every argument is a positive integer."""
    require_integer(**values)
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")
