"""Splitting texts into words."""

from __future__ import annotations

#: Lower-cases A-Z and blanks out all other ASCII characters but digits and letters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII."""
    return (text or "").encode().translate(WORD_BYTES).split()
