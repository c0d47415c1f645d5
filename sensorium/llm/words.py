"""Fast splitting of texts into words."""

from __future__ import annotations

#: ASCII signs other than letters and digits separate words.
SEPARATORS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, as UTF-8."""
    return (text or "").lower().encode().translate(SEPARATORS).split()
