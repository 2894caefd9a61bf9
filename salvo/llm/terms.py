"""Split texts into lower-case terms at speed.

Terms are the longest runs of letters, of all characters beyond ASCII and, where asked for, digits.
Only A-Z are lower-cased.  In UTF-8 all of this can be done byte by byte.
"""

from __future__ import annotations

import string

_LETTERS, _DIGITS = string.ascii_letters.encode(), string.digits.encode()


def splitting_table(*, digits: bool) -> bytes:
    """A table for ``terms_of``: what is no part of a term becomes a space."""
    kept = _LETTERS + (_DIGITS if digits else b"")
    return bytes(b if b >= 0x80 else ord(chr(b).lower()) if b in kept else 0x20 for b in range(256))


def terms_of(text: bytes, table: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in their order."""
    return text.translate(table).split()
