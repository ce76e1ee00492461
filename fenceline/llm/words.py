"""Words of UTF-8 texts, read in pieces so that a very long text needs little memory."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

SPACE = re.compile(rb"[\t-\r ]")
_LOWER = {ord(c): ord(c.lower()) for c in string.ascii_uppercase}
# A-Z become a-z; no other byte changes.
LOWER = bytes(_LOWER.get(b, b) for b in range(256))
# The same, and every ASCII character that is no letter becomes a blank.
LETTERS = bytes(LOWER[b] if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words between ASCII white space, in lists that cover about ``size`` bytes each."""
    at = 0
    while at < len(text):
        cut = SPACE.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end].split()
        at = end
