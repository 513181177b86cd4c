"""Words of a text as the corpus operators see them: runs of anything but ASCII white space."""

from __future__ import annotations


def words(text: str | None) -> list[bytes]:
    """UTF-8 words split at space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.encode("utf-8", "replace").split() if text else []


def lowered_words(text: str | None) -> list[bytes]:
    """The same with A-Z in lower case; other letters stay."""
    return text.encode("utf-8", "replace").lower().split() if text else []
