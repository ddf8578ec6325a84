"""Search text for genre matching: title plus tags, folded to lower-case ASCII words."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning: lower-case ASCII letters, digits and the hyphen.
_KEPT = frozenset("abcdefghijklmnopqrstuvwxyz0123456789-")


def _fold_entry(ch: str) -> str | None:
    """What one non-ASCII character becomes before the ASCII filter, or None if it is deleted."""
    if ch.isspace():
        return " "
    base = "".join(c for c in unicodedata.normalize("NFD", ch.lower()) if unicodedata.category(c) != "Mn")
    kept = "".join(c for c in base if c in _KEPT)
    if not kept:
        return None
    if len(kept) != 1:
        raise ValueError(f"U+{ord(ch):04X} folds to {kept!r}; translate needs one character")
    return kept


@functools.cache
def _fold_table(last: int = 0xFFFF) -> tuple[str, str]:
    """(from, to) strings for ``translate``, derived from the Unicode database.

    Every non-ASCII white-space character maps to a space. Every other
    non-ASCII character whose lower-cased canonical decomposition, with
    combining marks removed, leaves a kept character maps to that character
    (for example 'ó' to 'o', 'İ' to 'i', the Kelvin sign to 'k'). Characters
    not listed are deleted later by the ASCII filter, so 'ß', 'ø' and
    full-width letters vanish instead of folding (decomposition is canonical,
    not compatibility). Characters above U+FFFF never fold to a kept
    character or count as white space, so the Basic Multilingual Plane is
    enough (a test checks the full range).
    """
    src, dst = [], []
    for cp in range(0x80, last + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        folded = _fold_entry(chr(cp))
        if folded is not None:
            src.append(chr(cp))
            dst.append(folded)
    return "".join(src), "".join(dst)


def build_search_text(title: Column | str, tags: Column | str, split_tags: bool = False) -> Column:
    """Title, one space, then the joined tags; a null part counts as empty.

    With ``split_tags`` every comma of the tag text becomes a space first, so
    neighbouring tags stay separate words instead of fusing after cleaning.
    """
    t = F.col(title) if isinstance(title, str) else title
    g = F.col(tags) if isinstance(tags, str) else tags
    g = F.coalesce(g, F.lit(""))
    if split_tags:
        g = F.translate(g, ",", " ")
    return F.concat(F.coalesce(t, F.lit("")), F.lit(" "), g)


def normalize_text(text: Column | str) -> Column:
    """Lower-case ASCII words: accents folded, everything but a-z, 0-9, '-' deleted.

    Null gives ''. Unicode white space (including U+001C-U+001F and U+0085)
    separates words; runs collapse to one space and the ends are trimmed.
    Built from native expressions only, so it stays inside generated code.
    """
    t = F.col(text) if isinstance(text, str) else text
    src, dst = _fold_table()
    folded = F.translate(F.coalesce(t, F.lit("")), src, dst)
    spaced = F.regexp_replace(folded, r"[\t\n\x0b\f\r\x1c-\x1f]", " ")
    ascii_only = F.regexp_replace(F.lower(spaced), r"[^a-z0-9 \-]", "")
    return F.trim(F.regexp_replace(ascii_only, r" {2,}", " "))
