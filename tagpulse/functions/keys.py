"""Tag-set keys, request tokens, search terms and graph tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEP = ";"
"""Separator between the tags of a tag key."""

WHITE_SPACE = r"[\p{IsWhite_Space}]"
"""Java regex class for Unicode white space (space, tab, NBSP, ideographic space, ...)."""

TERM_PATTERN = r"[a-z0-9_]+(?:[.:][a-z0-9_]+)*"
"""A search term: word characters, optionally joined by single '.' or ':'."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_from_parts(parts: Column | str) -> Column:
    """Drop empty strings, sort by code point and join with ';'.

    An empty array gives ''. NULL stays NULL. Case, inner spaces and repeats are kept.
    """
    return F.array_join(F.array_sort(F.array_remove(_col(parts), "")), KEY_SEP)


def tag_key(tags: Column | str) -> Column:
    """The tag-set key of a question's tag array: order never matters."""
    return key_from_parts(tags)


def trim_ws(text: Column | str) -> Column:
    """Remove Unicode white space (carriage returns included) at both ends."""
    return F.regexp_replace(_col(text), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def request_tokens(text: Column | str) -> Column:
    """Typed search text split on runs of white space, empty pieces dropped."""
    return F.array_remove(F.split(_col(text), rf"{WHITE_SPACE}+"), "")


def graph_term(key: Column | str) -> Column:
    """Encode a tag key as one graph token: ';' to ':' and '-' to '_'."""
    return F.translate(_col(key), ";-", ":_")


def decode_graph_term(term: Column | str) -> Column:
    """Reverse of ``graph_term``; wrong for tags that really hold '_' or ':'."""
    return F.translate(_col(term), ":_", ";-")


def seed_key(text: Column | str) -> Column:
    """Turn a typed or encoded seed into a tag key.

    Encoded seeds (holding ':' and no ';') are decoded first; then the pieces
    are re-sorted so any typed order, or a leading ';', gives the same key.
    """
    c = _col(text)
    decoded = F.when(c.contains(":") & ~c.contains(";"), decode_graph_term(c)).otherwise(c)
    return key_from_parts(F.split(decoded, KEY_SEP))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only; other letters are left as they are."""
    return F.translate(_col(text), _UPPER, _LOWER)


def plain_form(text: Column | str) -> Column:
    """Full-width forms of ASCII characters turned into those, and ASCII letters lower-cased."""
    plain = "".join(map(chr, range(0x21, 0x7F)))
    return ascii_lower(F.translate(_col(text), "".join(chr(ord(c) + 0xFEE0) for c in plain), plain))


def terms(text: Column | str) -> Column:
    """Search terms of a text, in order, repeats kept (an array<string>)."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(TERM_PATTERN), 0)


def folded_key(key: Column | str) -> Column:
    """Loose-match form of a key: every character that is not a letter or digit removed."""
    return F.regexp_replace(_col(key), r"[^\p{L}\p{Nd}]", "")
