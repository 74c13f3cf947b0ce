"""Column expressions for tokens, keywords, file names and report lines.

Every helper returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space plus these eighteen punctuation marks.
DELIMITERS = ' .:;-_,+#&<>[]()/\\"'

# A token is a maximal run of characters that are neither a delimiter nor a
# line break (a stored line may still hold a bare CR, and a table cell may
# hold several lines).
TOKEN_PATTERN = r'[^ .:;\-_,+#&<>\[\]()/\\"\r\n]+'

# The keywords used when a job is given none.
DEFAULT_KEYWORDS = ("education", "politics", "sports", "agriculture")

# How many entities a ranking keeps per keyword by default.
DEFAULT_TOP_K = 3

BYTE_ORDER_MARK = "﻿"

# A run of separators; splitting on it leaves the tokens between the runs.
SEPARATOR_RUN = r'[ .:;\-_,+#&<>\[\]()/\\"\r\n]+'


def separator_class(separators: str | None = None) -> str:
    """Regex character class of one separator; CR and LF always separate.

    ``None`` means the default set, :data:`DELIMITERS`.
    """
    if separators is None:
        return SEPARATOR_RUN[:-1]
    chars = "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in dict.fromkeys(separators))
    return f"[{chars}\\r\\n]"


def tokens(text: Column | str, separators: str | None = None) -> Column:
    """Array of exactly the tokens of ``text``; null text gives an empty array."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = TOKEN_PATTERN if separators is None else "[^" + separator_class(separators)[1:] + "+"
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.array().cast("array<string>"),
    )


def token_pieces(text: Column | str, separators: str | None = None) -> Column:
    """The tokens of ``text`` with an empty piece where it starts or ends with a separator.

    Splitting on separator runs is cheaper than extracting matches, and the
    empty pieces can never equal a keyword; callers that count tokens drop
    them. Positions are the same for every copy of a line. Null text gives
    an empty array.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.split(text, separator_class(separators) + "+"), F.array().cast("array<string>"))


def token_count(text: Column | str, separators: str | None = None) -> Column:
    """Number of tokens in ``text`` (0 for null), from the split pieces.

    Only the first and the last piece can be empty, so those are discounted.
    """
    pieces = token_pieces(text, separators)
    leading = F.when(F.try_element_at(pieces, F.lit(1)) == "", 1).otherwise(0)
    trailing = F.when((F.size(pieces) > 1) & (F.try_element_at(pieces, F.lit(-1)) == ""), 1).otherwise(0)
    return F.size(pieces) - leading - trailing


def strip_bom(line: Column | str, offset: Column | str) -> Column:
    """Drop a byte order mark that opens a file (the line at offset 0)."""
    line = F.col(line) if isinstance(line, str) else line
    offset = F.col(offset) if isinstance(offset, str) else offset
    return F.when(
        (offset == 0) & line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)
    ).otherwise(line)


def file_name(path: Column | str) -> Column:
    """Last ``/``-separated component of a path or URI, as written."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def folder_of(path: Column | str) -> Column:
    """Everything before the last ``/`` of a path or URI (empty without one)."""
    path = F.col(path) if isinstance(path, str) else path
    return F.when(
        path.contains("/"), path.substr(F.lit(1), F.length(path) - F.length(file_name(path)) - 1)
    ).otherwise(F.lit(""))


def entity_of_path(path: Column | str) -> Column:
    """The entity a file stands for: its percent-decoded name.

    Paths encode space as ``%20`` and ``%`` as ``%25`` but keep ``+`` raw, so
    ``+`` is protected before decoding. A name that is not valid
    percent-encoding is kept as written.
    """
    name = file_name(path)
    decoded = F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
    return F.when(name.contains("%"), decoded).otherwise(name)


def is_hidden(entity: Column | str) -> Column:
    """True for names a text reader skips: those starting with ``_`` or ``.``."""
    entity = F.col(entity) if isinstance(entity, str) else entity
    return entity.startswith("_") | entity.startswith(".")


def clean_keywords(keywords: Iterable[str | None], separators: str | None = None) -> list[str]:
    """Lower-case and de-duplicate keywords, dropping those that cannot match.

    Null, empty and keywords holding a separator never equal a token.
    Python's ``str.lower`` and Spark's ``lower`` both apply Unicode default
    case mapping, so a keyword cleaned here compares equal to the tokens it
    should match.
    """
    breaking = set(DELIMITERS if separators is None else separators) | {"\r", "\n"}
    seen: dict[str, None] = {}
    for word in keywords:
        if word is None:
            continue
        word = word.lower()
        if word and not (set(word) & breaking):
            seen.setdefault(word, None)
    return list(seen)


def keyword_column(raw: Column | str, separators: str | None = None) -> Column:
    """Column form of :func:`clean_keywords`: null where a keyword can never match."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    low = F.lower(raw)
    can_match = (F.length(low) > 0) & ~low.rlike(separator_class(separators))
    return F.when(can_match, low)
