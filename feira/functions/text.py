"""Folding review text to lower-case ASCII words, on the JVM.

The fold is: lower-case, Unicode NFKD decomposition, delete every non-ASCII
character, turn anything other than a-z and 0-9 into a space, collapse spaces
and trim. Spark has no NFKD function, so the decomposition is compiled once on
the driver, from Python's unicodedata tables, into two column expressions:

* a `translate` table for every character whose decomposition leaves exactly
  one ASCII character (accented letters, full-width forms, ...), and
* a per-character map, applied only to texts containing one of the few
  characters whose decomposition leaves several ASCII characters (fractions,
  ligatures, roman numerals, ...).

Everything else non-ASCII is deleted.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.parse import col_of

_MAX_CODE_POINT = 0x30000
# Any character that is not white space in Python's sense (str.isspace), as a Java regex.
_NOT_SPACE = r"[^\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _residue(ch: str) -> str:
    """ASCII residue of one character after NFKD, with non-alphanumerics as spaces."""
    s = unicodedata.normalize("NFKD", ch)
    out = "".join(c if ("a" <= c <= "z" or "0" <= c <= "9") else " " for c in s if ord(c) < 128)
    return re.sub(" +", " ", out)


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """(from_chars, to_chars, multi) for the NFKD fold of non-ASCII characters."""
    src, dst, multi = [], [], {}
    for cp in range(0x80, _MAX_CODE_POINT):
        if 0xD800 <= cp < 0xE000:
            continue
        ch = chr(cp)
        res = _residue(ch)
        if res == "":
            continue
        if len(res) == 1:
            src.append(ch)
            dst.append(res)
        else:
            multi[ch] = res
    return "".join(src), "".join(dst), multi


# Private-use character used to flag texts that need the per-character map.
_FLAG = "\ue000"


def normalize_text(c: Column | str) -> Column:
    """Fold text to lower-case ASCII words separated by single spaces; NULL gives ''."""
    src, dst, multi = fold_tables()
    s = F.lower(F.coalesce(col_of(c), F.lit("")))
    keys = sorted(multi)
    # Rare path: characters that decompose to several ASCII characters, looked up one by one.
    mapping = F.map_from_arrays(F.lit(keys), F.lit([multi[k] for k in keys]))
    per_char = F.array_join(
        F.transform(F.split(s, ""), lambda ch: F.coalesce(F.try_element_at(mapping, ch), ch)), ""
    )
    needs_map = F.instr(F.translate(s, "".join(keys), _FLAG * len(keys)), _FLAG) > 0
    s = F.when(needs_map, per_char).otherwise(s)
    s = F.translate(s, src, dst)
    s = F.regexp_replace(s, r"[^\x00-\x7F]", "")
    s = F.regexp_replace(s, r"[^a-z0-9]+", " ")
    return F.trim(s)


def has_text(c: Column | str) -> Column:
    """True when the raw text is not NULL and holds a character other than white space."""
    c = col_of(c)
    return F.coalesce(c.rlike(_NOT_SPACE), F.lit(False))
