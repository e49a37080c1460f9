"""Text normalization with Unicode-aware case and whitespace handling."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The combining diacritical marks and the two kana voicing marks.
_ACCENT_PATTERN = "[\u0300-\u036f\u3099\u309a]"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def search_text(text: Column | str) -> Column:
    """Lowercase and trim text to normalize it for author matching."""
    return strip(F.lower(text))


def squeeze(text: Column | str) -> Column:
    """Lowercase, trim, and collapse each run of whitespace into a single space."""
    return F.regexp_replace(search_text(text), f"[{WHITESPACE}]+", " ")


def remove(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def author_names(authors: Column | str) -> Column:
    """Split a comma-separated author string into distinct, non-empty names, lowercased and trimmed."""
    names = F.transform(F.split(F.lower(authors), ","), strip)
    return F.array_distinct(F.array_remove(names, ""))


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each accented Latin, Greek, Cyrillic or kana letter to its base letter using the Unicode database."""
    bases = {}
    for letter in map(chr, range(0xC0, 0x3100)):
        nfd_match = re.fullmatch(
            rf"(\w){_ACCENT_PATTERN}+", unicodedata.normalize("NFD", letter)
        )
        # Letters with a stroke or hook do not decompose, so take the base letter from the Unicode name.
        name_match = re.match(
            r"LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(letter, "")
        )
        if match := nfd_match or name_match:
            bases[letter] = match[1].lower()
    return {letter: bases.get(base, base) for letter, base in bases.items()}


def fold_accents(text: Column | str) -> Column:
    """Remove accents from lowercase text, handling both precomposed and decomposed characters."""
    bases = _build_base_letter_map()
    return F.translate(
        F.regexp_replace(text, _ACCENT_PATTERN, ""),
        "".join(bases),
        "".join(bases.values()),
    )
