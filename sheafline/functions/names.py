"""Parse and normalize author mentions so that spelling variants of a name compare equal."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheafline.functions.text import empty_to_null

# Particles that are part of the surname they precede, and suffixes that may follow a surname.
_PARTICLES = "da|de|del|della|den|der|di|dos|du|la|le|ten|ter|van|von"
_SUFFIXES = "jr|sr|ii|iii|iv"

# TeX accents such as \" or \v{...}, and the braces and backslashes left around letters.
_TEX_MARKUP = r"""\\["'`^~=.]|\\[bcdhkruv](?=[{ ]) ?|[{}\\]"""


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented or stroked Latin letter to its base letter, using its Unicode name."""
    name_pattern = re.compile(r"LATIN SMALL LETTER (?:DOTLESS )?([A-Z])(?: WITH .+)?")
    letters = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    matches = {
        letter: name_pattern.fullmatch(unicodedata.name(letter)) for letter in letters
    }
    return {letter: match[1].lower() for letter, match in matches.items() if match}


_BASE_LETTER_MAP = _build_base_letter_map()


def normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents, TeX markup and punctuation, and collapse whitespace."""
    stripped = F.regexp_replace(F.lower(text), rf"{_TEX_MARKUP}|\p{{M}}|['’]", "")
    unaccented = F.translate(
        stripped, "".join(_BASE_LETTER_MAP), "".join(_BASE_LETTER_MAP.values())
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def strip_affiliation(mention: Column) -> Column:
    """Remove the parenthesized affiliation from a mention."""
    return F.trim(F.regexp_replace(mention, r"(?s)\s*\(.*", ""))


def affiliation(mention: Column) -> Column:
    """Return the normalized affiliation from a mention's parentheses, or null if there is none."""
    return empty_to_null(normalize_text(F.regexp_extract(mention, r"(?s)\((.*)", 1)))


def folded_name(mention: Column) -> Column:
    """Return a mention's normalized name without its suffix. Hyphenated surnames become one word."""
    dehyphenated = F.regexp_replace(strip_affiliation(mention), r"(?<!\.)-", "")
    return F.regexp_replace(
        normalize_text(dehyphenated), rf"(?:\A| )(?:{_SUFFIXES})\z", ""
    )


def surname(name: Column) -> Column:
    """Return the last word of a normalized name, including any preceding particles."""
    return F.regexp_extract(name, rf"(?<![^ ])(?:(?<= )(?:{_PARTICLES}) )*+[^ ]*+\z", 0)


def given_names(name: Column) -> Column:
    """Return the given names without middle initials, or null if the first one is an initial."""
    before_surname = F.trim(F.left(name, F.length(name) - F.length(surname(name))))
    return F.when(
        before_surname.rlike(r"\A[^ ]{2}"),
        F.regexp_replace(before_surname, r" [^ ](?= |\z)", ""),
    )


def short_name(name: Column) -> Column:
    """Return the first initial and surname of a normalized name, a key shared by its variants."""
    return F.concat_ws(" ", F.left(name, F.lit(1)), surname(name))
