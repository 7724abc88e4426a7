"""Unicode handling for Japanese names and questions."""

from __future__ import annotations

from costmill.functions.sql import literal

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# Variants of "Co., Ltd.", ignored when comparing company names. NFKC already maps ㈱ to the second.
COMPANY_FORMS = r"株式会社|\(株\)"
KANJI_DIGITS = "一二三四五六七八九"


def regexp_replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def regexp_extract(text: str, pattern: str, group: int = 0) -> str:
    """Extract a capture group from the first match, or an empty string if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def regexp_extract_all(text: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def sliding_windows(text: str, width: int) -> str:
    """Extract the substring of up to ``width`` characters at each position, in one pass over the text."""
    return regexp_extract_all(text, f"(?s)(?=(.{{1,{width}}})).", 1)


def lower_case(text: str) -> str:
    """Lowercase text independently of the system locale, unlike ``lower``.

    Spark treats ``reflect`` calls as non-deterministic, so project the result of this function,
    ``fold`` or ``normalize`` into its own column before using it as a grouping or join key.
    """
    return f"if({text} IS NULL, NULL, {_root_lower_case(text)})"


def fold(text: str) -> str:
    """Apply NFKC normalization and lowercase. Uses Spark's bundled ICU library, so no row passes through Python."""
    nfkc = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {text}, true)"
    return f"if({text} IS NULL, NULL, {_root_lower_case(nfkc)})"


def normalize(text: str) -> str:
    """Normalize a name for matching: fold width and case, drop whitespace and "Co., Ltd.", convert kanji digits."""
    return to_arabic_digits(
        regexp_replace(remove_whitespace(fold(text)), COMPANY_FORMS)
    )


def to_arabic_digits(text: str) -> str:
    return f"translate({text}, '{KANJI_DIGITS}', '123456789')"


def parse_numeral(text: str) -> str:
    """Parse an integer written in digits, or in kanji up to 100; null otherwise."""
    expanded = regexp_replace(
        regexp_replace(f"replace({text}, '百', '100')", r"\A十", "一十"), r"十\z", "十0"
    )
    return (
        f"bigint(try_cast({to_arabic_digits(regexp_replace(expanded, '十'))} AS int))"
    )


def remove_whitespace(text: str) -> str:
    return regexp_replace(text, f"{SPACE}+")


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave ideographic spaces."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z")


def initials(name: str) -> str:
    """Abbreviate a name to its initials, e.g. 'Ab Cd' to 'A.C.'; null for a blank name."""
    letters = remove_whitespace(
        regexp_replace(name, f"({NOT_SPACE}){NOT_SPACE}*", "$1.")
    )
    return f"nullif({letters}, '')"


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _root_lower_case(text: str) -> str:
    return f"reflect('org.apache.commons.lang3.StringUtils', 'toRootLowerCase', {text})"
