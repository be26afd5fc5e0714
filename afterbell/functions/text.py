"""String quoting, trimming and matching expressions."""

from itertools import product

# Every character with the Unicode White_Space property.
WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0           " "     　"


def sql_literal(value: str) -> str:
    """Quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or slashes."""
    return "`" + name.replace("`", "``") + "`"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``."""
    return f"btrim({text}, {sql_literal(WHITESPACE)})"


def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``; null if the result is empty.

    Most values start and end with a visible ASCII byte; checking that is far cheaper than trimming.
    """
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"if({is_trimmed}, {text}, nullif({strip_whitespace(text)}, ''))"


def equals_trimmed(text: str, value: str) -> str:
    """Check whether ``text`` equals ``value``, ignoring padding. ``contains`` enables pushdown."""
    literal = sql_literal(value)
    return f"(contains({text}, {literal}) AND ({text} = {literal} OR {strip_whitespace(text)} = {literal}))"


def matching_prefix(name: str, *prefixes: str) -> str:
    """Return the first of the alphabetic ``prefixes`` matching ``name`` (ignoring case), or null."""
    cases = " ".join(
        f"WHEN {has_prefix(name, prefix)} THEN {sql_literal(prefix)}"
        for prefix in prefixes
    )
    return f"CASE {cases} END"


def has_prefix(name: str, *prefixes: str) -> str:
    """Check whether ``name`` starts with any of the alphabetic ``prefixes``, ignoring case.

    Case variants of the first two letters are checked first to enable predicate pushdown.
    """
    case_variants = (
        product(*zip(prefix[:2].lower(), prefix[:2].upper())) for prefix in prefixes
    )
    predicates = (
        f"startswith({name}, '{''.join(chars)}')"
        for variants in case_variants
        for chars in variants
    )
    return (
        f"(({' OR '.join(predicates)}) AND {name} RLIKE '^(?i:{'|'.join(prefixes)})')"
    )
