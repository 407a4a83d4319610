"""Helpers for safely embedding identifiers and literals in Spark SQL."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

_IDENTIFIER_PATTERN = re.compile(
    r"""
    '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | --[^\n]* | /\*.*?\*/  # strings and comments hold no names
    | \.(?:`(?:[^`]|``)+`|\w+)                                    # only the first part of a.b counts
    | `(?P<quoted>(?:[^`]|``)+)`
    | \b(?:date|timestamp\w*|interval)(?=\s*')                    # the type of a constant
    | \b(?P<plain>\w+)\b(?!\s*\()                                 # any word but a function's name
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
# Matches subqueries and calls that run external code or build identifiers, even inside string literals.
_UNSAFE_SQL_PATTERN = re.compile(
    r"\bselect\b[^']|(?:\(|\*/|\n|\r)\s*(?:with|from|table)\b|\b(?:\w*reflect|java_method|identifier)\b[\s`]*[(/-]",
    re.IGNORECASE,
)


def quoted(name: str) -> str:
    """Backtick-quote a column, table or alias name, which may contain spaces or dots."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case Decimal():
            return f"{value:f}BD"
        case float():
            return f"CAST('{value!r}' AS DOUBLE)"
        case datetime():
            return f"{'TIMESTAMP' if value.tzinfo else 'TIMESTAMP_NTZ'} '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Spark substitutes ${...} even inside a string, unless the brace is escaped.
            return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"{value!r} has no SQL constant")


def case_sql(rules: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ordered (condition, result) pairs."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in rules
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def extract_identifiers(expressions: Iterable[str]) -> set[str]:
    """Return all potential column and table identifiers in the expressions, lowercased."""
    names = (
        match["quoted"] or match["plain"]
        for text in expressions
        for match in _IDENTIFIER_PATTERN.finditer(text)
    )
    return {name.replace("``", "`").lower() for name in names if name}


def replace_identifiers(expression: str, replacements: Mapping[str, str]) -> str:
    """Replace identifiers in the expression with the given SQL, matching case-insensitively."""
    sql_by_name = {name.lower(): text for name, text in replacements.items()}

    def replace_match(match: re.Match) -> str:
        return sql_by_name.get(
            (match["quoted"] or match["plain"] or "").replace("``", "`").lower(),
            match[0],
        )

    return _IDENTIFIER_PATTERN.sub(replace_match, expression)


def may_read_outside_row(expression: str) -> bool:
    """Return whether an expression might access data outside the current row."""
    return bool(_UNSAFE_SQL_PATTERN.search(expression))


def split_conjuncts(condition: str) -> list[str]:
    """Split a predicate on top-level AND, leaving it intact if splitting is not clearly safe."""
    tokens = {token.lower() for token in re.findall(r"\w+", condition)}
    parts = re.split(r"\sAND\s", condition, flags=re.IGNORECASE)
    is_balanced = all(
        part.count("(") == part.count(")") and part.count("'") % 2 == 0
        for part in parts
    )
    can_split = (
        is_balanced
        and not tokens & {"or", "between", "case"}
        and not re.search(r'--|/\*|["\\]', condition)
    )
    return (
        parts
        if can_split and all(part.count("`") % 2 == 0 for part in parts)
        else [condition]
    )


def find_referenced_columns(
    columns: Iterable[str], expressions: Iterable[str]
) -> list[str]:
    """Return every column whose name appears in the expressions. May include false positives."""
    text = " ".join(expressions).replace("``", "`")
    return [
        name
        for name in columns
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", text, re.IGNORECASE)
    ]
