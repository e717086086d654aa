"""Parse each line of text as a single RFC 4180 record.

Spark's CSV reader applies one column order to all files in a read and silently repairs malformed quoting.
Column order varies between input files and every malformed line must be accounted for, so these expressions
validate and split the lines instead.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens treated as null, whether quoted or unquoted.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# Identifiers and codes that remain strings even when they look numeric.
TEXT_COLUMNS = ("msno", "gender", "city", "registered_via", "payment_method_id")

# Possessive quantifiers keep matching time linear and stack depth constant on very long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_NUMBER_OR_NULL = rf"(?: *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+|{'|'.join(NULL_TOKENS)})"
_NUMERIC_FIELD = rf'(?:{_NUMBER_OR_NULL}|"{_NUMBER_OR_NULL}")'
_FIELD_CONTENT = rf'\G"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+,'


def has_malformed_quotes(line: Column) -> Column:
    """Check for quotes that are unclosed, or that neither enclose a field nor are doubled inside a quoted field."""
    return line.contains('"') & ~line.rlike(rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z")


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields and strip the enclosing quotes. Inner quotes remain escaped."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unescape(field: Column) -> Column:
    """Unescape doubled quotes."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def replace_null_tokens(field: Column) -> Column:
    """Replace values listed in ``NULL_TOKENS`` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def is_invalid_number(field: Column) -> Column:
    """Check if a field is neither a null token nor in decimal or scientific notation. Numbers may be space-padded."""
    return ~field.rlike(rf"\A{_NUMBER_OR_NULL}\z")


def parse_header(line: Column) -> Column:
    """Parse a header into lowercase, trimmed column names, removing any byte-order mark."""
    text = F.replace(line, F.lit("\N{BYTE ORDER MARK}"), F.lit(""))
    fields = F.when(has_malformed_quotes(text), F.split(text, ",")).otherwise(
        split_fields(text)
    )
    return F.transform(
        fields, lambda field: F.lower(F.btrim(unescape(field), F.lit(" \t")))
    )


def numeric_column_names(names: Column, text_columns: Collection[str]) -> Column:
    """Return the header names, with null for fields that skip numeric validation: text columns and repeated names."""

    def name_if_numeric(name: Column, index: Column) -> Column:
        return F.when(
            ~name.isin(list(text_columns))
            & (F.array_position(names, name) == index + 1),
            name,
        )

    return F.transform(names, name_if_numeric)


def build_valid_line_pattern(names: Column) -> Column:
    """Build a regex that matches exactly the valid lines for a header, given its :func:`numeric_column_names`.

    Matching once per line is much cheaper than once per field. The fast path (no quotes, signs or null keywords)
    is tried first because it matches twice as fast. The full pattern allows missing trailing fields.
    """

    def join_fields(text: str, number: str, separator: str) -> Column:
        return F.array_join(
            F.transform(
                names, lambda name: F.when(name.isNull(), text).otherwise(number)
            ),
            separator,
        )

    fast = join_fields(r'[^",]*', r"\d*(?:\.\d+)?", ",")
    full = join_fields(_ANY_FIELD, _NUMERIC_FIELD, r"(?:,|\z)")
    return F.format_string(r"\A(?:%s|%s)\z", fast, full)


def matches_pattern(line: Column, pattern: Column) -> Column:
    """Match a line against a regex column. Unlike ``rlike``, this recompiles the pattern only when it changes."""
    return F.regexp_instr(line, pattern) == 1
