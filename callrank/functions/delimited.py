"""SQL expressions for parsing and formatting single lines of delimited text.

Spark's CSV reader requires one separator and schema for all files, and tolerates malformed quoting.
Uploads vary by file and must be rejected for malformed quoting, so lines are parsed here instead.
"""

from callrank.functions.sql import case_when, literal

SEPARATORS = (";", ",")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# All quantifiers are possessive to keep matching linear and avoid stack overflows on long cells.
_INSIDE_QUOTES = '[^"]*+(?:""[^"]*+)*+'
_INTEGER = r"\A-?[0-9]++\z"
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_NON_ZERO_FRACTION = r"\.0*+[1-9]"
_DOUBLE_PRECISION_DIGITS = 15


def detect_separator(header: str) -> str:
    """Return a semicolon if the header has more semicolons than commas, otherwise a comma."""
    return (
        f"if(length(replace({header}, ';')) < length(replace({header}, ',')), ';', ',')"
    )


def has_byte_order_mark(header: str) -> str:
    """Check whether the header line starts with a byte order mark (BOM)."""
    return f"startswith({header}, {literal(BYTE_ORDER_MARK)})"


def _split_on_separator(line: str, separator: str) -> str:
    unquoted_pattern = f'[^"{separator}]*+'
    line_pattern = rf'\A(?:(?:"{_INSIDE_QUOTES}"|{unquoted_pattern}){separator})++\z'
    cell_pattern = rf'\G("?+)((?<="){_INSIDE_QUOTES}|{unquoted_pattern})\1{separator}'
    terminated_line = f"concat({line}, {literal(separator)})"
    return case_when(
        {
            f"NOT contains({line}, '\"')": f"split({line}, {literal(separator)})",
            f"{terminated_line} RLIKE {literal(line_pattern)}": (
                f"regexp_extract_all({terminated_line}, {literal(cell_pattern)}, 2)"
            ),
        }
    )


def split_cells(line: str, separator: str) -> str:
    """Split a line into cells without enclosing quotes, or return null if quoting is malformed.

    Embedded quotes stay escaped, so `unescape` only needs to run on the cells that are used.
    """
    return case_when(
        {
            f"{separator} = {literal(s)}": _split_on_separator(line, s)
            for s in SEPARATORS
        }
    )


def unescape(cell: str) -> str:
    """Unescape doubled quotes in a cell from `split_cells`."""
    return f"""replace({cell}, '""', '"')"""


def split_header(header: str, separator: str) -> str:
    """Strip any BOM and split the header, or return an empty array if quoting is malformed."""
    without_bom = f"if({has_byte_order_mark(header)}, substring({header}, 2), {header})"
    return f"coalesce({split_cells(without_bom, separator)}, array())"


def drop_cells(cells: str, indices: str) -> str:
    """Drop the cells at an array of zero-based indices, which usually has at most one element."""
    before = f"slice({cells}, 1, {indices}[0])"
    after = f"slice({cells}, {indices}[0] + 2, size({cells}))"
    return case_when(
        {
            f"size({indices}) = 0": cells,
            f"size({indices}) = 1": f"concat({before}, {after})",
        },
        otherwise=f"filter({cells}, (cell, i) -> NOT array_contains({indices}, i))",
    )


def to_csv_line(cells: str) -> str:
    """Format cells from `split_cells` as a comma-separated line, quoting only where needed."""

    def needs_quotes(text: str) -> str:
        return f"""(contains({text}, ',') OR contains({text}, '"'))"""

    quoted = f"""if({needs_quotes("cell")}, concat('"', cell, '"'), cell)"""
    # SQL lambdas are interpreted, so skip `transform` in the common case of no cell needing quotes.
    any_quoted = needs_quotes(f"concat_ws('', {cells})")
    return f"concat_ws(',', if({any_quoted}, transform({cells}, cell -> {quoted}), {cells}))"


def is_integer(text: str) -> str:
    """Check whether `text` is an optional minus sign followed by ASCII digits."""
    return f"({text} RLIKE {literal(_INTEGER)})"


def to_int(text: str) -> str:
    """Parse `text` as a 32-bit integer, or return null if it is invalid or out of range."""
    return f"if({is_integer(text)}, try_cast({text} AS INT), NULL)"


def is_number(text: str) -> str:
    """Check whether `text` is an integer, optionally followed by a decimal point and digits."""
    return f"({text} RLIKE {literal(_NUMBER)})"


def number_between(text: str, low: int, high: int) -> str:
    """Check whether a numeric string of any precision is within inclusive integer bounds.

    Casting to double could round a long number to a bound, so its non-zero fraction becomes .5.
    """
    fraction = f"if({text} RLIKE {literal(_NON_ZERO_FRACTION)}, '.5', '')"
    shortened = f"concat(substring_index({text}, '.', 1), {fraction})"
    comparable = (
        f"if(octet_length({text}) <= {_DOUBLE_PRECISION_DIGITS}, {text}, {shortened})"
    )
    return f"(try_cast({comparable} AS DOUBLE) BETWEEN {low} AND {high})"
