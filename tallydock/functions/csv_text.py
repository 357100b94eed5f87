"""Split a column of CSV text into lines and fields.

The format is strict: fields are comma-delimited, and each either contains no quote or comma or is fully quoted
with inner quotes doubled. Spark's built-in CSV parser repairs stray quotes, so it cannot distinguish malformed
lines from valid ones. The patterns use possessive quantifiers to keep matching linear in the field length.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_BODY_PATTERN = rf'"?+((?<="){_QUOTED_BODY_PATTERN}|[^",]*+)"?+,'
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def header_line(content: str) -> Column:
    """Return the first non-empty line with ASCII letters lowercased, or an empty string if there is none."""
    first_line = F.regexp_extract(content, _FIRST_LINE_PATTERN, 1)
    return F.coalesce(
        F.translate(first_line, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )


def text_lines(content: str) -> Column:
    """Split text into non-empty lines, stripping line endings and any leading byte-order mark."""
    body = f"IF(startswith({content}, '{_BYTE_ORDER_MARK}'), substring({content}, 2), {content})"
    return F.expr(rf"array_remove(split(replace({body}, '\r\n', '\n'), '\n'), '')")


def split_csv_line(line: str) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    return F.expr(f"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'{_VALID_LINE_PATTERN}' THEN regexp_extract_all({line} || ',', r'{_FIELD_BODY_PATTERN}', 1)
        END""")


def field_value(fields: str, position: str) -> Column:
    """Return the unescaped field at a one-based position in a ``split_csv_line`` result, or null if it is empty."""
    return F.expr(
        f"""nullif(replace(get({fields}, CAST({position} AS INT) - 1), '""', '"'), '')"""
    )
