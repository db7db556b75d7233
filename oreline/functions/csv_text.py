"""Split CSV text into lines and fields when the schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
FIELD_AND_COMMA = rf"({QUOTED_FIELD}|[^,]*+),"


def has_content(line: Column) -> Column:
    """Return whether a line contains anything other than spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) != ""


def split_lines(text: Column | str) -> Column:
    """Split file contents into lines, dropping any leading byte-order mark, line endings and blank lines."""
    without_bom = F.regexp_replace(text, r"\A\x{FEFF}", "")
    return F.filter(
        F.split(F.replace(without_bom, F.lit("\r"), F.lit("\n")), "\n"), has_content
    )


def first_line(text: Column | str) -> Column:
    """Return the first element of ``split_lines`` without splitting the whole text, or null if there is none."""
    line = F.regexp_extract(text, r"\A\x{FEFF}?+(?:[ \t]*+[\r\n])*+([^\r\n]*+)", 1)
    return F.when(has_content(line), line)


def field_count(line: Column) -> Column:
    """Count the fields in a line. Commas inside double quotes are not delimiters."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), F.size(_extract_raw_fields(line))).otherwise(
        comma_count + 1
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes and unescaping doubled quotes. Nothing else is changed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(rf"\A{QUOTED_FIELD}\z"), unescaped
        ).otherwise(field)

    return F.when(
        line.contains('"'), F.transform(_extract_raw_fields(line), unquote)
    ).otherwise(F.split(line, ","))


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA))
