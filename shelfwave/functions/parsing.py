"""Parse strings into typed values. Malformed input yields null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    nanvl,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

# Spark's casts alone are too lenient: they accept "2014-1-7" as a date and "5d" as a number.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Matches the content of a quoted CSV field, up to the closing quote or the end of the line.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
# The parser's field name length limit is not configurable. For input large enough to exceed it,
# well-formed names are truncated to 100 characters. Other strings are matched only to skip them.
_MAX_NAME_BYTES = 50_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_NAME_PATTERN = rf'("{_JSON_CHAR_PATTERN}{{100}}+){_JSON_CHAR_PATTERN}++("\s*+:)|("(?:[^"\\]++|\\.)*+"?)'


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    # x + (x - x) normalizes -0 to 0 and turns an overflow into NaN. Unlike a conditional on x, it
    # lets Spark parse the string only once.
    return nanvl(number + (number - number), lit(None).cast("double"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, without trimming whitespace."""

    def unquote(field: Column) -> Column:
        content = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
        return when(field.startswith('"'), concat(content, suffix)).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_json_object(text: Column, fields: list[str]) -> Column:
    """Parse top-level ``fields`` into a struct of strings; null unless ``text`` is one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array followed by a sentinel element, and is valid only if the parser reaches the
    sentinel. The sentinel holds a digest of the input, so the input cannot spoof it.
    """
    digest = md5(text)
    truncated = regexp_replace(text, _LONG_NAME_PATTERN, "$1$2$3")
    text = when(octet_length(text) > _MAX_NAME_BYTES, truncated).otherwise(text)
    wrapped = concat(lit("["), text, lit(f',{{"{fields[0]}":"'), digest, lit('"}]'))
    schema = f"array<struct<{', '.join(f'`{name}`: string' for name in fields)}>>"
    valid_pairs = F.filter(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        lambda pair: (size(pair) == 2) & (get(pair, 1)[fields[0]] == digest),
    )
    return get(get(valid_pairs, 0), 0)
