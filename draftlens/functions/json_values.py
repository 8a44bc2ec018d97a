"""Strict JSON parsing with lenient conversion of scalar values.

The parsers take and return SQL expression strings, so jobs and catalog views can share them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark accepts single quotes and NaN by default; JSON does not.
STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
# Regex for a JSON string literal, including its quotes.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

_NUMBER = r"r'^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]{1,3}))?\z'"
_LONG_FRACTION = (
    r"(?<![0-9.eE+-])-?(?:0|[1-9][0-9]*+)\.[0-9]{12,}+(?:[eE][+-]?[0-9]++)?"
)


def once(expr: str) -> Column:
    """Wrap `expr` in a generator so that it is evaluated once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it, which would parse a
    document several times. Generator output is not inlined.
    """
    return F.expr(f"explode(array({expr}))")


def bind(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, evaluating it only once, even inside a conditional branch."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def parse_strict(text: str, data_type: str) -> str:
    """Parse `text` as a struct, or a map or array of strings; null unless it is exactly one JSON value of that type.

    `from_json` stops after the first value and ignores trailing text. Wrapping the input in an envelope turns trailing
    text into a syntax error without a second pass. Sentinels containing the input's hash are placed before and after
    it, which also detects input that closes the envelope or opens another one.
    """
    item_type, value = data_type, "read.items[1]"
    prefix = '{"_seal":"'
    suffix = '"}'
    get_hash = "{}['_seal']".format
    if data_type.startswith("array<"):
        prefix = '["'
        suffix = '"]'
        get_hash = "get({}, 0)".format
    elif data_type.startswith("struct<"):
        item_type = data_type.replace("<", "<_seal string, ", 1)
        value = f"struct({', '.join(f'{value}.`{name}`' for name in StructType.fromDDL(data_type).names)})"
    envelope = f"""concat('{{"items":[{prefix}', seal, '{suffix},', {text}, ',{prefix}', seal, '{suffix}]}}')"""
    parsed = f"from_json({envelope}, 'items array<{item_type}>, broken string', {STRICT_JSON_OPTIONS})"
    is_valid = f"{get_hash('read.items[0]')} = seal AND read.items[1] IS NOT NULL AND {get_hash('read.items[2]')} = seal"
    validated = f"CASE WHEN read.broken IS NULL AND size(read.items) = 3 THEN if({is_valid}, {value}, NULL) END"
    return bind("seal", f"string(xxhash64({text}))", bind("read", parsed, validated))


def is_object(text: str) -> str:
    """Check whether `text` is exactly one JSON object."""
    return f"{parse_strict(text, 'struct<unused string>')} IS NOT NULL"


def parse_lenient(text: str, data_type: str) -> str:
    """Parse `text` as a struct with string leaf fields; null unless it is exactly one JSON object.

    Fields that don't match the schema become null, and the rest are preserved. Declare an array of objects as an array
    of strings and pass it to `parse_objects`; otherwise a single non-object element would make the whole array null.
    """
    parsed = f"from_json({_mask_quoted_objects(_quote_long_fractions(text))}, '{data_type}', {STRICT_JSON_OPTIONS})"
    return f"CASE WHEN {is_object(text)} THEN {parsed} END"


def parse_objects(elements: str, data_type: str) -> str:
    """Parse each element of an array from `parse_lenient` as a struct of strings; non-objects become null."""
    return f"transform({elements}, element -> if(startswith(element, '{{'), from_json(element, '{data_type}'), NULL))"


def whole_part(text: str) -> str:
    """Parse `text` as a decimal and truncate toward zero; null for non-numeric text or 64-bit overflow."""
    return _truncate_decimal(text, accept="true")


def parse_exact_integer(text: str) -> str:
    """Parse like `whole_part`, but return null if the fractional part is nonzero."""
    return _truncate_decimal(
        text, accept="substring(n.digits, n.point + 1) RLIKE '^0*$'"
    )


def truth_value(text: str) -> str:
    """Parse the exact strings `true` and `false` as booleans; anything else becomes null."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def _quote_long_fractions(text: str) -> str:
    """Quote JSON numbers with 12 or more decimal places. Spark otherwise reads them as doubles, even in string fields."""
    prefix = rf"""\G((?:{STRING_TOKEN}|(?!{_LONG_FRACTION})[^"])*+)"""
    quoted = rf"""regexp_replace({text}, r'{prefix}({_LONG_FRACTION})(?=\s*+[,\]}}])', '$1"$2"')"""
    return rf"if({text} RLIKE r'\.[0-9]{{12}}', {quoted}, {text})"


def _mask_quoted_objects(text: str) -> str:
    """Mask the leading brace of strings in JSON arrays, so they aren't mistaken for objects once unquoted."""
    return rf"""regexp_replace({text}, r'([\[,]\s*+")(?:\{{|\\u007[bB])', '$1_')"""


def _truncate_decimal(text: str, accept: str) -> str:
    """Truncate a decimal to a bigint using string operations, since a numeric cast would round it first."""
    sign, integer, fraction, exponent = (
        f"regexp_extract({text}, {_NUMBER}, {group})" for group in range(1, 5)
    )
    point_position = (
        f"greatest(length({integer}) + coalesce(try_cast({exponent} AS int), 0), 0)"
    )
    parts = (
        f"named_struct('digits', {integer} || {fraction}, 'point', {point_position})"
    )
    value = f"if(n.digits != '' AND {accept}, try_cast({sign} || '0' || rpad(n.digits, n.point, '0') AS bigint), NULL)"
    return rf"if({text} RLIKE r'^-?[0-9]+\z', try_cast({text} AS bigint), {bind('n', parts, value)})"
