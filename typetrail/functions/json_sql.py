"""SQL expression builders for extracting typed values from untrusted JSON within the JVM.

Text is parsed into a variant, which preserves each value's JSON type. The converters return null for values
they cannot convert. They take and return SQL strings, so they also work inside SQL lambda functions.
"""

from collections.abc import Iterable

from typetrail.schemas import Schema, to_ddl

# Values that do not round-trip through a variant. False positives inside strings are harmless.
_NON_DECIMAL_NUMBER_PATTERN = (
    r"[:,\[]\s*+(?:-0[.0]*+(?!\d)|-?(?:[\d.]++[eE]|[\d.]{38}))"
)
_UNPAIRED_SURROGATE_PATTERN = r"\\(?:u[dD](?:[89abAB]..(?!\\u[dD][c-fC-F])|[c-fC-F](?<!\\u[dD][89abAB]......))|\\u[dD])"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_json(text: str) -> str:
    """Parse text into a variant, returning null unless it contains exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array that ends with the text's own hash, which is the second element only if there is no trailing content.
    """
    return let(
        "sealed",
        f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))",
        f"IF(try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({text}), variant_get(sealed, '$[0]'), NULL)",
    )


def may_change_as_variant(text: str) -> str:
    """Check whether JSON text may contain a value that does not round-trip through a variant."""
    return f"({text} RLIKE r'{_NON_DECIMAL_NUMBER_PATTERN}' OR {text} RLIKE r'{_UNPAIRED_SURROGATE_PATTERN}')"


def is_object(value: str) -> str:
    """Check whether the value is a JSON object."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def is_optional_string(value: str) -> str:
    """Check whether the value is missing, null or a string."""
    return f"(coalesce(schema_of_variant({value}), 'VOID') IN ('VOID', 'STRING'))"


def json_type(value: str) -> str:
    """Return a value's JSON type without coercion, so "5" is a string."""
    return f"""CASE left(schema_of_variant({value}), 4)
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END"""


def as_object(value: str, fields: Iterable[str]) -> str:
    """Cast an object to a struct of variants. Missing fields become SQL null; JSON nulls remain variant nulls."""
    return f"try_cast({value} AS struct<{', '.join(f'{field} variant' for field in fields)}>)"


def as_members(value: str) -> str:
    """Cast an object to a map of all its fields, including unknown ones."""
    return f"try_cast({value} AS map<string, variant>)"


def as_elements(value: str) -> str:
    """Cast a JSON array to an array of variants."""
    return f"try_cast({value} AS array<variant>)"


def as_string(value: str) -> str:
    """Cast a JSON string to a SQL string, returning null for other types."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def as_integer(value: str) -> str:
    """Cast a whole number, integer string or boolean to bigint, if it fits in 64 bits."""
    return rf"""IF(
        CASE schema_of_variant({value})
            WHEN 'BOOLEAN' THEN true
            WHEN 'DOUBLE' THEN try_cast({value} AS double) % 1 = 0 AND try_cast({value} AS double) < pow(2, 63)
            WHEN 'STRING' THEN CAST({value} AS string) RLIKE r'\A[+-]?\d+\z'
            ELSE {_is_whole_number(value)} END,
        try_cast({value} AS bigint), NULL)"""


def as_double(value: str) -> str:
    """Cast a number, plain decimal string or boolean to double."""
    return rf"""IF(
        schema_of_variant({value}) != 'STRING' OR CAST({value} AS string) RLIKE r'\A[+-]?\d+(\.\d+)?\z',
        try_cast({value} AS double), NULL)"""


def as_number(value: str) -> str:
    """Cast a JSON number to double, without coercing strings or booleans."""
    return f"IF(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS double))"


def as_whole_number(value: str) -> str:
    """Cast a JSON number with no fractional part to ``decimal(38, 0)``."""
    return f"IF({_is_whole_number(value)}, try_cast({value} AS decimal(38, 0)), NULL)"


def as_label(value: str) -> str:
    """Convert a JSON string or whole number to a string label for identifying an invalid event."""
    return f"coalesce({as_string(value)}, CAST({as_whole_number(value)} AS string))"


def as_list_with_nulls(value: str) -> str:
    """Cast a JSON array of strings to ``array<string>``, allowing null elements."""
    return f"IF(schema_of_variant({value}) IN ('ARRAY<STRING>', 'ARRAY<VOID>'), CAST({value} AS array<string>), NULL)"


def as_list(value: str) -> str:
    """Cast a JSON array of strings to ``array<string>``, returning null if any element is null."""
    return let(
        "list",
        as_list_with_nulls(value),
        "IF(forall(list, item -> item IS NOT NULL), list, NULL)",
    )


READERS = {
    "string": as_string,
    "bigint": as_integer,
    "double": as_double,
    "array<string>": as_list,
}


def as_struct(value: str, schema: Schema) -> str:
    """Convert an object to a struct, casting each field to its schema type and dropping unknown fields."""
    if not schema:
        return as_object(value, ())
    typed_fields = f"transform_values({as_members(value)}, (name, member) -> {read_member('name', 'member', schema)})"
    return f"CAST(to_variant_object({typed_fields}) AS struct<{to_ddl(schema)}>)"


def read_member(name: str, value: str, schema: Schema) -> str:
    """Convert a value to the schema type of the named field and return it as a variant."""
    when_clauses = " ".join(
        f"WHEN {name} IN ({', '.join(repr(field) for field in schema if schema[field] == sql_type)}) "
        f"THEN CAST({reader(value)} AS variant)"
        for sql_type, reader in READERS.items()
        if sql_type in schema.values()
    )
    return f"CASE {when_clauses} END"


def with_members(members: str, **values: str) -> str:
    """Build a variant object from a map of variants, setting the given fields. A null map is treated as empty."""
    unchanged = f"map_filter({members}, (name, member) -> name NOT IN ({', '.join(map(repr, values))}))"
    updates = f"map({', '.join(f'{name!r}, CAST({value} AS variant)' for name, value in values.items())})"
    return f"to_variant_object(map_concat(coalesce({unchanged}, map()), {updates}))"


def _is_whole_number(value: str) -> str:
    # Numbers with an exponent are stored as doubles, all others as decimals without trailing zeros.
    return f"""CASE schema_of_variant({value})
        WHEN 'BIGINT' THEN true
        WHEN 'DOUBLE' THEN try_cast({value} AS double) % 1 = 0
        ELSE schema_of_variant({value}) LIKE 'DECIMAL(%,0)' END"""
