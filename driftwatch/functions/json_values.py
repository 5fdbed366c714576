"""Strict parsing of JSON objects against a declared schema.

On its own, ``from_json`` ignores trailing content after the first value and coerces any value to a
string: ``1`` is parsed like ``"1"``. Both would let corrupt records into a table.
"""

import secrets
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NOT_AN_OBJECT = "not a JSON object"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Maps each declared type to the `schema_of_variant` type names that it accepts.
_JSON_TYPE_PATTERNS = {
    "string": "STRING",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "struct": "OBJECT",
}
# Matches strings that may have been coerced from a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = r'\A(?:["\[{]|(?:true|false|[-+.0-9eE]+)\z)'
# Key of the envelope that wraps each record. It is random so that input data cannot spoof it.
_SENTINEL_KEY = f"s{secrets.token_hex(6)}"


def parse_object(column: str, schema_ddl: str) -> Column:
    """Parse and validate JSON, generating one row per input with an ``object`` and a ``fault``.

    ``object`` is a struct matching ``schema_ddl``. ``fault`` is null if the input is exactly one
    well-formed object whose fields are missing, null or of their declared type. Using a generator
    ensures that parsing runs once, however many filters reference the result.

    Only records that are ambiguous after the first pass are parsed again as variants. Variants
    preserve the original JSON types, but are several times slower to parse.
    """
    schema = StructType.fromDDL(schema_ddl)
    field_types = list(_declared_types(schema))

    def find_first_error(variant_envelope: Column) -> Column:
        parsed = _extract_object(variant_envelope)
        error = F.when(~_is_well_formed(variant_envelope), NOT_AN_OBJECT)
        for (name, *subpath), data_type in field_types:
            field = F.try_variant_get(
                parsed[name], ".".join(["$", *subpath]), "variant"
            )
            type_matches = F.schema_of_variant(field).rlike(
                rf"\A(?:VOID|{_JSON_TYPE_PATTERNS[data_type]})"
            )
            error = error.when(
                ~type_matches, f"{'.'.join([name, *subpath])} has the wrong type"
            )
        return error

    def validate(typed_envelope: Column) -> Column:
        parsed = _extract_object(typed_envelope)
        needs_reparse = ~_is_well_formed(typed_envelope)
        for path, data_type in field_types:
            if data_type == "string":
                needs_reparse |= reduce(Column.getField, path, parsed).rlike(
                    _MAYBE_NON_STRING_PATTERN
                )
        variant_ddl = ", ".join(f"{name} variant" for name in schema.names)
        error = F.when(
            needs_reparse,
            F.transform(_parse_envelope(column, variant_ddl), find_first_error)[0],
        )
        return F.struct(
            parsed.dropFields(_SENTINEL_KEY).alias("object"), error.alias("fault")
        )

    return F.inline(F.transform(_parse_envelope(column, schema_ddl), validate))


def extract_typed_fields(column: str, parent: str, schema_ddl: str) -> Column:
    """Return a generator that extracts the ``schema_ddl`` fields of object ``parent`` as columns.

    The input must be well-formed JSON. Fields that are missing or of the wrong type are null.
    """
    schema = StructType.fromDDL(schema_ddl)
    variant_ddl = ", ".join(f"{name} variant" for name in schema.names)

    def cast_fields(parsed: Column) -> Column:
        return F.struct(
            *(
                F.when(
                    F.schema_of_variant(parsed[name]).rlike(
                        rf"\A(?:{_JSON_TYPE_PATTERNS[data_type]})"
                    ),
                    F.try_variant_get(parsed[name], "$", data_type),
                ).alias(name)
                for (name,), data_type in _declared_types(schema)
            )
        )

    variant_fields = F.from_json(column, f"{parent} struct<{variant_ddl}>")[parent]
    return F.inline(F.transform(F.array(variant_fields), cast_fields))


def _parse_envelope(column: str, schema_ddl: str) -> Column:
    """Parse the input as the first element of a JSON array, followed by a sentinel.

    The sentinel is only parsed if the input is a complete value. The result is wrapped in a
    single-element array so that ``transform`` can reuse it without parsing again.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        column,
        F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )
    schema = f"{_SENTINEL_KEY} array<struct<{schema_ddl}, {_SENTINEL_KEY} boolean>>, error string"
    return F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))


def _extract_object(envelope: Column) -> Column:
    return F.get(envelope[_SENTINEL_KEY], 0)


def _is_well_formed(envelope: Column) -> Column:
    is_fully_parsed = (
        envelope["error"].isNull()
        & F.get(envelope[_SENTINEL_KEY], 1)[_SENTINEL_KEY].isNotNull()
    )
    return is_fully_parsed & _extract_object(envelope).isNotNull()


def _declared_types(
    schema: StructType, *path: str
) -> Iterator[tuple[tuple[str, ...], str]]:
    for field in schema:
        yield (*path, field.name), field.dataType.typeName()
        if isinstance(field.dataType, StructType):
            yield from _declared_types(field.dataType, *path, field.name)
