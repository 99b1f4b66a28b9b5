"""Fallback JSON parser for well-formed documents that Spark's parser rejects.

Spark rejects nesting beyond 1,000 levels, numbers over 1,000 digits, keys over 50,000 characters and documents
over 128 MB. This parser reads one token at a time and has no such limits. It validates the whole document but
projects only the fields in a given schema, emitting small JSON strings that Spark can then parse normally.
"""

import json
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, rtrim
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from moodtape.functions.columns import ColumnOrName, as_column
from moodtape.session import enable_pickle_by_value

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(
        [][{}:,] | true | false | null
        | " (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+ "
        | -? (?: 0 | [1-9][0-9]*+ ) (?: \.[0-9]++ )? (?: [eE][-+]?[0-9]++ )?
    )""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

# Keys, numbers, arrays and objects up to this length are within all of Spark's limits.
_MAX_VALUE_LENGTH = 990

# The projected fields of an object, the elements of an array, or the JSON text of any other value.
_ProjectedValue = dict | list | str


class _TokenReader:
    """Cursor over the tokens of a JSON document. ``kind`` is the first character of the current token."""

    def __init__(self, text: str):
        self.text, self.end = text, 0
        self._step()

    def read(self, schema: DataType) -> _ProjectedValue:
        """Read the current value, projected onto ``schema``, and leave the cursor on its last token."""
        if isinstance(schema, StructType) and self.kind == "{":
            fields, is_first = {}, True
            while self._next_member("}", is_first):
                is_first = False
                name = (
                    json.loads(self._key)
                    if len(self._key) <= _MAX_VALUE_LENGTH
                    else None
                )
                if name in schema.names:
                    fields[name] = self.read(schema[name].dataType)
                else:
                    self._skip()
            return fields
        if isinstance(schema, ArrayType) and self.kind == "[":
            elements = []
            while self._next_member("]", not elements):
                elements.append(_to_json_text(self.read(schema.elementType)))
            return elements
        start = self._start
        self._skip()
        return _coerce_oversized_value(self.text[start : self.end], schema)

    def _skip(self) -> None:
        """Skip the current value without recursion, to support arbitrary nesting depth."""
        bracket_stack = []
        while True:
            if just_opened := self.kind in _CLOSING_BRACKETS:
                bracket_stack.append(_CLOSING_BRACKETS[self.kind])
            elif self.kind in "]}:,":
                raise ValueError("a value is missing")
            while bracket_stack and not self._next_member(
                bracket_stack[-1], just_opened
            ):
                just_opened = False
                bracket_stack.pop()
            if not bracket_stack:
                return

    def _next_member(self, closing_bracket: str, is_first: bool) -> bool:
        """Advance to the next value in an array or object. Returns False on reaching the closing bracket."""
        self._step()
        if self.kind == closing_bracket:
            return False
        if not is_first:
            self._pass(",")
        if closing_bracket == "}":
            self._key = self.text[self._start : self.end]
            self._pass('"')
            self._pass(":")
        return True

    def _pass(self, expected_kind: str) -> None:
        if self.kind != expected_kind:
            raise ValueError(f"{expected_kind} is missing")
        self._step()

    def _step(self) -> None:
        if not (token := _TOKEN.match(self.text, self.end)):
            raise ValueError("no token follows")
        self._start, self.end = token.span(1)
        self.kind = self.text[self._start]


def _coerce_oversized_value(value: str, schema: DataType) -> str:
    """Coerce an oversized number, array or object to a string if the schema expects one, else to a double or null."""
    if len(value) <= _MAX_VALUE_LENGTH or value[0] == '"':
        return value
    if isinstance(schema, StringType):
        return json.dumps(value)
    return (
        "null"
        if value[0] in _CLOSING_BRACKETS
        else repr(float(value)).replace("inf", "1e999")
    )


def _to_json_text(projected: _ProjectedValue) -> str:
    if isinstance(projected, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{_to_json_text(value)}"
                for name, value in projected.items()
            )
            + "}"
        )
    return f"[{','.join(projected)}]" if isinstance(projected, list) else projected


def scan_object(text: str, schema: StructType) -> tuple[str, list[str]] | None:
    """Return ``(outline, entries)`` if ``text`` is exactly one well-formed JSON object, otherwise None.

    The outline is the object projected onto ``schema``, keeping the last value of a duplicate key. An array field
    is left empty in the outline and its elements are returned as entries, so no single string has to hold them all.
    """
    try:
        reader = _TokenReader(text)
        fields = reader.read(schema)
    except ValueError:
        return None
    if not isinstance(fields, dict) or text[reader.end :].strip(" \t\n\r"):
        return None
    array_fields = {
        name: value for name, value in fields.items() if isinstance(value, list)
    }
    return _to_json_text(fields | dict.fromkeys(array_fields, "[]")), [
        entry for entries in array_fields.values() for entry in entries
    ]


def may_be_object(text: ColumnOrName) -> Column:
    """Check whether the text is enclosed in braces, which rules out most truncated documents."""
    return rtrim(text, lit(" \t\n\r")).endswith("}") & as_column(text).rlike(r"\A\s*\{")


def scan_object_column(
    text: ColumnOrName, kind: ColumnOrName, ddl_by_kind: Mapping[str, str]
) -> Column:
    """Apply ``scan_object`` with the schema for each row's kind, returning a struct of ``outline`` and ``entries``.

    No fields are kept for kinds missing from ``ddl_by_kind``. Null inputs are nearly free, so pass null for
    rows that don't need the fallback parser.
    """
    enable_pickle_by_value()
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in ddl_by_kind.items()}
    result_type = pa.struct({"outline": pa.string(), "entries": pa.list_(pa.string())})

    def scan(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), result_type)
        rows = zip(texts.to_pylist(), kinds.to_pylist())
        return pa.array(
            [
                scan_object(doc or "", schemas.get(name, StructType()))
                for doc, name in rows
            ],
            result_type,
        )

    return arrow_udf(scan, "struct<outline: string, entries: array<string>>")(
        make_valid_utf8(text), kind
    )
