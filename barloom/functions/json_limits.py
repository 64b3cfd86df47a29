"""Fit valid JSON within the limits of Spark's parser, which rejects a whole document for one oversized value."""

from __future__ import annotations

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Parser limits: length in characters of a number, an object key and a string, and nesting depth.
MAX_NUMBER = 500
MAX_NAME = 50_000
MAX_TEXT = 20_000_000
MAX_DEPTH = 32

_TOKEN = re.compile(
    r'(?P<text>"[^"\\]*(?:\\.[^"\\]*)*"?)(?P<colon>[ \t\r\n]*:)?|[\[\]{}]|[-+.\w]+|[^-+.\w"\[\]{}]+'
)


def enforce_json_limits(json_col: Column) -> Column:
    """Replace JSON values that exceed parser limits. Return null for null input or a malformed oversized value.

    Oversized numbers become the nearest double, keys are truncated and suffixed with their hash, and strings
    become null. Arrays and objects nested too deeply are emptied. Everything else is preserved verbatim, so
    invalid JSON remains invalid.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse(value: str) -> object:
        return json.loads(value, parse_int=float, parse_constant=reject_constant)

    def truncate_token(token: re.Match) -> str:
        if not token["text"]:
            return (
                json.dumps(parse(token[0])).replace("Infinity", "1e999")
                if token[0][-1].isdigit()
                else token[0]
            )
        encoded = parse(token["text"]).encode("utf-16-le", "surrogatepass")
        if token["colon"] and len(encoded) > 2 * MAX_NAME:
            return (
                json.dumps(
                    encoded[:2000].decode("utf-16-le", "ignore")
                    + hashlib.sha256(encoded).hexdigest()
                )
                + ":"
            )
        return "null" if len(encoded) > 2 * MAX_TEXT else token[0]

    def truncate_document(document: str) -> str | None:
        stack, depth = [[]], 0
        try:
            for token in _TOKEN.finditer(document):
                depth += token[0] in ("[", "{")
                if depth - MAX_DEPTH == len(stack):
                    stack.append([])
                stack[-1].append(
                    truncate_token(token) if len(token[0]) > MAX_NUMBER else token[0]
                )
                if token[0] in ("]", "}") and (depth := depth - 1) >= MAX_DEPTH:
                    stack[-2].append(
                        "[]" if isinstance(parse("".join(stack.pop())), list) else "{}"
                    )
        except ValueError:
            return None
        return "".join(stack[0]) if depth == 0 else None

    def truncate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                document and truncate_document(document)
                for document in batch.to_pylist()
            ],
            batch.type,
        )

    return arrow_udf(truncate_batch, "string")(make_valid_utf8(json_col))
