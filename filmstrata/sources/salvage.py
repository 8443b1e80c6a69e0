"""Recover complete records from JSON files truncated by an interrupted upload.

A regular load skips a truncated file, although every record before the truncation point is intact. Files
corrupted in any other way are ignored, because a stray bracket can make a partial record look complete.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.functions.documents import is_valid_json
from filmstrata.operators.nesting import explode_list
from filmstrata.schema import DECLARED_RECORD, RECORD
from filmstrata.sources.raw import with_typed_record

# In a truncated file, only a partial string, number or literal (such as null) can follow the parse error position.
_TRUNCATED_TOKEN = re.compile(r'\s*+(?:"(?:[^"\\]|\\.)*+\\?|[\w.+\\-]*+)')

_WHITESPACE = re.compile(r"[ \t\r\n]*")


def recover_truncated_records(
    documents_df: DataFrame,
    declared: StructType = DECLARED_RECORD,
    root_key: str = RECORD,
) -> DataFrame:
    """Return the source file, ``record_pos`` and typed struct of each complete record in a truncated document.

    Spark's parser returns nothing for invalid JSON, so only those documents are sent through a Python UDF.
    """

    def extract_complete_elements(body: str) -> list[str | None]:
        decode = json.JSONDecoder(parse_constant=int).raw_decode
        json_elements = []

        def is_next_token(token: str, pos: int) -> bool:
            return body.startswith(token, _WHITESPACE.match(body, pos).end())

        def consume(token: str, pos: int) -> int:
            pos = _WHITESPACE.match(body, pos).end()
            if not body.startswith(token, pos):
                raise json.JSONDecodeError(f"expected {token}", body, pos)
            return _WHITESPACE.match(body, pos + 1).end()

        def parse_array(pos: int) -> int:
            json_elements.clear()
            end = consume("[", pos)
            while not is_next_token("]", end):
                start = consume(",", end) if json_elements else end
                element, end = decode(body, start)
                json_elements.append(
                    body[start:end] if isinstance(element, dict) else None
                )
            return consume("]", end)

        try:
            pos = consume("{", 0)
            while True:
                key, end = decode(body, pos)
                start = consume(":", end)
                pos = consume(
                    ",",
                    (
                        parse_array(start)
                        if key == root_key and is_next_token("[", start)
                        else decode(body, start)[1]
                    ),
                )
        except json.JSONDecodeError as error:
            return json_elements if _TRUNCATED_TOKEN.fullmatch(body, error.pos) else []
        except (ValueError, RecursionError):
            return []

    @F.arrow_udf("array<string>")
    def recover(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [extract_complete_elements(body or "") for body in bodies.to_pylist()],
            pa.list_(pa.string()),
        )

    corrupt_df = documents_df.where(~is_valid_json(F.col("body")))
    recovered_df = explode_list(
        corrupt_df,
        recover("body"),
        "text",
        ["file_id", "file_name"],
        position="record_pos",
    )
    return with_typed_record(
        recovered_df.dropna(subset=["text"]), declared, root_key
    ).drop("text")
