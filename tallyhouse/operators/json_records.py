"""Extract records from JSON documents, preserving their raw text and full numeric precision.

On the fast path, Spark parses the document and regular expressions extract each record's raw text.
Documents that are very large, deeply nested, or contain numbers or keys that Spark would round or
reject are detected up front and fall back to a Python parser. As a result, only invalid syntax
makes a document unparseable, and a table with no fallback documents runs no Python.

A ``record`` holds either a Spark variant in ``parsed`` or a map of the requested ``members``, which
is null unless the record is an object. For duplicate keys in an object, the last value wins. Spark
supports this only through a session-level config, which this module enables and does not restore.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.json_text import JsonSpan
from tallyhouse.workspace import ship_package

_MEMBERS_SCHEMA = (
    "map<string, struct<kind: string, text: string, items: array<string>>>"
)
_ORDINARY_BYTES = 16_000_000
_FAST_PATH_MAX_DEPTH = 10
_RECORDS_PER_BATCH = 1_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches short strings without escapes, any non-key string, and numbers a variant stores exactly.
_FAST_PATH_TOKENS_PATTERN = (
    r'[^"\[\]{}0-9]++|"[^"\\]{0,16000}+"|"(?:[^"\\]++|\\.?)*+"?+(?!\s*+:)'
    r"|[0-9]{1,18}+(?:\.[0-9]{0,20}+)?+(?![0-9.eE])|[0-9.]{1,6}+[eE][+-]?0?[0-9](?![0-9])"
)


def _build_nested_pattern(token_pattern: str, closing_pattern: str) -> str:
    pattern = "(?!)"
    for _ in range(_FAST_PATH_MAX_DEPTH):
        pattern = rf"[\[{{](?:{token_pattern}|{pattern})*+{closing_pattern}"
    return pattern


# Truncated documents also take the fast path, since Spark's parser correctly rejects them.
_FAST_PATH_PATTERN = rf"\A(?:{_FAST_PATH_TOKENS_PATTERN}|{_build_nested_pattern(_FAST_PATH_TOKENS_PATTERN, r'(?:[\]}]|\z)')}|[\]}}])*+\z"
_VALUE_PATTERN = rf"""{_build_nested_pattern(rf'[^"\[\]{{}}]++|{_STRING_PATTERN}', r"[\]}]")}|{_STRING_PATTERN}|[-+.\w]++"""


def with_parsed_record(
    documents: DataFrame, paths: Sequence[str] | None = None
) -> DataFrame:
    """Parse each ``body`` into a ``record``. Anything but strict JSON is treated as a non-object.

    ``paths`` lists the dot-separated key paths that will be read. Defaults to all top-level keys.
    """

    def parse_with_spark(df: DataFrame) -> DataFrame:
        return _with_variant(df, "$", "variant").withColumn("_members", F.lit(None))

    def parse_with_python(body: str) -> Iterator[dict[str, Any]]:
        yield {"body": body, "_members": _members(JsonSpan.parse(body), paths)}

    return _read(documents, parse_with_spark, parse_with_python, "body string")


def explode_records(
    documents: DataFrame, path: str = "$", paths: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per element of the array at ``path``, plus one row per document.

    ``path`` is '$' followed by dot-separated keys. Element rows have a zero-based ``record_index``,
    the element's raw text as ``input``, and a ``record`` as in :func:`with_parsed_record`. The
    first two are null in document rows. All rows have ``records``, the array length, which is null
    if the document is invalid JSON or has no array at ``path``. Only those documents retain their
    ``body``.
    """
    keys = path.split(".")[1:]

    def parse_with_spark(df: DataFrame) -> DataFrame:
        parsed = _with_variant(df, path, "array<variant>")
        raw_elements = F.when(F.isnotnull("_parsed"), _extract_array_elements(keys))
        zipped = parsed.withColumn("input", raw_elements).selectExpr(
            "* EXCEPT (body, input, _parsed)",
            "if(_parsed IS NULL, body, NULL) AS body",
            "bigint(array_size(_parsed)) AS records",
            "concat(array(NULL), coalesce(arrays_zip(input, _parsed), array())) AS _rows",
        )
        return zipped.selectExpr(
            "* EXCEPT (_rows)", "posexplode_outer(_rows)"
        ).selectExpr(
            "* EXCEPT (pos, col)",
            "nullif(pos, 0) - 1 AS record_index",
            "col.*",
            "NULL AS _members",
        )

    def parse_with_python(body: str) -> Iterator[dict[str, Any]]:
        array = (document := JsonSpan.parse(body)) and document.at(keys)
        if not array or array.kind != "array":
            yield {"body": body}
            return
        document_row = {"records": sum(1 for _ in array.children())}
        yield document_row
        for index, element in enumerate(array.children()):
            yield {
                **document_row,
                "record_index": index,
                "input": element.text,
                "_members": _members(element, paths),
            }

    output_ddl = "body string, records bigint, record_index int, input string"
    return _read(documents, parse_with_spark, parse_with_python, output_ddl)


def _read(
    documents: DataFrame,
    spark_parser: Callable[[DataFrame], DataFrame],
    python_parser: Callable[[str], Iterator[dict[str, Any]]],
    output_ddl: str,
) -> DataFrame:
    """Route each document to the Spark or Python parser. Both produce ``output_ddl`` columns."""
    too_large = F.octet_length("body") > _ORDINARY_BYTES
    needs_fallback = (too_large | ~F.col("body").rlike(_FAST_PATH_PATTERN)).eqNullSafe(
        True
    )
    # Use an aggregate so the check runs after any repartitioning. A filter would be pushed down.
    if documents.isStreaming or documents.agg(F.bool_or(needs_fallback)).first()[0]:
        fallback_docs = documents.where(needs_fallback)
        fallback_parsed = _flat_map_bodies(
            fallback_docs, python_parser, f"{output_ddl}, _members {_MEMBERS_SCHEMA}"
        )
        parsed = spark_parser(documents.where(~needs_fallback)).unionByName(
            fallback_parsed, True
        )
    else:
        parsed = spark_parser(documents)
    record_expr = f"struct(_parsed AS parsed, cast(_members AS {_MEMBERS_SCHEMA}) AS members) AS record"
    return parsed.selectExpr("* EXCEPT (_parsed, _members)", record_expr)


def _with_variant(documents: DataFrame, path: str, data_type: str) -> DataFrame:
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the body in
    # an array with its own hash as a sentinel, then check that the sentinel is the second element.
    wrapped = F.expr("try_parse_json(concat('[', body, ',', xxhash64(body), ']'))")
    is_valid = F.expr("try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(body)")
    extracted = F.when(
        is_valid, F.try_variant_get("_sealed", f"$[0]{path[1:]}", data_type)
    )
    return (
        documents.withColumn("_sealed", wrapped)
        .withColumn("_parsed", extracted)
        .drop("_sealed")
    )


def _extract_array_elements(keys: Sequence[str]) -> Column:
    """Extract the raw elements of the array at ``keys``. Requires a valid fast-path ``body``."""
    text = F.col("body")
    for key in map(re.escape, keys):
        member_pattern = rf'"{key}"\s*+:\s*+({_VALUE_PATTERN})|{_STRING_PATTERN}\s*+:\s*+(?:{_VALUE_PATTERN})'
        text = F.regexp_extract(text, rf"\{{(?:[\s,]*+(?:{member_pattern}))*+", 1)
    return F.regexp_extract_all(text, F.lit(rf"\G\s*+[\[,]\s*+({_VALUE_PATTERN})"), 1)


def _members(
    record: JsonSpan | None, paths: Sequence[str] | None
) -> list[tuple] | None:
    if not record or record.kind != "object":
        return None
    values_by_path = (
        record.members if paths is None else {p: record.at(p.split(".")) for p in paths}
    )
    return [(path, value.describe()) for path, value in values_by_path.items() if value]


def _flat_map_bodies(
    documents: DataFrame,
    parser: Callable[[str], Iterator[dict[str, Any]]],
    output_ddl: str,
) -> DataFrame:
    """Flat-map each ``body`` to rows of ``output_ddl``, repeating the other input columns."""
    parsed_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(parsed_schema)
    schema = StructType([*documents.drop("body").schema, *parsed_schema])

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_cols = batch.drop_columns("body").columns
            for row_index, body in enumerate(batch["body"].cast(pa.binary())):
                text = body.as_py().decode(errors="replace")
                for rows in batched(parser(text), _RECORDS_PER_BATCH):
                    repeated_cols = [
                        column.take([row_index] * len(rows))
                        for column in passthrough_cols
                    ]
                    parsed_cols = pa.RecordBatch.from_pylist(
                        list(rows), arrow_schema
                    ).columns
                    yield pa.record_batch(
                        repeated_cols + parsed_cols, names=schema.names
                    )

    ship_package(documents.sparkSession)
    return documents.mapInArrow(parse_batches, schema)
