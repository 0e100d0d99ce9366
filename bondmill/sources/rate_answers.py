"""Parse raw responses from the central bank's rate API.

A valid response is a JSON array of ``{"data": "dd/MM/yyyy", "valor": "12.34"}``. The API also
returns errors, HTML pages and truncated bodies, which must not fail the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    json_object_keys,
    lit,
    posexplode,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from bondmill.functions.dates import parse_day_first_date
from bondmill.functions.text import DECIMAL_PATTERN, is_full_match
from bondmill.model import TableSchema
from bondmill.operators.sizing import repartition_if_small

RESPONSE_SCHEMA = {
    "resposta_id": "bigint",
    "serie": "int",
    "http_status": "int",
    "corpo": "string",
}

_ELEMENT_SCHEMA = "struct<data:string,valor:variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Also matches escaped backslashes, so a quote that follows one is not mistaken for an escaped quote.
_ESCAPED_QUOTE = r'\\(?:\\|"|u0022)'
_BODY = "body"
_END_MARKER = "end of the landed body"


@dataclass(frozen=True)
class Series:
    """A named rate series, with its API code and the name of its value column."""

    name: str
    code: int
    column: str

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def layout(self) -> TableSchema:
        return {"data": "date", self.column: "double"}


# CDI is the interbank rate (percent per year); IPCA is inflation (percent per month).
CDI = Series("cdi", 12, "cdi_aa")
IPCA = Series("ipca", 433, "ipca_am")
NAMED_SERIES = (CDI, IPCA)


def filter_successful_responses(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter(col("http_status").between(200, 399))


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per valid element: ``resposta_id``, ``element_no``, ``serie``, ``data``, ``valor``.

    Invalid elements are dropped without affecting the rest of the array, but still count toward ``element_no``.
    """
    successful_df = repartition_if_small(filter_successful_responses(responses_df))
    elements_df = successful_df.select(
        "resposta_id",
        "serie",
        posexplode(_elements(col("corpo"))).alias("index", "element"),
    )
    return elements_df.select(
        "resposta_id",
        (col("index") + 1).alias("element_no"),
        "serie",
        parse_day_first_date(col("element.data")).alias("data"),
        _parse_rate(col("element.valor")).alias("valor"),
    ).dropna(subset=["data", "valor"])


def _elements(body: Column) -> Column:
    """Return the parsed elements if the body is exactly one well-formed JSON array, otherwise null."""
    # Spark's JSON functions ignore text after the closing bracket. Wrap the body in an object to detect it.
    wrapped_body = concat(lit(f'{{"{_BODY}":'), body, lit(f',"{_END_MARKER}":0}}'))
    is_single_value = json_object_keys(wrapped_body) == lit([_BODY, _END_MARKER])
    parsed_array = try_variant_get(
        try_parse_json(body), "$", f"array<{_ELEMENT_SCHEMA}>"
    )
    # Any duplicate key fails the variant parse, so the fallback reads only the two expected keys per element.
    # Escaped quotes are masked so that a string containing JSON is not mistaken for an object.
    raw_elements = from_json(
        regexp_replace(body, _ESCAPED_QUOTE, "?"), "array<string>", _STRICT_JSON_OPTIONS
    )
    fallback_array = transform(
        raw_elements,
        lambda text: when(
            text.startswith("{"), from_json(text, _ELEMENT_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    return when(is_single_value, coalesce(parsed_array, fallback_array))


def _parse_rate(value: Column) -> Column:
    """Parse a rate from a plain decimal string or a JSON number. Only JSON numbers may have an exponent."""
    is_number = is_full_match(value.cast("string"), DECIMAL_PATTERN) | (
        schema_of_variant(value) == "DOUBLE"
    )
    return when(is_number, value.try_cast("double"))
