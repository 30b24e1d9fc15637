"""Strict JSON decoding using Spark's variant type.

``from_json`` is too permissive for request bodies and logs: it ignores trailing content after the first value
and coerces ``5`` to ``"5"``. Here the input must be exactly one JSON object, and values are never coerced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@dataclass(frozen=True, eq=False)
class JsonValue:
    """The JSON value at ``path`` in a variant column. Supports case-sensitive indexing by member name."""

    variant: Column
    path: str = "$"

    def __getitem__(self, name: str) -> JsonValue:
        return JsonValue(self.variant, f"{self.path}['{name}']")

    def is_given(self) -> Column:
        """Check whether the value is present and is not JSON ``null``."""
        return self._get("string").isNotNull()

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        # Every JSON value casts to a string, but only a string casts to binary.
        return self._get("binary").cast("string")

    def members(self) -> Column:
        """Return an object's members as a map from name to variant, or null if the value is not an object."""
        return self._get("map<string,variant>")

    def typed(self, data_type: DataType) -> Column:
        """Decode the value as ``data_type``, returning null if it or any element has the wrong JSON type or overflows.

        A JSON ``null`` inside an array or object becomes the empty string or 0.
        """
        if isinstance(data_type, StringType):
            return self.string()
        if isinstance(data_type, ArrayType):
            items = F.transform(
                self._get("array<variant>"),
                lambda item: _decode_element(item, data_type.elementType),
            )
            return F.when(F.forall(items, F.isnotnull), items)
        if isinstance(data_type, MapType):
            entries = F.transform_values(
                self.members(),
                lambda _, item: _decode_element(item, data_type.valueType),
            )
            return F.when(F.forall(F.map_values(entries), F.isnotnull), entries)

        json_type = F.schema_of_variant(self._get("variant"))
        converted = self._get(data_type.simpleString())
        if isinstance(data_type, IntegralType):
            return F.when(json_type == "BIGINT", converted)
        if isinstance(data_type, DoubleType):
            return F.when(
                ~json_type.isin("STRING", "BOOLEAN")
                & (F.abs(converted) < float("inf")),
                converted,
            )
        raise TypeError(f"Cannot decode JSON as {data_type.simpleString()}")

    def typed_members(self, schema: str) -> dict[str, Column]:
        """Return one column per field of ``schema``, null where the member is missing or has the wrong type."""
        return {
            field.name: self[field.name].typed(field.dataType)
            for field in StructType.fromDDL(schema)
        }

    def _get(self, data_type: str) -> Column:
        return F.try_variant_get(self.variant, self.path, data_type)


def with_json_object(
    df: DataFrame, text: Column, name: str
) -> tuple[DataFrame, JsonValue]:
    """Parse ``text`` into the column ``name``, which is null unless the text is exactly one valid JSON object.

    Returns the DataFrame and a ``JsonValue`` for the object. For duplicate keys, the last value is used. Spark only
    supports this through a session config, which this function enables if unset. If the caller has disabled it, an
    object with duplicate keys is treated as malformed.
    """
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    # The parser stops after the first value. To detect trailing content, wrap the text in an array and append its
    # hash as a sentinel. The text is a single value only if the sentinel is parsed as the second element.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    parsed_df = df.withColumn(
        name, _evaluate_once(F.when(text.rlike(r"\A\s*\{"), wrapped))
    )
    is_single_value = F.try_variant_get(name, "$[1]", "bigint") == sentinel
    return parsed_df.withColumn(
        name, _evaluate_once(F.when(is_single_value, F.col(name)))
    ), JsonValue(F.col(name), "$[0]")


def decode_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Decode ``text`` into one column per field of ``schema``, and add an ``is_well_formed`` flag.

    The text is well formed if it is a single JSON object and each declared field is absent, null or of its
    declared type. Fields not in the schema are ignored.
    """
    parsed_df, document = with_json_object(df, text, "_document")
    columns = document.typed_members(schema)
    is_well_formed = F.col("_document").isNotNull()
    for name in columns:
        is_well_formed &= F.col(name).isNotNull() | ~document[name].is_given()
    return (
        parsed_df.withColumns(columns)
        .withColumn("is_well_formed", is_well_formed)
        .drop("_document")
    )


def _decode_element(item: Column, data_type: DataType) -> Column:
    value = JsonValue(item)
    default = F.lit("" if isinstance(data_type, StringType) else 0).cast(data_type)
    return F.when(value.is_given(), value.typed(data_type)).otherwise(default)


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Catalyst does not inline and re-evaluate it in each downstream filter."""
    return F.explode(F.array(expr))
