"""Normalize place names for case- and accent-insensitive comparison."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and strip accents, regardless of its Unicode normalization form.

    Uses an Arrow UDF because Spark has no built-in Unicode normalization. Place names repeat
    heavily, so each distinct value is normalized only once per batch.
    """

    def normalize_batch(values: pa.Array) -> pa.Array:
        def normalize_value(value: str) -> str:
            decomposed = unicodedata.normalize("NFD", value)
            return "".join(
                c for c in decomposed if unicodedata.category(c) != "Mn"
            ).lower()

        encoded = values.dictionary_encode()
        normalized = pa.array(
            map(normalize_value, encoded.dictionary.to_pylist()), values.type
        )
        return normalized.take(encoded.indices)

    return F.arrow_udf(normalize_batch, "string")(text)
