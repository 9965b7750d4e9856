"""Strict parsing of JSON objects."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(
    df: DataFrame, json_col: str, schema_ddl: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into the struct `output_col`, or null if it is not one complete JSON object.

    A field of the wrong type, such as a quoted number, becomes null without affecting other fields.
    A `variant` field distinguishes a missing value (SQL null) from an explicit JSON `null`.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with a random sentinel that the input cannot forge. The parsed array must
    have exactly two elements, the second being the sentinel.
    """
    sentinel = secrets.token_hex(8)
    envelope = F.from_json(
        F.concat(F.lit('{"list":['), json_col, F.lit(f',{{"_token":"{sentinel}"}}]}}')),
        f"list array<struct<{schema_ddl}, _token string>>",
        _STRICT_JSON_OPTIONS,
    )
    values = F.col("_envelope.list")
    is_valid = (F.array_size(values) == 2) & (F.get(values, 1)["_token"] == sentinel)
    return (
        df.withColumn("_envelope", envelope)
        .withColumn(output_col, F.when(is_valid, F.get(values, 0).dropFields("_token")))
        .drop("_envelope")
    )
