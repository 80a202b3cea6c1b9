"""Typed access to JSON message fields, without Python UDFs.

Messages are parsed once into Spark's VARIANT type. The JSON type of each
field (integer, fraction, string, null, absent) is then read with
``schema_of_variant``, so validation and extraction run inside whole-stage
code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
#: An integer with too many digits for BIGINT.
LONG_INTEGER = r"^DECIMAL\((19|[23]\d),0\)$"


def parse(rows: DataFrame, value: Column) -> Column:
    """VARIANT of the text, NULL when the text is not one valid JSON value.

    An object may repeat a key; the last value counts. Spark takes that from a setting of the
    session of ``rows``, which is therefore made here. The parser stops after the first value. Inside an array that ends in a
    marker, anything after the value moves the marker or breaks the array.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"#end#"]')))
    alone = ((F.try_variant_get(listed, "$[1]", "string") == "#end#")
             & F.variant_get(listed, "$[2]", "variant").isNull())
    return F.when(alone, F.variant_get(listed, "$[0]", "variant"))


def is_object(value: Column, parsed: Column) -> Column:
    """True when the text is a JSON object (not an array, scalar or junk)."""
    return F.coalesce(parsed.isNotNull() & value.rlike(r"^\s*\{"), F.lit(False))


def kind(parsed: Column, key: str) -> Column:
    """JSON type of a top-level field: NULL absent, 'VOID' null, 'BIGINT', 'STRING', ..."""
    return F.schema_of_variant(F.variant_get(parsed, f"$.{key}", "variant"))


def present(k: Column) -> Column:
    """The field exists and is not JSON null."""
    return k.isNotNull() & (k != "VOID")


def is_integer(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS)


def is_number(k: Column) -> Column:
    return is_integer(k) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def is_string(k: Column) -> Column:
    return k == "STRING"


def get(parsed: Column, key: str, type_name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{key}", type_name)


def integer_or_null(parsed: Column, key: str) -> Column:
    """The field as BIGINT when it is a JSON integer, else NULL."""
    return F.when(is_integer(kind(parsed, key)), get(parsed, key, "bigint"))


def python_text(value: Column, parsed: Column, key: str) -> Column:
    """The field of the message ``value`` as Python's ``str()`` shows the decoded value.

    Strings without quotes, integers in digits, numbers with a fraction or
    exponent as the shortest float text ('0.0', '2.5'), ``None`` when null
    or absent, ``True``/``False`` for booleans. An integer too long for VARIANT, which keeps it as
    a float, is taken from the message text.
    """
    number = get(parsed, key, "double")
    digits = F.filter(F.regexp_extract_all(value, F.lit(rf'"{key}"\s*:\s*(-?[0-9]{{39,}})\s*[,}}]'), F.lit(1)),
                      lambda d: d.cast("double") == number)
    k = kind(parsed, key)
    node = F.variant_get(parsed, f"$.{key}", "variant")
    return (F.when(k.isNull() | (k == "VOID"), F.lit("None"))
            .when(k == "STRING", get(parsed, key, "string"))
            .when(k == "BOOLEAN", F.initcap(F.to_json(node)))
            .when(is_integer(k) | k.rlike(LONG_INTEGER), F.to_json(node))
            .when(is_number(k), F.coalesce(F.try_element_at(digits, F.lit(-1)), float_text(number)))
            .otherwise(F.to_json(node)))


def float_text(x: Column) -> Column:
    """A double as Python's ``repr``: the shortest decimal, always with a fraction.

    500 gives '500.0' and 597.5 gives '597.5'. Java writes small and large numbers as digits with
    an exponent; the point is moved within those digits, so none is lost. Magnitudes beyond 1e16
    keep the exponent.
    """
    text = x.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.rtrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    moved = (F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
             .otherwise(F.concat(F.left(digits, exponent + 1), F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))))
    integral = (x == F.floor(x)) & (F.abs(x) < 1e16)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(integral, F.concat(x.cast("decimal(20,0)").cast("string"), F.lit(".0")))
            .when((F.abs(x) < 1e16) & text.contains("E"), F.concat(F.when(x < 0, "-").otherwise(""), moved))
            .otherwise(text))


def decode(value: Column, schema) -> Column:
    """JSON text to a struct of ``schema``; extra fields are ignored.

    Use ``df.select(decode(...).alias("m")).select("m.*")`` to flatten.
    Malformed text gives a struct of NULLs (PERMISSIVE parsing).
    """
    return F.from_json(value, schema, {"mode": "PERMISSIVE"})
