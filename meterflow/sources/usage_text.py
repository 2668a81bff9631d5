"""Raw usage text: JSON lines read under the fixed 45-field raw schema.

A line is taken after trimming white space; blank lines yield nothing.  A line
is accepted when it is one JSON object whose known fields hold values of their
raw types: integral numbers for bigint fields, numbers for double fields,
``true``/``false`` for the boolean, and any scalar for string fields.  Null and
missing fields are null, unknown fields are ignored, keys match exactly.

Everything else is rejected with a reason, ``not_object`` or ``bad_type``, and
kept in a quarantine so it can be inspected and replayed.  Parsing is one
``from_json`` per line (JVM side, no inference); only the rare lines that need
a second look are parsed again as variants.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schema import RAW_FIELDS, RAW_USAGE_SCHEMA, STORED_COLUMNS
from meterflow.sources.tables import spread

CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(RAW_USAGE_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType(), True)])
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
_JSON_WHITESPACE = " \t\n\r"
_STRING_FIELDS = [n for n, t in RAW_FIELDS if isinstance(t, T.StringType)]
# A structural (unescaped) key of a string field followed by an object or array.
_NESTED_IN_STRING = r'(?<!\\)"(' + "|".join(_STRING_FIELDS) + r')"\s*:\s*[\[{]'

# Something other than the structure's next character after a closing brace: in a string, or a second value.
_AFTER_OBJECT = r"\}\s*[^\s,}\]]"

REASON_NOT_OBJECT = "not_object"
REASON_BAD_TYPE = "bad_type"


def json_values(text: Column) -> Column:
    """The JSON values a text holds, as an array of variants; null if it is not JSON.

    The parser reads one value and ignores what follows, so the text is read as
    the inside of an array.  Two values without a comma are no JSON then.
    """
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")


def _is_json_object(text: Column) -> Column:
    values = json_values(text)
    return F.coalesce((F.size(values) == 1) & F.schema_of_variant(F.get(values, F.lit(0))).startswith("OBJECT"), F.lit(False))


def _string_field_holds_container(text: Column) -> Column:
    """True when a known string field holds an object or array (strict parse)."""
    v = F.try_parse_json(text)
    checks = [F.coalesce(F.schema_of_variant(F.try_variant_get(v, f"$.{n}", "variant"))
                         .rlike("^(OBJECT|ARRAY)"), F.lit(False)) for n in _STRING_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def classify_usage_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line; add ``_raw`` (parsed struct) and ``_reason``.

    ``_reason`` is null for accepted lines, ``blank`` for blank ones and
    ``not_object`` / ``bad_type`` for rejected ones.  All input columns stay.
    """
    text = F.btrim(F.col(line_col), F.lit(_JSON_WHITESPACE))
    parsed = F.from_json(text, _PARSE_SCHEMA, _JSON_OPTIONS)
    shaped = text.startswith("{") & text.endswith("}")
    df = lines.withColumn("_text", text).withColumn("_raw", parsed)
    lenient_ok = F.col("_raw").isNotNull() & F.col(f"_raw.{CORRUPT}").isNull() & shaped
    # Spark renders an object held by a string field as text; catch it here.
    suspicious = F.col("_text").rlike(_NESTED_IN_STRING)
    nested = F.when(suspicious, _string_field_holds_container(F.col("_text"))).otherwise(F.lit(False))
    single = ~F.col("_text").rlike(_AFTER_OBJECT) | _is_json_object(F.col("_text"))
    reason = (
        F.when(F.col("_text") == "", F.lit("blank"))
        .when(lenient_ok & ~nested & single, F.lit(None).cast("string"))
        .when(shaped & _is_json_object(F.col("_text")), F.lit(REASON_BAD_TYPE))
        .otherwise(F.lit(REASON_NOT_OBJECT))
    )
    return df.withColumn("_reason", reason).drop("_text")


def accepted_records(classified: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines as raw usage records: ``keep`` columns then the 45 raw fields."""
    return (classified.where(F.col("_reason").isNull())
            .select(*[F.col(k) for k in keep], *[F.col(f"_raw.{c}").alias(c) for c in STORED_COLUMNS]))


def rejected_lines(classified: DataFrame, keep: list[str] | tuple[str, ...] = (),
                   line_col: str = "line") -> DataFrame:
    """Rejected lines, untouched, with their reason."""
    return (classified.where(F.col("_reason").isin(REASON_NOT_OBJECT, REASON_BAD_TYPE))
            .select(*[F.col(k) for k in keep], F.col(line_col).alias("line"), F.col("_reason").alias("reason")))


def scan_usage_lines(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("file_path", "line_no"),
                     line_col: str = "line") -> DataFrame:
    """Accepted raw usage records of a DataFrame of text lines."""
    return accepted_records(classify_usage_lines(lines, line_col), keep)


def read_usage_text_files(spark: SparkSession, paths: list[str],
                          ignore_corrupt_files: bool = True) -> DataFrame:
    """Text lines of usage files (gzip or plain) with their source path.

    Unreadable files, such as a ``.json.gz`` that is not gzip, are skipped
    rather than failing the run when ``ignore_corrupt_files`` is set.  The
    result feeds :func:`classify_usage_lines`.
    """
    lines = (spark.read.option("ignoreCorruptFiles", str(ignore_corrupt_files).lower())
             .text(paths)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))
    # Gzip files do not split: one task per file unless spread.
    return spread(lines)


def infer_usage_schema(lines: DataFrame, line_col: str = "line") -> str:
    """DDL of the schema that the object lines of ``lines`` imply.

    The schema is merged JVM side by ``schema_of_variant_agg``; only the one
    resulting type string reaches the driver.
    """
    text = F.btrim(F.col(line_col), F.lit(_JSON_WHITESPACE))
    v = F.try_parse_json(text)
    objects = lines.select(v.alias("v")).where(F.schema_of_variant(F.col("v")).startswith("OBJECT"))
    found = objects.select(F.schema_of_variant_agg(F.col("v"))).first()[0]
    if not found or not found.startswith("OBJECT"):
        return "STRUCT<>"
    # Variant type names are DDL type names, except objects, which are structs.
    return re.sub(r"\bOBJECT<", "STRUCT<", found)


def read_usage_json_inferred(lines: DataFrame, line_col: str = "line",
                             keep: list[str] | tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Usage text read with a schema inferred from the data itself.

    The fixed schema is the normal path; inference is kept for exploring a
    delivery whose layout is unknown.  Lines that are not JSON objects are
    left out; every field found in some line becomes a column.
    """
    ddl = infer_usage_schema(lines, line_col)
    text = F.btrim(F.col(line_col), F.lit(_JSON_WHITESPACE))
    parsed = lines.select(*[F.col(k) for k in keep],
                          F.from_json(text, ddl, {"allowSingleQuotes": "false"}).alias("_rec"),
                          _is_json_object(text).alias("_obj"))
    return parsed.where(F.col("_obj")).select(*[F.col(k) for k in keep], "_rec.*")
