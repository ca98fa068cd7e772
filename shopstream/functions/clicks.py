"""Strict decoding of JSON click payloads.

A payload decodes when it is valid UTF-8 holding one JSON object (double
quotes only) whose clickId, userId, ip and request are non-null JSON strings;
status and bytes are integers, or strings holding an integer, within 32 bits
(absent or null gives 0); knownIp is a boolean (absent or null gives false);
productId, referrer and userAgent are optional strings. Other fields are
ignored and nothing is trimmed or recased.

The payload is parsed once into a VARIANT, taken apart into its fields once, and
every field is checked by its JSON type, which keeps the whole decode in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.schemas import CLICK_FIELDS

REQUIRED_STRINGS = ["clickId", "userId", "ip", "request"]
OPTIONAL_STRINGS = ["productId", "referrer", "userAgent"]
INTEGERS = ["status", "bytes"]

_FIELDS = "_click_fields"
_TEXT = "_click_text"


def _kind(field: str) -> Column:
    # JSON type name of one field: STRING, BIGINT, BOOLEAN, VOID (absent or json null),
    # DECIMAL(..)/DOUBLE, OBJECT<..>, ARRAY<..>.
    return F.col(f"{_FIELDS}.kinds.{field}")


def _text(field: str) -> Column:
    return F.col(f"{_FIELDS}.texts.{field}")


def _int_value(field: str) -> Column:
    """A 32-bit integer field sent as a JSON integer or as integer text.

    Absent or null gives 0; anything else (fractions, other text, values
    outside 32 bits, other JSON types) gives null, which fails the decode.
    """
    kind, text = _kind(field), _text(field)
    return (F.when(kind == "VOID", F.lit(0))
            .when(kind.isin("BIGINT", "STRING") & text.rlike(r"^-?[0-9]+$"), text.try_cast("int")))


def _with_parsed_object(df: DataFrame, payload: str, fields: list[str]) -> DataFrame:
    """Add the payload's text, and the ``kinds`` and ``texts`` of its ``fields``; null unless it is exactly one JSON object.

    The parser ignores what follows a complete value. The text is therefore parsed as the first of two
    array elements, the second being its own hash, which no text can contain: anything that ends the
    array early or adds elements shows.
    """
    # A field that occurs twice is no error, also in sessions that this library did not set up.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    out = df.withColumn(_TEXT, F.col(payload).cast("string"))
    wrapped = f"concat('[', {_TEXT}, ',', cast(xxhash64({_TEXT}) as string), ']')"
    parsed = F.when(F.expr(f"is_valid_utf8({_TEXT})") & F.col(_TEXT).rlike(r"^[ \t\r\n]*\{"),
                    F.expr(f"try_parse_json({wrapped})"))
    # Each step comes out of a one-element explode, so that the filters and columns above read its
    # result: beside or below a plain projection they would repeat the whole parse, in code too long
    # for the JVM to compile.
    whole = F.expr(f"try_variant_get({_FIELDS}, '$[1]', 'bigint') = xxhash64({_TEXT}) "
                   f"and variant_get({_FIELDS}, '$[2]') is null")
    parts = F.struct(*[F.expr(f"try_variant_get({_FIELDS}, '$[0]', 'struct<{', '.join(f'{f}: {kind}' for f in fields)}>')")
                       .alias(name) for name, kind in (("raw", "variant"), ("texts", "string"))])
    kinds = F.struct(*[F.coalesce(F.expr(f"schema_of_variant({_FIELDS}.raw.{f})"), F.lit("VOID")).alias(f) for f in fields])
    for step in (parsed, F.when(whole, parts),
                 F.when(F.col(_FIELDS).isNotNull(), F.struct(kinds.alias("kinds"), F.col(f"{_FIELDS}.texts")))):
        out = out.withColumn(_FIELDS, F.explode(F.array(step)))
    return out


def with_decoded_click(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the ten click fields, ``decoded`` (boolean) and ``reason`` (text or null).

    For rows that do not decode the click fields are null and ``reason`` names
    the first failed check.
    """
    out = _with_parsed_object(df, payload, CLICK_FIELDS)

    checks: list[tuple[Column, str]] = [
        (F.col(payload).isNull(), "null payload"),
        (F.length(F.col(payload)) == 0, "empty payload"),
        (~F.expr(f"is_valid_utf8({_TEXT})"), "invalid utf-8"),
        (F.col(_FIELDS).isNull(), "not a json object"),
    ]
    for field in REQUIRED_STRINGS:
        checks.append((_kind(field) == "VOID", f"missing {field}"))
        checks.append((_kind(field) != "STRING", f"{field} is not a string"))
    for field in INTEGERS:
        checks.append((_int_value(field).isNull(), f"{field} is not a 32-bit integer"))
    checks.append((~_kind("knownIp").isin("VOID", "BOOLEAN"), "knownIp is not a boolean"))
    for field in OPTIONAL_STRINGS:
        checks.append((~_kind(field).isin("VOID", "STRING"), f"{field} is not a string"))

    reason = F.lit(None).cast("string")
    for cond, text_reason in reversed(checks):
        reason = F.when(cond, F.lit(text_reason)).otherwise(reason)
    # Every field below depends on the outcome: the explode keeps the checks from running once per field.
    out = out.withColumn("reason", F.explode(F.array(reason))).withColumn("decoded", F.col("reason").isNull())

    ok = F.col("decoded")
    values = {
        **{f: _text(f) for f in REQUIRED_STRINGS + OPTIONAL_STRINGS},
        **{f: _int_value(f) for f in INTEGERS},
        "knownIp": F.coalesce(_text("knownIp") == "true", F.lit(False)),
    }
    for field in CLICK_FIELDS:
        out = out.withColumn(field, F.when(ok, values[field]))
    return out.drop(_FIELDS, _TEXT)


def with_payload_user_id(df: DataFrame, payload: str = "payload", out: str = "userId") -> DataFrame:
    """Add ``out``: the string userId of a JSON-object payload, else null."""
    df = _with_parsed_object(df, payload, ["userId"])
    return df.withColumn(out, F.when(_kind("userId") == "STRING", _text("userId"))).drop(_FIELDS, _TEXT)
