"""Strict parsing of a model's JSON classification reply, in the JVM.

The reply must hold exactly one strict JSON value (double-quoted strings, no
NaN, no repeated keys, nothing after it) that is an object.  Spark's
``try_parse_json`` already rejects single quotes, NaN and repeated keys but
stops after the first value, so the candidate text is parsed twice more:
wrapped in ``[...]`` (a second value or a stray ``}`` makes that fail, and
the array must hold one element) and wrapped as ``{"k": ...}`` (a stray
``]`` makes that fail).  A text passing all three is one strict object.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.functions.parsing import DECIMAL_PATTERN
from riskledger.functions.text import col_, trim_unicode
from riskledger.vocab import REPLY_TEXT_DEFAULTS


def json_candidate(reply) -> Column:
    """Text from the first '{' to the last '}' (line breaks included), else the whole text."""
    reply = col_(reply)
    span = F.regexp_extract(reply, r"(?s)\{.*\}", 0)
    return F.when(span == "", reply).otherwise(span)


def strict_json_object(text) -> Column:
    """The parsed VARIANT when ``text`` is exactly one strict JSON object, else null."""
    text = col_(text)
    value = F.try_parse_json(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    single = F.size(F.try_variant_get(in_array, "$", "array<variant>")) == 1
    is_object = F.schema_of_variant(value).startswith("OBJECT")
    ok = value.isNotNull() & in_array.isNotNull() & in_object.isNotNull() & single & is_object
    return F.when(ok, value)


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _absent(v: Column, key: str) -> Column:
    return _field(v, key).isNull()


def _text_field(v: Column, key: str, default) -> Column:
    """Absent key -> default; explicit null -> null; otherwise the value as text."""
    return F.when(_absent(v, key), F.lit(default)).otherwise(F.try_variant_get(v, f"$.{key}", "string"))


def _impact(v: Column):
    """(value, usable) of estimated_financial_impact_eur under the reply rules.

    A number gives its value; absent, null, '', false, an empty list or an
    empty object give 0; a string holding a decimal number gives that number;
    true gives 1; any other value makes the reply unusable.
    """
    f = _field(v, "estimated_financial_impact_eur")
    kind = F.schema_of_variant(f)
    as_text = F.try_variant_get(f, "$", "string")
    numeric = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    stripped = trim_unicode(as_text)
    empty_list = kind.startswith("ARRAY") & (F.size(F.try_variant_get(f, "$", "array<variant>")) == 0)
    zero = (
        f.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (as_text == ""))
        | (kind == "OBJECT<>")
        | empty_list
        | ((kind == "BOOLEAN") & (as_text == "false"))
    )
    value = (
        F.when(zero, F.lit(0.0))
        .when(numeric, F.try_variant_get(f, "$", "double"))
        .when((kind == "STRING") & stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))
        .when(kind == "BOOLEAN", F.lit(1.0))
    )
    usable = zero | numeric | ((kind == "STRING") & stripped.rlike(DECIMAL_PATTERN)) | (kind == "BOOLEAN")
    return value, usable


def reply_variant(reply_text) -> Column:
    """The reply's strict JSON object as a VARIANT, or null when the reply holds none."""
    return strict_json_object(json_candidate(reply_text))


def parse_reply(reply_text) -> Column:
    """Struct (ok, risk_category, severity, estimated_financial_impact_eur,
    recommended_action, key_entities, rationale) for one reply text.

    When ``ok`` is false all six fields are null.
    """
    return reply_fields(reply_variant(reply_text))


def reply_fields(v) -> Column:
    """The parse struct from a reply VARIANT (see :func:`reply_variant`).

    Materialise the variant as a column first so the text is parsed once per
    reply, whatever the number of fields read from it.
    """
    v = col_(v)
    impact, impact_ok = _impact(v)
    entities = F.when(_absent(v, "key_entities"), F.array().cast("array<string>")).otherwise(
        F.try_variant_get(v, "$.key_entities", "array<string>")
    )
    ok = F.coalesce(v.isNotNull() & impact_ok, F.lit(False))

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return F.struct(
        ok.alias("ok"),
        keep(_text_field(v, "risk_category", REPLY_TEXT_DEFAULTS["risk_category"])).alias("risk_category"),
        keep(_text_field(v, "severity", REPLY_TEXT_DEFAULTS["severity"])).alias("severity"),
        keep(impact).alias("estimated_financial_impact_eur"),
        keep(_text_field(v, "recommended_action", REPLY_TEXT_DEFAULTS["recommended_action"])).alias("recommended_action"),
        keep(entities).alias("key_entities"),
        keep(_text_field(v, "rationale", REPLY_TEXT_DEFAULTS["rationale"])).alias("rationale"),
    )
