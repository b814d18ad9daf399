"""Column functions of the keyword classifier.

All of them compile to JVM expressions (``CASE WHEN`` over ``rlike``,
``regexp_extract_all``, array functions), so classification is a
shuffle-free projection inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.functions.text import col_
from riskledger.vocab import (
    DEFAULT_CATEGORY,
    DEFAULT_SEVERITY,
    ENTITY_AMOUNT_PATTERN,
    ENTITY_WORD_PATTERN,
    HIGH_SEVERITIES,
    KEYWORD_RULES,
    MAX_ENTITY_WORDS,
    MAX_KEY_ENTITIES,
    SEVERITY_IMPACT_EUR,
)

# U: Unicode \w, \b, \s and \d as in Python; d: '.' stops only at '\n'.
_RULE_FLAGS = "(?Ud)"


def rule_match(text, rules=KEYWORD_RULES) -> Column:
    """Struct (risk_category, severity) of the first rule matching the lower-cased text.

    Null, empty or unmatched text gets the default category with severity Low.
    """
    lowered = F.lower(col_(text))
    result = None
    for pattern, category, severity in rules:
        hit = lowered.rlike(_RULE_FLAGS + pattern)
        value = F.struct(F.lit(category).alias("risk_category"), F.lit(severity).alias("severity"))
        result = F.when(hit, value) if result is None else result.when(hit, value)
    default = F.struct(F.lit(DEFAULT_CATEGORY).alias("risk_category"), F.lit(DEFAULT_SEVERITY).alias("severity"))
    return default if result is None else result.otherwise(default)


def entity_words(text) -> Column:
    """First five capitalised words of three or more ASCII letters, repeats included."""
    found = F.regexp_extract_all(col_(text), F.lit("(?U)" + ENTITY_WORD_PATTERN), 0)
    return F.slice(F.coalesce(found, F.array().cast("array<string>")), 1, MAX_ENTITY_WORDS)


def entity_amounts(text) -> Column:
    """Every euro amount as written: 'EUR' or '€', one optional space, digits, commas and dots."""
    found = F.regexp_extract_all(col_(text), F.lit("(?U)" + ENTITY_AMOUNT_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def key_entities(text) -> Column:
    """Words then amounts, later repeats removed, cut to five."""
    return F.slice(F.array_distinct(F.concat(entity_words(text), entity_amounts(text))), 1, MAX_KEY_ENTITIES)


def impact_for_severity(severity) -> Column:
    """Rule-based impact estimate in EUR for a severity label."""
    lookup = F.create_map(*[x for k, v in SEVERITY_IMPACT_EUR.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, col_(severity))


def recommended_action(category, severity) -> Column:
    """Escalation sentence naming the category up to its first comma and a deadline."""
    deadline = F.when(col_(severity).isin(*HIGH_SEVERITIES), F.lit("24 hours")).otherwise(F.lit("5 business days"))
    return F.format_string(
        "Escalate to the %s control owner for review within %s.", F.substring_index(col_(category), ",", 1), deadline
    )


def rule_rationale(category) -> Column:
    """Rationale text of a rule-based record, quoting the category."""
    return F.format_string("Keyword match against a '%s' pattern (mock mode — no LLM call made).", col_(category))


def digest_line(severity, category, text) -> Column:
    """Console line: severity right-aligned to 8, category, first 70 characters, '...'."""
    return F.concat(
        F.lit("- ["),
        F.format_string("%8s", col_(severity)),
        F.lit("] "),
        col_(category),
        F.lit(": "),
        F.substring(F.coalesce(col_(text), F.lit("")), 1, 70),
        F.lit("..."),
    )
