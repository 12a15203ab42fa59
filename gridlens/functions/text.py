"""Text expressions: fixed-point numbers, one-line messages, tokens."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from gridlens.functions.numbers import round_half_up

# Maximal runs of two or more letters, digits or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def fixed2(c: Column) -> Column:
    """A number with two decimals, rounded half away from zero; NaN as 'nan'."""
    return (F.when(c.isNull(), F.lit("None"))
            .when(F.isnan(c), F.lit("nan"))
            .when(c == float("inf"), F.lit("inf"))
            .when(c == float("-inf"), F.lit("-inf"))
            .otherwise(F.format_string("%.2f", round_half_up(c, 2))))


def text_or_none(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def alert_message(district: Column, alert_type: Column, energy: Column,
                  voltage: Column) -> Column:
    """'district | type | Consumption=x.xx kWh | Voltage=y.yy V'."""
    return F.concat(text_or_none(district), F.lit(" | "), text_or_none(alert_type),
                    F.lit(" | Consumption="), fixed2(energy), F.lit(" kWh | Voltage="),
                    fixed2(voltage), F.lit(" V"))


def news_message(district: Column, category: Column, risk: Column, title: Column) -> Column:
    """'district | category | Risk=r.rr | title'."""
    return F.concat(text_or_none(district), F.lit(" | "), text_or_none(category),
                    F.lit(" | Risk="), fixed2(risk), F.lit(" | "), text_or_none(title))


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))),
                                F.lit(TOKEN_PATTERN), 0)


def unigrams_and_bigrams(toks: Column) -> Column:
    """Tokens followed by each pair of adjacent tokens joined by a space."""
    n = F.size(toks)
    pairs = F.when(n >= 2, F.zip_with(F.slice(toks, 1, n - 1), F.slice(toks, 2, n - 1),
                                      lambda a, b: F.concat(a, F.lit(" "), b))
                   ).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, pairs)
