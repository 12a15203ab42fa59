"""Personal data in texts: e-mail and IP addresses, card, phone and account numbers.

Regular expressions propose spans, checks of their content confirm them
(number ranges, the Luhn and mod-97 checksums), and words shortly before a
span raise or lower its score. All of it runs inside Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban")

# Quantifiers whose continuation cannot start with what they match are
# possessive: the matches are the same, long runs cost linear time and no
# stack. A match that could start within a run starts at the run's beginning,
# or where the match before it ended (\G).
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
# A text without this character or pattern has no match; cheaper to look for.
_HINTS = {"email": "@", "phone": "+"}

BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
# So many spans are put together at a time.
PORTION = 128
_SPAN = "struct<kind:string,start:int,end:int,score:double,match:string>"
# Words within CONTEXT characters before a span, and what they add to its score.
CONTEXT = 40
CONTEXT_WORDS = {
    "email": (r"(?i)\b(?:mail|e-mail|contact|write)\b", 0.1),
    "ip": (r"(?i)\b(?:version|release|section|chapter)\b", -0.4),
    "card": (r"(?i)\b(?:card|visa|mastercard|credit|payment|karte|carte|tarjeta)\b", 0.2),
    "phone": (r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", 0.3),
    "iban": (r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b", 0.1),
}


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _mod_97(account: Column) -> Column:
    """Whether an account number's check digits are right (remainder 1 modulo 97)."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    value = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(
        F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
        lambda rest, c: F.when(F.ascii(c) >= 65, rest * 100 + value(c)).otherwise(rest * 10 + value(c)) % 97) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _mod_97(F.regexp_replace(match, " ", ""))
    return F.lit(True)


def _spans(kind: str, text: Column, matches: Column) -> Column:
    """Spans of the matches: positions follow from the pieces that the matches cut the text into."""
    pieces = F.split(text, PATTERNS[kind], -1)
    words, change = CONTEXT_WORDS[kind]

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        near = F.right(pair["piece"], F.lit(CONTEXT)).rlike(words)
        score = F.lit(BASE_SCORES[kind]) + F.when(near, F.lit(change)).otherwise(F.lit(0.0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        F.round(F.least(score, F.lit(1.0)), 2).alias("score"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.filter(F.arrays_zip(pieces.alias("piece"), matches.alias("match")),
                     lambda p: p["match"].isNotNull())
    none = F.array().cast(f"array<{_SPAN}>")
    # Appending copies what is there, so long lists are put together from short ones.
    portions = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / PORTION).cast("int")), lambda k: F.aggregate(
        F.slice(pairs, k * PORTION + 1, F.lit(PORTION)), F.struct(F.lit(0).alias("at"), none.alias("spans")), add))

    def follow(state: Column, portion: Column) -> Column:
        moved = F.transform(portion["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"),
            s["score"].alias("score"), s["match"].alias("match")))
        return F.struct((state["at"] + portion["at"]).alias("at"), F.array_append(state["spans"], moved).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("spans"))
    found = F.flatten(F.aggregate(portions, nothing, follow)["spans"])
    return F.when(F.size(matches) == 0, none).otherwise(
        F.filter(found, lambda s: _confirmed(kind, s["match"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    Returns ``doc_id`` and ``spans``: an array of ``kind, start, end, score``
    in the order of KINDS, then of position. Positions count code points and
    ``end`` is exclusive. Within a kind, spans do not overlap; different kinds
    may. Null and empty texts have no spans. Repeated rows give repeated
    results; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<string>")

    def matches(kind: str) -> Column:
        found = F.regexp_extract_all(F.col("text"), F.lit(PATTERNS[kind]), F.lit(0))
        if kind in _HINTS:
            found = F.when(F.contains(F.col("text"), F.lit(_HINTS[kind])), found).otherwise(none)
        return found

    matched = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", *[matches(k).alias(k) for k in KINDS])
    spans = F.concat(*[_spans(k, F.col("text"), F.col(k)) for k in KINDS])
    return matched.select("doc_id", F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["score"].alias("score"))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
