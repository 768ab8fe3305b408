"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Everything is built from Spark SQL functions.  A pattern's matches and the
pieces between them give the positions of all matches, in code points.

The patterns match what their plain forms in the comments match.  They only
add that a run of characters is entered at its start and never given back, so
long runs of digits or letters take linear time and no deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# [0-9]([\x20-]?[0-9])+, of 16 digits or more
CARD = r"(?<![0-9])(?=[0-9](?:[\x20-]?[0-9]){15})[0-9]++(?:[\x20-][0-9]++)*+"
# \+[0-9][\x20().0-9-]+[0-9]
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Country, two check digits and the account, in groups of four or unspaced.

    The country sets the length, so a capital word that follows is left out.
    Countries that are not listed may have any length.
    """
    group = r"(?:\x20?[A-Z0-9]{4})"
    forms = [f"(?:{countries})[0-9]{{2}}{group}{{{length // 4 - 1}}}"
             + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
             for length, countries in IBAN_COUNTRIES.items()]
    forms.append(rf"(?!{'|'.join(IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}{group}{{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


IBAN = _iban_pattern()
# Numbers without a country code; only context words make them phone numbers.
LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

#: Kinds that are always reported once confirmed, in report order, then those the score decides on.
BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("iban", "local_phone")

#: Words near a match that speak for its kind.
CONTEXT = {
    "email": "mail|contact|write to|address",
    "ip": "ip|server|host|address|login",
    "card": "card|visa|credit|payment|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|llame",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "local_phone": "phone|tel|call|mobile|fax|telefon|llame",
}
#: Score of a confirmed match, and what a context word nearby adds.
SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_SCORE = 0.1
LOCAL_CONTEXT_SCORE = 0.4
#: Code points before a match that count as near.
NEAR = 40
#: Score from which the kinds beyond the base ones are reported.
LEAST_SCORE = 0.5


def _matches(text: Column, pattern: str) -> Column:
    """``array<struct<at, end, value, before>>`` of all matches, left to right."""
    pairs = F.filter(
        F.arrays_zip(F.split(text, pattern).alias("gap"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")),
        lambda p: p["value"].isNotNull())  # the piece after the last match has no value

    def step(state: Column, pair: Column) -> Column:
        at = state["upto"] + F.char_length(pair["gap"])
        return F.struct((at + F.char_length(pair["value"])).alias("upto"),
                        F.concat(state["starts"], at.cast("string"), F.lit(",")).alias("starts"))

    # Starts gather in a string: appending to an array would copy all its elements each time.
    starts = F.aggregate(pairs, F.struct(F.lit(0).alias("upto"), F.lit("").alias("starts")), step,
                         lambda state: F.split(state["starts"], ","))

    def hit(pair: Column, start: Column) -> Column:
        at = start.cast("int")
        return F.struct(at.alias("at"), (at + F.char_length(pair["value"])).alias("end"),
                        pair["value"].alias("value"), F.right(pair["gap"], F.lit(NEAR)).alias("before"))

    return F.zip_with(pairs, F.slice(starts, F.lit(1), F.size(pairs)), hit)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an unspaced IBAN has valid check digits."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(letter >= 10, rest * 100 + letter).otherwise(rest * 10 + F.ascii(char) - 48) % 97

    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.split(F.regexp_replace(value, r"(?<![0-9])0+(?=[0-9])", ""), r"\.")
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (p.try_cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return passes_mod_97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


#: A pattern that is quick to rule out, for texts without a match.
_HINT = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]",
         "iban": r"[A-Z]{2}[0-9]{2}", "local_phone": r"[0-9]{3}[\x20.-][0-9]{4}"}
_PATTERN = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": IBAN, "local_phone": LOCAL_PHONE}


def _found(text: Column, kind: str) -> Column:
    """Confirmed matches of a kind as ``array<struct<kind, start, end, score>>``; null if none can be."""
    bonus = LOCAL_CONTEXT_SCORE if kind == "local_phone" else CONTEXT_SCORE

    def scored(m: Column) -> Column:
        near = m["before"].rlike(f"(?i)\\b(?:{CONTEXT[kind]})")
        score = F.lit(SCORE[kind]) + F.when(near, bonus).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), m["at"].alias("start"), m["end"].alias("end"), score.alias("score"))

    hits = F.transform(F.filter(_matches(text, _PATTERN[kind]), lambda m: _confirmed(kind, m["value"])), scored)
    if kind in MORE_KINDS:
        hits = F.filter(hits, lambda h: h["score"] >= LEAST_SCORE)
    return F.when(text.rlike(_HINT[kind]), hits)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``entities``: ``array<struct<kind, start, end, score>>``.

    Positions are code points, the end exclusive.  Kinds come in the order
    email, ip, card, phone, iban, local_phone, and by start within a kind.
    A match that fails its check (parts of an address above 255, a wrong Luhn
    or mod-97 digit, too few or too many digits) is dropped.  Null and empty
    texts have an empty array.  An existing column ``entities`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    empty = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, score: double>>)")
    return documents.withColumn(
        "entities", F.concat(*[F.coalesce(_found(body, kind), empty) for kind in BASE_KINDS + MORE_KINDS]))


def spans(entities: Column) -> Column:
    """Entities written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(
        entities, lambda e: F.concat_ws(":", e["kind"], e["start"].cast("string"), e["end"].cast("string"))), ",")
