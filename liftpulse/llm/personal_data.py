"""Personal data in texts: patterns propose spans, checksums confirm them.

Everything is a column expression.  The text between the matches of a pattern
(``split``) and the matches themselves (``regexp_extract_all``) give the code
points at which each match starts and ends.  Patterns use possessive
quantifiers, so their time grows with the text and not with its square, and no
pattern recurses on long runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from liftpulse.llm.store import texts_of

# kind: pattern, a cheap pattern every text with a match contains, base score
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9]){11,}+"  # fewer digits are no card
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")
BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
# words that, near a span, make it likelier to be what its kind says
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": "address|host|server|login|client",
    "card": "card|visa|credit|karte|carte|tarjeta|payment",
    "phone": "phone|call|tel|mobile|fax|anruf",
    "iban": "iban|bank|account|konto|compte|cuenta",
}
CONTEXT_CHARS = 40
BLOCK = 256
PLACED = "array<struct<start:int,end:int,match:string,near:string>>"


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""
    backwards = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return total % 10 == 0


def _mod97(iban: Column) -> Column:
    """Whether the check digits of an account number hold."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    rest = F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), lambda a, c: F.when(
        c.between("0", "9"), (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return _mod97(match) if kind == "iban" else F.lit(True)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Confirmed spans of one kind, in order, with a score that nearby words raise."""
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(F.transform(matches, lambda m: m).alias("match"), F.slice(between, 1, F.size(matches)).alias("before"),
                         F.slice(between, 2, F.size(matches)).alias("after"))

    def placed_from(end: Column, some: Column) -> Column:
        """Where the last of ``some`` matches ends, and all of them with their places."""
        start = F.struct(end.alias("end"), F.array().cast(PLACED).alias("found"))
        return F.aggregate(some, start, lambda a, s: F.struct(
            (a["end"] + F.length(s["before"]) + F.length(s["match"])).alias("end"),
            F.concat(a["found"], F.array(F.struct(
                (a["end"] + F.length(s["before"])).alias("start"),
                (a["end"] + F.length(s["before"]) + F.length(s["match"])).alias("end"), s["match"].alias("match"),
                F.concat(F.substring(s["before"], -CONTEXT_CHARS, CONTEXT_CHARS), F.lit(" "),
                         F.substring(s["after"], 1, CONTEXT_CHARS)).alias("near")))).alias("found")))

    def in_blocks(all_steps: Column) -> Column:
        """Places of all matches, one block after the other: a list that grows is copied for each step."""
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(all_steps) - 1), F.lit(BLOCK)),
                             lambda first: F.slice(all_steps, first + 1, F.lit(BLOCK)))
        start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{PLACED}>").alias("found"))
        return F.flatten(F.aggregate(blocks, start, lambda a, some: F.get(F.transform(
            F.array(placed_from(a["end"], some)), lambda now: F.struct(
                now["end"].alias("end"), F.concat(a["found"], F.array(now["found"])).alias("found"))), F.lit(0)))["found"])

    placed = F.get(F.transform(F.array(steps), in_blocks), F.lit(0))

    def scored(s: Column) -> Column:
        bonus = F.when(F.lower(s["near"]).rlike(CONTEXT[kind]), 0.1).otherwise(0.0)
        return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        s["end"].alias("end"), F.round(F.lit(BASE_SCORES[kind]) + bonus, 2).alias("score"))

    return F.transform(F.filter(placed, lambda s: _confirmed(kind, s["match"])), scored)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: confirmed spans of every whole text, by start, then kind.

    ``spans`` is an array of ``(start, kind, end, score)``; ``kind`` indexes
    ``KINDS``, positions are code points and ``end`` is exclusive.  NULL and
    empty texts have an empty array; repeated rows keep a row each.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,score:double>>")
    text = F.col("text")
    likely = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"),
              "phone": text.rlike(r"\+[0-9]"), "iban": text.rlike("[A-Z]{2}[0-9]{2}")}
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": IBAN}
    found = [F.when(likely[k], _spans(text, k, patterns[k])).otherwise(none) for k in KINDS]
    return texts_of(docs).select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts for each base kind, a digest of the base spans, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(BASE_KINDS)),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))
