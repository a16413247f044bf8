"""Find personal data: patterns propose spans, checksums confirm them, context words score them.

Everything is JVM-side expressions over one row, so there is no shuffle. The
patterns use possessive repeats and start only where a run of their characters
starts, which keeps them linear on long unbroken text and off the Java stack.

Kinds, in order: ``email``, ``ip`` (four parts up to 255), ``card`` (16 to 19
digits passing the Luhn check), ``phone`` (international, 8 to 15 digits),
``iban`` (passing the mod-97 check) and ``tel`` (a national number, only
reported with a word such as "phone" near it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import text_or_empty

#: Pattern, score without context, words that raise the score when they are near.
KINDS: dict[str, tuple[str, float, str]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "mail|contact|write|kontakt|correo|courriel",
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|server|login"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|karte|carte|tarjeta|pay"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|call|tel|fax|mobile|anruf|appel|llam"),
    "iban": (
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    "tel": (
        r"(?<![0-9+(.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        "phone|call|tel|fax|mobile|anruf|appel|llam",
    ),
}
BASE_KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 modulo 97, its first four characters moved to the end."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    rest = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda a, c: F.when(c.rlike("[0-9]"), (a * 10 + c.cast("int")) % 97).otherwise(
            (a * 100 + F.ascii(c) - 55) % 97
        ),
    )
    return rest == 1


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return mod97_valid(F.regexp_replace(value, " ", ""))
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as ``start, end, value``; in code points, end exclusive.

    The text between the matches gives their places: each starts after all gaps
    and matches before it.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    none = F.lit(None).cast("array<struct<start:int,end:int,value:string>>")
    placed = F.aggregate(
        pairs,
        F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast("array<struct<start:int,end:int,value:string>>")).alias("found")),
        lambda a, x: F.when(x["value"].isNull(), a).otherwise(
            F.struct(
                (a["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
                F.concat(
                    a["found"],
                    F.array(
                        F.struct(
                            (a["at"] + F.length(x["gap"])).alias("start"),
                            (a["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                            x["value"].alias("value"),
                        )
                    ),
                ).alias("found"),
            )
        ),
        lambda a: a["found"],
    )
    return placed


def spans_of(text: Column, kind: str, reach: int = 40, least: float = 0.5) -> Column:
    """The confirmed spans of one kind, scored.

    A context word within ``reach`` characters before the span, or half as many
    after it, adds 0.2, or 0.4 to a kind that has no checksum and no fixed
    form. Only kinds beyond the base ones are dropped for a score under ``least``.
    """
    pattern, score, words = KINDS[kind]
    gain = 0.4 if kind == "tel" else 0.2

    def scored(x: Column) -> Column:
        first = F.greatest(x["start"] - reach, F.lit(0))
        around = F.concat(
            F.substr(text, first + 1, x["start"] - first), F.lit(" "), F.substr(text, x["end"] + 1, F.lit(reach // 2))
        )
        near = F.when(F.lower(around).rlike(words), gain).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"),
            x["start"].alias("start"),
            x["end"].alias("end"),
            x["value"].alias("value"),
            (F.lit(score) + near).alias("score"),
        )

    confirmed = F.transform(F.filter(matches(text, pattern), lambda x: _valid(kind, x["value"])), scored)
    if kind not in BASE_KINDS:
        confirmed = F.filter(confirmed, lambda x: x["score"] >= least)
    return F.when(text.rlike(pattern), confirmed).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, reach: int = 40, least: float = 0.5) -> DataFrame:
    """``doc_id, spans``: every span of every document, by kind and place.

    A ``tel`` span inside an international number is part of that number and
    not listed. Null and empty texts have no spans; repeated rows each give a row.
    """
    text = text_or_empty("text")
    found = docs.select("doc_id", *[spans_of(text, kind, reach, least).alias(kind) for kind in KINDS])
    apart = F.filter(
        "tel", lambda t: ~F.exists("phone", lambda p: (p["start"] < t["end"]) & (t["start"] < p["end"]))
    )
    return found.select("doc_id", F.concat(*[k for k in KINDS if k != "tel"], apart).alias("spans"))
