"""Personal data: regular expressions propose spans, checksums and context decide.

Every kind has a pattern for candidates, a validator (Luhn for cards, mod 97 for bank
accounts, value and length limits) and a score.  Words near a candidate that speak of
such data raise its score; a span is kept from ``min_score`` on.  The basic kinds
(``email``, ``ip``, ``card``, ``phone``) reach it by their validator alone; access keys
need a telling word nearby.

Spans are positions in characters (code points), end exclusive.  Candidates of a kind are
found from left to right without overlap; a rejected one isn't tried again with other
bounds.  Spans of different kinds may overlap.  A null text has no spans.  The country
tells where a bank account number ends, whatever words or numbers follow it.

All steps are built-in column expressions.  Patterns use possessive quantifiers and only
start where a run of their first characters starts, so their time stays in proportion to
the text.  ``\\G`` keeps a start right behind the previous match possible.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.texts import read_documents

SPAN = "struct<kind:string,start:int,end:int,score:double>"
CONTEXT_CHARS = 40
# Length of an international bank account number by country.
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
ACCOUNT = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                   for length, countries in ACCOUNT_COUNTRIES.items())


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether 13 to 19 digits, separators ignored, pass the Luhn checksum."""
    digits = F.reverse(digits_of(number))
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, at: total + F.substr(
            F.when(at % 2 == 0, doubled).otherwise(digits), at, F.lit(1)).cast("int"))
    # The sum is only taken for numbers of a fitting length: a run of digits can be long.
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number has 15 to 34 characters and leaves
    remainder 1 when its letters are read as numbers from 10 and its head goes last."""
    plain = F.upper(F.regexp_replace(account, " ", ""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    remainder = F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda rest, c: F.when(c == "", rest).when(
            c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise(
            (rest * 100 + F.ascii(c) - 55) % 97))
    return F.when(F.length(plain).between(15, 34), remainder == 1).otherwise(False)


def parts_at_most_255(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda part: F.length(
        F.regexp_replace(part, "^0+", "")).between(0, 3) & (F.right(part, F.lit(3)).cast("int") <= 255))


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # a text without a match of this cheap pattern has no candidate
    valid: Callable[[Column], Column]
    score: float  # of a valid candidate without telling words nearby
    context: str


KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         parts_at_most_255, 0.6, "address|host|server|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9]",
         passes_luhn, 0.7, "card|credit|debit|visa|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         lambda m: F.length(digits_of(m)).between(9, 15), 0.7, "phone|call|mobile|tel|fax"),
    Kind("iban", rf"\b(?:{ACCOUNT})\b", "[A-Z]{2}[0-9]{2}",
         passes_mod97, 0.8, "account|bank|iban|transfer"),
    Kind("key", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,64}+(?![A-Za-z0-9])", "[A-Fa-f0-9]{32}",
         lambda m: F.lit(True), 0.2, "token|secret|key|password"),
)
BASIC_KINDS = ("email", "ip", "card", "phone")
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5


def spans_of(text: Column, kind: Kind, min_score: float) -> Column:
    """The kept spans of one kind.  The texts between the matches give the positions, and
    their ends next to a match are its context."""
    found = F.when(text.rlike(kind.hint), F.struct(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"),
        F.split(text, kind.pattern, -1).alias("gaps")))

    def add(state: Column, at: Column, one: Column) -> Column:
        match, gap = one["matches"][at], one["gaps"][at]
        start = state["end"] + F.length(gap)
        end = start + F.length(match)
        near = F.concat_ws(" ", F.right(gap, F.lit(CONTEXT_CHARS)),
                           F.left(one["gaps"][at + 1], F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(
            near.rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(score, F.lit(1.0)).alias("score")).cast(SPAN)
        keep = F.coalesce(kind.valid(match), F.lit(False)) & (score >= min_score)
        return F.struct(end.alias("end"), F.when(
            keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    # The one-element array binds the matches, so that they are searched once per text.
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    per_text = F.transform(F.array(found), lambda one: F.when(
        F.size(one["matches"]) > 0, F.aggregate(
            F.sequence(F.lit(0), F.size(one["matches"]) - 1), start,
            lambda state, at: add(state, at, one))["spans"]))
    return F.coalesce(per_text[0], F.array().cast(f"array<{SPAN}>"))


def personal_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """All kept spans of a text, ordered by kind (as listed in ``KINDS``) and start."""
    return F.concat(*(spans_of(text, kind, min_score) for kind in KINDS))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, text, spans``: each document with its spans."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       personal_spans(F.col(text_col), min_score).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets.  Overlapping spans
    become one, named for the kind that starts first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def put(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["out"], gap, label))
            .otherwise(state["out"]).alias("out"))

    done = F.aggregate(ordered, start, put)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substr(text, done["at"] + 1)))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the basic kinds and all positions."""
    found = find_personal_data(read_documents(spark, tables_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = {kind: (F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long")
             for kind in BASIC_KINDS}
    basic = F.filter("spans", lambda s: s["kind"].isin(*BASIC_KINDS))
    return found.select(
        "doc_id", *(n.alias(f"n_{kind}") for kind, n in count.items()),
        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
