"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Regular expressions propose e-mail addresses, IP addresses, payment cards and
phone numbers; a second set proposes bank accounts and national phone
numbers.  Number ranges, the Luhn checksum (cards) and the mod-97 checksum
(bank accounts) confirm or drop each proposal.  A span's score starts from
its kind's prior and rises if a word that announces such data stands shortly
before it; added kinds need a score of at least ``LEAST_SCORE``.

Everything is SQL expressions.  Null texts have no spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
SPAN = "struct<kind:string,start:int,end:int,score:double>"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap pattern that any text with a match also matches.
    ``added`` kinds never overlap the others and need ``LEAST_SCORE``.
    Patterns start at the beginning of a run or where the last match ended
    (``\\\\G``) and use possessive repeats, so they take linear time on any text.
    """

    name: str
    hint: str
    pattern: str
    prior: float
    context: str
    added: bool = False


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.5, r"\bip\b|address|server|host"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9]){15,}+", 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", 0.5, "phone|tel|call|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.7, "iban|account|bank", True),
    Kind("local_phone", "[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", 0.3, "phone|tel|call|mobile|fax", True),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if a string of digits passes the Luhn checksum."""
    backwards = F.reverse(digits)

    def step(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def mod97(account: Column) -> Column:
    """True if a bank account number passes the mod-97 checksum: letters count as 10 to 35."""
    bare = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _confirmed(kind: Kind, value: Column) -> Column:
    if kind.name == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(F.try_to_number(F.right(part, F.lit(3)), F.lit("999")).cast("int"), F.lit(0)) <= 255)
    if kind.name == "card":
        return (F.length(_digits(value)) <= 19) & luhn(_digits(value))
    if kind.name == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind.name == "iban":
        return mod97(value)
    return F.lit(True)


def _located(found: str, between: str) -> Column:
    """Start, end and value of every match, from the matches and the pieces of text between them."""
    span = "struct<start:int,end:int,value:string>"

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.char_length(F.get(between, i))
        end = start + F.char_length(F.get(found, i))
        return F.struct(end.alias("at"), F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step)["spans"]).otherwise(
        F.array().cast(f"array<{span}>"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: array of (kind, start, end, score), by kind as listed in ``KINDS``, then start.

    Positions count code points from 0; ``end`` is exclusive.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    out = docs.withColumns({
        f"_found_{k.name}": F.when(F.rlike(body, F.lit(k.hint)), F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0))).otherwise(none) for k in KINDS
    }).withColumns({f"_between_{k.name}": F.when(F.size(f"_found_{k.name}") > 0, F.split(body, k.pattern, -1)).otherwise(none) for k in KINDS})
    out = out.withColumns({f"_spans_{k.name}": _located(f"_found_{k.name}", f"_between_{k.name}") for k in KINDS})

    def scored(kind: Kind) -> Column:
        def score(span: Column) -> Column:
            before = F.substring(body, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
            near = F.rlike(F.lower(before), F.lit(kind.context))
            return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                            (kind.prior + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score")).cast(SPAN)

        return F.transform(F.filter(f"_spans_{kind.name}", lambda span: _confirmed(kind, span["value"])), score)

    out = out.withColumn("_base", F.concat(*[scored(k) for k in KINDS if not k.added]))
    apart = lambda span: ~F.exists("_base", lambda b: (span["start"] < b["end"]) & (b["start"] < span["end"]))
    added = F.filter(F.concat(*[scored(k) for k in KINDS if k.added]), lambda span: (span["score"] >= LEAST_SCORE) & apart(span))
    return out.withColumn("spans", F.concat("_base", added)).drop(
        "_base", *[f"_{part}_{k.name}" for k in KINDS for part in ("found", "between", "spans")])


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span in ``text`` by its kind in capitals, as in ``<EMAIL>``.

    Overlapping spans are replaced as one, by the kind that starts first.
    Texts without spans, null ones included, stay as they are.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    body = F.col(text)

    def step(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(body, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        apart = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(apart, F.array_append(state["parts"], piece)).otherwise(state["parts"]).alias("parts"))

    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(body, state["at"] + 1, F.char_length(body)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return docs.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, end)).otherwise(body))
