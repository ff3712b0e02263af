"""Find personal data in documents with built-in functions only.

Patterns propose spans, checksums (Luhn for cards, mod 97 for bank accounts) and value
ranges confirm them, and words nearby raise the score of spans that prove little by
themselves: nine digits are a social security number only where the text says so.

The patterns take each run of characters whole or not at all: quantifiers never give
back (``++``) and a match can't begin within a run. So the work grows with the length of
a text, also where it is one run of a million digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spans from this score on are reported.
THRESHOLD = 0.5
# Added to the score of a span with one of its kind's words nearby.
CONTEXT_BONUS = 0.3
# So many characters before and after a span are nearby, as far as no other span of its kind comes between.
CONTEXT_BEFORE, CONTEXT_AFTER = 50, 20
# Values summed in one go by running_sums.
SUM_BLOCK = 256

ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Kind(NamedTuple):
    """A kind of personal data: its pattern, a character sequence that every match holds (empty: none),
    what a match must fulfil, its score without context, and words that confirm it."""

    name: str
    pattern: str
    sign: str
    valid: Callable[[Column], Column]
    score: float
    words: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    """No part above 255, leading zeros aside."""
    return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(match, r"\."), lambda part: F.coalesce(F.right(part, F.lit(3)).try_cast("int"), F.lit(0)) <= 255)


def _is_card(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def is_bank_account(match: Column) -> Column:
    """The remainder by 97 is 1, with the first four characters at the end and letters read as 10 to 35."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 34), F.substring(compact, 1, 4))
    values = F.transform(F.sequence(F.lit(1), F.length(turned)),
                         lambda i: F.instr(F.lit(ALPHANUMERIC), F.substring(turned, i, F.lit(1))) - 1)
    return F.aggregate(values, F.lit(0), lambda rest, value: (
        rest * F.when(value < 10, 10).otherwise(100) + value) % 97) == 1


def _always(match: Column) -> Column:
    return F.lit(True)


# In the order in which spans with the same start are listed. The first four are reported wherever they are valid.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         _always, 0.7, "e-?mail|contact|write"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         _is_ip, 0.6, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?<![0-9][0-9]|[0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", "",
         _is_card, 0.7, "card|credit|debit|visa|mastercard|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone, 0.6, "phone|tel|call|mobile|fax|whatsapp"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3}+)?+)(?![A-Za-z0-9])",
         "", is_bank_account, 0.7, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])", "-",
         _always, 0.3, "ssn|social security"),
    Kind("local_phone", r"(?<![0-9A-Za-z.+-])(?<!\+[0-9]{1,3}[ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
         "", _always, 0.3, "phone|tel|call|mobile|fax|whatsapp"),
)


def running_sums(values: Column, block: int = SUM_BLOCK) -> Column:
    """The sum of an array's values up to each of them.

    Summed in blocks, since adding to one long array would copy it for every value.
    """
    def add(done: Column, value: Column) -> Column:
        total = done["total"] + value
        return F.struct(total.alias("total"), F.concat(done["sums"], F.array(total)).alias("sums"))

    def add_block(done: Column, number: Column) -> Column:
        before = F.coalesce(F.get(done, F.size(done) - 1)["total"], F.lit(0))
        start = F.struct(before.alias("total"), F.array().cast("array<int>").alias("sums"))
        return F.concat(done, F.array(F.aggregate(F.slice(values, number * block + 1, block), start, add)))

    blocks = F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int"))
    none = F.array().cast("array<struct<total: int, sums: array<int>>>")
    return F.flatten(F.transform(F.aggregate(blocks, none, add_block), lambda part: part["sums"]))


def _spans(kind: Kind, order: int) -> Column:
    """All valid matches of a kind with their place and score; ``matches`` and ``gaps``, the text
    between them, are columns."""
    matches, gaps, ends = (F.col(f"{kind.name}_{part}") for part in ("matches", "gaps", "ends"))

    def span(match: Column, i: Column) -> Column:
        near = F.lower(F.concat_ws(" \n ", F.right(gaps[i], F.lit(CONTEXT_BEFORE)), F.left(gaps[i + 1], F.lit(CONTEXT_AFTER))))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.words})\b"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct((ends[i] - F.length(match)).alias("start"), F.lit(order).alias("kind_order"), ends[i].alias("end"),
                        F.lit(kind.name).alias("kind"), F.when(kind.valid(match), score).otherwise(0.0).alias("score"))

    return F.when(F.size(matches) > 0, F.transform(matches, span))


def find_personal_data(documents: DataFrame, kinds: Sequence[Kind] = KINDS, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with a column ``personal_data``: an array of ``(start, end, kind, score)``.

    Spans are ordered by ``start``, then as ``kinds`` are; places count characters from 0 and
    ``end`` is the first one behind. Matches of one kind do not overlap, and one that is not
    valid is left out without a second try within it. NULL and empty texts have none. Repeated
    rows are each reported, and all other columns are kept, whatever their names are; one named
    ``personal_data`` is replaced.
    """
    text = F.col("text")
    found = documents.select(F.struct(*documents.columns).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    found = found.select("*", *[
        F.when(text.contains(kind.sign), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))).otherwise(none)
        .alias(f"{kind.name}_matches") for kind in kinds])
    found = found.select("*", *[
        F.when(F.size(f"{kind.name}_matches") > 0, F.split("text", kind.pattern, -1)).otherwise(none)
        .alias(f"{kind.name}_gaps") for kind in kinds])
    found = found.select("*", *[
        F.when(F.size(f"{kind.name}_matches") > 0, running_sums(F.transform(f"{kind.name}_matches", _reach(kind))))
        .alias(f"{kind.name}_ends") for kind in kinds])
    every = F.flatten(F.array_compact(F.array(*[_spans(kind, order) for order, kind in enumerate(kinds)])))
    spans = F.array_sort(F.filter(every, lambda span: span["score"] >= threshold))
    result = F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"),
                                                      span["kind"].alias("kind"), span["score"].alias("score")))
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c != "personal_data"]
    return found.select(*kept, result.alias("personal_data"))


def _reach(kind: Kind) -> Callable[[Column, Column], Column]:
    """Length of a match and of the text between it and the one before."""
    return lambda match, i: F.length(F.col(f"{kind.name}_gaps")[i]) + F.length(match)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
