"""Detection of direct identifiers (PII) in text: email and IP addresses, card and phone numbers.

The patterns never backtrack into a group or restart inside a run, so they take linear time and
constant stack space, even on a megabyte of digits or letters. A match that fails validation is
dropped, not retried.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    lit,
    regexp_count,
    reverse,
    size,
    split,
    transform,
    when,
)

from cohortwise.llm.text import bind, find_spans, find_matches


@dataclass(frozen=True)
class Identifier:
    """A PII entity type. Only texts that contain `hint` are searched for `pattern`."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    hint: str = ""

    def may_be_in(self, text: Column) -> Column:
        return text.contains(self.hint) & text.rlike(self.pattern)

    def spans(self, text: Column) -> Column:
        """Return struct(start, end, value, kind) for each valid match."""
        valid_spans = F.filter(
            find_spans(text, self.pattern), lambda span: self.is_valid(span["value"])
        )
        labeled_spans = transform(
            valid_spans, lambda span: span.withField("kind", lit(self.kind))
        )
        return when(self.may_be_in(text), labeled_spans).otherwise(array())


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_card_number(digits: Column) -> Column:
        checksum = aggregate(
            transform(digits, compute_luhn_term), lit(0), lambda acc, x: acc + x
        )
        return size(digits).between(16, 19) & (checksum % 10 == 0)

    return bind(reverse(find_matches(value, "[0-9]")), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]")).between(8, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
IDENTIFIERS = (
    Identifier(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Identifier("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card),
    Identifier("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, hint="+"),
)


def identifier_spans(
    text: Column, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> Column:
    """Return all spans in `identifiers` order, then by start. Different kinds may overlap."""
    return concat(*(identifier.spans(text) for identifier in identifiers))
