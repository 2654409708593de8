"""Text helpers for review analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_words(text: Column) -> Column:
    """Maximal runs of letters, lower-cased, as an array (empty for NULL text)."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    return F.filter(words, lambda w: w != "")


def has_any_word(words: Column, vocabulary: list[str]) -> Column:
    """True when the word array holds any word of the vocabulary."""
    return F.arrays_overlap(words, F.array(*[F.lit(w) for w in vocabulary]))


def list_names(names: Column) -> Column:
    """Names as prose: "A", "A and B", or "A, B, and C" (serial comma); NULL for none."""
    n = F.size(names)
    head = F.array_join(F.slice(names, 1, F.greatest(n - 1, F.lit(1))), ", ")
    last = F.element_at(names, -1)
    return (F.when(n == 1, F.element_at(names, 1))
            .when(n == 2, F.concat(F.element_at(names, 1), F.lit(" and "), last))
            .when(n > 2, F.concat(head, F.lit(", and "), last)))


def render_text(template: Column, names: Column, placeholder: str = "{items}") -> Column:
    """Fill ``placeholder`` in a template with the listed names, then turn commas into spaces."""
    filled = F.replace(template, F.lit(placeholder), list_names(names))
    return F.replace(filled, F.lit(","), F.lit(" "))


def format_id(prefix: str, day: Column | None, n: Column, width: int = 6) -> Column:
    """Ids such as ``ORD-20250101-000042``: prefix, optional yyyyMMdd date, zero-padded number (longer ones stay whole)."""
    digits = n.cast("string")
    number = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    if day is None:
        return F.concat(F.lit(prefix + "-"), number)
    return F.concat(F.lit(prefix + "-"), F.date_format(day, "yyyyMMdd"), F.lit("-"), number)


def review_prompt(text: Column) -> Column:
    """The instruction sent to a review model; NULL text gives a NULL prompt."""
    return F.concat(
        F.lit("Classify this restaurant review. Reply with JSON holding sentiment "
              "(positive, neutral or negative) and, for delivery, food_quality, pricing and "
              "portion_size, a boolean issue_<name> and a short issue_<name>_reason "
              "(empty when false). Review: "),
        text)
