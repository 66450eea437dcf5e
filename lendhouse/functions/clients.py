"""Banding and normalization of client attributes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendhouse.functions import as_column
from lendhouse.model.tables import MAX_SCORE, MIN_SCORE

SCORE_BAND_WIDTH = 50
UNKNOWN_BAND = -1
MIN_PHONE_DIGITS = 7
PLACEHOLDER_PHONE_ENDING = "0000000"


def is_valid_score(score: Column | str) -> Column:
    """Return whether a credit score is within the valid range."""
    return as_column(score).between(MIN_SCORE, MAX_SCORE)


def score_band(score: Column | str) -> Column:
    """Return the lower bound of the score's band, or -1 if the score is null or out of range."""
    score = as_column(score)
    return F.when(is_valid_score(score), score - score % SCORE_BAND_WIDTH).otherwise(
        UNKNOWN_BAND
    )


def age_band(age: Column | str) -> Column:
    """Bucket an age into 'under_25', '25_34', '35_49' or '50_plus'."""
    age = as_column(age)
    return (
        F.when(age < 25, "under_25")
        .when(age < 35, "25_34")
        .when(age < 50, "35_49")
        .otherwise("50_plus")
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove its spaces."""
    return F.replace(F.lower(name), F.lit(" "))


def plain_email(email: Column | str) -> Column:
    """Trim an email and lowercase its ASCII letters. Return null if it has no '@'."""
    normalized = F.translate(
        F.trim(email), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(as_column(email).contains("@"), normalized)


def plain_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null if the result is too short or a placeholder."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS)
        & ~digits.endswith(PLACEHOLDER_PHONE_ENDING),
        digits,
    )
