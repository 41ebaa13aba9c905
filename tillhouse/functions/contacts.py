"""Validation and parsing for email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import get, length, split, when

from tillhouse.functions import ColumnOrName, as_column, is_true
from tillhouse.functions.text import extract_digits

PHONE_DIGITS = 10


def is_valid_email(email: ColumnOrName) -> Column:
    """Check for exactly one '@' with a '.' somewhere after it. Return false for null."""
    return is_true(as_column(email).rlike(r"\A[^@]*+@[^@.]*+\.[^@]*+\z"))


def email_domain(email: ColumnOrName) -> Column:
    """Extract the text after the first '@', up to any second '@'. Return null if there is no '@'."""
    return get(split(email, "@", 3), 1)


def is_valid_phone(phone: ColumnOrName) -> Column:
    """Check for exactly ten digits, ignoring all other characters. Return false for null."""
    return is_true(length(extract_digits(phone)) == PHONE_DIGITS)


def contact_status(phone: ColumnOrName, email: ColumnOrName) -> Column:
    return when(is_valid_phone(phone) & is_valid_email(email), "clean").otherwise(
        "needs fix"
    )
