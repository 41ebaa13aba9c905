"""Data quality checks on customer contact details, using the latest exported record for each customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    initcap,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    when,
)

from tillhouse.functions.contacts import (
    contact_status,
    email_domain,
    is_valid_email,
    is_valid_phone,
)
from tillhouse.functions.text import (
    extract_digits,
    is_one_of,
    strip_white_space,
    trim_lower,
    trim_to_null,
)
from tillhouse.load import Load
from tillhouse.operators import ordered
from tillhouse.plans.shop import ShopTables
from tillhouse.plans.silver.conform import (
    ACTIVE_FLAG_VALUES,
    full_name,
    get_latest_customers,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_source
from tillhouse.storage import materialize
from tillhouse.warehouse import Warehouse

# LIKE patterns for email addresses to exclude from mailings.
SUPPRESSED_EMAIL_PATTERNS = ("%@test.%", "%.test")


def _read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return get_latest_customers(read_source(spark, source_dir, "raw_customers"))


def _read_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read_customers(spark, source_dir).filter(
        is_one_of("is_active", ACTIVE_FLAG_VALUES)
    )


def contact_validity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validation status of each active customer's phone number and email address."""
    digits = coalesce(extract_digits("phone"), lit(""))
    invalid_phone_label = concat(
        lit("invalid ("), length(digits).cast("string"), lit(" digits)")
    )
    return _read_active_customers(spark, source_dir).select(
        "customer_id",
        digits.alias("phone_clean"),
        when(is_valid_phone("phone"), "valid")
        .otherwise(invalid_phone_label)
        .alias("phone_status"),
        when(is_valid_email("email"), "valid")
        .otherwise("invalid")
        .alias("email_status"),
        contact_status("phone", "email").alias("overall_status"),
    )


def incomplete_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active customers with incomplete profiles and the first issue found for each."""
    issue = (
        when(isnull("phone"), "missing phone")
        .when(~col("email").contains("@"), "invalid email")
        .when(col("city").ilike("unknown%"), "unknown city")
    )
    profiles = _read_active_customers(spark, source_dir).select(
        "customer_id", "email", "phone", "city"
    )
    return profiles.withColumn("issue", issue).filter(isnotnull("issue"))


def email_domain_counts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count customers by email domain. Invalid emails get a null domain and are written to ``audit.invalid_emails``."""
    email = lower(strip_white_space("email"))
    domain = when(is_valid_email("email"), email_domain(email)).alias("email_domain")
    emails = materialize(
        _read_customers(spark, source_dir).select("customer_id", "email", domain)
    )
    is_invalid = isnull("email_domain")
    validity_counts = emails.agg(
        count("*").alias("total"),
        count_if(~is_invalid).alias("valid"),
        count_if(is_invalid).alias("invalid"),
    )
    load = Load(spark, warehouse)
    run_concurrently(
        spark,
        lambda: load.set_aside(
            "invalid_emails", emails.filter(is_invalid).drop("email_domain")
        ),
        lambda: load.report("email_validity", validity_counts),
    )
    return emails.groupBy("email_domain").agg(count("*").alias("customers"))


def distinct_contact_emails(
    spark: SparkSession, source_dir: str, page_size: int = 1000
) -> DataFrame:
    """Return a numbered, paginated mailing list, deduplicated by email and keeping the lowest customer ID."""
    emails = materialize(
        ShopTables(spark, source_dir)
        .customers()
        .filter(col("email") != "")
        .groupBy("email")
        .agg(
            F.min("customer_id").alias("kept_customer_id"), count("*").alias("accounts")
        )
        .withColumn("is_duplicate", col("accounts") > 1)
    )
    numbered = ordered.with_window_columns(
        emails, {"list_no": ordered.position()}, order=["kept_customer_id"]
    )
    return numbered.withColumn("page_no", ceil(col("list_no") / page_size))


def customer_mail_labels(
    spark: SparkSession,
    source_dir: str,
    suppressed_patterns: Sequence[str] = SUPPRESSED_EMAIL_PATTERNS,
) -> DataFrame:
    """Build a ``Name <email>`` label for each customer whose email isn't suppressed, and flag malformed addresses.

    In ``suppressed_patterns``, % matches any string and _ matches one character; neither can be escaped.
    """
    email = trim_lower("email")
    name = initcap(trim_to_null(full_name()))
    recipients = _read_customers(spark, source_dir).filter(email.isNotNull())
    for pattern in suppressed_patterns:
        recipients = recipients.filter(~email.like(pattern.replace("\\", "\\\\")))
    return recipients.select(
        "customer_id",
        email.alias("email"),
        concat(name, lit(" <"), email, lit(">")).alias("display_label"),
        instr(email, "@").alias("at_pos"),
        email.like("_%@_%._%").alias("has_address_form"),
    )
