"""Table definitions for the seven loan warehouse entities, and schemas for two auxiliary inputs."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lendhouse.model.spec import Check, Field, ForeignKey, Table

KEY = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
RATE = DecimalType(5, 2)

MIN_SCORE = 300
MAX_SCORE = 850

LOAN_TYPES = Table(
    "loan_types",
    fields=(Field("loantypeid", KEY), Field("typename", TEXT, max_length=100)),
)

CREDIT_SCORES = Table(
    "credit_scores",
    fields=(Field("creditscoreid", KEY), Field("score", IntegerType())),
    rules=(
        Check(
            "score_range",
            f"score BETWEEN {MIN_SCORE} AND {MAX_SCORE}",
            ("score",),
            in_every_layer=True,
        ),
    ),
)

JOB_CATEGORIES = Table(
    "job_categories",
    fields=(Field("jobcategoryid", KEY), Field("categoryname", TEXT, max_length=100)),
    versioned=True,
)

CLIENTS = Table(
    "clients",
    source_name="bank_clients",
    fields=(
        Field("clientid", KEY),
        Field("fullname", TEXT, max_length=100),
        Field("dateofbirth", DateType()),
        Field("email", TEXT, max_length=100, unique=True),
        Field("phone", TEXT, max_length=20, required=False),
        Field("registrationdate", TIMESTAMP),
        Field("jobcategoryid", KEY),
        Field("creditscoreid", KEY),
    ),
    rules=(
        Check(
            "client_required", "fullname <> '' AND email <> ''", ("fullname", "email")
        ),
        Check("client_email", "contains(email, '@')", ("email",)),
        ForeignKey("client_job_fk", JOB_CATEGORIES),
        ForeignKey("client_score_fk", CREDIT_SCORES),
    ),
    versioned=True,
)

LOAN_PRODUCTS = Table(
    "loan_products",
    fields=(
        Field("loanproductid", KEY),
        Field("productname", TEXT, max_length=100),
        Field("loantypeid", KEY),
        Field("interestrate", RATE),
    ),
    rules=(
        Check("product_name", "productname <> ''", ("productname",)),
        ForeignKey("product_type_fk", LOAN_TYPES),
        Check("product_rate", "interestrate BETWEEN 0 AND 100", ("interestrate",)),
    ),
)

APPLICATIONS = Table(
    "applications",
    ledger_name="Applications",
    fields=(
        Field("applicationid", KEY),
        Field("clientid", KEY),
        Field("applicationdate", TIMESTAMP),
        Field("requestedamount", MONEY),
        Field("status", TEXT, max_length=20),
        Field("processingtime", IntegerType()),
        Field("loanproductid", KEY),
        Field("paymentratio", RATE),
    ),
    rules=(
        ForeignKey("application_client_fk", CLIENTS),
        ForeignKey("application_product_fk", LOAN_PRODUCTS),
        Check("application_amount", "requestedamount > 0", ("requestedamount",)),
        Check("application_ratio", "paymentratio BETWEEN 0 AND 1", ("paymentratio",)),
    ),
)

LOANS = Table(
    "loans",
    ledger_name="Loans",
    fields=(
        Field("loanid", KEY),
        Field("applicationid", KEY),
        Field("amount", MONEY),
        Field("startdate", TIMESTAMP),
        Field("enddate", TIMESTAMP),
        Field("status", TEXT, max_length=20),
    ),
    rules=(
        ForeignKey("loan_application_fk", APPLICATIONS),
        Check("loan_amount", "amount > 0", ("amount",)),
        Check("loan_dates", "startdate < enddate", ("startdate", "enddate")),
    ),
)

# In dependency order: parent tables come before their children.
TABLES = (
    LOAN_TYPES,
    CREDIT_SCORES,
    JOB_CATEGORIES,
    CLIENTS,
    LOAN_PRODUCTS,
    APPLICATIONS,
    LOANS,
)

# Tables whose historical stage batches are retained.
ARCHIVED_TABLES = (JOB_CATEGORIES, CLIENTS, APPLICATIONS)

# Load status and record count reported by the source, per table and day.
LEDGER_NAME = "data_load_status"
LEDGER_SCHEMA = StructType(
    [
        StructField("tablename", TEXT),
        StructField("loaddate", TIMESTAMP),
        StructField("status", TEXT),
        StructField("recordcount", LongType()),
    ]
)

# Unparsed lines of the source's text dumps.
EXPORT_NAME = "export_lines"
EXPORT_SCHEMA = StructType(
    [
        StructField("lineid", KEY),
        StructField("tablename", TEXT),
        StructField("exported_at", TIMESTAMP),
        StructField("linetext", TEXT),
    ]
)
