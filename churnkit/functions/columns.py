"""Column expressions shared by many operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw churn texts, compared after lower-casing (not trimming), that mean a
# churned customer and an active one.
POSITIVE_LABELS = ["yes", "oui", "true", "1", "churned"]
NEGATIVE_LABELS = ["no", "non", "false", "0", "active", "actif"]

# A decimal number in plain or exponent notation, after trimming and turning
# every ',' into '.'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Cell texts that mean "no value" in a free-layout sheet, besides blanks.
MISSING_MARKERS = ["N/A"]

# Customer columns of the standard upload layout, in file order.
CUSTOMER_COLUMNS = [
    "customerID", "nom", "email", "telephone", "gender", "SeniorCitizen",
    "Partner", "Dependents", "tenure", "PhoneService", "InternetService",
    "OnlineSecurity", "TechSupport", "Contract", "PaperlessBilling",
    "PaymentMethod", "MonthlyCharges", "TotalCharges", "tickets_reclamation",
    "Churn", "ChurnProba", "notes",
]

# Floating columns of the standard layout where NaN means "missing".
FLOAT_COLUMNS = ["MonthlyCharges", "ChurnProba"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; Spark orders NaN above every number otherwise."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def churn_label(c: str | Column) -> Column:
    """0/1 label from raw churn text, or null when the text maps to nothing."""
    low = F.lower(col_of(c))
    return (
        F.when(low.isin(POSITIVE_LABELS), F.lit(1))
        .when(low.isin(NEGATIVE_LABELS), F.lit(0))
        .cast("int")
    )


def decimal_text(c: str | Column) -> Column:
    """Trimmed text with every comma turned into a dot."""
    return F.translate(F.trim(col_of(c)), ",", ".")


def is_decimal_text(c: str | Column) -> Column:
    """Whether the text reads as a decimal number (comma or dot decimals)."""
    return decimal_text(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """The number a text holds, accepting comma decimals and padding; else null.

    ``'1,234'`` reads as 1.234.  The pattern guard keeps texts such as
    ``'1d'`` or ``'1.2.3'`` out, which a bare cast would accept or reject
    inconsistently.
    """
    text = decimal_text(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def is_missing_cell(c: str | Column) -> Column:
    """A sheet cell is missing when null, blank after trimming, or a marker."""
    c = col_of(c)
    t = F.trim(c)
    return c.isNull() | (t == "") | t.isin(MISSING_MARKERS)


def tenant_slug(company: str | Column) -> Column:
    """Folder-safe tenant name of a company.

    Lower-cased and trimmed; each character that is not a Unicode letter,
    digit or underscore becomes '_'; runs of '_' collapse; '_' is stripped at
    both ends; an empty result becomes 'default'.
    """
    s = F.trim(F.lower(col_of(company)))
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s.isNull() | (s == ""), F.lit("default")).otherwise(s)


def risk_level(p: str | Column, high: float = 0.6, medium: float = 0.35) -> Column:
    """'high' above ``high``, 'medium' above ``medium``, else 'low'; null score gives null."""
    p = col_of(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p > F.lit(high), F.lit("high"))
        .when(p > F.lit(medium), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def priority_band(p: str | Column, critical: float = 0.80, urgent: float = 0.60) -> Column:
    """Band of a threatened customer: critical, urgent or watch."""
    p = col_of(p)
    return (
        F.when(p > F.lit(critical), F.lit("critical"))
        .when(p > F.lit(urgent), F.lit("urgent"))
        .otherwise(F.lit("watch"))
    )


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def pct(num: Column, den: Column) -> Column:
    """100 × num / den, null when den is 0."""
    return F.lit(100.0) * num / F.when(den != 0, den)
