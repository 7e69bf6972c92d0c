"""Risk rules, triage, recommendations, alert lists and cohorts.

Inputs are current customer rows with ``ChurnProba`` (NaN already null).
Per-account thresholds (percentiles) are computed once as a small
per-account table and joined back, never with a window over an account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import priority_band, risk_level
from churnkit.operators.joins import attach

P = "ChurnProba"


def with_risk_level(df: DataFrame, high: float = 0.6, medium: float = 0.35,
                    score: str = P, name: str = "risk_level") -> DataFrame:
    """Add the tier of each row's score; comparisons are strict."""
    return df.withColumn(name, risk_level(F.col(score), high, medium))


def account_percentile(df: DataFrame, column: str, q: float, name: str,
                       approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per-account percentile of ``column`` over non-null values.

    Exact by default (linear interpolation, as the rules compare strictly
    against it); Spark keeps one count per distinct value, so memory follows
    the number of distinct values, not rows.  ``approx`` uses a mergeable
    sketch with rank error about ``1 / accuracy`` for very large accounts.
    """
    v = F.col(column)
    agg = F.percentile_approx(v, q, accuracy) if approx else F.percentile(v, F.lit(q))
    return df.filter(v.isNotNull()).groupBy("account_email").agg(agg.cast("double").alias(name))


def triage_codes(tenure: Column, charges: Column, contract: Column, q: Column) -> Column:
    """(reason_code, action_code) by first matching rule; null inputs fail their test."""
    new = F.coalesce(tenure <= 6, F.lit(False))
    pressure = F.coalesce(charges > q, F.lit(False))
    monthly = F.coalesce(F.lower(contract).contains("month"), F.lit(False))

    def pair(r, a):
        return F.struct(F.lit(r).alias("reason_code"), F.lit(a).alias("action_code"))

    return (F.when(new & pressure, pair("new_price_pressure", "welcome_offer"))
            .when(monthly, pair("no_commitment", "long_term_offer"))
            .when(pressure, pair("price_pressure", "cost_audit"))
            .when(new, pair("new_customer", "onboarding"))
            .otherwise(pair("general_dissatisfaction", "survey_and_call")))


def triage(scored: DataFrame, population: DataFrame | None = None, approx: bool = False,
           account_rows: int | None = None) -> DataFrame:
    """Add ``reason_code`` and ``action_code`` to every row.

    Price pressure compares charges with the 75th percentile of the
    account's ``population`` (default: the rows themselves).
    """
    pop = scored if population is None else population
    q = account_percentile(pop, "MonthlyCharges", 0.75, "_q75", approx=approx)
    rows = attach(scored, q, "account_email", "left", side_rows=account_rows)
    codes = triage_codes(F.col("tenure"), F.col("MonthlyCharges"), F.col("Contract"), F.col("_q75"))
    return rows.withColumn("_t", codes).select(
        *[c for c in rows.columns if c != "_q75"],
        F.col("_t.reason_code").alias("reason_code"), F.col("_t.action_code").alias("action_code"))


def encode_contracts(current: DataFrame, account_rows: int | None = None) -> DataFrame:
    """Replace ``Contract`` by 0/1 indicators (the map ``contract_is``), as a processed table holds it.

    Texts are trimmed and lower-cased; gaps take the account's most frequent
    one.  The first value in code-point order gets no indicator, so an account
    without any contract has none.
    """
    text = F.lower(F.trim("Contract"))
    rows = current.withColumn("_c", F.when(text != "", text))
    fits = rows.groupBy("account_email").agg(F.mode("_c", True).alias("_mode"), F.array_sort(F.collect_set("_c")).alias("_levels"))
    filled = F.coalesce("_c", "_mode")
    indicators = F.map_from_entries(F.transform(F.slice("_levels", 2, F.greatest(F.size("_levels"), F.lit(1))),
                                                lambda v: F.struct(v, (filled == v).cast("int"))))
    return attach(rows, fits, "account_email", "left", side_rows=account_rows) \
        .withColumn("contract_is", indicators).drop("Contract", "_c", "_mode", "_levels")


def triage_encoded(scored: DataFrame, account_rows: int | None = None) -> DataFrame:
    """``triage`` for rows that only have contract indicators.

    A contract is monthly if the account tells one-year and two-year contracts
    apart and the row has neither.
    """
    year, years = (F.try_element_at("contract_is", F.lit(c)) for c in ("one year", "two year"))
    monthly = F.when((year == 0) & (years == 0), "monthly")
    return triage(scored.withColumn("Contract", monthly), account_rows=account_rows)


def recommendations(p: Column, tenure: Column, charges: Column,
                    high: float = 0.6, medium: float = 0.35) -> Column:
    """Three action codes by tier; absent tenure is 24 and absent charges 65."""
    t = F.coalesce(tenure.cast("double"), F.lit(24.0))
    m = F.coalesce(charges, F.lit(65.0))
    high_actions = F.slice(F.array_compact(F.array(
        F.lit("discount"), F.lit("retention_call"),
        F.when(t < 12, F.lit("annual_contract")),
        F.when(m > 80, F.lit("cheaper_plan")),
        F.lit("incident_check"))), 1, 3)
    return (F.when(p > high, high_actions)
            .when(p > medium, F.array(F.lit("survey"), F.lit("add_on_services"), F.lit("monitor_30_days")))
            .otherwise(F.array(F.lit("keep_quality"), F.lit("premium_upsell"), F.lit("loyalty_invite"))))


def top_per_account(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each account in ``order``, numbered from 1.

    A rank filter on a window lets Spark keep only the first ``k`` rows per
    account inside each task before the shuffle, so a large account sends
    at most ``k`` rows per task.
    """
    w = Window.partitionBy("account_email").orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def alert_order(name: str) -> list[Column]:
    """Alert list orders: riskiest first, most expensive first, or newest customers first."""
    return {
        "score": [F.col(P).desc()],
        "charges": [F.col("MonthlyCharges").desc_nulls_last(), F.col(P).desc()],
        "tenure": [F.col("tenure").asc_nulls_last(), F.col(P).desc()],
    }[name]


def alerts(triaged: DataFrame, threshold: float = 0.6, limit: int = 50, order: str = "score",
           reason: str | None = None) -> DataFrame:
    """Per account, rows with score above ``threshold`` in the chosen order, up to ``limit``.

    ``order`` is 'score', 'charges' or 'tenure' (falling back to the score
    when the column is absent); ``reason`` keeps one triage reason only.
    """
    hot = triaged.filter(F.col(P) > threshold)
    if reason is not None:
        hot = hot.filter(F.col("reason_code") == reason)
    key = order if order == "score" or ({"charges": "MonthlyCharges"}.get(order, order) in hot.columns) else "score"
    return top_per_account(hot, [*alert_order(key), F.col("customer_id")], limit)


def alert_summary(triaged: DataFrame, threshold: float = 0.6) -> DataFrame:
    hot = triaged.filter(F.col(P) > threshold)
    return hot.groupBy("account_email").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.avg(P).alias("mean_score"),
        F.sum("MonthlyCharges").alias("revenue_at_risk"),
        F.array_sort(F.collect_set("reason_code")).alias("reasons"))


def threatened(scored: DataFrame, floor: float = 0.40) -> DataFrame:
    """Rows with score above ``floor``, with their priority band."""
    return scored.filter(F.col(P) > floor).withColumn("band", priority_band(F.col(P)))


def priority_bands(scored: DataFrame) -> DataFrame:
    return threatened(scored).groupBy("account_email", "band").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("MonthlyCharges").alias("revenue"))


def rescue_cohort(scored: DataFrame, floor: float = 0.50, critical: float = 0.80,
                  urgent: float = 0.65) -> DataFrame:
    return scored.filter(F.col(P) > floor).withColumn(
        "medal", priority_band(F.col(P), critical, urgent))


def loyal_cohort(scored: DataFrame, max_score: float = 0.35, account_rows: int | None = None) -> DataFrame:
    """Low-risk customers at or above their account's 75th tenure percentile, with a medal."""
    t75 = account_percentile(scored, "tenure", 0.75, "_t75")
    rows = attach(scored, t75, "account_email", "inner", side_rows=account_rows)
    cohort = rows.filter((F.col(P) < max_score) & (F.col("tenure") >= F.col("_t75")))
    medal = (F.when(F.col("tenure") >= 60, "legend")
             .when(F.col("tenure") >= 36, "veteran").otherwise("loyal"))
    return cohort.withColumn("medal", medal).drop("_t75")


def champions(scored: DataFrame, max_score: float = 0.20, min_tenure: int = 12) -> DataFrame:
    return scored.filter((F.col(P) < max_score) & (F.col("tenure") >= min_tenure))


def audience(scored: DataFrame, score_range=(0.6, 1.0), tenure_range=(None, None),
             contracts: list[str] | str = "all") -> DataFrame:
    """Score and tenure ranges, both ends inclusive; contract as exact text."""
    lo, hi = score_range
    out = scored.filter((F.col(P) >= lo) & (F.col(P) <= hi))
    tmin, tmax = tenure_range
    if tmin is not None:
        out = out.filter(F.col("tenure") >= tmin)
    if tmax is not None:
        out = out.filter(F.col("tenure") <= tmax)
    if contracts != "all":
        out = out.filter(F.col("Contract").isin(list(contracts)))
    return out


SEGMENTS = ["all", "high", "medium", "loyal"]


def segment_condition(segment: str, high: float = 0.6, medium: float = 0.35) -> Column:
    p = F.col(P)
    return {"all": F.lit(True), "high": p > high, "medium": (p > medium) & (p <= high),
            "loyal": p <= medium}[segment]


def mailing_list(scored: DataFrame, segments: list[str] = SEGMENTS) -> DataFrame:
    """Per account and segment, trimmed non-empty addresses with segment counts."""
    tagged = scored.withColumn("segment", F.explode(F.array_compact(F.array(
        *[F.when(segment_condition(s), F.lit(s)) for s in segments]))))
    tagged = tagged.withColumn("email", F.trim("email")).withColumn(
        "email", F.when(F.col("email") != "", F.col("email")))
    counts = tagged.groupBy("account_email", "segment").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count("email").alias("n_addresses"))
    listed = tagged.filter(F.col("email").isNotNull())
    return listed.join(counts, ["account_email", "segment"], "inner")
