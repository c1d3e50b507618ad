"""Synthetic tables. The same size and seed produce the same rows regardless of partitioning."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.draws import DEFAULT_SEED, DeterministicRandom
from tallyhouse.operators.defects import (
    Defect,
    blank,
    inject,
    negative_value_defect,
    outlier_defect,
)
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.sources.inline import create_range_df
from tallyhouse.sources.tables import save_table

# Values sampled for the web logs. Dict values are relative weights.
PATHS = (
    "/",
    "/search",
    "/items",
    "/items/view",
    "/basket",
    "/pay",
    "/account",
    "/help",
    "/status",
)
METHODS = {"GET": 80, "POST": 20}
STATUSES = {200: 80, 301: 4, 302: 4, 404: 4, 500: 4, 503: 4}
USER_AGENTS = (
    "Browser/1.0 (desktop)",
    "Browser/1.0 (mobile)",
    "script/2.0",
    "crawler/3.0",
)

# Values sampled for the other tables.
EVENT_TYPES = {"browse": 50, "tap": 30, "basket_add": 12, "purchase": 6, "refund": 2}
REGIONS = ("Norvale", "Estmere", "Sudholm", "Westrow", "Midlark")
CATEGORIES = ("Gadgets", "Apparel", "Kitchen", "Grooming", "Pantry")
DISCOUNTS = {0.0: 3, 0.05: 1, 0.1: 1, 0.15: 1}
CONTRACTS = ("monthly", "annual", "biennial")
PAYMENT_METHODS = ("card", "direct debit", "e-wallet", "invoice")
COUNTRIES = ("XA", "XB", "XC", "XD")
TIERS = ("basic", "plus", "team")
TAGS = ("baking", "chess", "hiking", "jazz", "sailing")

# Ground-truth churn signal: a base probability plus an increment for each risk factor.
BASE_CHURN_RATE = 0.12
CHURN_RISKS = {
    "contract = 'monthly'": 0.22,
    "monthly_charges > 90": 0.12,
    "tenure_months < 6": 0.18,
}

USERS_PER_FILE = 40


def build_export_defects(
    label_column: str, count_column: str, price_column: str
) -> list[Defect]:
    """Return typical export defects: missing values, outlier counts and negative prices."""
    return [
        blank("blank_label", label_column, 0.06),
        blank("blank_price", price_column, 0.04),
        outlier_defect("huge_count", count_column, 0.01, 500, 2000),
        negative_value_defect("negative_price", price_column, 0.005),
    ]


def web_logs(spark: SparkSession, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a typed access log keyed by ``line_no``, with entries 0 to 5 seconds apart."""
    rng = DeterministicRandom("line_no", seed)
    lines_df = create_range_df(spark, "line_no", size, first=1)
    elapsed_df = with_running_totals(
        lines_df, ["line_no"], {"elapsed": rng.integer("gap", 0, 5)}
    )
    octets = [rng.integer(f"octet {position}", 1, 223) for position in range(4)]
    return elapsed_df.select(
        "line_no",
        F.concat_ws(".", *octets).alias("ip"),
        _add_seconds("2025-03-01", F.col("elapsed")).alias("ts"),
        rng.weighted("method", METHODS).alias("method"),
        rng.choice("path", PATHS).alias("path"),
        rng.weighted("status", STATUSES).alias("status"),
        rng.integer("bytes", 120, 250_000).alias("bytes"),
        rng.choice("agent", USER_AGENTS).alias("user_agent"),
    )


def shop_events(spark: SparkSession, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate 90 days of events, about 20 per user.

    Only purchases and refunds have a nonzero ``amount``.
    """
    rng = DeterministicRandom("event_id", seed)
    events_df = create_range_df(spark, "event_id", size).select(
        "event_id",
        (F.pmod(rng.bits("user"), size // 20 + 1) + 1).alias("user_id"),
        rng.weighted("type", EVENT_TYPES).alias("event_type"),
        _add_seconds("2025-01-01", rng.integer("time", 0, 90 * 86_400)).alias("ts"),
    )
    is_transaction = F.col("event_type").isin("purchase", "refund")
    amount = F.when(is_transaction, rng.integer("amount", 1_000, 500_000)).otherwise(0)
    return events_df.withColumn("amount", amount.cast("double"))


def sales_orders(spark: SparkSession, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate typed orders and inject the defects from :func:`build_export_defects`."""
    rng = DeterministicRandom("order_id", seed)
    ids_df = create_range_df(spark, "n", size).selectExpr(
        "format_string('SO-%07d', n) AS order_id"
    )
    orders_df = ids_df.select(
        "order_id",
        F.date_add(F.lit(date(2025, 1, 1)), rng.integer("day", 0, 120)).alias(
            "order_date"
        ),
        rng.choice("region", REGIONS).alias("region"),
        rng.choice("category", CATEGORIES).alias("category"),
        rng.integer("quantity", 1, 10).alias("quantity"),
        rng.integer("price", 5_000, 300_000).cast("double").alias("unit_price"),
        rng.weighted("discount", DISCOUNTS).alias("discount"),
    )
    dirty_df = inject(
        orders_df, rng, build_export_defects("region", "quantity", "unit_price")
    )
    return dirty_df.select(*orders_df.columns)


def churn_customers(
    spark: SparkSession, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate subscribers keyed by ``customer_no``, with churn driven by ``CHURN_RISKS``."""
    rng = DeterministicRandom("customer_no", seed)
    customers_df = create_range_df(spark, "customer_no", size).select(
        "customer_no",
        F.expr("format_string('AC-%07d', customer_no) AS customer_id"),
        rng.choice("gender", "FM").alias("gender"),
        rng.chance("senior", 0.25).cast("int").alias("senior"),
        rng.integer("tenure", 0, 72).alias("tenure_months"),
        rng.uniform("charges", 18, 120).cast("decimal(5,2)").alias("monthly_charges"),
        rng.choice("contract", CONTRACTS).alias("contract"),
        rng.choice("payment", PAYMENT_METHODS).alias("payment_method"),
        rng.integer("services", 1, 8).alias("num_services"),
    )
    total_charges = F.round(
        F.expr("monthly_charges * tenure_months") * rng.uniform("drift", 0.9, 1.1), 2
    )
    risk_terms_sql = "".join(
        f" + if({condition}, {increment}, 0)"
        for condition, increment in CHURN_RISKS.items()
    )
    return customers_df.withColumns(
        {
            "total_charges": F.when(~rng.chance("no total", 0.02), total_charges),
            "churn": rng.chance(
                "churn", F.expr(f"{BASE_CHURN_RATE}{risk_terms_sql}")
            ).cast("int"),
        }
    )


def generate_user_files(
    spark: SparkSession, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``size`` JSON responses for the users feed. About 10% of records are invalid."""
    rng = DeterministicRandom("id", seed)
    users_df = create_range_df(spark, "id", size * USERS_PER_FILE, first=1).select(
        "id",
        F.expr("format_string('user%d', id) AS username"),
        F.expr("format_string('user%d@mail.example', id) AS email"),
        rng.integer("age", 18, 72).alias("age"),
        rng.chance("active", 0.5).alias("is_active"),
        F.date_add(F.lit(date(2024, 1, 1)), rng.integer("signup", 0, 500)).alias(
            "signup_date"
        ),
        rng.choice("country", COUNTRIES).alias("country"),
        rng.choice("tier", TIERS).alias("tier"),
        F.round(rng.uniform("score", 0, 100), 2).alias("score"),
        F.slice(
            F.lit(list(TAGS)), rng.integer("tag", 1, 3), rng.integer("tags", 0, 3)
        ).alias("tags"),
    )
    defects = [
        negative_value_defect("unborn", "age", 0.025),
        Defect(
            "no_domain",
            "email",
            0.025,
            lambda email, _: F.substring_index(email, "@", 1),
        ),
        blank("no_email", "email", 0.025),
        outlier_defect("overrated", "score", 0.025, 101, 200),
    ]
    record_sql = """struct(id, username, email, age, is_active, signup_date,
                       struct(country, tier, score) AS profile, tags)"""
    return (
        inject(users_df, rng, defects)
        .groupBy(F.expr(f"(id - 1) div {USERS_PER_FILE} AS file_id"))
        .agg(F.expr(f"sort_array(collect_list({record_sql})) AS results"))
        .selectExpr(
            "file_id",
            "'users' AS feed",
            "to_json(struct('ok' AS status, size(results) AS count, results)) AS body",
        )
    )


def write_samples(
    spark: SparkSession, data_dir: str, size: int, seed: int = DEFAULT_SEED
) -> None:
    """Write all five sample tables, of about ``size`` records each, to a new data directory."""
    csv_generators = {
        "web_logs": web_logs,
        "shop_events": shop_events,
        "sales_raw": sales_orders,
        "churn_customers": churn_customers,
    }
    for table_name, generate in csv_generators.items():
        save_table(generate(spark, size, seed), data_dir, table_name, "csv")
    save_table(
        generate_user_files(spark, math.ceil(size / USERS_PER_FILE), seed),
        data_dir,
        "json_files",
    )


def _add_seconds(start_date: str, seconds: Column) -> Column:
    return (
        F.expr(f"TIMESTAMP_NTZ '{start_date} 00:00:00'")
        + F.expr("INTERVAL 1 SECOND") * seconds
    )
