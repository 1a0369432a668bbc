"""Entry points for the loyalty reports. Each reads its input tables from a source."""

from pyspark.sql import DataFrame, SparkSession

from platewise.loyalty import baskets, customers, habits, membership, points
from platewise.sources.tables import Source, read_table, read_tables


def customer_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total amount each customer has spent."""
    tables = read_tables(spark, source, "purchases", "menu")
    return habits.customer_spend(*tables)


def visit_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct visit dates per customer."""
    return habits.visit_days(read_table(spark, source, "purchases"))


def visit_history(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's visits and add the days between them."""
    return habits.visit_history(read_table(spark, source, "purchases"))


def first_day_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return every menu item that each customer bought on their first purchase date."""
    tables = read_tables(spark, source, "purchases", "menu")
    return habits.first_day_items(*tables)


def first_pick(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first menu item that each customer purchased."""
    tables = read_tables(spark, source, "purchases", "menu")
    return habits.first_pick(*tables)


def top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the best-selling product and its purchase count, including ties."""
    tables = read_tables(spark, source, "purchases", "menu")
    return habits.top_products(*tables)


def favourite_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's most purchased product, including ties."""
    tables = read_tables(spark, source, "purchases", "menu")
    return habits.favourite_products(*tables)


def first_member_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's first purchase on or after their join date."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return membership.first_member_purchase(*tables)


def last_premember_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's last purchase before their join date."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return membership.last_premember_purchase(*tables)


def premember_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's distinct product count and spend before joining, without their id."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return membership.premember_totals(*tables)


def premember_totals_by_member(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's item count and spend before joining, with their id."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return membership.premember_totals(*tables, detailed=True)


def membership_before_after(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's item count and spend before and since joining."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return membership.membership_before_after(*tables)


def membership_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return every menu purchase with its customer's membership status on the order date."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return membership.membership_ledger(*tables)


def ranked_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the membership ledger with each member's purchases ranked by date."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return membership.ranked_ledger(*tables)


def member_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return retention by month for each monthly cohort of new members."""
    tables = read_tables(spark, source, "purchases", "members")
    return membership.member_cohort_retention(*tables)


def monthly_product_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products per month, separately for members and non-members."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return membership.monthly_product_ranks(*tables)


def loyalty_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's points: 10 per dollar, doubled for the bonus product."""
    tables = read_tables(spark, source, "purchases", "menu")
    return points.loyalty_points(*tables)


def promo_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return members' points at the end of January 2021, with their first week doubled."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return points.promo_points(*tables)


def points_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's daily points and running balance."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return points.points_statement(*tables)


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    tables = read_tables(spark, source, "purchases", "menu")
    return customers.customer_rfm_scores(*tables)


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per month and product, with totals."""
    return customers.approx_active_customers(read_table(spark, source, "purchases"))


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of products purchased in the same visit, with their lift."""
    tables = read_tables(spark, source, "purchases", "menu")
    return baskets.products_bought_together(*tables)
