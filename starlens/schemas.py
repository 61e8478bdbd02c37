"""Explicit schemas of the conversion, retail and text tables as DDL column lists.

Readers take them with ``spark.read.schema(...)`` so text files are never sampled
for type inference.
"""

from __future__ import annotations


CONVERSION_FACTS = (
    "conversion_id bigint, time_id int, date_id int, user_id bigint, pin_id bigint, campaign_id bigint, "
    "merchant_id bigint, category_id bigint, event_type_id string, conversion_value decimal(18,2), "
    "conversion_count bigint, event_ts timestamp, ingest_ts timestamp")

MERCHANT_DIM = (
    "merchant_id bigint, domain string, merchant_name string, industry string, country string, "
    "store_currency string, integration_method string, lifetime_spend_est decimal(18,2), "
    "avg_order_value_est decimal(18,2), merchant_tier string, contact_region string")

CATEGORY_DIM = (
    "category_id bigint, category_name string, parent_category_id bigint, category_level int, "
    "description string, is_active int")

CAMPAIGN_DIM = (
    "campaign_id bigint, advertiser_id bigint, campaign_name string, objective string, start_date date, "
    "end_date date, budget decimal(18,2), bid_strategy string, targeting_summary string, status string, "
    "placement_type string")

USER_DIM = (
    "user_id bigint, signup_date date, cohort_month string, country string, language string, age_bucket string, "
    "gender string, signup_channel string, device_preference string, follower_count bigint, account_type string")

CONVERSION_SNAPSHOT = (
    "date_id int, campaign_id bigint, category_id bigint, merchant_id bigint, total_revenue decimal(18,2), "
    "total_conversions bigint, snapshot_date date")

STORE_ORDERS = (
    "row_id bigint, order_id string, order_date date, ship_date date, ship_mode string, customer_id string, "
    "customer_name string, segment string, country string, city string, state string, postal_code string, "
    "region string, product_id string, category string, sub_category string, product_name string, "
    "sales decimal(18,4), quantity bigint, discount decimal(18,2), profit decimal(18,4)")

SHOP_CUSTOMERS = (
    "customer_key bigint, customer_name string, address string, nation_id int, phone string, "
    "account_balance decimal(18,2), market_segment string, comment string")

SHOP_ORDERS = (
    "order_key bigint, customer_key bigint, order_status string, total_price decimal(18,2), order_date date, "
    "order_priority string, clerk string, ship_priority int, comment string")

TEXT_LINES = ("line_id bigint, file_name string, line_no int, line string")
