"""Table loading with fixed schemas.

Each input is read with an explicit schema, so a column that changes type upstream
fails loudly instead of being re-inferred, and Catalyst can push filters and column
pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column lists of every table, as DDL strings.
SCHEMAS: dict[str, str] = {
    "feed_log": "event_id bigint, ts_ms bigint, user_id bigint, event string, item_topic string, "
                "source_topic string, age_segment string, received_ms bigint",
    "app_events": "user_id bigint, event_time timestamp, event_name string, amount double, "
                  "device string, received_at timestamp",
    "new_users": "user_id bigint, first_date date, region string, device string, source string",
    "test_members": "user_id bigint, test_name string, arm string",
    "visits": "uid bigint, device string, source_id int, start_ts timestamp, end_ts timestamp",
    "purchases": "uid bigint, buy_ts timestamp, revenue double",
    "ad_costs": "source_id int, cost_date date, costs double",
    "subscribers": "user_id bigint, age int, city string, reg_date date, churn_date date, plan string",
    "usage_log": "record_id string, user_id bigint, service string, used_on date, amount double",
    "plans": "plan string, monthly_fee int, minutes_included int, messages_included int, "
             "mb_included int, per_minute int, per_message int, per_gb int",
    "gym_members": "member_id bigint, gender int, near_location int, partner int, promo_friends int, "
                   "phone int, contract_period int, group_visits int, age int, "
                   "avg_additional_charges_total double, month_to_end_contract double, lifetime int, "
                   "avg_class_frequency_total double, avg_class_frequency_current_month double, churn int",
    "listings": "listing_id bigint, total_images int, last_price double, total_area double, "
                "first_day_exposition string, rooms int, ceiling_height double, floors_total int, "
                "living_area double, floor int, is_apartment boolean, studio boolean, open_plan boolean, "
                "kitchen_area double, balcony int, locality_name string, airports_nearest double, "
                "city_centers_nearest double, days_exposition int",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
            "p_retailprice double",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "borrowers": "borrower_id bigint, children int, days_employed double, age int, education string, "
                 "family_status string, gender string, income_type string, debt int, total_income double, "
                 "purpose string",
    "lexicon": "word string, lemma string",
    "game_sales": "game_id bigint, name string, platform string, release_year int, genre string, "
                  "na_sales double, eu_sales double, jp_sales double, other_sales double, critic_score int, "
                  "user_score string, rating string",
    "venues": "venue_id bigint, name string, is_chain boolean, venue_type string, address string, seats int",
    "pages": "page_id bigint, url string, html string",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``data_dir`` with its fixed schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
