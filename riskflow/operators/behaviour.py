"""Time, location and history features for payments. No feature uses data from later payments.

Each function appends columns to its input, so select only the columns you need before calling it.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskflow.functions.geo import great_circle_km, is_valid_point
from riskflow.functions.numbers import finite_sum, is_finite, coalesce_zero
from riskflow.functions.payments import is_fraud, is_labelled
from riskflow.functions.times import (
    DAY,
    HOUR,
    WEEK,
    birth_date,
    age_in_years,
    parse_payment_time,
    utc_date,
)
from riskflow.operators.joins import join_lookup, broadcast_if_small
from riskflow.operators.ordered import with_lookback
from riskflow.operators.trailing import trailing_sums
from riskflow.runtime import materialize

CARD_WINDOWS = {"1h": HOUR, "24h": DAY, "7d": WEEK}
MERCHANT_WINDOWS = {"1h": HOUR, "24h": DAY}
BASELINE_LOOKBACK_ROWS = 10

_MIN_BASELINE = 0.0001
_CARD_ORDER = ("unix_time", "row_id")


def with_time_and_age(payments: DataFrame) -> DataFrame:
    """Add ``trans_time``, ``birth_date``, ``hour_of_day``, ``day_of_week`` (1 is Sunday), ``age_years``."""
    parsed_df = payments.withColumns(
        {
            "trans_time": parse_payment_time(F.col("trans_date_trans_time")),
            "birth_date": birth_date(F.col("dob")),
        }
    )
    epoch_seconds = F.unix_seconds("trans_time")
    return parsed_df.withColumns(
        {
            "hour_of_day": F.floor(F.pmod(epoch_seconds, F.lit(DAY)) / HOUR).cast(
                "int"
            ),
            "day_of_week": F.dayofweek(utc_date(epoch_seconds)),
            "age_years": age_in_years(F.col("birth_date"), utc_date(epoch_seconds)),
        }
    )


def _filter_non_null_key_and_time(payments: DataFrame, key: str) -> DataFrame:
    return payments.filter(F.isnotnull(key) & F.isnotnull("unix_time"))


def _aggregate_per_second(payments: DataFrame, key: str) -> DataFrame:
    grouped = _filter_non_null_key_and_time(payments, key).groupBy(key, "unix_time")
    return grouped.agg(F.count("*").alias("count"), finite_sum("amt").alias("amount"))


def with_card_velocity(
    payments: DataFrame, windows: dict[str, int] = CARD_WINDOWS
) -> DataFrame:
    """Add ``count_<window>`` and ``amount_<window>`` over the card's prior payments; null if card or time is missing."""
    per_second_df = _aggregate_per_second(payments, "cc_num")
    velocity_df = trailing_sums(
        per_second_df, "cc_num", "unix_time", windows, ["count", "amount"]
    )
    return join_lookup(
        payments, velocity_df.drop("count", "amount"), ["cc_num", "unix_time"]
    )


def with_merchant_velocity(payments: DataFrame) -> DataFrame:
    """Add the merchant's ``count_<window>``, ``amount_<window>`` and ``cards_24h``; null if merchant or time is missing."""
    per_second_df = _aggregate_per_second(payments, "merchant")
    merchant_cards_df = _filter_non_null_key_and_time(payments, "merchant").select(
        "merchant", "unix_time", F.col("cc_num").alias("cards")
    )
    velocity_df = trailing_sums(
        per_second_df,
        "merchant",
        "unix_time",
        MERCHANT_WINDOWS,
        ["count", "amount"],
        merchant_cards_df,
    )
    return join_lookup(
        payments, velocity_df.drop("count", "amount"), ["merchant", "unix_time"]
    )


def with_spending_baseline(
    payments: DataFrame, lookback_rows: int = BASELINE_LOOKBACK_ROWS
) -> DataFrame:
    """Compare each payment with the card's prior payments, keeping only rows with a card, time and finite amount."""

    def build_baseline_columns(card_window: WindowSpec) -> dict[str, Column]:
        prior_window = card_window.rowsBetween(-lookback_rows, -1)
        return {
            "prior_count": F.count("amt").over(prior_window).cast("int"),
            "prior_mean_amt": F.avg("amt").over(prior_window),
            "prior_max_amt": F.max("amt").over(prior_window),
            "seconds_since_previous": F.col("unix_time")
            - F.lag("unix_time").over(card_window),
        }

    valid_df = _filter_non_null_key_and_time(payments, "cc_num").filter(
        is_finite("amt")
    )
    prior_mean = F.col("prior_mean_amt")
    return with_lookback(
        valid_df, "cc_num", _CARD_ORDER, lookback_rows, build_baseline_columns
    ).withColumn(
        "amt_ratio", F.when(prior_mean > _MIN_BASELINE, F.col("amt") / prior_mean)
    )


def with_home_distance(payments: DataFrame) -> DataFrame:
    """Add ``home_km``, the distance from the cardholder's home to the merchant location."""
    coords = map(F.col, ("lat", "long", "merch_lat", "merch_long"))
    return payments.withColumn("home_km", great_circle_km(*coords))


def with_travel(payments: DataFrame) -> DataFrame:
    """Add distance (``hop_km``) and speed (``hop_kmh``) since the card's last payment with a time and valid location."""
    merchant_coords = (F.col("merch_lat"), F.col("merch_long"))

    def build_lag_columns(card_window: WindowSpec) -> dict[str, Column]:
        return {
            f"_{name}": F.lag(name).over(card_window)
            for name in ("merch_lat", "merch_long", "unix_time")
        }

    has_required_fields = (
        F.isnotnull("cc_num")
        & F.isnotnull("unix_time")
        & is_valid_point(*merchant_coords)
    )
    elapsed_hours = (F.col("unix_time") - F.col("_unix_time")) / HOUR
    travel_df = (
        with_lookback(
            payments.filter(has_required_fields),
            "cc_num",
            _CARD_ORDER,
            1,
            build_lag_columns,
        )
        .withColumn(
            "hop_km",
            great_circle_km(
                F.col("_merch_lat"), F.col("_merch_long"), *merchant_coords
            ),
        )
        .select(
            *payments.columns,
            "hop_km",
            F.try_divide("hop_km", elapsed_hours).alias("hop_kmh"),
        )
    )
    return travel_df.unionByName(
        payments.filter(~has_required_fields), allowMissingColumns=True
    )


def with_merchant_fraud_rate(payments: DataFrame) -> DataFrame:
    """Add ``prior_count``, ``prior_frauds``, ``overall_rate`` and ``merchant_rate`` from earlier days.

    The entire current day is excluded to prevent target leakage from the payment's own label and others
    in the same fraud episode. Merchants with no history fall back to the overall rate.
    """
    dated_df = payments.withColumn("_day", F.floor(F.col("unix_time") / DAY))
    daily_df = materialize(
        dated_df.filter(F.isnotnull("unix_time"))
        .groupingSets([["merchant", "_day"], ["_day"]], "merchant", "_day")
        .agg(
            (F.grouping("merchant") == 1).alias("is_overall"),
            F.count_if(is_labelled()).alias("labelled"),
            F.count_if(is_fraud()).alias("frauds"),
        )
        .transform(_with_prior_day_counts)
    )
    fraud_rate = F.try_divide("prior_frauds", "prior_count")
    overall_rates_df = daily_df.filter("is_overall").select(
        "_day", fraud_rate.alias("overall_rate")
    )
    prior_count_cols = [
        F.when(F.isnull("merchant"), 0).otherwise(F.col(name)).alias(name)
        for name in ("prior_count", "prior_frauds")
    ]
    merchant_counts_df = daily_df.filter(~F.col("is_overall")).select(
        "merchant", "_day", *prior_count_cols
    )
    rates_df = merchant_counts_df.join(broadcast_if_small(overall_rates_df), "_day")
    rates_df = rates_df.withColumn(
        "merchant_rate", F.coalesce(fraud_rate, "overall_rate")
    )
    return join_lookup(dated_df, rates_df, ["merchant", "_day"]).drop("_day")


def _with_prior_day_counts(daily: DataFrame) -> DataFrame:
    """Add cumulative counts over prior days. Window size depends on the number of days, not merchant volume."""
    prior_window = Window.partitionBy("is_overall", "merchant").orderBy("_day")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumns(
        {
            "prior_count": coalesce_zero(F.sum("labelled").over(prior_window)),
            "prior_frauds": coalesce_zero(F.sum("frauds").over(prior_window)),
        }
    )
