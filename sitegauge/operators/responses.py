"""Query the fetch log, where URL lookups replace live HTTP requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.operators.frames import get_latest_per_key
from sitegauge.operators.joins import lookup_join

FETCH_ORDER = ("fetched_at", "response_id")


def is_successful_fetch() -> Column:
    """Return whether a fetch received a response with an HTTP status below 400."""
    return F.coalesce(F.col("status") < 400, F.lit(False))


def current_responses(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each URL's latest fetch, even if it failed, with its status and `columns`."""
    return get_latest_per_key(
        responses.select("url", *FETCH_ORDER, "status", *columns), ["url"], FETCH_ORDER
    )


def get_current_documents(responses: DataFrame) -> DataFrame:
    """Return (url, body) for each URL whose latest fetch succeeded."""
    return (
        current_responses(responses, "body")
        .filter(is_successful_fetch())
        .select("url", "body")
    )


def lookup_responses(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each `url`'s latest `status`, and an `error` if it was not fetched successfully."""
    latest_responses = current_responses(responses).select(
        "url", "response_id", "status"
    )
    error = (
        F.when(F.col("response_id").isNull(), "not_fetched")
        .when(F.col("status").isNull(), "no_answer")
        .when(~is_successful_fetch(), "http_error")
    )
    return (
        lookup_join(urls, latest_responses, ["url"])
        .withColumn("error", error)
        .drop("response_id")
    )
