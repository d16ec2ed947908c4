"""Build responses for a table of trending-skills requests.

Many requests share the same query: a date, a lookback and the set of roles matched by the role
filter. The ranking is computed once per distinct query and joined back to the requests.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.functions.text import contains_pattern
from skilltide.operators import rankings
from skilltide.operators.access import SUCCESS_STATUS, authenticate
from skilltide.operators.arrays import explode_non_null
from skilltide.operators.joins import join_dimension
from skilltide.workspace import materialize

TRENDING_ENDPOINT = "/v1/skills/trending"
MAX_LOOKBACK_DAYS = 52
MAX_LIMIT = 50
UNAUTHORIZED, UNPROCESSABLE = 401, 422

_QUERY_PARAM_COLUMNS = ("as_of", "lookback", "role_term")


def build_trending_responses(
    requests: DataFrame, keys: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each distinct request's status and, if it is 200, the ranking as of its date."""
    calls = materialize(_validate_calls(requests, keys))
    is_success = F.col("status") == SUCCESS_STATUS
    queries = materialize(_with_matching_roles(calls.filter(is_success), counts))
    results = queries.join(
        _compute_rankings(queries, counts), ["as_of", "lookback", "roles"]
    )
    responses = join_dimension(
        calls,
        materialize(results.select(*_QUERY_PARAM_COLUMNS, "top")),
        *_QUERY_PARAM_COLUMNS,
    )

    def get_top_values(field: str, element_type: str) -> Column:
        values = F.coalesce(
            F.col("top")[field], F.array().cast(f"array<{element_type}>")
        )
        return F.when(is_success, F.slice(values, 1, F.col("limit")))

    return responses.select(
        "request_id",
        "status",
        get_top_values("skill", "string").alias("top_skills"),
        get_top_values("total", "bigint").alias("top_counts"),
    )


def _validate_calls(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply defaults and validate each request. ``q_weeks`` is in days, despite its name."""
    trending = requests.filter(
        (F.col("endpoint") == TRENDING_ENDPOINT) & (F.col("method") == "GET")
    )
    lookback = F.coalesce("q_weeks", F.lit(rankings.TRENDING_LOOKBACK_DAYS))
    limit = F.coalesce("q_limit", F.lit(rankings.TRENDING_LIMIT))
    status = (
        F.when(F.col("key_hash").isNull(), UNPROCESSABLE)
        .when(~F.col("authorized"), UNAUTHORIZED)
        .when(
            lookback.between(1, MAX_LOOKBACK_DAYS) & limit.between(1, MAX_LIMIT),
            SUCCESS_STATUS,
        )
        .otherwise(UNPROCESSABLE)
    )
    calls = authenticate(trending, keys).select(
        "request_id",
        status.alias("status"),
        utc_date("ts").alias("as_of"),
        lookback.alias("lookback"),
        F.coalesce("q_role", F.lit("")).alias("role_term"),
        limit.alias("limit"),
    )
    return calls.distinct()


def _with_matching_roles(calls: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the distinct queries that match any role. Each term is matched once per day."""
    matching_roles = F.filter(
        "stored_roles", lambda role: contains_pattern(role, F.col("role_term"))
    )
    terms = (
        calls.groupBy("as_of", "role_term")
        .agg(F.collect_set("lookback").alias("lookbacks"))
        .withColumn(
            "stored_roles", counts.agg(F.sort_array(F.collect_set("role"))).scalar()
        )
        .withColumn("roles", matching_roles)
    )
    # A filter on empty roles would be pushed down and run the term match for every request.
    queries = explode_non_null(
        terms, F.when(F.size("roles") > 0, F.col("lookbacks")), "lookback"
    )
    return queries.select(*_QUERY_PARAM_COLUMNS, "roles")


def _compute_rankings(queries: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the top ``MAX_LIMIT`` skills per date, lookback and role set.

    All lookbacks for a date share one running sum over days in reverse chronological order.
    """
    role_members = (
        queries.select("roles").distinct().withColumn("role", F.explode("roles"))
    )
    earliest_day = queries.agg(F.min(F.date_sub("as_of", "lookback"))).scalar()
    counts_in_range = counts.filter(F.col("day") >= earliest_day).join(
        role_members, "role"
    )
    daily_totals = rankings.totals(
        counts_in_range, "roles", "day", "skill", name="count"
    )
    query_days = (
        queries.groupBy("as_of", "roles")
        .agg(F.collect_set("lookback").alias("lookbacks"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.array_max("lookbacks"))))
        .withColumn("day", F.date_sub("as_of", "age"))
    )
    age_window = Window.partitionBy("as_of", "roles", "skill").orderBy("age")
    running_totals = (
        query_days.join(daily_totals, ["roles", "day"])
        .repartition("as_of", "roles")
        .withColumns(
            {
                "total": F.sum("count").over(age_window),
                "next_age": F.lead("age", default=MAX_LOOKBACK_DAYS + 1).over(
                    age_window
                ),
            }
        )
    )
    matching_lookbacks = F.filter(
        "lookbacks", lambda n: (n >= F.col("age")) & (n < F.col("next_age"))
    )
    ranking_entry = F.struct((-F.col("total")).alias("rarity"), "skill", "total")
    return (
        explode_non_null(running_totals, matching_lookbacks, "lookback")
        .groupBy("as_of", "roles", "lookback")
        .agg(
            F.slice(F.sort_array(F.collect_list(ranking_entry)), 1, MAX_LIMIT).alias(
                "top"
            )
        )
    )
