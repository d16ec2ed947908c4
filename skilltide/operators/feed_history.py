"""Feed health and posting lifecycle metrics derived from successive snapshots.

Listings are reduced to one row per posting and day, or per posting and snapshot, before any window
function. This bounds each window partition's size, however often a posting is listed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.functions.roles import OTHER_ROLE
from skilltide.operators import feed
from skilltide.operators.calendars import with_day_numbers
from skilltide.operators.tagging import Tagger, mentions
from skilltide.workspace import materialize

VERSIONED_COLUMNS = ("title", "location", "salary_min", "salary_max", "description")


def compute_health_metrics(parsed: DataFrame, tagger: Tagger) -> DataFrame:
    """Compute per-snapshot metrics on unreadable pages and rejected, duplicate or untagged rows."""
    is_accepted = feed.is_accepted()
    elements = feed.deduplicate_listings(
        parsed,
        "fetched_at",
        "is_readable",
        "external_id",
        "is_listing",
        "reason",
        tagger.vocabulary.any_in("description").alias("has_skill"),
        (tagger.rules.classify("title") != OTHER_ROLE).alias("has_role"),
    )
    return elements.groupBy("fetched_at").agg(
        F.count_if(F.zeroifnull("feed_pos") == 0).alias("pages"),
        F.count_if(~F.col("is_readable")).alias("unreadable_pages"),
        F.count("feed_pos").alias("elements"),
        F.count_if(feed.is_rejected()).alias("rejected"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_distinct(F.when(is_accepted, F.col("external_id"))).alias("postings"),
        F.count_if(is_accepted & ~F.col("has_skill")).alias("without_skill"),
        F.count_if(is_accepted & ~F.col("has_role")).alias("without_role"),
    )


def sighting_inflation(tagged: DataFrame) -> DataFrame:
    """Compute the ratio of sightings to distinct postings for each skill and role."""
    day = utc_date("fetched_at").alias("day")
    sightings = feed.deduplicate_listings(tagged, "external_id", day, "role", "skills")
    # Postings rarely change, so aggregate their days before exploding skills to limit row count.
    versions = sightings.groupBy("external_id", "role", "skills").agg(
        F.count("*").alias("sightings"), F.collect_set("day").alias("days")
    )
    skill_days = mentions(versions).select(
        "*", F.posexplode("days").alias("day_no", "day")
    )
    postings = skill_days.groupBy("external_id", "skill", "role").agg(
        F.sum(F.when(F.col("day_no") == 0, F.col("sightings"))).alias("sightings"),
        F.count_distinct("day").alias("days"),
    )
    return (
        postings.groupBy("skill", "role")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("postings"),
            F.sum("days").alias("posting_days"),
        )
        .withColumn("inflation", F.col("sightings") / F.col("postings"))
    )


def spells(listings: DataFrame) -> DataFrame:
    """Return each run of consecutive feed days on which a posting was listed (gaps and islands).

    A day with no listings at all is treated as an outage, not a feed day, and does not end a run.
    """
    posting_window = Window.partitionBy("external_id").orderBy("day_no")
    return (
        _listed_days(listings)
        .withColumn("spell", F.col("day_no") - F.row_number().over(posting_window))
        .groupBy("external_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days_listed"),
            F.bool_or(F.col("day_no") == F.col("day_count")).alias("is_open"),
        )
        .drop("spell")
    )


def compute_survival_curve(spells: DataFrame) -> DataFrame:
    """Estimate the share of postings still listed after each number of feed days (Kaplan-Meier).

    An average over closed spells would be biased low, since the longest are still open. Open
    spells are instead right-censored at the days they are known to have survived. Spells already
    active on the first feed day are excluded because their start date is unknown.
    """
    cohorts = spells.groupBy("first_day", "days_listed", "is_open").count()
    observed_days = F.col("days_listed") - F.col("is_open").cast("int")
    life_table = (
        cohorts.withColumn("feed_start", F.min("first_day").over(Window.partitionBy()))
        .filter(F.col("first_day") > F.col("feed_start"))
        .groupBy(observed_days.alias("days_listed"))
        .agg(
            F.sum("count").alias("spells"),
            F.sum(F.when(F.col("is_open"), 0).otherwise(F.col("count"))).alias(
                "closed"
            ),
        )
        .withColumn(
            "at_risk", F.sum("spells").over(Window.orderBy(F.desc("days_listed")))
        )
        .filter(F.col("closed") > 0)
    )
    conditional_survival = 1 - F.col("closed") / F.col("at_risk")
    survival = F.product(conditional_survival).over(Window.orderBy("days_listed"))
    return life_table.select(
        "days_listed", "at_risk", "closed", survival.alias("still_listed")
    )


def compute_turnover(listings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count new, continuing, relisted and delisted postings per feed day."""
    posting_window = Window.partitionBy("external_id").orderBy("day_no")
    stored_ids = jobs.select("external_id", F.lit(True).alias("is_stored"))
    daily_counts = (
        _listed_days(listings)
        .withColumn(
            "absence", F.col("day_no") - F.lag("day_no").over(posting_window) - 1
        )
        .join(stored_ids, "external_id", "left")
        .groupBy("day")
        .agg(
            F.count("*").alias("listed"),
            F.count_if(F.isnull("absence") & F.isnull("is_stored")).alias("fresh"),
            F.count_if(F.col("absence") == 0).alias("continuing"),
        )
    )
    prev_listed = F.lag("listed", default=0).over(Window.orderBy("day"))
    return daily_counts.withColumns(
        {
            "returned": F.col("listed") - F.col("fresh") - F.col("continuing"),
            "gone": prev_listed - F.col("continuing"),
        }
    )


def build_version_history(listings: DataFrame) -> DataFrame:
    """Build each posting's SCD Type 2 history. Descriptions are hashed to reduce shuffle size."""
    hashed = listings.withColumn("description", F.unhex(F.sha2("description", 256)))
    per_snapshot = feed.get_first_listings(
        hashed.select("external_id", *feed.FEED_ORDER, *VERSIONED_COLUMNS), "fetched_at"
    )
    posting_window = Window.partitionBy("external_id").orderBy("fetched_at")
    is_first = F.lag("fetched_at").over(posting_window).isNull()
    changed_cols = [
        F.when(
            ~is_first & ~F.col(name).eqNullSafe(F.lag(name).over(posting_window)), name
        )
        for name in VERSIONED_COLUMNS
    ]
    versions = per_snapshot.withColumns(
        {"is_first": is_first, "changed": F.array_compact(F.array(*changed_cols))}
    ).filter(F.col("is_first") | (F.size("changed") > 0))
    return versions.select(
        "external_id",
        F.row_number().over(posting_window).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(posting_window).alias("valid_to"),
        "title",
        "salary_min",
        "salary_max",
        "changed",
    )


def summarize_sightings(listings: DataFrame) -> DataFrame:
    """Return each posting's first and last seen times, sighting count and latest title.

    The listings must come from deduplicated pages. ``last_page_id`` is the latest title's page.
    """
    sort_key = F.struct(*feed.FEED_ORDER)
    return listings.groupBy("external_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("sightings"),
        F.max_by("title", sort_key).alias("latest_title"),
        F.max_by("page_id", sort_key).alias("last_page_id"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial :func:`summarize_sightings` results computed from disjoint sets of pages."""
    sort_key = F.struct("last_seen", "last_page_id")
    return summaries.groupBy("external_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        *(
            F.max_by(name, sort_key).alias(name)
            for name in ("latest_title", "last_page_id")
        ),
    )


def _listed_days(listings: DataFrame) -> DataFrame:
    posting_days = listings.select(
        "external_id", utc_date("fetched_at").alias("day")
    ).distinct()
    return with_day_numbers(materialize(posting_days))
