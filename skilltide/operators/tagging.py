"""Tag postings with a role and skills, and count them per snapshot and day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.functions.roles import RoleRules
from skilltide.functions.vocabulary import Vocabulary
from skilltide.operators.arrays import explode_non_null
from skilltide.operators.feed import deduplicate_listings


@dataclass(frozen=True)
class Tagger:
    """The skill vocabulary and role rules used to tag postings."""

    vocabulary: Vocabulary = Vocabulary()
    rules: RoleRules = RoleRules()

    def tag(self, postings: DataFrame) -> DataFrame:
        """Add ``role``, from the title, and ``skills``, from the description."""
        return postings.withColumns(
            {
                "role": self.rules.classify("title"),
                "skills": self.vocabulary.found_in("description"),
            }
        )


def mentions(tagged: DataFrame) -> DataFrame:
    """Explode ``skills`` into one row per posting and skill."""
    return explode_non_null(tagged, "skills", "skill").drop("skills")


def mentions_and_postings(tagged: DataFrame) -> DataFrame:
    """Explode skills like :func:`mentions`, adding one row with a null skill per posting.

    A single aggregation then yields both the per-skill counts and the posting totals that serve as
    their denominators.
    """
    skills = F.array_append("skills", F.lit(None).cast("string"))
    return tagged.withColumn("skill", F.explode(skills)).drop("skills")


def sightings(tagged: DataFrame) -> DataFrame:
    """Return each listing's tags, deduplicated across repeated deliveries of its page."""
    return deduplicate_listings(tagged, "fetched_at", "role", "skills")


def count_sightings(sightings: DataFrame) -> DataFrame:
    """Count sightings per snapshot, skill and role, and add the snapshot's UTC ``day``."""
    group_columns = ("fetched_at", "skill", "role")
    counts = mentions(sightings).groupBy(*group_columns).count()
    return counts.select(*group_columns, utc_date("fetched_at").alias("day"), "count")


def snapshot_counts(tagged: DataFrame) -> DataFrame:
    """Count listings per snapshot, skill and role.

    A posting listed twice in a snapshot is counted twice.
    """
    return count_sightings(sightings(tagged))


def daily_counts(snapshots: DataFrame) -> DataFrame:
    """Return each skill and role pair's count from the day's latest snapshot that contains it.

    Snapshots are never summed, because a rerun on the same day fetches the same postings again.
    """
    return snapshots.groupBy("skill", "role", utc_date("fetched_at").alias("day")).agg(
        F.max_by("count", "fetched_at").alias("count")
    )
