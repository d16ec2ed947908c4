"""Table definitions: columns, defaults, constraints and partitioning. No schema is inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from skilltide.functions.dates import as_utc, utc_date

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT, BIGINT = IntegerType(), LongType()
DATE, TIMESTAMP = DateType(), TimestampType()

# The partition value for tables that are not partitioned by date.
ALL_TIME_PERIOD = "all"
# Id range partitioning for undated tables: ids per range, and directories the ranges map to.
IDS_PER_RANGE = 1 << 16
RANGE_FOLDERS = 1024
# Rows per row group in tables used for key lookups. A lookup reads only a few row groups.
LOOKUP_ROW_GROUP_ROWS = 1 << 14


class LoadTimeDefault(Enum):
    """Column defaults derived from the load time."""

    DATE = "date"
    TIME = "time"


class Grain(Enum):
    """Partition granularity, by time period or id range. The value is the partition column name."""

    DAY = "period_day"
    MONTH = "period_month"
    ALL_TIME = "period_all"
    ID_RANGE = "id_range"

    def period_of(self, day: Column) -> Column:
        """Return the partition value for a date: the first day of its period, or a constant."""
        if self is Grain.ALL_TIME:
            return F.lit(ALL_TIME_PERIOD)
        return day if self is Grain.DAY else F.trunc(day, "month")


DEFAULT_GRAIN = Grain.MONTH


def lookup_parquet_options(
    column: str, group_rows: int = LOOKUP_ROW_GROUP_ROWS
) -> dict[str, str]:
    """Return Parquet write options for small row groups with adaptively sized Bloom filters."""
    return {
        "parquet.block.row.count.limit": str(group_rows),
        "parquet.page.row.count.limit": str(group_rows // 16),
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 * LOOKUP_ROW_GROUP_ROWS),
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.0001",
        # With dictionary encoding, reading one page would require loading the whole dictionary.
        f"parquet.enable.dictionary#{column}": "false",
    }


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``key`` is the merge key. ``dated_by`` is the date or timestamp column used for partitioning,
    at the store's grain unless the table sets its own ``grain``. A table without dates can instead
    be range-partitioned on the id column ``ranged_by``. Files are sorted by date or, if
    ``searched_by`` is set, by that lookup column in row groups of ``group_rows`` rows.
    ``is_indexed`` enables a separate key index. ``required``, ``unique`` and ``references`` are the
    NOT NULL, UNIQUE and foreign key constraints.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    grain: Grain | None = None
    ranged_by: str | None = None
    searched_by: str | None = None
    group_rows: int = LOOKUP_ROW_GROUP_ROWS
    is_indexed: bool = False
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: Mapping[str, "Table"] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()

    @property
    def placed_by(self) -> str | None:
        """The column that partition values are derived from, if any."""
        return self.dated_by or self.ranged_by

    @property
    def is_timestamped(self) -> bool:
        """Whether the ``dated_by`` column is a timestamp rather than a date."""
        return self.schema[self.dated_by].dataType == TIMESTAMP

    def row_date(self) -> Column:
        """Return the UTC date used to partition each row, or null if there is no date column."""
        if not self.dated_by:
            return F.lit(None).cast("date")
        return utc_date(self.dated_by) if self.is_timestamped else F.col(self.dated_by)

    def partition_value(self, grain: Grain) -> Column:
        """Return the partition column expression for ``grain``."""
        if grain is Grain.ID_RANGE:
            return F.pmod(
                F.expr(f"{self.ranged_by} div {IDS_PER_RANGE}"), RANGE_FOLDERS
            )
        return grain.period_of(self.row_date())

    def default(self, column: str, now: datetime) -> Column:
        """Return the default value of ``column`` at load time ``now``, or null if it has none."""
        value = self.defaults.get(column)
        if isinstance(value, LoadTimeDefault):
            value = as_utc(now) if value is LoadTimeDefault.TIME else as_utc(now).date()
        return F.lit(value).cast(self.schema[column].dataType)

    def conform(self, rows: DataFrame, now: datetime | None = None) -> DataFrame:
        """Cast ``rows`` to this schema. Missing columns get defaults; explicit nulls are kept."""
        now = now or datetime.now().astimezone()
        missing_columns = [name for name in self.columns if name not in rows.columns]
        with_defaults = rows.withColumns(
            {name: self.default(name, now) for name in missing_columns}
        )
        return with_defaults.select(
            *(F.col(c.name).cast(c.dataType) for c in self.schema)
        )


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Stored tables.

JOBS = Table(
    "jobs",
    columns(
        external_id=STRING,
        title=STRING,
        company=STRING,
        location=STRING,
        remote=BOOLEAN,
        salary_min=INT,
        salary_max=INT,
        currency=STRING,
        description=STRING,
        source=STRING,
        url=STRING,
        scraped_at=DATE,
    ),
    key=("external_id",),
    dated_by="scraped_at",
    is_indexed=True,
    required=("title",),
    unique=(("external_id",),),
    defaults={"remote": False, "currency": "USD", "scraped_at": LoadTimeDefault.DATE},
)

SKILLS = Table(
    "skills",
    columns(skill=STRING, role=STRING, count=BIGINT, day=DATE),
    key=("skill", "role", "day"),
    dated_by="day",
    grain=Grain.MONTH,
    required=("skill", "role", "day"),
    unique=(("skill", "role", "day"),),
    defaults={"count": 0},
)

API_KEYS = Table(
    "api_keys",
    columns(
        id=BIGINT,
        key_hash=STRING,
        email=STRING,
        name=STRING,
        created_at=TIMESTAMP,
        last_used=TIMESTAMP,
        is_active=BOOLEAN,
        request_count=BIGINT,
    ),
    key=("id",),
    ranged_by="id",
    searched_by="key_hash",
    required=("id", "key_hash", "email"),
    unique=(("id",), ("key_hash",)),
    defaults={
        "created_at": LoadTimeDefault.TIME,
        "is_active": True,
        "request_count": 0,
    },
)

USAGE_LOGS = Table(
    "api_usage_logs",
    columns(
        key_id=BIGINT,
        endpoint=STRING,
        method=STRING,
        status_code=INT,
        response_ms=INT,
        timestamp=TIMESTAMP,
    ),
    dated_by="timestamp",
    searched_by="key_id",
    group_rows=1 << 19,
    required=("endpoint",),
    references={"key_id": API_KEYS},
    defaults={"method": "GET", "timestamp": LoadTimeDefault.TIME},
)

STORED_TABLES = (JOBS, SKILLS, API_KEYS, USAGE_LOGS)

# Unprocessed input. Rows with the same key are duplicate deliveries of one record.

FEED_PAGES = Table(
    "feed_pages",
    columns(page_id=BIGINT, fetched_at=TIMESTAMP, body=STRING),
    key=("page_id",),
    dated_by="fetched_at",
)

REGISTRATIONS = Table(
    "registrations",
    columns(id=BIGINT, raw_key=STRING, email=STRING, name=STRING, created_at=TIMESTAMP),
    key=("id",),
)

REQUESTS = Table(
    "requests",
    columns(
        request_id=BIGINT,
        ts=TIMESTAMP,
        presented_key=STRING,
        endpoint=STRING,
        method=STRING,
        status_code=INT,
        elapsed_ms=DOUBLE,
        q_role=STRING,
        q_weeks=INT,
        q_limit=INT,
    ),
    key=("request_id",),
    dated_by="ts",
)

PENDING_INSERTS = Table(
    "pending_inserts",
    columns(insert_id=BIGINT, target=STRING, payload=STRING),
    key=("insert_id",),
)

# Dictionaries.

SKILL_TERMS = Table("skill_terms", columns(term=STRING, term_no=BIGINT))
ROLE_RULES = Table("role_rules", columns(rule_no=BIGINT, role=STRING, pattern=STRING))
CUSTOM_TERMS = Table("custom_terms", columns(term=STRING, skill=STRING))
