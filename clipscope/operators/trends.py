"""Counts and means over time: by publish month, comment month, day and year.

Dates come from the first ten characters of the ISO string with no time-zone
shift (see ``functions.dates.calendar_date``); unreadable dates form their own
NULL group rather than being dropped.  Every aggregate here is a hash
aggregate with a map-side partial step, so hot months or days cost no more
than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipscope.functions.dates import calendar_date
from clipscope.functions.stance import NEUTRAL
from clipscope.functions.sql_fragments import ANNOTATED_COMMENTS_CTE, COMMENT_MONTH, date_sql


def with_comment_month(df: DataFrame, ts_col: str = "published_at") -> DataFrame:
    d = calendar_date(F.col(ts_col))
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d))


def monthly_video_volume(videos: DataFrame) -> DataFrame:
    """(year, month, video_count) of publish months, the NULL month first."""
    d = calendar_date(F.col("published_at"))
    return (
        videos.select(F.year(d).alias("year"), F.month(d).alias("month"))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("video_count"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def chronological_preview(series: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` months of a monthly series, oldest first (NULL month first)."""
    return series.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()).limit(n)


def monthly_stance_counts(labelled: DataFrame) -> DataFrame:
    """(year, month, stance, comment_count) by the comment's own date."""
    return (
        with_comment_month(labelled)
        .groupBy("year", "month", "stance")
        .agg(F.count(F.lit(1)).alias("comment_count"))
    )


def escalation_polarization(volume: DataFrame, stances: DataFrame) -> DataFrame:
    """(months, correlation) between monthly videos and the share of comments that are not neutral.

    Months are those with comments.  The correlation is NULL with fewer than two
    months, or where one of the two is the same in all of them.
    """
    sided = F.sum(F.when(F.col("stance") != NEUTRAL, F.col("comment_count")).otherwise(0))
    months = stances.where("year is not null and month is not null").groupBy("year", "month").agg(
        (sided / F.sum("comment_count")).alias("polarization"))
    both = months.join(volume, ["year", "month"], "left").select(
        "polarization", F.coalesce("video_count", F.lit(0)).cast("double").alias("escalation"))
    varies = (F.min("polarization") < F.max("polarization")) & (F.min("escalation") < F.max("escalation"))
    r = F.least(F.greatest(F.corr("escalation", "polarization"), F.lit(-1.0)), F.lit(1.0))
    return both.agg(F.count(F.lit(1)).alias("months"), F.when(varies, r).alias("correlation"))


def stance_columns(labels) -> list[str]:
    """Every stance column of a pivot: the lexicon's labels and Neutral, by name."""
    return sorted(set(labels) | {NEUTRAL})


def monthly_stance_pivot(labelled: DataFrame, labels) -> DataFrame:
    """One row per month, one count column per label (0 when absent); NULL month kept."""
    cols = stance_columns(labels)
    m = with_comment_month(labelled)
    return (
        m.groupBy("year", "month")
        .agg(*[F.count_if(F.col("stance") == F.lit(c)).alias(c) for c in cols])
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def stance_trend_series(pivot: DataFrame, labels) -> DataFrame:
    """The non-neutral stance series keyed by the first day of each month."""
    keep = [c for c in stance_columns(labels) if c != NEUTRAL]
    return pivot.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        F.make_date("year", "month", F.lit(1)).alias("month_start"), *keep
    )


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """(date, sentiment_score, comment_rows): unweighted mean per comment day."""
    return (
        scored.select(calendar_date(F.col("published_at")).alias("date"), "sentiment_score")
        .groupBy("date")
        .agg(
            F.avg("sentiment_score").alias("sentiment_score"),
            F.count(F.lit(1)).alias("comment_rows"),
        )
        .orderBy(F.col("date").asc_nulls_first())
    )


def rolling_daily_sentiment(scored: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean score for each day with comments, every row weighing the same.

    Each day's (sum, count) is sent to the ``days`` days it contributes to and
    summed there; the result keeps only days that have comments.  This is a
    distributed aggregate, not a single-partition window.
    """
    daily = (
        scored.select(calendar_date(F.col("published_at")).alias("date"), "sentiment_score")
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("sentiment_score").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "date", "s", "n"
    ).select(F.date_add("date", F.col("k")).alias("date"), "s", "n")
    windowed = spread.groupBy("date").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return windowed.join(daily.select("date"), "date", "left_semi").select(
        "date",
        F.col("n").alias("window_rows"),
        (F.col("s") / F.col("n")).alias("rolling_sentiment"),
    )


def stance_month_over_month(labelled: DataFrame, labels) -> DataFrame:
    """Per month with comments and every label: count, previous month's count, change."""
    counts = monthly_stance_counts(labelled).where(F.col("year").isNotNull())
    counts = counts.withColumn("m_idx", F.col("year") * 12 + F.col("month") - 1)
    months = counts.select("year", "month", "m_idx").distinct()
    grid = months.select(
        "year", "month", "m_idx", F.explode(F.lit(stance_columns(labels))).alias("stance")
    )
    cur = counts.select("m_idx", "stance", F.col("comment_count").alias("cur"))
    prev = counts.select(
        (F.col("m_idx") + 1).alias("m_idx"), "stance", F.col("comment_count").alias("prev")
    )
    out = grid.join(cur, ["m_idx", "stance"], "left").join(prev, ["m_idx", "stance"], "left")
    cc = F.coalesce(F.col("cur"), F.lit(0)).cast("long")
    pc = F.coalesce(F.col("prev"), F.lit(0)).cast("long")
    return out.select(
        "year", "month", "stance", cc.alias("comment_count"), pc.alias("previous_count"),
        (cc - pc).alias("change"),
    )


def yearly_stance_share(labelled: DataFrame, labels) -> DataFrame:
    """Per year with comments and every label: count and share of the year's rows."""
    counts = (
        with_comment_month(labelled)
        .where(F.col("year").isNotNull())
        .groupBy("year", "stance")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("year").agg(F.sum("n").alias("total"))
    grid = totals.select("year", "total", F.explode(F.lit(stance_columns(labels))).alias("stance"))
    out = grid.join(counts, ["year", "stance"], "left")
    cc = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("year", "stance", cc.alias("comment_count"), (cc / F.col("total")).alias("share"))


def monthly_sentiment_by_stance(annotated: DataFrame) -> DataFrame:
    """(year, month, stance, comment_rows, mean_sentiment)."""
    return (
        with_comment_month(annotated)
        .groupBy("year", "month", "stance")
        .agg(
            F.count(F.lit(1)).alias("comment_rows"),
            F.avg("sentiment_score").alias("mean_sentiment"),
        )
    )


# ---- reference SQL (DuckDB) over the corpus tables --------------------------


MONTHLY_VIDEO_VOLUME_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS video_count
FROM (SELECT {date_sql('published_at')} AS d FROM videos)
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

CHRONOLOGICAL_PREVIEW_SQL = MONTHLY_VIDEO_VOLUME_SQL + "LIMIT 5\n"

MONTHLY_STANCE_COUNTS_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE}
SELECT {COMMENT_MONTH}, stance, count(*) AS comment_count FROM annotated GROUP BY 1, 2, 3
"""

DAILY_SENTIMENT_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE}
SELECT {date_sql('published_at')} AS date, avg(sentiment_score) AS sentiment_score, count(*) AS comment_rows
FROM annotated GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

ROLLING_DAILY_SENTIMENT_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
d AS (SELECT {date_sql('published_at')} AS date, sentiment_score FROM annotated),
days AS (SELECT DISTINCT date FROM d WHERE date IS NOT NULL)
SELECT days.date, count(*) AS window_rows, avg(d.sentiment_score) AS rolling_sentiment
FROM days JOIN d ON d.date BETWEEN days.date - INTERVAL 6 DAY AND days.date
GROUP BY days.date
"""

MONTHLY_SENTIMENT_BY_STANCE_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE}
SELECT {COMMENT_MONTH}, stance, count(*) AS comment_rows, avg(sentiment_score) AS mean_sentiment
FROM annotated GROUP BY 1, 2, 3
"""

_LABELS = "(SELECT DISTINCT label AS stance FROM stance_phrases UNION SELECT 'Neutral')"

STANCE_MONTH_OVER_MONTH_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
m AS (SELECT {COMMENT_MONTH}, stance FROM annotated),
counts AS (SELECT year, month, stance, count(*) AS n FROM m WHERE year IS NOT NULL GROUP BY 1, 2, 3),
months AS (SELECT DISTINCT year, month FROM counts),
grid AS (SELECT months.year, months.month, l.stance FROM months CROSS JOIN {_LABELS} l)
SELECT g.year, g.month, g.stance, coalesce(cur.n, 0) AS comment_count, coalesce(prev.n, 0) AS previous_count,
       coalesce(cur.n, 0) - coalesce(prev.n, 0) AS change
FROM grid g
LEFT JOIN counts cur ON cur.year = g.year AND cur.month = g.month AND cur.stance = g.stance
LEFT JOIN counts prev ON prev.year * 12 + prev.month = g.year * 12 + g.month - 1 AND prev.stance = g.stance
"""

YEARLY_STANCE_SHARE_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
y AS (SELECT CAST(year({date_sql('published_at')}) AS INTEGER) AS year, stance FROM annotated),
counts AS (SELECT year, stance, count(*) AS n FROM y WHERE year IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT year, sum(n) AS total FROM counts GROUP BY 1)
SELECT t.year, l.stance, coalesce(c.n, 0) AS comment_count, coalesce(c.n, 0) / t.total AS share
FROM totals t CROSS JOIN {_LABELS} l LEFT JOIN counts c ON c.year = t.year AND c.stance = l.stance
"""

STANCE_TREND_SERIES_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
m AS (SELECT {COMMENT_MONTH}, stance FROM annotated)
SELECT make_date(year, month, 1) AS month_start,
       count(*) FILTER (WHERE stance = 'Pro-Bridge') AS "Pro-Bridge",
       count(*) FILTER (WHERE stance = 'Pro-Tunnel') AS "Pro-Tunnel"
FROM m WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""

MONTHLY_STANCE_PIVOT_SQL = f"""
WITH {ANNOTATED_COMMENTS_CTE},
m AS (SELECT {COMMENT_MONTH}, stance FROM annotated)
SELECT year, month,
       count(*) FILTER (WHERE stance = 'Neutral') AS "Neutral",
       count(*) FILTER (WHERE stance = 'Pro-Bridge') AS "Pro-Bridge",
       count(*) FILTER (WHERE stance = 'Pro-Tunnel') AS "Pro-Tunnel"
FROM m GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST
"""
