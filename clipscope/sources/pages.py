"""Landed API response pages: parsing, usability, quarantine and flattening.

A page row carries an HTTP status and the raw response body.  Bodies are
parsed with declared schemas (``from_json``), never inferred.  A page is

* *parsed* when its status is 200 and its body is one complete JSON object;
* *usable* when it is parsed and holds an ``items`` array;
* *counted* when it is usable and no other usable landing of the same
  (run, request, page number) is newer (later ``landed_at``, then larger
  ``page_id``).

Every other page is rejected with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipscope.functions.sql_fragments import counter_sql, items_array_sql, json_object_sql, page_items_sql
from clipscope.schemas import (
    DETAIL_ITEM_SCHEMA,
    SEARCH_ITEM_SCHEMA,
    THREAD_ITEM_SCHEMA,
    VIDEO_COLUMNS,
)

ITEM_SCHEMAS = {
    "search": SEARCH_ITEM_SCHEMA,
    "detail": DETAIL_ITEM_SCHEMA,
    "thread": THREAD_ITEM_SCHEMA,
}

PAGE_KEY = ["run_id", "request_key", "page_no"]
PAGE_COLUMNS = ["page_id", "run_id", "request_key", "page_no", "status", "landed_at"]


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one complete JSON object, with nothing cut off and nothing after it."""
    return F.coalesce(
        F.json_object_keys(body).isNotNull() & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1),
        F.lit(False),
    )


def parse_pages(pages: DataFrame, source: str) -> DataFrame:
    """Page columns plus ``items`` (the JSON text of each element), ``next_page_token``, ``parsed`` and ``reason``.

    ``reason`` is NULL for usable pages, otherwise the first that applies of
    ``comments_disabled`` (403 on a thread page), ``http_<status>``,
    ``unparsable`` and ``no_items``.
    """
    page = F.from_json(F.col("body"), "items array<string>, nextPageToken string")
    out = pages.select(*PAGE_COLUMNS, "body", page["items"].alias("items"), page["nextPageToken"].alias("next_page_token"))
    parsed = (F.col("status") == 200) & is_json_object(F.col("body"))
    reason = F.when(F.col("status").isNull(), F.lit("http_null"))
    if source == "thread":
        reason = reason.when(F.col("status") == 403, F.lit("comments_disabled"))
    reason = (
        reason.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
        .when(~is_json_object(F.col("body")), F.lit("unparsable"))
        .when(F.col("items").isNull(), F.lit("no_items"))
    )
    return out.withColumn("parsed", parsed).withColumn("reason", reason).drop("body")


def newest_first() -> list[Column]:
    return [F.col("landed_at").desc_nulls_last(), F.col("page_id").desc_nulls_last()]


def with_superseded(parsed: DataFrame) -> DataFrame:
    """Marks usable pages that a newer usable landing of the same page replaces."""
    w = Window.partitionBy(*PAGE_KEY, F.col("reason").isNull()).orderBy(*newest_first())
    older = F.col("reason").isNull() & (F.row_number().over(w) > 1)
    return parsed.withColumn("reason", F.when(older, F.lit("superseded")).otherwise(F.col("reason")))


def write_parsed_pages(pages: DataFrame, source: str, path: str) -> DataFrame:
    """Parse a page table once, write it, and return it with every reason, superseded pages included.

    The newest landing of each page is chosen from the key columns alone; the
    items are not shuffled for it.
    """
    parse_pages(pages, source).withColumn("row", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(path)
    parsed = pages.sparkSession.read.parquet(path)
    newest = parsed.where("reason is null").groupBy(*PAGE_KEY).agg(
        F.max_by("row", F.struct("landed_at", "page_id", "row")).alias("row")).select("row", F.lit(True).alias("newest"))
    older = F.col("reason").isNull() & F.col("newest").isNull()
    return parsed.join(newest, "row", "left").withColumn(
        "reason", F.when(older, F.lit("superseded")).otherwise(F.col("reason"))).drop("row", "newest")


def rejections(marked: DataFrame, source: str) -> DataFrame:
    """(source, page_id, run_id, request_key, page_no, status, reason) of the pages that have a reason."""
    return marked.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "page_id", "run_id", "request_key", "page_no", "status", "reason")


def rejected_pages(pages: DataFrame, source: str) -> DataFrame:
    """Every unusable page of a page table with its reason."""
    return rejections(with_superseded(parse_pages(pages, source)), source)


def quarantine_bad_pages(search: DataFrame, detail: DataFrame, thread: DataFrame) -> DataFrame:
    """Rejected pages of all three page tables with their reasons."""
    return (
        rejected_pages(search, "search")
        .unionByName(rejected_pages(detail, "detail"))
        .unionByName(rejected_pages(thread, "thread"))
    )


def parsed_only(pages: DataFrame, source: str) -> DataFrame:
    """Pages with status 200 whose body is a JSON object, every landing kept."""
    return parse_pages(pages, source).where(F.col("parsed"))


def _items(parsed: DataFrame, source: str) -> DataFrame:
    """One row per element of ``items``; ``item`` is NULL where the element is not an object."""
    texts = parsed.select(*PAGE_COLUMNS, F.posexplode(F.col("items")).alias("pos", "json"))
    item = F.when(F.json_object_keys("json").isNotNull(), F.from_json("json", ITEM_SCHEMAS[source]))
    return texts.select(*PAGE_COLUMNS, item.alias("item"), (F.col("pos") + 1).cast("int").alias("position"))


def search_hits_from(parsed: DataFrame) -> DataFrame:
    """One row per search item of already-parsed search pages."""
    it = _items(parsed, "search")
    return it.select(
        "page_id", "run_id",
        F.regexp_extract(F.col("request_key"), r"(?s)^(.*)/[^/]*$", 1).alias("query"),
        F.substring_index(F.col("request_key"), "/", -1).try_cast("int").alias("window_year"),
        "page_no", "position",
        F.col("item.id.videoId").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.description").alias("description"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        F.col("item.snippet.channelId").alias("channel_id"),
        F.col("item.snippet.channelTitle").alias("channel_title"),
        "request_key", "landed_at",
    )


def flatten_search_pages(pages: DataFrame) -> DataFrame:
    """One row per hit of every parsed search page, re-landed copies included."""
    return search_hits_from(parsed_only(pages, "search")).drop("request_key", "landed_at")


def _counter(c: Column) -> Column:
    """A base-10 integer string as bigint; 0 when absent, empty or not an integer."""
    ok = c.rlike(r"^[+-]?[0-9]+\z")
    return F.coalesce(F.when(ok, c.try_cast("long")), F.lit(0).cast("long"))


def detail_items_from(parsed: DataFrame) -> DataFrame:
    """Every detail item of parsed pages, with ``item_reason`` NULL for accepted items."""
    it = _items(parsed, "detail")
    reason = F.when(F.col("item").isNull(), F.lit("null_item")).when(
        F.col("item.id").isNull(), F.lit("missing_id")
    ).when(F.col("item.contentDetails").isNull(), F.lit("missing_content_details"))
    return it.select(
        "page_id", "run_id", "request_key", "page_no", "landed_at", "position",
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.description").alias("description"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        F.col("item.snippet.channelId").alias("channel_id"),
        F.col("item.snippet.channelTitle").alias("channel_title"),
        F.coalesce(F.col("item.snippet.tags"), F.array().cast("array<string>")).alias("tags"),
        _counter(F.col("item.statistics.viewCount")).alias("view_count"),
        _counter(F.col("item.statistics.likeCount")).alias("like_count"),
        _counter(F.col("item.statistics.commentCount")).alias("comment_count"),
        F.col("item.contentDetails.duration").alias("duration"),
        F.col("item.contentDetails.definition").alias("definition"),
        (F.col("item.statistics.viewCount").rlike(r"^[+-]?[0-9]+\z")
         & F.col("item.statistics.viewCount").try_cast("long").isNotNull()).alias("has_view_count"),
        reason.alias("item_reason"),
    )


def flatten_video_details(pages: DataFrame) -> DataFrame:
    """12-column video records of every accepted item of parsed detail pages."""
    items = detail_items_from(parsed_only(pages, "detail"))
    return items.where(F.col("item_reason").isNull()).select("page_id", "position", *VIDEO_COLUMNS)


def rejected_detail_items(pages: DataFrame) -> DataFrame:
    """(page_id, position, video_id, reason) of detail items that cannot be used."""
    items = detail_items_from(parsed_only(pages, "detail"))
    return items.where(F.col("item_reason").isNotNull()).select(
        "page_id", "position", "video_id", F.col("item_reason").alias("reason")
    )


def comment_items_from(parsed: DataFrame) -> DataFrame:
    """One row per thread item of parsed pages, tagged with the requested video id."""
    it = _items(parsed, "thread")
    top = "item.snippet.topLevelComment.snippet"
    return it.select(
        "page_id", "run_id", "page_no", "position",
        F.col("request_key").alias("video_id"),
        F.col("item.id").alias("comment_id"),
        F.col(f"{top}.authorDisplayName").alias("author"),
        F.col(f"{top}.textDisplay").alias("text"),
        F.col(f"{top}.likeCount").alias("like_count"),
        F.col(f"{top}.publishedAt").alias("published_at"),
        "landed_at",
    )


def flatten_comment_threads(pages: DataFrame) -> DataFrame:
    """One row per top-level comment of every parsed thread page."""
    return comment_items_from(parsed_only(pages, "thread")).drop("landed_at")


# ---- reference SQL (DuckDB) over the page tables -----------------------------

QUARANTINE_BAD_PAGES_SQL = f"""
WITH p AS (
  SELECT 'search' AS source, * FROM search_pages
  UNION ALL SELECT 'detail', * FROM detail_pages
  UNION ALL SELECT 'thread', * FROM thread_pages
),
r AS (
  SELECT *, CASE
      WHEN source = 'thread' AND status = 403 THEN 'comments_disabled'
      WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
      WHEN NOT {json_object_sql('body')} THEN 'unparsable'
      WHEN NOT {items_array_sql('body')} THEN 'no_items'
    END AS first_reason
  FROM p
),
s AS (
  SELECT *, CASE
      WHEN first_reason IS NULL AND row_number() OVER (
        PARTITION BY source, run_id, request_key, page_no, first_reason IS NULL
        ORDER BY landed_at DESC, page_id DESC) > 1 THEN 'superseded'
      ELSE first_reason END AS reason
  FROM r
)
SELECT source, page_id, run_id, request_key, page_no, status, reason FROM s WHERE reason IS NOT NULL
"""

FLATTEN_SEARCH_PAGES_SQL = f"""
WITH it AS ({page_items_sql('search_pages')})
SELECT page_id, run_id, regexp_extract(request_key, '(?s)^(.*)/[^/]*$', 1) AS query,
       TRY_CAST(regexp_extract(request_key, '([^/]*)$', 1) AS INTEGER) AS window_year, page_no, position,
       json_extract_string(item, '$.id.videoId') AS video_id,
       json_extract_string(item, '$.snippet.title') AS title,
       json_extract_string(item, '$.snippet.description') AS description,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       json_extract_string(item, '$.snippet.channelTitle') AS channel_title
FROM it
"""

FLATTEN_VIDEO_DETAILS_SQL = f"""
WITH it AS ({page_items_sql('detail_pages')})
SELECT page_id, position, json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.title') AS title,
       json_extract_string(item, '$.snippet.description') AS description,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       json_extract_string(item, '$.snippet.channelTitle') AS channel_title,
       coalesce(json_extract_string(item, '$.snippet.tags[*]'), []) AS tags,
       {counter_sql("json_extract_string(item, '$.statistics.viewCount')")} AS view_count,
       {counter_sql("json_extract_string(item, '$.statistics.likeCount')")} AS like_count,
       {counter_sql("json_extract_string(item, '$.statistics.commentCount')")} AS comment_count,
       json_extract_string(item, '$.contentDetails.duration') AS duration,
       json_extract_string(item, '$.contentDetails.definition') AS definition
FROM it
WHERE json_extract_string(item, '$.id') IS NOT NULL AND json_type(item, '$.contentDetails') = 'OBJECT'
"""

FLATTEN_COMMENT_THREADS_SQL = f"""
WITH it AS ({page_items_sql('thread_pages')})
SELECT page_id, run_id, page_no, position, request_key AS video_id,
       json_extract_string(item, '$.id') AS comment_id,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.authorDisplayName') AS author,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.textDisplay') AS text,
       TRY_CAST(json_extract(item, '$.snippet.topLevelComment.snippet.likeCount') AS BIGINT) AS like_count,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.publishedAt') AS published_at
FROM it
"""

DISABLED_COMMENT_VIDEOS_SQL = f"""
SELECT run_id, request_key AS video_id, count(*) FILTER (WHERE status = 403) AS refusals,
       min(landed_at) FILTER (WHERE status = 403) AS first_refused_at
FROM thread_pages GROUP BY run_id, request_key
HAVING count(*) FILTER (WHERE status = 403) > 0 AND NOT bool_or(status = 200 AND {json_object_sql('body')})
"""


def counted_pages_sql(table: str, source: str) -> str:
    """Page rows that are usable and the newest landing of their (run, request, page)."""
    disabled = "status = 403 OR " if source == "thread" else ""
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, request_key, page_no ORDER BY landed_at DESC, page_id DESC) AS _rn
  FROM {table}
  WHERE NOT ({disabled}status <> 200) AND {json_object_sql('body')} AND {items_array_sql('body')}
) WHERE _rn = 1
"""


def _items_of(pages_sql: str) -> str:
    return f"""
SELECT page_id, run_id, request_key, page_no, landed_at,
       CAST(generate_subscripts(json_extract(body, '$.items[*]'), 1) AS INTEGER) AS position,
       unnest(json_extract(body, '$.items[*]')) AS item
FROM ({pages_sql})
"""


_DETAIL_COLUMNS_SQL = f"""
       json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.title') AS title,
       json_extract_string(item, '$.snippet.description') AS description,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       json_extract_string(item, '$.snippet.channelTitle') AS channel_title,
       coalesce(json_extract_string(item, '$.snippet.tags[*]'), []) AS tags,
       {counter_sql("json_extract_string(item, '$.statistics.viewCount')")} AS view_count,
       {counter_sql("json_extract_string(item, '$.statistics.likeCount')")} AS like_count,
       {counter_sql("json_extract_string(item, '$.statistics.commentCount')")} AS comment_count,
       json_extract_string(item, '$.contentDetails.duration') AS duration,
       json_extract_string(item, '$.contentDetails.definition') AS definition"""

_ACCEPTED_ITEM_SQL = "json_extract_string(item, '$.id') IS NOT NULL AND json_type(item, '$.contentDetails') = 'OBJECT'"

def detail_item_columns_sql() -> str:
    return _DETAIL_COLUMNS_SQL


def accepted_detail_item_sql() -> str:
    return _ACCEPTED_ITEM_SQL


def comment_item_columns_sql() -> str:
    return _COMMENT_ITEM_COLUMNS_SQL


_VIDEO_LIST = ("video_id, title, description, published_at, channel_id, channel_title, tags, view_count, "
               "like_count, comment_count, duration, definition")

VIEW_COUNT_GROWTH_SQL = f"""
WITH it AS ({page_items_sql('detail_pages')}),
d AS (
  SELECT json_extract_string(item, '$.id') AS video_id, page_id, position, landed_at,
         json_extract_string(item, '$.statistics.viewCount') AS vc
  FROM it WHERE {_ACCEPTED_ITEM_SQL}
),
l AS (
  SELECT video_id, TRY_CAST(vc AS BIGINT) AS latest_views,
         row_number() OVER (PARTITION BY video_id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
  FROM d WHERE regexp_matches(vc, '^[+-]?[0-9]+$') AND TRY_CAST(vc AS BIGINT) IS NOT NULL
),
s AS (SELECT video_id, max(view_count) AS saved_views FROM videos GROUP BY 1)
SELECT s.video_id, s.saved_views, l.latest_views, l.latest_views - s.saved_views AS growth
FROM s JOIN l USING (video_id) WHERE l.rn = 1
"""

APPEND_BATCHES_SQL = f"""
SELECT {_VIDEO_LIST} FROM videos
UNION ALL
SELECT {_VIDEO_LIST} FROM ({FLATTEN_VIDEO_DETAILS_SQL})
"""

UPSERT_VIDEO_RECORDS_SQL = f"""
WITH it AS ({page_items_sql('detail_pages')}),
items AS (SELECT landed_at, page_id, position, {_DETAIL_COLUMNS_SQL} FROM it WHERE {_ACCEPTED_ITEM_SQL}),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
    FROM items) WHERE rn = 1
),
saved AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY view_count DESC, like_count DESC, comment_count DESC,
        title NULLS FIRST, description NULLS FIRST, published_at NULLS FIRST, channel_id NULLS FIRST,
        channel_title NULLS FIRST, tags NULLS FIRST, duration NULLS FIRST, definition NULLS FIRST) AS rn
    FROM videos) WHERE rn = 1 AND video_id NOT IN (SELECT video_id FROM newest)
)
SELECT {_VIDEO_LIST} FROM newest UNION ALL SELECT {_VIDEO_LIST} FROM saved
"""

_COMMENT_ITEM_COLUMNS_SQL = """
       request_key AS video_id, json_extract_string(item, '$.id') AS comment_id,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.authorDisplayName') AS author,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.textDisplay') AS text,
       TRY_CAST(json_extract(item, '$.snippet.topLevelComment.snippet.likeCount') AS BIGINT) AS like_count,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.publishedAt') AS published_at"""

UPSERT_COMMENT_RECORDS_SQL = f"""
WITH it AS ({page_items_sql('thread_pages')}),
items AS (SELECT landed_at, page_id, position, {_COMMENT_ITEM_COLUMNS_SQL} FROM it),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, comment_id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
    FROM items) WHERE rn = 1
),
saved AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, comment_id ORDER BY like_count DESC,
        author NULLS FIRST, text NULLS FIRST, published_at NULLS FIRST) AS rn
    FROM video_comments) v
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM newest n WHERE n.video_id = v.video_id AND n.comment_id = v.comment_id)
)
SELECT video_id, comment_id, author, text, like_count, published_at FROM newest
UNION ALL SELECT video_id, comment_id, author, text, like_count, published_at FROM saved
"""

_CORPUS_CTES = f"""
search_items AS ({_items_of(counted_pages_sql('search_pages', 'search'))}),
hits AS (
  SELECT run_id, TRY_CAST(substr(regexp_extract(request_key, '([^/]*)$', 1), 1, 4) AS INTEGER) AS year,
         page_no, position, page_id, json_extract_string(item, '$.id.videoId') AS video_id
  FROM search_items
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, year ORDER BY page_no, position, page_id) AS rn FROM hits
  ) WHERE rn <= 50
),
selected AS (SELECT DISTINCT run_id, video_id FROM kept WHERE video_id IS NOT NULL),
thread_items AS ({_items_of(counted_pages_sql('thread_pages', 'thread'))}),
comments AS (
  SELECT * FROM (
    SELECT t.run_id, t.page_no, t.position, t.page_id, {_COMMENT_ITEM_COLUMNS_SQL},
           row_number() OVER (PARTITION BY t.run_id, t.request_key ORDER BY t.page_no, t.position, t.page_id) AS rn
    FROM thread_items t JOIN selected s ON s.run_id = t.run_id AND s.video_id = t.request_key
  ) WHERE rn <= 800
)
"""

COLLECT_CORPUS_SQL = f"""
WITH {_CORPUS_CTES}
SELECT run_id, video_id, comment_id, author, text, like_count, published_at FROM comments
"""

RUN_COLLECTION_SUMMARY_SQL = f"""
WITH {_CORPUS_CTES},
landed AS (SELECT run_id FROM search_pages UNION ALL SELECT run_id FROM detail_pages UNION ALL SELECT run_id FROM thread_pages),
rejected AS (SELECT run_id FROM ({QUARANTINE_BAD_PAGES_SQL})),
detail_items AS ({_items_of(counted_pages_sql('detail_pages', 'detail'))}),
detailed AS (
  SELECT DISTINCT d.run_id, json_extract_string(d.item, '$.id') AS video_id
  FROM detail_items d JOIN selected s ON s.run_id = d.run_id AND s.video_id = json_extract_string(d.item, '$.id')
  WHERE {_ACCEPTED_ITEM_SQL}
),
counted_threads AS ({counted_pages_sql('thread_pages', 'thread')}),
refused AS (
  SELECT DISTINCT s.run_id, s.video_id FROM selected s
  JOIN thread_pages t ON t.run_id = s.run_id AND t.request_key = s.video_id AND t.status = 403
  WHERE NOT EXISTS (SELECT 1 FROM counted_threads c WHERE c.run_id = s.run_id AND c.request_key = s.video_id)
),
runs AS (SELECT DISTINCT run_id FROM landed)
SELECT r.run_id,
       (SELECT count(*) FROM landed x WHERE x.run_id = r.run_id) AS pages_landed,
       (SELECT count(*) FROM rejected x WHERE x.run_id = r.run_id) AS pages_rejected,
       (SELECT count(*) FROM kept x WHERE x.run_id = r.run_id) AS hits_kept,
       (SELECT count(*) FROM selected x WHERE x.run_id = r.run_id) AS selected_videos,
       (SELECT count(*) FROM detailed x WHERE x.run_id = r.run_id) AS detailed_videos,
       (SELECT count(*) FROM comments x WHERE x.run_id = r.run_id) AS comments_kept,
       (SELECT count(*) FROM refused x WHERE x.run_id = r.run_id) AS comments_disabled_videos
FROM runs r
"""
