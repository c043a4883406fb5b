"""Declared schemas of the saved tables and of landed response bodies.

Declaring schemas avoids an inference pass over the data and keeps types
stable whatever a particular file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

VIDEO_COLUMNS = [
    "video_id", "title", "description", "published_at", "channel_id",
    "channel_title", "tags", "view_count", "like_count", "comment_count",
    "duration", "definition",
]

VIDEO_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("duration", T.StringType()),
    T.StructField("definition", T.StringType()),
])

COMMENT_COLUMNS = ["video_id", "comment_id", "author", "text", "like_count", "published_at"]

COMMENT_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("published_at", T.StringType()),
])

SEARCH_HIT_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("window_year", T.IntegerType()),
    T.StructField("hit_rank", T.IntegerType()),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Response bodies: only the fields the jobs read.
# One element of a response body's ``items``.
SEARCH_ITEM_SCHEMA = (
    "id struct<videoId:string>, snippet struct<title:string, description:string, publishedAt:string, "
    "channelId:string, channelTitle:string>"
)

DETAIL_ITEM_SCHEMA = (
    "id string, snippet struct<title:string, description:string, "
    "publishedAt:string, channelId:string, channelTitle:string, tags:array<string>>, "
    "statistics struct<viewCount:string, likeCount:string, commentCount:string>, "
    "contentDetails struct<duration:string, definition:string>"
)

THREAD_ITEM_SCHEMA = (
    "id string, snippet struct<topLevelComment:struct<id:string, snippet:struct<authorDisplayName:string, "
    "textDisplay:string, likeCount:bigint, publishedAt:string>>>"
)
