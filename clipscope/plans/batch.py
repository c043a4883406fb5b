"""Batch jobs over a corpus folder.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame; nothing is collected except the small
lexicons and the bounded vocabulary.  Parameters that a caller may want to
change are keyword arguments with the defaults the reports use.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipscope import paths
from clipscope.functions import text as tx
from clipscope.operators import annotate as an
from clipscope.operators import engagement as eg
from clipscope.operators import quality as qa
from clipscope.operators import selection as sel
from clipscope.operators import sketches as sk
from clipscope.operators import stance_reports as sr
from clipscope.operators import topics as tp
from clipscope.operators import trends as tr
from clipscope.operators import upsert as up
from clipscope.sources import pages as pg
from clipscope.sources import store
from clipscope.sources.tables import load_lexicons, load_sentiment_lexicon, load_stance_lexicon, read_table, settle, spread


def _videos(spark, base_dir):
    return read_table(spark, base_dir, "videos")


def _comments(spark, base_dir):
    return read_table(spark, base_dir, "video_comments")


def _text_rows(spark, base_dir, cols):
    """Comment columns for per-row text work, spread over the cluster's cores."""
    return spread(_comments(spark, base_dir).select(*cols))


def _pages(spark, base_dir, name):
    """A landed-page table, spread for JSON parsing."""
    return spread(read_table(spark, base_dir, name))


def _labelled(spark, base_dir, cols=("video_id", "comment_id", "text", "published_at")):
    lex = load_stance_lexicon(spark, base_dir)
    return an.with_stance(_text_rows(spark, base_dir, cols), lex), lex


def _scored(spark, base_dir, cols=("video_id", "comment_id", "text", "published_at")):
    lex = load_sentiment_lexicon(spark, base_dir)
    return an.with_sentiment(_text_rows(spark, base_dir, cols), lex)


# ---- text and labels -------------------------------------------------------

def clean_comment_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.clean_comment_text(_text_rows(spark, base_dir, ["video_id", "comment_id", "text"]))


def comment_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.comment_tokens(_text_rows(spark, base_dir, ["video_id", "comment_id", "text"]))


def stance_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.stance_label(_text_rows(spark, base_dir, ["video_id", "comment_id", "text"]),
                           load_stance_lexicon(spark, base_dir))


def sentiment_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.sentiment_score(_text_rows(spark, base_dir, ["video_id", "comment_id", "text"]),
                              load_sentiment_lexicon(spark, base_dir))


# ---- counts over time --------------------------------------------------------

def corpus_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return eg.corpus_counts(_videos(spark, base_dir), _comments(spark, base_dir))


def monthly_video_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.monthly_video_volume(_videos(spark, base_dir).select("published_at"))


def chronological_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return tr.chronological_preview(monthly_video_volume(spark, base_dir), n)


def stance_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled, _ = _labelled(spark, base_dir, cols=("text",))
    return sr.stance_distribution(labelled)


def dominant_stance(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.dominant_stance(stance_distribution(spark, base_dir))


def monthly_stance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled, _ = _labelled(spark, base_dir, cols=("text", "published_at"))
    return tr.monthly_stance_counts(labelled)


def escalation_polarization(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely the share of comments that take a side follows the number of videos, month by month."""
    return tr.escalation_polarization(monthly_video_volume(spark, base_dir), monthly_stance_counts(spark, base_dir))


def copied_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts that two or more comments carry, with their comments, authors, videos and time span."""
    return qa.copied_comments(_comments(spark, base_dir))


def monthly_stance_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled, lex = _labelled(spark, base_dir, cols=("text", "published_at"))
    return tr.monthly_stance_pivot(labelled, lex.labels)


def stance_trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The non-neutral stance counts keyed by the first day of each comment month."""
    labelled, lex = _labelled(spark, base_dir, cols=("text", "published_at"))
    return tr.stance_trend_series(tr.monthly_stance_pivot(labelled, lex.labels), lex.labels)


def stance_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled, lex = _labelled(spark, base_dir, cols=("text", "published_at"))
    return tr.stance_month_over_month(labelled, lex.labels)


def yearly_stance_share(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled, lex = _labelled(spark, base_dir, cols=("text", "published_at"))
    return tr.yearly_stance_share(labelled, lex.labels)


def daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.daily_sentiment(_scored(spark, base_dir, cols=("text", "published_at")))


def rolling_daily_sentiment(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    return tr.rolling_daily_sentiment(_scored(spark, base_dir, cols=("text", "published_at")), days)


def monthly_sentiment_by_stance(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _text_rows(spark, base_dir, ["text", "published_at"])
    stance_lex, sentiment_lex = load_lexicons(spark, base_dir)
    annotated = an.with_stance(an.with_sentiment(c, sentiment_lex), stance_lex)
    return tr.monthly_sentiment_by_stance(annotated)


def sentiment_lexicon_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often comments use each polarity word, and how often an intensifier or a negator changes it."""
    return an.sentiment_lexicon_coverage(_text_rows(spark, base_dir, ["text"]), load_sentiment_lexicon(spark, base_dir),
                                         read_table(spark, base_dir, "polarity_words"))


def stance_phrase_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    lex = load_stance_lexicon(spark, base_dir)
    return sr.stance_phrase_hits(_text_rows(spark, base_dir, ["text"]), lex,
                                 read_table(spark, base_dir, "stance_phrases"))


def channel_stance_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled, _ = _labelled(spark, base_dir, cols=("video_id", "text"))
    return sr.channel_stance_profile(labelled, _videos(spark, base_dir).select("video_id", "channel_id"))


def stance_by_video_year(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled, _ = _labelled(spark, base_dir, cols=("video_id", "text"))
    return sr.stance_by_video_year(labelled, _videos(spark, base_dir).select("video_id", "published_at"))


# ---- engagement ----------------------------------------------------------------

def channel_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    return eg.channel_influence(_videos(spark, base_dir).select("channel_title", "view_count", "video_id"))


def top_channels(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return eg.top_channels(channel_influence(spark, base_dir), k)


def engagement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return eg.engagement_summary(_videos(spark, base_dir).select(*eg.ENGAGEMENT_METRICS))


def approx_engagement_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return eg.approx_engagement_quartiles(_videos(spark, base_dir).select(*eg.ENGAGEMENT_METRICS))


def video_comment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _scored(spark, base_dir, cols=("video_id", "comment_id", "author", "text", "like_count"))
    return eg.video_comment_summary(scored)


def top_commenters(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return eg.top_commenters(_comments(spark, base_dir).select("author", "video_id", "comment_id"), k)


def top_liked_comments_per_video(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return eg.top_liked_comments_per_video(_comments(spark, base_dir), k)


def video_tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return eg.video_tag_frequency(_videos(spark, base_dir).select("video_id", "published_at", "tags"))


def comment_response_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return eg.comment_response_lag(
        _comments(spark, base_dir).select("video_id", "published_at"),
        _videos(spark, base_dir).select("video_id", "published_at"),
    )


# ---- estimates -------------------------------------------------------------------

def approx_distinct_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    return sk.approx_distinct_commenters(_comments(spark, base_dir).select("video_id", "author"))


def approx_monthly_distinct_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    return sk.approx_monthly_distinct_commenters(_comments(spark, base_dir).select("published_at", "author"))


def sampled_stance_distribution(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                                seed: int = 7) -> DataFrame:
    sample = _comments(spark, base_dir).select("text").sample(False, fraction, seed)  # only sampled texts are labelled
    labelled = an.with_stance(sample, load_stance_lexicon(spark, base_dir))
    return sk.sampled_stance_distribution(labelled, fraction)


def _docs(spark, base_dir, cols=("video_id", "comment_id")):
    c = _text_rows(spark, base_dir, [*cols, "text"])
    words = tx.remove_stop_words(tx.tokenize(tx.clean_text(F.col("text"))))
    return c.select(*cols, words.alias("filtered_words"))


def approx_term_frequencies(spark: SparkSession, base_dir: str, eps: float = 0.001) -> DataFrame:
    """Count-min estimates of every vocabulary term; text is tokenized once for both passes."""
    docs = _docs(spark, base_dir, cols=()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocab = tp.bounded_vocabulary(docs)
        tokens = docs.select(F.explode("filtered_words").alias("term"))
        # One row per vocabulary term: at most the vocabulary size.
        return settle(sk.approx_term_frequencies(tokens, vocab, eps), "term estimates", tp.VOCAB_SIZE)
    finally:
        docs.unpersist()


# ---- quality -----------------------------------------------------------------------

def corpus_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.corpus_quality_report(_videos(spark, base_dir), _comments(spark, base_dir))


def duplicate_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.duplicate_record_report(_videos(spark, base_dir), _comments(spark, base_dir))


# ---- selection -----------------------------------------------------------------------

SEARCH_QUERY = "harbour crossing"
SEARCH_WINDOW = ("2019-01-01T00:00:00Z", "2019-12-31T23:59:59Z")
QUOTA_QUERY = "harbour crossing debate"
OVERLAP_QUERIES = ("harbour crossing debate", "bridge or tunnel")


def keyword_window_search(spark: SparkSession, base_dir: str, query: str = SEARCH_QUERY,
                          start: str = SEARCH_WINDOW[0], end: str = SEARCH_WINDOW[1]) -> DataFrame:
    return sel.keyword_window_search(_videos(spark, base_dir), query, start, end)


def enrich_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return sel.enrich_hits(_videos(spark, base_dir), read_table(spark, base_dir, "search_hits"))


def comments_for_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return sel.comments_for_videos(_comments(spark, base_dir), read_table(spark, base_dir, "search_hits"))


def yearly_quota_sample(spark: SparkSession, base_dir: str, query: str = QUOTA_QUERY,
                        start_year: int = 2014, end_year: int = 2025, n: int = 50) -> DataFrame:
    return sel.yearly_quota_sample(read_table(spark, base_dir, "search_hits"), query, start_year, end_year, n)


def comments_per_video_cap(spark: SparkSession, base_dir: str, n: int = 800) -> DataFrame:
    return sel.comments_per_video_cap(_comments(spark, base_dir), n)


def query_overlap(spark: SparkSession, base_dir: str, query_a: str = OVERLAP_QUERIES[0],
                  query_b: str = OVERLAP_QUERIES[1]) -> DataFrame:
    return sel.query_overlap(read_table(spark, base_dir, "search_hits"), query_a, query_b)


def append_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    landed = pg.flatten_video_details(_pages(spark, base_dir, "detail_pages")).drop("page_id", "position")
    return sel.append_batches(_videos(spark, base_dir), landed)


# ---- landed pages ----------------------------------------------------------------------

def flatten_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.flatten_search_pages(_pages(spark, base_dir, "search_pages"))


def flatten_video_details(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted detail items as video records; rejected items go to a quarantine table with a reason.

    Each run writes the quarantine as a new generation of its folder.
    """
    pages = _pages(spark, base_dir, "detail_pages")
    target = quarantine_dir or paths.dataset_dir(spark, base_dir, "detail_item_quarantine")
    store.replace_table(pg.rejected_detail_items(pages), target)
    return pg.flatten_video_details(pages)


def flatten_comment_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.flatten_comment_threads(_pages(spark, base_dir, "thread_pages"))


def quarantine_bad_pages(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected pages with their reasons, written as a new generation of the quarantine table."""
    rejected = pg.quarantine_bad_pages(
        _pages(spark, base_dir, "search_pages"),
        _pages(spark, base_dir, "detail_pages"),
        _pages(spark, base_dir, "thread_pages"),
    )
    target = quarantine_dir or paths.dataset_dir(spark, base_dir, "page_quarantine")
    return spark.read.parquet(store.replace_table(rejected, target))


def disabled_comment_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thread requests refused with 403 that never got a parsed 200 page."""
    parsed = pg.parse_pages(_pages(spark, base_dir, "thread_pages"), "thread")
    per_request = parsed.groupBy("run_id", "request_key").agg(
        F.count_if(F.col("status") == 403).alias("refusals"),
        F.min(F.when(F.col("status") == 403, F.col("landed_at"))).alias("first_refused_at"),
        F.max(F.col("parsed")).alias("any_parsed"),
    )
    return per_request.where((F.col("refusals") > 0) & ~F.col("any_parsed")).select(
        "run_id", F.col("request_key").alias("video_id"), "refusals", "first_refused_at"
    )


def _detail_items(spark, base_dir):
    return pg.detail_items_from(pg.parsed_only(_pages(spark, base_dir, "detail_pages"), "detail")).where(
        F.col("item_reason").isNull()
    )


def view_count_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.view_count_growth(_videos(spark, base_dir).select("video_id", "view_count"),
                                _detail_items(spark, base_dir))


# ---- topics ----------------------------------------------------------------------------

def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tp.vocabulary(_docs(spark, base_dir, cols=()))


def _bounded_vocabulary(spark, base_dir):
    return tp.bounded_vocabulary(_docs(spark, base_dir, cols=()))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tp.term_counts(_docs(spark, base_dir), _bounded_vocabulary(spark, base_dir))


def idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return tp.idf_weights(_comments(spark, base_dir), _bounded_vocabulary(spark, base_dir))


def tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = _bounded_vocabulary(spark, base_dir)
    return tp.tfidf(tp.term_counts(_docs(spark, base_dir), vocab), tp.idf_weights(_comments(spark, base_dir), vocab))
