"""Reading the saved tables and the small lexicon tables.

Every table is a Parquet dataset ``<base_dir>/<name>.parquet``.  Lexicons are
small by nature (tens to some thousand words), so they are brought to the driver
and compiled into native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the corpus folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over the cluster when it arrives as far fewer tasks than there are cores.

    A table stored as a few unsplittable files (one Parquet row group each)
    scans as a few tasks, which would leave the per-row text work of a job on
    a few cores.  Only scans with fewer than half the default parallelism are
    redistributed (round-robin, carrying just the selected columns); inputs
    that already scan as many splits pass through without a shuffle.
    """
    spark = df.sparkSession
    parallelism = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)


def table_glob(base_dir: str, name: str) -> str:
    """A path pattern for a table that also works for streaming file sources."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def collect_bounded(df: DataFrame, what: str, limit: int) -> list:
    """Collect a small table, refusing it if it holds more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it should be written as a table")
    return rows


def settle(df: DataFrame, what: str, limit: int) -> DataFrame:
    """Hold a result with a known bound (at most ``limit`` rows) as a local table.

    Used for small results computed from cached inputs, so the inputs can be
    released, and for results whose files a later run may replace.
    """
    return df.sparkSession.createDataFrame(collect_bounded(df, what, limit), df.schema)


@dataclass(frozen=True)
class StanceLexicon:
    """Stance labels and their phrases, each phrase listed once per label."""

    phrases: dict[str, tuple[str, ...]]

    @property
    def labels(self) -> list[str]:
        return sorted(self.phrases)

    def pairs(self) -> list[tuple[str, str]]:
        return [(label, p) for label in self.labels for p in self.phrases[label]]


@dataclass(frozen=True)
class SentimentLexicon:
    """Word polarities, intensifier factors and negators."""

    polarity: dict[str, float]
    intensifiers: dict[str, float] = field(default_factory=dict)
    negators: tuple[str, ...] = ()


def stance_lexicon_from_rows(rows) -> StanceLexicon:
    by_label: dict[str, list[str]] = {}
    for label, phrase in rows:
        if label is None or phrase is None or phrase == "":
            continue
        lst = by_label.setdefault(label, [])
        if phrase not in lst:
            lst.append(phrase)
    return StanceLexicon({k: tuple(sorted(v)) for k, v in by_label.items()})


_LEXICON_TABLES = ("stance_phrases", "polarity_words", "intensifier_words", "negator_words")


def _lexicon_rows(spark: SparkSession, base_dir: str, present) -> dict[str, list]:
    """The lexicon tables that exist, in one small Spark job, grouped by table."""
    def one(t: str, a: str, b: str | None, x: str | None) -> DataFrame:
        return read_table(spark, base_dir, t).select(
            F.lit(t).alias("t"), F.col(a).alias("a"),
            (F.col(b) if b else F.lit(None).cast("string")).alias("b"),
            (F.col(x).cast("double") if x else F.lit(None).cast("double")).alias("x"),
        )

    columns = {
        "stance_phrases": ("label", "phrase", None),
        "polarity_words": ("word", None, "polarity"),
        "intensifier_words": ("word", None, "factor"),
        "negator_words": ("word", None, None),
    }
    out: dict[str, list] = {t: [] for t in _LEXICON_TABLES}
    parts = [one(t, *columns[t]) for t in _LEXICON_TABLES if t in present]
    if not parts:
        return out
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    for r in df.collect():
        out[r["t"]].append(r)
    return out


_LEXICON_CACHE: dict = {}


def _lexicon_version(spark: SparkSession, base_dir: str) -> tuple:
    """The lexicon tables' paths and modification times, so a changed table is read again."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for t in _LEXICON_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{t}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            stamps.append((t, None, None))
            continue
        st = fs.getFileStatus(path)
        stamps.append((t, st.getModificationTime(), st.getLen()))
    return tuple(stamps)


def load_lexicons(spark: SparkSession, base_dir: str) -> tuple[StanceLexicon, SentimentLexicon]:
    """The stance and sentiment lexicons of a corpus folder, read in one job.

    Lexicons are small reference tables that many jobs of a session read; they
    are kept per session and folder until a table's files change.  A missing
    lexicon table counts as empty.
    """
    version = _lexicon_version(spark, base_dir)
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), version)
    if key not in _LEXICON_CACHE:
        present = {t for t, stamp, _ in version if stamp is not None}
        _LEXICON_CACHE[key] = _read_lexicons(spark, base_dir, present)
    return _LEXICON_CACHE[key]


def _read_lexicons(spark: SparkSession, base_dir: str, present) -> tuple[StanceLexicon, SentimentLexicon]:
    rows = _lexicon_rows(spark, base_dir, present)
    stance = stance_lexicon_from_rows([(r["a"], r["b"]) for r in rows["stance_phrases"]])
    sentiment = SentimentLexicon(
        polarity={r["a"]: float(r["x"]) for r in rows["polarity_words"] if r["a"] is not None and r["x"] is not None},
        intensifiers={r["a"]: float(r["x"]) for r in rows["intensifier_words"] if r["a"] is not None and r["x"] is not None},
        negators=tuple(sorted({r["a"] for r in rows["negator_words"] if r["a"] is not None})),
    )
    return stance, sentiment


def load_stance_lexicon(spark: SparkSession, base_dir: str) -> StanceLexicon:
    return load_lexicons(spark, base_dir)[0]


def load_sentiment_lexicon(spark: SparkSession, base_dir: str) -> SentimentLexicon:
    return load_lexicons(spark, base_dir)[1]
