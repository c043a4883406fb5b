"""Physical-plan properties that keep the jobs fast at scale."""


from clipscope.operators import annotate as an
from clipscope.plans import batch
from clipscope.sources.tables import load_lexicons, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_annotation_runs_without_python_workers(spark, sf001):
    stance, sentiment = load_lexicons(spark, sf001)
    plan = _plan(an.annotate_comments(read_table(spark, sf001, "video_comments"), stance, sentiment))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_caps_limit_groups_before_the_shuffle(spark, sf001):
    for df in (batch.comments_per_video_cap(spark, sf001), batch.yearly_quota_sample(spark, sf001),
               batch.top_liked_comments_per_video(spark, sf001)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(batch.channel_influence(spark, sf001))
    assert "ReadSchema: struct<video_id:string,channel_title:string,view_count:bigint>" in plan


def test_comment_to_video_reports_aggregate_before_joining(spark, sf001):
    plan = _plan(batch.channel_stance_profile(spark, sf001))
    join_at = plan.index("Join")
    assert "partial_count" in plan[join_at:]


def _rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def test_spread_only_redistributes_few_split_inputs(spark):
    from clipscope.sources.tables import spread

    few = spark.range(100).coalesce(1)
    assert spread(few, 8).rdd.getNumPartitions() == 8
    many = spark.range(100).repartition(6)
    assert spread(many, 8) is many
