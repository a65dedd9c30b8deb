"""Streaming jobs that incrementally update postings, high scores, daily counts and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.times import MICROS_PER_HOUR, epoch_micros, micros_between
from tallyard.plans.loads.loading import write_parsed_lines
from tallyard.plans.questions.postings import (
    answer_value,
    filter_threaded_postings,
    is_answer,
    is_question,
    question_value,
    questions,
    thread_id,
)
from tallyard.plans.questions.scores import high_score
from tallyard.sinks.store import DELETED, Store, Table
from tallyard.sources.languages import Languages
from tallyard.sources.lines import assign_line_ids
from tallyard.sources.posting_export import FIELDS, parse_postings
from tallyard.streaming.increments import add_to_totals, deduplicate_stream
from tallyard.streaming.target import StreamTarget
from tallyard.workspace import cached

POSTINGS = Table("postings", key=("id",), version=("line_id",), summed=("deliveries",))
HIGH_SCORES = Table(
    "high_scores",
    key=("question_id",),
    summed=("answers",),
    highest=("tag", "high_score", "is_asked", "is_answered"),
    shown_if=("is_asked", "is_answered"),
)
DAILY_COUNTS = Table("daily_question_counts")
LATE_QUESTIONS = Table("late_questions")
ALERTS = Table("unanswered_alerts", key=("question_id",))

_CHANGED_THREADS = Table("changed_threads")
_PENDING_QUESTIONS = Table("questions_not_yet_due")
_LINE_IDS_PER_BATCH = 2**40


def start_ingest(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert export lines into ``POSTINGS`` by id, and quarantine malformed lines.

    The highest ``line_id`` takes precedence. Lines read directly from text files are assigned ids
    here, increasing by batch, file and line position.
    """

    def ingest_batch(store: Store, batch_df: DataFrame) -> None:
        if "line_id" not in batch_df.columns:
            batch_df = assign_line_ids(
                batch_df, after=store.revision * _LINE_IDS_PER_BATCH
            )
        parsed_df = parse_postings(batch_df).withColumn(
            "deliveries", F.lit(1).cast("bigint")
        )
        value_columns = [name for name in FIELDS if name != "id"]
        write_parsed_lines(
            store, parsed_df, POSTINGS, ["id", *value_columns, "line_id", "deliveries"]
        )

    return target.start(lines, "append", ingest_batch)


def start_high_scores(postings: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each answered question's tag, answer count and high score in ``HIGH_SCORES``.

    Each micro-batch upserts partial aggregates per thread. An answer can arrive any time before or
    after its question; the thread's row becomes visible once both have arrived.

    Only answers are counted, so only answers need deduplication. Upserting a question is
    idempotent, so questions bypass the state store.
    """

    def upsert_scores(store: Store, batch_df: DataFrame) -> None:
        updates_df = batch_df.groupBy(thread_id()).agg(
            question_value(F.col("tag")).alias("tag"),
            F.count_if(is_answer()).alias("answers"),
            high_score(),
            F.bool_or(is_question()).alias("is_asked"),
            F.bool_or(is_answer()).alias("is_answered"),
        )
        store.upsert(HIGH_SCORES, updates_df)

    threaded_df = filter_threaded_postings(postings).select(
        "id", "posting_type", "parent_id", "score", "tag"
    )
    questions_df = threaded_df.filter(is_question()).select("id", "posting_type", "tag")
    answers_df = deduplicate_stream(threaded_df.filter(is_answer()))
    return target.start(
        answers_df.unionByName(questions_df, allowMissingColumns=True),
        "update",
        upsert_scores,
    )


def start_daily_counts(
    postings: DataFrame,
    target: StreamTarget,
    languages: Languages,
    late_after_hours: int = 24,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Count questions per language and day in ``DAILY_COUNTS``; late ones go to ``LATE_QUESTIONS``.

    Questions are deduplicated using streaming state. If rows are out of ``received_at`` order by
    at most a known delay, such as "7 days", pass it as ``forget_after`` to set a watermark and
    bound the state.
    """
    delay_micros = micros_between(F.col("created_at"), F.col("received_at"))
    questions_df = questions(
        postings.filter(F.col("tag").isin(languages.names)),
        F.col("tag").alias("lang"),
        F.col("created_at").cast("date").alias("created_on"),
        F.timestamp_micros(epoch_micros(F.col("received_at"))).alias("received_at"),
        (delay_micros > late_after_hours * MICROS_PER_HOUR).alias("is_late"),
    )
    if forget_after is not None:
        questions_df = questions_df.withWatermark("received_at", forget_after)

    def update_counts(store: Store, batch_df: DataFrame) -> None:
        increments_df = batch_df.select(
            "lang",
            "created_on",
            (~F.col("is_late")).cast("int").alias("questions"),
            F.col("is_late").cast("int").alias("late_questions"),
        )
        with cached(batch_df):
            add_to_totals(store, DAILY_COUNTS, increments_df, ["lang", "created_on"])
            store.upsert(LATE_QUESTIONS, batch_df.filter("is_late").drop("is_late"))

    return target.start(deduplicate_stream(questions_df), "update", update_counts)


def start_alerts(
    postings: DataFrame, target: StreamTarget, within_hours: int = 24
) -> StreamingQuery:
    """Maintain one row in ``ALERTS`` for each question not answered by its deadline.

    The event-time clock is the maximum ``created_at`` seen. A question stays in a pending table
    until its deadline passes. Its alert is retracted if a late-arriving answer met the deadline.
    """
    threads_df = postings.groupBy(thread_id()).agg(
        question_value(F.col("tag")).alias("tag"),
        question_value(F.col("created_at")).alias("asked_at"),
        F.min(answer_value("created_at")).alias("answered_at"),
        F.max("created_at").alias("latest_at"),
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        materialized_df = store.replace(_CHANGED_THREADS, batch_df)
        _update_alerts(store, materialized_df, within_hours * MICROS_PER_HOUR)

    return target.start(threads_df, "update", process_batch)


def _update_alerts(store: Store, threads_df: DataFrame, timeout_micros: int) -> None:
    previous_clock = F.lit(store.properties.get("clock")).cast("bigint")
    [(current_clock,)] = threads_df.agg(
        F.greatest(epoch_micros(F.max("latest_at")), previous_clock)
    ).collect()
    store.properties["clock"] = current_clock

    deadline = epoch_micros(F.col("asked_at")) + timeout_micros
    candidates_df = threads_df.filter(F.col("asked_at").isNotNull()).select(
        "question_id",
        "tag",
        F.col("asked_at").cast("date").alias("created_on"),
        deadline.alias("deadline"),
        (epoch_micros(F.col("answered_at")) <= deadline)
        .eqNullSafe(True)
        .alias("in_time"),
    )
    if store.has(_PENDING_QUESTIONS):
        was_pending = previous_clock.between(
            F.col("deadline") - timeout_micros, F.col("deadline")
        )
        updated_df = candidates_df.filter(was_pending)
        unchanged_df = store.read(_PENDING_QUESTIONS).join(
            updated_df, "question_id", "left_anti"
        )
        candidates_df = candidates_df.unionByName(unchanged_df)

    answered_in_time = F.col("in_time")
    is_overdue = F.col("deadline") < current_clock
    may_have_alert = F.col("deadline") < previous_clock
    store.replace(
        _PENDING_QUESTIONS, candidates_df.filter(~answered_in_time & ~is_overdue)
    )
    alert_changes_df = candidates_df.filter(
        F.when(answered_in_time, may_have_alert).otherwise(is_overdue)
    )
    store.upsert(
        ALERTS, alert_changes_df.drop("deadline").withColumnRenamed("in_time", DELETED)
    )
