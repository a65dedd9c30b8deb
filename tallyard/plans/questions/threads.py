"""Thread transformations: question-answer pairs, nested threads and top answers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.blocks import (
    BLOCK_SIZE,
    get_block_number,
    expand_copies,
    pack_blocks,
)
from tallyard.operators.joins import (
    find_hot_keys,
    get_shuffle_partitions,
    two_sided_salted_join,
)
from tallyard.operators.positions import (
    compute_range_bounds,
    get_range_index,
    with_positions,
    with_positions_by_range,
)
from tallyard.operators.ranking import top_per_group
from tallyard.plans.questions.postings import (
    answers,
    is_answer,
    questions,
    thread_id,
    get_thread_members,
)
from tallyard.workspace import materialize

# Threads this large have far fewer distinct scores than answers, so little data is reshuffled.
_PREAGGREGATION_THRESHOLD_ROWS = 5_000


def join_questions_and_answers(postings: DataFrame) -> DataFrame:
    """Inner join questions to their answers. Duplicates on either side fan out."""
    questions_df = questions(
        postings, "accepted_answer", F.col("score").alias("question_score"), "tag"
    )
    answers_df = answers(postings, F.col("score").alias("answer_score"))
    joined = two_sided_salted_join(answers_df, questions_df, ["question_id"])
    return joined.select(*questions_df.columns, "answer_id", "answer_score")


def nest_threads(postings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Nest ``answers`` under their question, ordered by answer id and split into blocks.

    Unskewed threads are joined, sorted and packed in one shuffle. The few skewed threads are sorted
    by range, with duplicates collapsed into counts, so no task has to hold an entire one.
    """
    questions_df = questions(postings, "tag")
    answers_df = answers(postings, "score")
    hot_keys = find_hot_keys(postings.select(thread_id()), ["question_id"])
    if hot_keys is None:
        return _pack_thread_blocks(
            _number_unskewed_threads(questions_df, answers_df, block_size)
        )
    unskewed = (
        df.join(hot_keys, "question_id", "left_anti")
        for df in (questions_df, answers_df)
    )
    skewed = (
        df.join(hot_keys, "question_id", "left_semi")
        for df in (questions_df, answers_df)
    )
    return _pack_thread_blocks(_number_unskewed_threads(*unskewed, block_size)).union(
        _pack_thread_blocks(_number_skewed_threads(*skewed, block_size))
    )


def flatten_threads(threads: DataFrame) -> DataFrame:
    """Explode nested threads into one row per question-answer pair."""
    exploded = threads.select("question_id", "tag", F.inline("answers"))
    return exploded.withColumnsRenamed({"id": "answer_id", "score": "answer_score"})


def score_threads(threads: DataFrame) -> DataFrame:
    """Compute each nested thread's ``high_score``, reducing each block before the shuffle."""
    block_max = F.greatest(F.array_max("answers.score"), F.lit(0))
    return threads.groupBy("question_id", "tag").agg(
        F.max(block_max).alias("high_score")
    )


def get_top_answers(postings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each question's top answers, their gap to the best score, and its answer count."""
    answers_df = answers(postings, "score").distinct()
    answer_counts = answers_df.groupBy("question_id").agg(F.count("*").alias("answers"))
    top_answers = top_per_group(
        answers_df, ["question_id"], [F.desc("score"), "answer_id"], top_n
    )
    best_score = F.max("score").over(Window.partitionBy("question_id")).cast("bigint")
    return (
        top_answers.withColumn("behind_best", best_score - F.col("score"))
        .join(answer_counts, "question_id")
        .join(questions(postings).distinct(), "question_id")
        .select("question_id", "place", "answer_id", "score", "behind_best", "answers")
    )


def find_outscored_accepted_answers(postings: DataFrame) -> DataFrame:
    """Find questions with an answer that scores higher than the accepted one.

    Unskewed threads are deduplicated and compared in one shuffle. The few skewed threads are
    pre-aggregated in parallel to one row per score, so no task has to hold an entire one.
    """
    is_relevant = is_answer() | F.col("accepted_answer").isNotNull()
    threaded = postings.withColumn("question_id", thread_id())
    candidates = threaded.filter(is_relevant & F.col("question_id").isNotNull())
    hot_keys = find_hot_keys(
        candidates, ["question_id"], _PREAGGREGATION_THRESHOLD_ROWS
    )
    if hot_keys is None:
        return _summarize_higher_scores(_deduplicate_answers(candidates))
    unskewed = _deduplicate_answers(
        candidates.join(hot_keys, "question_id", "left_anti")
    )
    skewed = _aggregate_answers_by_score(
        candidates.join(hot_keys, "question_id", "left_semi")
    )
    return _summarize_higher_scores(unskewed).union(_summarize_higher_scores(skewed))


def _deduplicate_answers(postings: DataFrame) -> DataFrame:
    """Return each distinct answer as its own score group, partitioned by thread."""
    # These tasks both deduplicate and sort, so double the partitions to halve the rows per task.
    members = get_thread_members(
        postings.repartition(2 * get_shuffle_partitions(postings), thread_id())
    )
    return members.filter(F.col("score").isNotNull()).select(
        "question_id",
        "score",
        F.lit(1).alias("answers"),
        F.col("answer_id").alias("first_answer"),
        F.when(F.col("is_accepted"), F.col("answer_id")).alias("accepted"),
    )


def _aggregate_answers_by_score(postings: DataFrame) -> DataFrame:
    """Compute the distinct answer count, lowest id and accepted id per thread and score."""
    members = get_thread_members(postings).filter(F.col("score").isNotNull())
    return members.groupBy("question_id", "score").agg(
        F.count("*").alias("answers"),
        F.min("answer_id").alias("first_answer"),
        F.max(F.when(F.col("is_accepted"), F.col("answer_id"))).alias("accepted"),
    )


def _summarize_higher_scores(score_groups: DataFrame) -> DataFrame:
    """Aggregate the score groups in each thread that outscore its accepted answer."""
    thread_window = Window.partitionBy("question_id")
    accepted_score = F.max(F.when(F.col("accepted").isNotNull(), F.col("score")))
    with_accepted = score_groups.withColumns(
        {
            "accepted_answer": F.max("accepted").over(thread_window),
            "accepted_score": accepted_score.over(thread_window),
        }
    )
    # Break ties by lowest id. Unlike negation, bitwise NOT cannot overflow.
    sort_key = F.struct("score", F.bitwise_not("first_answer"))
    return (
        with_accepted.filter(F.col("score") > F.col("accepted_score"))
        .groupBy("question_id")
        .agg(
            F.max("accepted_answer").alias("accepted_answer"),
            F.max("accepted_score").alias("accepted_score"),
            F.max_by("first_answer", sort_key).alias("best_answer"),
            F.max("score").alias("best_score"),
            F.sum("answers").alias("better_answers"),
        )
    )


def _number_unskewed_threads(
    questions_df: DataFrame, answers_df: DataFrame, block_size: int
) -> DataFrame:
    pairs = answers_df.join(questions_df, "question_id")
    numbered = with_positions(pairs, ["question_id"], "answer_id", F.lit(1))
    return numbered.withColumn(
        "block_no", get_block_number(F.col("position"), block_size)
    )


def _number_skewed_threads(
    questions_df: DataFrame, answers_df: DataFrame, block_size: int
) -> DataFrame:
    """Assign positions and block numbers to the answers in skewed threads.

    There is one distinct question per hot key, so the question side is small enough to broadcast.
    """
    question_counts = questions_df.groupBy(*questions_df.columns).agg(
        F.count("*").alias("askings")
    )
    joined = (
        answers_df.groupBy(*answers_df.columns)
        .count()
        .join(F.broadcast(question_counts), "question_id")
    )
    pair_count = (F.col("count") * F.col("askings")).alias("copies")
    pairs = materialize(
        joined.select(*answers_df.columns, "tag", pair_count), "huge-threads"
    )
    range_index = get_range_index(
        F.col("answer_id"), compute_range_bounds(pairs, "answer_id")
    )
    numbered = with_positions_by_range(
        pairs.withColumn("range", range_index),
        ["question_id"],
        "answer_id",
        F.col("copies"),
    )
    return expand_copies(numbered, ["question_id"], block_size)


def _pack_thread_blocks(numbered_pairs: DataFrame) -> DataFrame:
    answer = F.struct(F.col("answer_id").alias("id"), "score")
    return pack_blocks(
        numbered_pairs, ["question_id", "tag"], answer, "answers"
    ).select(
        "question_id",
        "block_no",
        "tag",
        "answers",
        F.col("group_size").alias("thread_size"),
    )
