"""Brute-force reference implementations for validating the Spark jobs."""

from collections import Counter

import numpy as np
import pandas as pd

from tallyard.plans.clusters.equivalent_sql import QUESTION_VECTORS
from tallyard.plans.loads.equivalent_sql import POSTING_FILE_LOAD
from tallyard.sources.languages import DEFAULT_NAMES
from tests.comparing import run_sql

_EXPORT_POINTS = f"""
WITH parsed AS ({POSTING_FILE_LOAD})
SELECT lang_index * 50000 AS x, greatest(max(a.score), 0) AS y
FROM parsed q JOIN parsed a ON a.parent_id = q.id JOIN languages ON q.tag = lang
WHERE q.posting_type = 1 AND a.posting_type = 2
GROUP BY q.id, q.accepted_answer, q.parent_id, q.score, lang_index
"""


def table_points(data_dir: str) -> np.ndarray:
    """Return the (x, y) points derived from the postings table."""
    return _query_coordinates(QUESTION_VECTORS, data_dir)


def export_points(data_dir: str) -> np.ndarray:
    """Return the (x, y) points derived from the posting export."""
    return _query_coordinates(_EXPORT_POINTS, data_dir)


def get_points_with_months(postings: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the (x, y) points derived from ``postings`` and their creation month indices."""
    max_scores = (
        postings[postings.posting_type == 2].groupby("parent_id").score.max().to_dict()
    )
    questions_df = (
        postings[postings.posting_type == 1].drop_duplicates("id").dropna(subset="tag")
    )
    valid_rows = [
        row
        for row in questions_df.itertuples()
        if row.id in max_scores and row.tag in DEFAULT_NAMES
    ]
    points = [
        (DEFAULT_NAMES.index(row.tag) * 50_000, max(max_scores[row.id], 0))
        for row in valid_rows
    ]
    months = [row.created_at.year * 12 + row.created_at.month for row in valid_rows]
    return np.array(points), np.array(months)


def assign(
    points: np.ndarray, centers: np.ndarray, power: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and distance, breaking ties by lowest index."""
    distances = (np.abs(points[:, None] - centers[None]) ** power).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def compute_center_history(
    points: np.ndarray, initial_centers: list, use_medians: bool = False
) -> list[np.ndarray]:
    """Return the initial centers and the centers after each k-means or k-medians iteration."""
    history = [np.array([center[-2:] for center in initial_centers], dtype=np.int64)]
    for _ in range(120):
        labels, _ = assign(points, history[-1], 1 if use_medians else 2)
        centers = history[-1].copy()
        for label in set(labels):
            cluster_points = points[labels == label]
            median = np.sort(cluster_points, axis=0)[(len(cluster_points) - 1) // 2]
            centers[label] = (
                median
                if use_medians
                else cluster_points.sum(axis=0) // len(cluster_points)
            )
        history.append(centers)
        if ((history[-1] - history[-2]) ** 2).sum() < (1 if use_medians else 20):
            break
    return history


def describe(cluster_points: np.ndarray, spread: int) -> tuple:
    """Return a cluster's size, most common language, that language's percentage and mean score."""
    size = len(cluster_points)
    if size == 0:
        return 0, None, None, None
    [(lang_index, count)] = Counter(sorted(cluster_points[:, 0] // spread)).most_common(
        1
    )
    return (
        size,
        DEFAULT_NAMES[lang_index],
        100 * count // size,
        cluster_points[:, 1].sum() // size,
    )


def full_days(data_dir: str) -> pd.DataFrame:
    """Return minutes per category for diaries that total 24 hours, indexed by ``case_id``."""
    diaries_df = pd.read_parquet(f"{data_dir}/diaries.parquet").drop_duplicates(
        "case_id"
    )
    minutes_df = diaries_df.set_index("case_id").filter(regex="^t[0-9]{6}$")
    complete_df = minutes_df[minutes_df.sum(axis=1, skipna=False) == 1440]
    return complete_df.T.groupby(lambda name: name[:3]).sum().T


def _query_coordinates(sql: str, data_dir: str) -> np.ndarray:
    return (
        run_sql(sql, data_dir).select(["x", "y"]).to_pandas().to_numpy(dtype=np.int64)
    )
