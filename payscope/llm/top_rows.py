"""The highest-scoring rows of many keys, gathered batch by batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NONE = np.iinfo(np.int64).min


def leaders(key: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of every key; equal scores by smaller identifier."""
    order = np.lexsort((ids, -score, key))
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[place < most]


class Best:
    """The ``most`` best rows so far of each of ``keys`` keys; scores are whole numbers."""

    def __init__(self, keys: int, most: int) -> None:
        self.most = most
        self.key, self.score, self.ids = np.empty((3, 0), np.int64)
        self.floor = np.full(keys, NONE)  # score that a further row must reach

    def add(self, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        key, score, ids = (np.concatenate(x) for x in ((self.key, key), (self.score, score), (self.ids, ids)))
        keep = leaders(key, score, ids, self.most)
        self.key, self.score, self.ids = key[keep], score[keep], ids[keep]
        last = np.flatnonzero(np.diff(self.key, append=-1))
        full = last[np.diff(last, prepend=-1) == self.most]
        self.floor[self.key[full]] = self.score[full]


def best_of_all(found: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` best rows (key, score, found_id) of every key over all tasks, with their ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
