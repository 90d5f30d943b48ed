"""Labelled texts for training, and the texts held out from it."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a text is kept for evaluation: one in FOLDS, by a checksum of its id.
    A null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, fit: Callable[[pd.DataFrame, float], Any]
) -> Any:
    """What ``fit`` makes of at most ``per_class`` texts of each label, none of them
    held out, and of the share of label 1 among all labels that aren't held out.

    ``fit`` gets a frame of doc_id, text and label, and runs in a task, so texts never
    reach the driver. The texts are those whose hashed ids are smallest, so a sample
    doesn't depend on the order of the rows. Null labels and null ids are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max(label).alias("label"))
    share = usable.agg(F.avg("label")).first()[0]
    share = 0.5 if share is None else float(share)
    picked = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id")).limit(per_class) for value in (0, 1)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"]).drop_duplicates("doc_id").reset_index(drop=True)
        return pd.DataFrame({"fitted": [pickle.dumps(fit(rows, share))]})

    fitted = sample.groupBy().applyInPandas(run, "fitted binary").first()
    return pickle.loads(fitted["fitted"]) if fitted else fit(pd.DataFrame({"doc_id": [], "text": [], "label": []}), share)
