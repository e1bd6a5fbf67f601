"""Sample labelled training data for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.llm.tasks import text_or_empty
from slotwright.storage.scratch import materialize

MAX_TRAINING_ROWS = 40_000


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize ``text``, ``label`` (0 or 1) and ``draw`` (the text hash) for at most ``max_rows`` documents.

    Selects the documents with the lowest ``doc_id`` hashes; ``max_rows`` also bounds the broadcast of their ids.
    Rows with a null id or label are dropped, and any nonzero label counts as 1. Texts are deduplicated,
    and conflicting labels resolve to 1.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col(label_col).cast("double") != 0).cast("int").alias("label")
        )
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy(text_or_empty()).agg(
        F.max("label").alias("label")
    )
    return materialize(deduplicated.withColumn("draw", F.xxhash64("text")))
