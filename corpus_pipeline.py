"""Prepare a raw document table for language-model training.

Every stage takes the documents that the one before it has kept and decides about all of them. The
stages are run one after the other with their results written to the shared folder, so that no stage
repeats earlier work and a lost machine costs the current stage only.

`doc_id` names a document: rows without one are dropped by the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.language import UNDETERMINED, identify, learn_prototypes
from parcelkit.llm.packing import packed_pieces
from parcelkit.llm.repeats import remove_repeats
from parcelkit.llm.simhash import near_duplicates
from parcelkit.llm.tables import read_documents, stored
from parcelkit.llm.toxicity import score_documents, train_lexicon


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without a recognisable language: null or empty texts and texts without letters."""
    languages = identify(docs, learn_prototypes(docs)).where(F.col("language") != UNDETERMINED)
    return docs.join(languages.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the lexicon learned from the labels finds toxic."""
    lexicon = train_lexicon(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    toxic = score_documents(docs, lexicon).where("toxic")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the lowest id."""
    kept = near_duplicates(docs).where("doc_id <=> component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove long strings that stand earlier in the corpus; characters cut in two go as a whole.
    Documents of which nothing but white space is left are dropped."""
    kept = remove_repeats(docs, whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("kept"))
    rest = docs.join(kept, "doc_id").where(F.length(F.trim("kept")) > 0)
    new = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return rest.withColumns(new).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    import sys

    from parcelkit.session import build_session

    source, target = sys.argv[1:]
    run(build_session(app_name=os.path.basename(__file__)), source).write.parquet(target)
