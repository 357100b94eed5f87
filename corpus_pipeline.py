"""Build packed training sequences from raw documents: quality filtering, document and passage deduplication, packing.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns. Null and duplicate ids, duplicate rows, extra columns and empty tables are all supported;
see each operator's documentation for how it orders them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.corpus import read_table
from tallydock.llm.near_dedup import drop_near_duplicates
from tallydock.llm.quality_rules import filter_quality, learn_quality_rules
from tallydock.llm.queries import END_ID, WORD_TOKENIZER
from tallydock.llm.retrieval_packing import pack_by_retrieval
from tallydock.llm.suffix_dedup import remove_repeats
from tallydock.llm.tokenizing import resolve_tokenizer_path
from tallydock.session import build_session
from tallydock.sources.scratch import scratch, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply quality rules learned from the labelled data in ``sf_dir``. Also drops null, empty and very short texts."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_quality(docs, rules)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and recompute ``n_chars``. Documents with no original content are dropped."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents and return each chunk's position, token ids and their CRC32. Treats null text as empty."""
    return pack_by_retrieval(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``. Each stage's output is written to Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)
