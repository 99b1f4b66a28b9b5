"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage consumes the full output of the previous one. All but the last preserve the input schema, including
extra columns of any name. Texts are never truncated, and empty input produces empty output.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from moodtape.llm import jobs
from moodtape.llm.mixing import mix_documents
from moodtape.llm.simhash import drop_near_duplicates
from moodtape.llm.tasks import workspace
from moodtape.session import build_session, materialize, scratch_scope
from moodtape.sources.files import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the labeled languages.

    A label's minority script or dialect is also learned if it appears in three full texts of the label's sample.
    Unlabeled rows are classified like any other, and duplicate rows get the same result.
    """
    return docs.filter(~jobs.language_prediction(docs)["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id (nulls last) per group.

    Fully identical rows are deduplicated too. Null and blank texts form a single group.
    """
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target word share by dropping or duplicating rows.

    Fractional copy counts are rounded to the nearest integer, so no text is truncated. Null and blank texts
    are dropped, duplicate rows are sampled separately, and ties go to the source that sorts first.
    """
    return mix_documents(docs, jobs.SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence, ordering equal-length chunks by hash.

    Duplicate rows are packed separately, and a null or empty text yields only its end token.
    """
    return jobs.sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the sequence layout.

    Each stage's output is materialized as Parquet in the shared directory. Only the final output is retained.
    """
    df = jobs.read_table(spark, sf_dir, "documents")
    *selection_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as store:
        for name, stage in selection_stages:
            df = store(stage(spark, df, sf_dir), name)
        return materialize(last_stage(spark, df, sf_dir), last_name)


def build_training_set(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but write every stage's output to ``output_dir``, ending with ``sequences`` and their token ids.

    Each output is committed by a rename once complete, so a restart with the same directory resumes after the
    last finished stage. Use a new directory for different input. Returns the stored outputs by name; temporary
    data is removed.
    """
    output, results = Folder(spark, output_dir), {}
    df = jobs.read_table(spark, data_dir, "documents")
    with scratch_scope(spark), workspace(spark) as store:

        def build_sequences(
            spark: SparkSession, docs: DataFrame, sf_dir: str
        ) -> DataFrame:
            return jobs.token_sequences(docs, store=store)

        for name, stage in [*STAGES[:-1], ("sequences", build_sequences)]:
            if not output.exists(f"{name}.parquet"):
                staging_dir = f"_unfinished-{uuid4().hex}"
                stage(spark, df, data_dir).write.parquet(output.path(staging_dir))
                output.rename(staging_dir, f"{name}.parquet")
            df = results[name] = jobs.read_table(spark, output_dir, name)
    return results


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="folder for the results; give it again to go on after a stop"
    )
    arguments = parser.parse_args()
    for table, stored in build_training_set(
        build_session(), arguments.data_dir, arguments.output_dir
    ).items():
        print(f"{table}: {stored.count()} rows")
