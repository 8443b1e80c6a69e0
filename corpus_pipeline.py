"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input data directory.
All but the last preserve the input schema. See the ``filmstrata.llm`` operators for how nulls,
duplicate ids and empty tables are handled. Extra columns are passed through regardless of their names.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.llm.corpus import read_table, write_if_absent
from filmstrata.llm.decontamination import decontaminate
from filmstrata.llm.jaccard import drop_near_duplicates
from filmstrata.llm.quality_rules import filter_by_quality_rules
from filmstrata.llm.queries import standard_mix, token_checksums, write_standard_tokens
from filmstrata.session import build_session, scratch_folder
from filmstrata.sources.filesystem import FileSystem


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality threshold, including those with null or empty text. Ids are not checked."""
    return filter_by_quality_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Keep texts with no words; drop null ids."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Also deduplicate by id and drop null ids."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the mix weights. Drop null ids and texts with no words."""
    return standard_mix(docs).whole_documents()


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return each row's location in them.

    If ``folder`` already exists, it is assumed to hold an earlier run's output and is read without rewriting.
    """
    folder = folder or scratch_folder(spark, "tokens")
    write_if_absent(spark, folder, partial(write_standard_tokens, docs))
    return token_checksums(spark, folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_to_weights),
    ("token_files", encode_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to ``out_dir`` under the stage name, with the token files under
    ``tokens``. ``out_dir`` defaults to a new folder in the shared scratch folder. Output is moved to its final
    path only when complete, so a run on the same input can ``resume`` an interrupted one and skip finished stages.
    """
    out_dir = out_dir or scratch_folder(spark, "corpus")
    if not resume and FileSystem(spark, out_dir).names_in(out_dir):
        raise FileExistsError(
            f"{out_dir} is not empty; choose a new folder or resume the run in it"
        )

    def write_stage_output(
        stage: Callable[..., DataFrame], input_df: DataFrame, folder: str
    ) -> None:
        stage_kwargs = {"folder": f"{out_dir}/tokens"} if stage is encode_tokens else {}
        stage(spark, input_df, sf_dir, **stage_kwargs).write.parquet(folder)

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        write_if_absent(
            spark, f"{out_dir}/{name}", partial(write_stage_output, stage, docs)
        )
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="a new folder for the result of each stage and the token files"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run left in out_dir",
    )
    args = parser.parse_args()
    result_df = run_pipeline(build_session(), args.data_dir, args.out_dir, args.resume)
    result_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
