"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of name. Every stage drops rows with a null ``doc_id``, processes
texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import decontamination, jobs, language, repeated_spans, simhash
from gridtally.session import new_shared_path, scratch_space, session_settings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_TEXTS_PER_BATCH = 2_048


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Limit a stage's Arrow batch size, because executors retain their largest buffers between stages."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": _TEXTS_PER_BATCH}
        ):
            return stage(spark, docs, sf_dir)

    return run_stage


@_with_small_arrow_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``lang``.

    Null and empty texts are dropped. A null ``lang`` or ``source`` is allowed, and duplicate rows are kept or
    dropped together. If no document is labelled, there is nothing to classify against, so no language filter applies.
    """
    model = language.train_text_model(docs)
    if model.languages == (language.UNDETERMINED,):
        return docs.filter(F.isnotnull("doc_id"))
    return language.filter_by_language(docs, model)


@_with_small_arrow_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@_with_small_arrow_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages, recompute ``n_chars``, and drop documents that become empty.

    Null and empty texts pass through unchanged, and duplicate rows have the same spans removed.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    deduplicated = repeated_spans.remove_repeated_spans(
        docs.select("doc_id", "text", other_columns)
    )
    is_unchanged = F.col("removed_chars") == 0
    row = F.col("others").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("others.n_chars")).otherwise(F.length("text")),
        )
    return deduplicated.filter(is_unchanged | (F.col("text") != "")).select(
        *[row[name].alias(name) for name in docs.columns]
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item, including their duplicate rows. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into training sequences. A null or empty text yields only the end-of-document token."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<out_dir>/<stage>``, which must not already exist, and read back
    by the next stage. ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``. A stage's intermediate
    results are deleted once its output is written.
    """
    out_dir = out_dir or new_shared_path(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
