"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, corpus_dir)`` and processes the full output of the previous stage. All stages but
the last preserve the columns of ``docs``. The corpus directory also provides ``labels`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from claimdesk.llm import bpe, toxicity
from claimdesk.llm.corpus import fingerprint_files, read_table, with_row_struct
from claimdesk.llm.decontamination import drop_contaminated
from claimdesk.llm.jaccard_join import JaccardJoin
from claimdesk.llm.line_dedup import delete_repeated_runs
from claimdesk.llm.training import read_training_labels
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and nothing is dropped if no label is 1."""
    model = toxicity.fit_toxicity(
        docs, read_training_labels(spark, corpus_dir, "toxic")
    )
    scored = toxicity.with_toxicity(with_row_struct(docs), model)
    return scored.filter(col("toxicity") < toxicity.THRESHOLD).select("row.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and drop documents reduced to whitespace.

    ``n_chars`` is recomputed for modified texts. All other rows, including null and empty texts, are unchanged.
    """
    is_changed = col("n_deleted") > 0
    deduplicated = delete_repeated_runs(with_row_struct(docs)).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_changed, length("text")).otherwise(col("row.n_chars"))
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return JaccardJoin(docs).representatives()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the ``decoded`` text per row. Null is treated as empty."""
    encoded = bpe.encode_and_decode(docs, bpe.Vocabulary.load())
    return encoded.select(
        "doc_id", "token_ids", size("token_ids").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, corpus_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    return docs


def run_resumably(spark: SparkSession, corpus_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each result in the shared ``work_dir`` as a table named after its stage.

    An interrupted run resumes after the last completed stage. If the corpus files have changed, all stages
    run again. Changes to the stage code are not detected and require a new ``work_dir``.
    """
    warehouse = Warehouse(spark, work_dir)
    docs = read_table(spark, corpus_dir)
    source_metadata = {
        "corpus_files": fingerprint_files(
            spark, corpus_dir, "documents", "labels", "benchmark"
        )
    }
    for name, stage in STAGES:
        table = warehouse.table(name)
        if table.notes() != source_metadata:
            table.write(stage(spark, docs, corpus_dir), notes=source_metadata)
        table.finish_pending()
        docs = table.read()
    return docs
