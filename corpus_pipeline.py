"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages except the last preserve their input columns. Every stage accepts an empty DataFrame
and handles nulls and duplicate rows as documented by its underlying operator.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.cli import main
from tillhouse.llm.bpe import decode, encode
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import unpack_row, pack_row
from tillhouse.llm.expressions import is_not_blank, null_to_empty
from tillhouse.llm.line_runs import remove_repeated_lines
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import load_tokenizer, read_table
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.parquet import source_path
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize, release, scratch_scope

STAGE_MANIFEST_FILE = "_stage.json"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely low-quality documents, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, drop documents that become blank, and recompute ``n_chars``."""
    # Pack the other columns into a struct to avoid a name collision with the operator's n_removed_lines.
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", pack_row(emptied="text"))
    )
    is_unchanged = F.col("n_removed_lines") == 0
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(text_length)
    return unpack_row(
        deduped_df.filter(is_unchanged | is_not_blank(F.col("text"))), **column_updates
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of three-word shingles, linked by Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text, treating null as empty)."""
    model = load_tokenizer()
    return docs.withColumn("token_ids", encode(F.col("text"), model)).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "round_trip": decode(F.col("token_ids"), model) == null_to_empty("text"),
        }
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet in scratch storage.

    A stage's input and temporary files are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            previous_docs, docs = docs, retain(materialize(stage(spark, docs, sf_dir)))
        release(previous_docs)
    return docs


def prepare_corpus(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Run all stages and checkpoint each output, so an interrupted run resumes after the last completed stage.

    Each output is committed atomically to ``<target>/<number>_<stage>/documents.parquet``. Raises ``FileExistsError``
    if a checkpoint came from a different input. Returns one row per stage with its output document and text byte counts.
    """
    target_dir = Folder(spark, target)
    docs = read_table(spark, source_dir, "documents")
    stage_metrics = []
    fingerprints = [
        Folder(spark, source_path(source_dir, table)).fingerprint()
        for table in ("documents", "benchmark")
    ]
    for stage_number, (stage_name, stage) in enumerate(STAGES, start=1):
        checkpoint_dir = target_dir / f"{stage_number}_{stage_name}"
        if not checkpoint_dir.exists():
            with scratch_scope(), (target_dir / f"_writing-{uuid4().hex}").becoming(
                checkpoint_dir
            ) as temp_dir:
                temp_dir.add_record(
                    STAGE_MANIFEST_FILE,
                    {
                        "inputs": fingerprints,
                        **_write(stage(spark, docs, source_dir), temp_dir),
                    },
                )
        manifest = checkpoint_dir.read_record(STAGE_MANIFEST_FILE)
        if manifest["inputs"] != fingerprints:
            raise FileExistsError(f"{checkpoint_dir.path} was made from another input")
        stage_metrics.append(
            (stage_number, stage_name, manifest["documents"], manifest["text_bytes"])
        )
        docs = read_table(spark, checkpoint_dir.path, "documents")
    return spark.createDataFrame(
        stage_metrics, "number int, stage string, documents long, text_bytes long"
    )


def _write(docs: DataFrame, output_dir: Folder) -> dict[str, int]:
    """Write a stage's output as Parquet and return its document and text byte counts."""
    observation = Observation()
    metrics = F.expr("count(*) AS documents"), F.expr(
        "zeroifnull(sum(octet_length(text))) AS text_bytes"
    )
    docs.observe(observation, *metrics).write.parquet(
        source_path(output_dir.path, "documents")
    )
    return observation.get


if __name__ == "__main__":
    raise SystemExit(main(jobs={"prepare_corpus": prepare_corpus}))
