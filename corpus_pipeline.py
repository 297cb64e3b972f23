"""Training corpus pipeline: language filtering, document and passage deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve the input
columns. Null and duplicate ids, duplicate rows and empty tables follow the behaviour of the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsight.llm import bpe
from fundsight.llm.decontamination import mark_contamination
from fundsight.llm.frames import pack, unpack
from fundsight.llm.language import fit_language_model
from fundsight.llm.queries import load_default_vocabulary
from fundsight.llm.repeats import PASSAGE_WORDS, remove_repeats
from fundsight.llm.simhash import drop_near_duplicates
from fundsight.sources.dataset import read_table
from fundsight.sources.scratch import checkpoint_as_parquet, temporary_tables

# A repeated passage has over fifty words; the shortest possible one has single-byte words separated by single spaces.
PASSAGE_WINDOW_BYTES = 2 * PASSAGE_WORDS - 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identified language. Without training labels, only check for letters."""
    model = fit_language_model(docs)
    return _unpack_documents(model.keep_identified(_pack_documents(docs)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return _unpack_documents(drop_near_duplicates(_pack_documents(docs)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated passage, and drop documents that become blank as a result."""
    deduped = remove_repeats(
        _pack_documents(docs), PASSAGE_WINDOW_BYTES, min_words=PASSAGE_WORDS
    )
    deduped = deduped.filter(
        (F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(
            F.col("row.n_chars")
        )
        deduped = deduped.withColumn("row", F.col("row").withField("n_chars", n_chars))
    return _unpack_documents(deduped.withColumn("text", F.col("kept_text")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, since the text around a question often leaks its answer."""
    marked = mark_contamination(
        _pack_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_documents(marked.filter("NOT contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, n_tokens and a round_trips flag indicating whether decoding reproduces the text."""
    round_trips = F.col("decoded_text") == F.nvl("text", F.lit(""))
    extra_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": round_trips,
    }
    return _unpack_documents(
        bpe.round_trip(_pack_documents(docs), load_default_vocabulary()).withColumns(
            extra_columns
        ),
        "token_ids",
        *extra_columns
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, checkpointing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_as_parquet(final_stage(spark, docs, sf_dir))


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Expose doc_id and text, and nest the other columns in a struct so that operators cannot overwrite them."""
    packed = pack(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return packed.withColumn("row", F.col("row").withField("text", F.lit("")))


def _unpack_documents(packed: DataFrame, *extra_columns: str) -> DataFrame:
    return unpack(
        packed.withColumn("row", F.col("row").withField("text", F.col("text"))),
        *extra_columns
    )
