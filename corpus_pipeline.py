"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages but the
last preserve their input columns. Null text is treated as empty, null and duplicate ids are
allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from callrank.frames import scratch_space, scratch_table, repartition_if_small
from callrank.llm import near_duplicates, packing, queries, sanitisation


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    return docs.filter(
        queries.train_toxicity(spark, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise each document's text, and update `n_chars` where the text changed."""
    row = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        sanitised_length = length("sanitised").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("spans") > 0, sanitised_length).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return sanitisation.sanitise(docs).select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 4,096-token sequence.

    Chunks retain their `token_ids`, so `packing.assemble_sequences` can build the full sequences.
    """
    packed_df = packing.pack(queries.document_pieces(docs))
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    with scratch_space(spark) as materialise:
        for _, stage in cleaning_stages:
            docs = repartition_if_small(
                materialise(stage(spark, docs, sf_dir)), "doc_id"
            )
        return scratch_table(final_stage(spark, docs, sf_dir))
