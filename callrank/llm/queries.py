"""Jobs that run the operators on a directory of corpus tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from callrank.frames import repartition_if_small
from callrank.llm import (
    bpe,
    impact_search,
    kmeans_tree,
    language_model,
    near_duplicates,
    packing,
    sanitisation,
    toxicity,
    toxicity_training,
)
from callrank.llm.chunks import limit_arrow_batches
from callrank.llm.identifiers import KINDS
from callrank.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, limiting the session's Arrow batch size to suit its rows."""
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use every core."""
    return repartition_if_small(read(spark, data_dir, "documents"), "doc_id")


def load_tokenizer(
    tokenizer_dir: str | None = None, special_tokens: bool = True
) -> bpe.Tokenizer:
    """Load the tokenizer from `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.Tokenizer.from_file(path, special_tokens)


def _in_fold(fold: int, n_folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def _sample_queries(step: int, vectors: DataFrame) -> DataFrame:
    return vectors.filter(f"vec_id % {step} = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model trained on 80% of the corpus."""
    return language_model.score_documents(
        read_documents(spark, data_dir), _in_fold(1, 5)
    )


def tree_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return kmeans_tree.nearest_neighbours(vectors, _sample_queries(20, vectors), k=20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of personal identifiers and the terms that disclose them."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    identifier_spans = "filter(spans, s -> s.kind != 'term')"
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return sanitisation.sanitise(docs).selectExpr(
        "row.doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans(identifier_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_duplicates.similarity_classes(read_documents(spark, data_dir))


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents and split them into pieces that fit a sequence, each with a checksum."""
    encoded = bpe.encode(docs.select("doc_id", "text"), load_tokenizer(tokenizer_dir))
    pieces = packing.split_documents(
        encoded, packing.Capacity().tokens, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's placement."""
    pieces = document_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack(pieces.drop("token_ids"))


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 matches of every 50th embedding, quantised to steps of 1/256."""
    vectors = read(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", impact_search.quantise(256).alias("embedding"))
    return impact_search.search(
        impact_search.build_index(vectors), _sample_queries(50, vectors), k=5
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, load_tokenizer(tokenizer_dir)).selectExpr(
        "doc_id",
        f"length(token_ids) div {bpe.TOKEN_ID.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def train_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the 25% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    return toxicity_training.train(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    score = train_toxicity(spark, data_dir).score()
    return (
        read_documents(spark, data_dir)
        .select("doc_id", _in_fold(2, 4).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )
