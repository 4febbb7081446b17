"""Summarise the model store without loading any model."""

from pyspark.sql import DataFrame, SparkSession

from callrank import schema
from callrank.functions.sql import literal, named_columns
from callrank.sources.tables import read_table


def _digest_sql(expr: str) -> str:
    return f"sha2(to_json({expr}, map('ignoreNullFields', 'false')), 256)"


def describe_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's threshold, decile cuts, CV metrics, features and fingerprint.

    The fingerprint hashes every model card field except the name, plus the trees ordered by id.
    """
    cards, trees = (
        read_table(spark, data_dir, name) for name in ("model_cards", "model_trees")
    )
    tree_summaries = trees.select(
        "model",
        "tree_id",
        *named_columns(
            digest=_digest_sql("nodes"), used="array_distinct(nodes.feature)"
        ),
    )
    ensembles = tree_summaries.groupBy("model").agg(
        *named_columns(
            digests="sort_array(collect_list(struct(tree_id, digest))).digest",
            used="array_compact(array_distinct(flatten(collect_set(used))))",
        )
    )
    fingerprint_cols = [name for name in cards.columns if name != "model"]
    return cards.join(ensembles, "model", "left").select(
        *("model", "threshold", "base_rate", "decile_cuts"),
        *named_columns(
            cv_names="sort_array(cv_metrics).metric",
            cv_means="sort_array(cv_metrics).cv_mean",
            cv_stds="sort_array(cv_metrics).cv_std",
            n_trees="bigint(size(coalesce(digests, array())))",
            split_features="sort_array(coalesce(used, array()))",
            pre_contact=f"NOT array_contains(split_features, {literal(schema.LEAKAGE)})",
            fingerprint=_digest_sql(f"struct({', '.join(fingerprint_cols)}, digests)"),
        ),
    )
