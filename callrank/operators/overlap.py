"""Overlap between the training and hold-out tables, and statistical tests of the split.

Two rows are duplicates if all 17 fields match under null-safe equality. Ids are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callrank.frames import checkpoint, fits_broadcast
from callrank.functions.arithmetic import safe_divide
from callrank.functions.distributions import chi_squared_tail, kolmogorov_tail
from callrank.functions.sql import (
    array,
    literal,
    literal_array,
    named_columns,
    position_in,
    explode_structs,
    struct,
)
from callrank.operators.joins import balanced_join, split_by_bloom_filter
from callrank.operators.ordering import with_running_totals, with_position
from callrank.operators.validation import IS_VALID_SQL, filter_valid_rows
from callrank.schema import FIELDS, LEVELS, NUMERIC

COMPARED_FIELDS = ("month", "contact", "poutcome", "y")

_LEVEL_BITS = max(len(levels) - 1 for levels in LEVELS.values()).bit_length()
_PACKED_FIELDS = (*NUMERIC, "_levels", "_texts")


def _pack_contacts(contacts: DataFrame) -> DataFrame:
    """Encode contacts losslessly to reduce shuffle size.

    The categorical fields are bit-packed into `_levels`. If any value is not a known level, all
    of the row's categorical values are kept in `_texts` instead.
    """
    codes = (
        f"shiftleft(bigint({position_in(field, levels)}), {i * _LEVEL_BITS})"
        for i, (field, levels) in enumerate(LEVELS.items())
    )
    encoded = contacts.select("*", *named_columns(_levels=" | ".join(codes)))
    fallback_values = f"if(_levels IS NULL, {array(LEVELS)}, NULL)"
    return encoded.select("*", *named_columns(_texts=fallback_values)).drop(*LEVELS)


def _unpack_contacts(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    decode_exprs = {}
    for i, (field, levels) in enumerate(LEVELS.items()):
        code = f"int(shiftright(_levels, {i * _LEVEL_BITS}) & {(1 << _LEVEL_BITS) - 1})"
        decode_exprs[field] = (
            f"if(_levels IS NULL, _texts[{i}], {literal_array(levels)}[{code}])"
        )
    return packed.select("*", *named_columns(**decode_exprs)).select(*columns)


def deduplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Return one row per distinct contact, with its smallest `lead_id` and number of `copies`."""
    deduplicated = contacts.groupBy(*FIELDS).agg(
        *named_columns(lead_id="min(lead_id)", copies="count(*)")
    )
    return deduplicated.select("lead_id", *FIELDS, "copies")


def _flag_holdout_overlap(train: DataFrame, holdout: DataFrame) -> DataFrame:
    holdout_keys = (
        _pack_contacts(holdout.select(*FIELDS))
        .distinct()
        .selectExpr("*", "true AS found")
    )
    joined = balanced_join(
        _pack_contacts(train),
        holdout_keys,
        _PACKED_FIELDS,
        row_id="lead_id",
        how="left",
    )
    flagged = joined.selectExpr("*", "found IS NOT NULL AS in_holdout")
    return _unpack_contacts(flagged, [*train.columns, "in_holdout"])


def flag_overlap(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add `in_holdout` to every training row."""
    if fits_broadcast(holdout):
        return _flag_holdout_overlap(train, holdout)
    candidates, unmatched = split_by_bloom_filter(train, holdout, FIELDS)
    return _flag_holdout_overlap(candidates, holdout).unionByName(
        unmatched.selectExpr("*", "false AS in_holdout")
    )


def clean_training_rows(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the valid training rows that are not in the hold-out, with their `label`."""
    valid = filter_valid_rows(train)
    if fits_broadcast(holdout):
        return balanced_join(valid, holdout, FIELDS, row_id="lead_id", how="left_anti")
    candidates, unmatched = split_by_bloom_filter(valid, holdout, FIELDS)
    false_positives = balanced_join(
        _pack_contacts(candidates),
        _pack_contacts(holdout),
        _PACKED_FIELDS,
        row_id="lead_id",
        how="left_anti",
    )
    return unmatched.unionByName(_unpack_contacts(false_positives, valid.columns))


def require_no_overlap(train: DataFrame, holdout: DataFrame) -> None:
    """Raise `ValueError` if any training row also appears in the hold-out.

    Equal rows have equal hashes, so full rows are compared only if the tables share a hash.
    """
    row_hash = named_columns(row_hash=f"xxhash64({', '.join(FIELDS)})")
    candidates = (
        train
        if fits_broadcast(holdout)
        else split_by_bloom_filter(train, holdout, FIELDS)[0]
    )
    train_hashes, holdout_hashes = (
        df.select(*row_hash).distinct() for df in (candidates, holdout)
    )
    if not train_hashes.join(holdout_hashes, "row_hash").count():
        return
    overlap_count = flag_overlap(train, holdout).filter("in_holdout").count()
    if overlap_count:
        raise ValueError(f"{overlap_count} training rows still stand in the hold-out")


def tally_contacts(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct contact as `train_raw`, `holdout` and `train_clean`.

    A single shuffle with map-side aggregation provides all duplicate and overlap counts.
    """
    combined = train.selectExpr(*FIELDS, "true AS in_train").unionByName(
        holdout.selectExpr(*FIELDS, "false AS in_train")
    )
    count_exprs = {
        "train_raw": "count_if(in_train)",
        "holdout": "count_if(NOT in_train)",
    }
    counts = (
        _pack_contacts(combined)
        .groupBy(*_PACKED_FIELDS)
        .agg(*named_columns(**count_exprs))
    )
    return _unpack_contacts(counts, [*FIELDS, *count_exprs]).select(
        "*",
        *named_columns(
            valid=IS_VALID_SQL, train_clean="if(valid AND holdout = 0, train_raw, 0)"
        ),
    )


def trace_overlap(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Match each hold-out row to the identical training rows and their positions in the file."""
    pairs = balanced_join(
        with_position(train),
        holdout.withColumnRenamed("lead_id", "holdout_lead_id"),
        FIELDS,
        row_id="lead_id",
        lookup_id="holdout_lead_id",
    )
    return pairs.select(
        "holdout_lead_id",
        *named_columns(train_lead_id="lead_id", train_position="position"),
    )


def run_position_uniformity_test(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Run a Kolmogorov-Smirnov uniformity test on hold-out row positions in the training file."""
    flags = checkpoint(flag_overlap(train, holdout).select("lead_id", "in_holdout"))
    ranked = with_running_totals(
        flags, [], ["lead_id"], {"n": "1", "shared": "int(in_holdout)"}
    )
    d_plus = f"{safe_divide('cum_shared', 'total_shared')} - x"
    d_minus = f"x - {safe_divide('cum_shared - 1', 'total_shared')}"
    return (
        ranked.select(
            "*",
            *named_columns(
                x=f"if(in_holdout, {safe_divide('cum_n - 1', 'total_n - 1')}, NULL)"
            ),
        )
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_overlap="count_if(in_holdout)",
                mean_position="avg(x)",
                ks_statistic=f"max(greatest({d_plus}, {d_minus}))",
            )
        )
        .select(
            "*",
            *named_columns(p_value=kolmogorov_tail("sqrt(n_overlap) * ks_statistic")),
        )
    )


def run_homogeneity_tests(
    contact_counts: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Run a chi-squared homogeneity test per field between clean training and hold-out rows.

    Two-level fields get Yates' continuity correction. `contact_counts` comes from `tally_contacts`.
    """
    level_counts = (
        contact_counts.filter("valid")
        .select(
            "*",
            explode_structs(
                struct(field=literal(field), level=field) for field in fields
            ),
        )
        .groupBy("field", "level")
        .agg(
            *named_columns(
                train="double(sum(train_clean))", holdout="double(sum(holdout))"
            )
        )
        .select(
            "*",
            *named_columns(
                all_train="sum(train) OVER (PARTITION BY field)",
                all_holdout="sum(holdout) OVER (PARTITION BY field)",
                n_levels="int(count(*) OVER (PARTITION BY field))",
            ),
        )
    )

    def chi2_term_sql(split: str) -> str:
        expected = f"((train + holdout) * all_{split} / (all_train + all_holdout))"
        deviation = (
            f"greatest(0D, abs({split} - {expected}) - if(n_levels = 2, 0.5D, 0D))"
        )
        return f"pow({deviation}, 2) / {expected}"

    return (
        level_counts.filter("all_train > 0 AND all_holdout > 0")
        .groupBy("field", "n_levels")
        .agg(
            *named_columns(
                dof="n_levels - 1",
                chi2=f"sum({chi2_term_sql('train')} + {chi2_term_sql('holdout')})",
            )
        )
        .select("*", *named_columns(p_value=chi_squared_tail("chi2", "dof")))
    )
