"""Training data and its fitted preprocessing, in the input formats that the algorithms need."""

from __future__ import annotations

import math
from enum import StrEnum
from functools import partial
from itertools import product
from threading import RLock

from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from callrank.config import SEED
from callrank.frames import Store, cached, checkpoint
from callrank.functions.arithmetic import random_fraction, random_key
from callrank.functions.sql import array, literal, named_columns, evaluate_once
from callrank.learning.bins import Binning, in_bins, learn_binning
from callrank.learning.blocks import pack_blocks, unpack_blocks
from callrank.learning.preparation import Encoding, Preparation, learn_preparation
from callrank.learning.similarity import generate_smote_samples
from callrank.session import parallelism

# Holdout for early stopping in boosting. A small one has a noisy loss and causes spurious stops.
VALIDATION_FRACTION = 0.3
_SMALLEST_PARTITION = 17_000
_MAX_SMALL_PARTITIONS = 12
_MAX_PARTITION_ROWS = 300_000
# Binned rows are cheap to scan, so their partitions are this many times the usual size.
_BINNED_SCALE = 11
_MAX_PARTITIONS_PER_TASK = 4


class Balance(StrEnum):
    """Class imbalance strategies, ordered from least to most distortion of the data."""

    NONE = "none"
    WEIGHTS = "weights"
    SMOTE = "smote"


def _to_feature_vector(
    values: str, preparation: Preparation, encoding: Encoding
) -> Column:
    """Convert an array expression to a `features` vector column with MLlib attribute metadata."""
    n_numeric = len(preparation.features.numeric)
    attributes = {}
    if encoding is Encoding.NATIVE:
        cardinalities = enumerate(map(len, preparation.levels.values()), n_numeric)
        attributes = {
            "attrs": {
                "nominal": [{"idx": i, "num_vals": size} for i, size in cardinalities]
            }
        }
    categorical_width = len(
        preparation.levels if encoding is Encoding.NATIVE else preparation.slots
    )
    attributes["num_attrs"] = n_numeric + categorical_width
    return array_to_vector(expr(values)).alias(
        "features", metadata={"ml_attr": attributes}
    )


def vectorise(
    leads: DataFrame, preparation: Preparation, encoding: Encoding
) -> DataFrame:
    """Add a `features` vector. Unseen levels become all zeros (one-hot) or an extra index (native)."""
    if encoding is Encoding.NATIVE:
        codes = preparation.codes().items()
        categories = array(
            f"nvl({code}, {len(preparation.levels[name])}D)" for name, code in codes
        )
    else:
        categories = preparation.one_hot()
    values = f"concat({array(preparation.numbers(encoding).values())}, _categories)"
    return (
        leads.select("*", *named_columns(_categories=categories))
        .select("*", *named_columns(_values=evaluate_once(values)))
        .select(*leads.columns, _to_feature_vector("_values", preparation, encoding))
    )


class TrainingSet:
    """Valid, labelled rows and the `Preparation` fitted on those rows only.

    `side_by_side` is the number of training sets that are fitted concurrently and share the cluster.
    """

    def __init__(
        self,
        rows: DataFrame,
        preparation: Preparation,
        seed: int = SEED,
        side_by_side: int = 1,
    ):
        self.rows = rows
        self.preparation = preparation
        self.seed = seed
        self.side_by_side = side_by_side
        self._vectors: dict[tuple[Encoding, bool], DataFrame] = {}
        self._bins: dict[tuple[Encoding, bool, float], tuple[Binning, RDD]] = {}
        self._locks = {key: RLock() for key in product(Encoding, (False, True))}

    @classmethod
    def of(
        cls, rows: DataFrame, seed: int = SEED, store: Store = checkpoint
    ) -> TrainingSet:
        """Materialise the rows and fit a `Preparation` on them."""
        stored_df = store(rows)
        return cls(stored_df, learn_preparation(stored_df), seed)

    def seeing_duration(self) -> TrainingSet:
        """Return a training set over the same rows that includes call duration as a feature."""
        preparation = self.preparation.seeing_duration()
        return TrainingSet(self.rows, preparation, self.seed, self.side_by_side)

    @property
    def cores(self) -> int:
        """This training set's share of the cluster's task slots."""
        return math.ceil(parallelism(self.rows.sparkSession) / self.side_by_side)

    @property
    def has_few_rows(self) -> bool:
        """Whether the `binned` rows fit in a single partition, regardless of cluster size."""
        return self._partitions(_BINNED_SCALE) == 1

    def examples(self, encoding: Encoding, balance: Balance) -> DataFrame:
        """Return `lead_id`, `label`, `weight` and `features`, with the requested class balancing.

        The vectors are checkpointed once and reused across fits.
        """
        key = (encoding, balance is Balance.SMOTE)
        with self._locks[key]:
            if key not in self._vectors:
                self._vectors[key] = self._store_vectors(*key)
        weight = "1D"
        if balance is Balance.WEIGHTS:
            neg_weight, pos_weight = (
                literal(self.preparation.class_weight(label)) for label in (0, 1)
            )
            weight = f"if(label = 1, {pos_weight}, {neg_weight})"
        return self._vectors[key].select("*", *named_columns(weight=weight))

    def blocks(self, encoding: Encoding, balance: Balance) -> DataFrame:
        """Pack the rows, including any synthetic ones, for `blocks.sum_over_partitions`."""
        df = self._compact(encoding, balance)
        return pack_blocks(df.select("*", *named_columns(draw="0D")).drop("lead_id"))

    def shuffled_blocks(
        self, encoding: Encoding, balance: Balance, scale: int = 1
    ) -> DataFrame:
        """Like `blocks`, with a random row order and `draw`, both reproducible on any cluster."""
        df = self._laid_out(self._compact(encoding, balance), scale)
        shuffled_df = df.sortWithinPartitions(
            expr(random_key("lead_id", self.seed, "order"))
        )
        draw = random_fraction("lead_id", self.seed, "watch")
        return pack_blocks(
            shuffled_df.select("*", *named_columns(draw=draw)).drop("lead_id")
        )

    def binned(
        self,
        encoding: Encoding,
        balance: Balance,
        watched_share: float = VALIDATION_FRACTION,
    ) -> tuple[Binning, RDD]:
        """Return the feature binning and all `BinnedRows`, computed once and reused across fits.

        Every pass incurs per-task overhead, so partitions are coalesced to just fill the available
        `cores`. This doesn't affect the model, since sums over bins are order-independent.
        """
        key = (encoding, balance is Balance.SMOTE, watched_share)
        with self._locks[key[:2]]:
            if key not in self._bins:
                self._bins[key] = self._store_bins(encoding, balance, watched_share)
        binning, binned_rdd = self._bins[key]
        min_partitions = math.ceil(
            binned_rdd.getNumPartitions() / _MAX_PARTITIONS_PER_TASK
        )
        return binning, binned_rdd.coalesce(max(min_partitions, self.cores))

    def _store_bins(
        self, encoding: Encoding, balance: Balance, watched_share: float
    ) -> tuple[Binning, RDD]:
        with cached(
            self.shuffled_blocks(encoding, balance, _BINNED_SCALE)
        ) as packed_df:
            blocks = unpack_blocks(packed_df, self.preparation.width)
            binning = learn_binning(blocks, self.preparation, encoding)
            bin_partition = partial(
                in_bins, binning=binning, watched_share=watched_share
            )
            binned_rdd = blocks.mapPartitionsWithIndex(bin_partition).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            binned_rdd.checkpoint()
            binned_rdd.count()
        return binning, binned_rdd.unpersist()

    def _compact(self, encoding: Encoding, balance: Balance) -> DataFrame:
        if balance is Balance.SMOTE:
            # Synthetic rows have fractional one-hot values, which can't be packed into a bitmask.
            df = self.examples(encoding, balance)
            numeric_values = vector_to_array("features")
            return df.select(
                "lead_id",
                "label",
                numeric_values.alias("numbers"),
                *named_columns(flags="0L"),
            )
        numeric_values = evaluate_once(
            array(self.preparation.numbers(encoding).values())
        )
        input_cols = named_columns(
            label="double(label)",
            numbers=numeric_values,
            flags=self.preparation.flags(),
        )
        return self.rows.select("lead_id", *input_cols)

    def _laid_out(self, rows: DataFrame, scale: int = 1) -> DataFrame:
        """Partition and sort using only ids and row count, so seeded fits reproduce on any cluster.

        Fits scan the rows hundreds of times, and each scan has per-partition overhead. Beyond the
        first few partitions, which `scale` enlarges, partition size grows before the count does.
        """
        return rows.repartition(
            self._partitions(scale), "lead_id"
        ).sortWithinPartitions("lead_id")

    def _partitions(self, scale: int) -> int:
        n_rows = self.preparation.rows
        n_small_partitions = min(
            n_rows / (scale * _SMALLEST_PARTITION), _MAX_SMALL_PARTITIONS
        )
        return math.ceil(max(1, n_small_partitions, n_rows / _MAX_PARTITION_ROWS))

    def _store_vectors(self, encoding: Encoding, oversampled: bool) -> DataFrame:
        def to_labelled_vectors(rows: DataFrame) -> DataFrame:
            vectorised_df = vectorise(rows, self.preparation, encoding)
            return vectorised_df.selectExpr(
                "lead_id", "double(label) AS label", "features"
            )

        if not oversampled:
            return checkpoint(to_labelled_vectors(self._laid_out(self.rows)))
        synthetic_df = generate_smote_samples(
            self.rows, self.preparation, encoding, self.seed
        ).select(
            *named_columns(lead_id="-synthetic_no", label="1D"),
            _to_feature_vector("vector", self.preparation, encoding),
        )
        return checkpoint(
            self._laid_out(to_labelled_vectors(self.rows).unionByName(synthetic_df))
        )
