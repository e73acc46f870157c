"""The offline training dataset: sampled, shuffled and batched once, then reused across runs."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tacitrec.core import files
from tacitrec.core.frames import small_table
from tacitrec.core.session import ResourceLimits, run_concurrently
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.model.network import ITEM, USER
from tacitrec.model.weights import EmbeddingTable
from tacitrec.operators import batching
from tacitrec.operators.negatives import NegativeSampler, create_negative_sampler
from tacitrec.operators.positives import PositivePages
from tacitrec.operators.ratings import Ratings
from tacitrec.operators.records import RECORD_ARRAY_COLUMNS
from tacitrec.operators.sampling import (
    LIST_LENGTH,
    TRAIN_NEGATIVES,
    sample_eval_lists,
    epoch_size,
    shuffled_epochs,
)
from tacitrec.sources import schemas

CYCLE_FOLDER_PREFIX = "training_cycle_"
EVAL_FOLDER = "eval_data"
EVAL_BATCHES_SCHEMA = (
    "batch_id bigint, shard int, real_lists int, user_ixs array<bigint>, item_ixs array<bigint>, "
    "is_duplicate array<boolean>"
)

# Approximate cap on slots per file, because readers load a whole file of batches at once.
_SLOTS_PER_FILE = 1 << 22
_TASKS_PER_JOB = 8
_CONFIG_FILE = "_recipe.json"


@dataclass(frozen=True)
class DatasetSettings:
    """Sampling, batching and sharding settings. Batch ``b`` of each folder is assigned to shard ``b % shards``."""

    cycles: int = 14
    negatives: int = TRAIN_NEGATIVES
    train_batch_size: int = 99_000
    eval_batch_size: int = 99_000
    shards: int = 16
    strategy: str = "rank"
    seed: int = 0

    def __post_init__(self) -> None:
        batching.lists_per_batch(self.eval_batch_size)
        if (
            min(self.cycles, self.train_batch_size, self.shards) < 1
            or self.negatives < 0
        ):
            raise ValueError(f"counts and sizes must be positive: {self}")


@dataclass(frozen=True)
class InputMetadata:
    """Metadata needed to train on pre-batched records: the index maps and the number of slots per record."""

    users: EmbeddingTable
    items: EmbeddingTable
    record_size: int


@dataclass(frozen=True)
class Dataset:
    """A fully written dataset and its metadata."""

    spark: SparkSession
    folder: str
    metadata: dict

    @classmethod
    def open(cls, spark: SparkSession, folder: str, metadata_path: str) -> Dataset:
        """Open a dataset completed by :func:`write_dataset`."""
        return cls(spark, folder, files.read_json(spark, metadata_path))

    def records(self) -> DataFrame:
        """Read the training batches of all cycles, using the ``train_records`` schema."""
        cycles = range(self.metadata["num_train_epochs"])
        return self._read(
            [f"{CYCLE_FOLDER_PREFIX}{cycle}" for cycle in cycles],
            schemas.TRAIN_RECORDS_SCHEMA,
        )

    def eval_batches(self) -> DataFrame:
        """Read the evaluation batches in their stored format."""
        return self._read([EVAL_FOLDER], EVAL_BATCHES_SCHEMA)

    def eval_lists(self) -> DataFrame:
        """Read the evaluation lists without padding, using the ``eval_records`` schema."""
        return batching.unpack_eval_lists(self.eval_batches())

    def input_metadata(self) -> InputMetadata:
        """Return the index maps and record size needed for training."""

        def read_index_map(side: str) -> EmbeddingTable:
            table = self._read([f"{side}_map"], f"{side}_id bigint, {side}_ix bigint")
            return EmbeddingTable(
                side, table, self.metadata[f"num_{side}s"], is_dense=True
            )

        return InputMetadata(
            read_index_map(USER),
            read_index_map(ITEM),
            self.metadata["train_batch_size"],
        )

    def inventory(self) -> DataFrame:
        """Scan the files to count batches, real slots, padding slots and positives per folder and shard."""
        train_counts = self.records().selectExpr(
            f"concat('{CYCLE_FOLDER_PREFIX}', cycle) AS folder",
            "shard",
            "size(is_valid) AS slots",
            "size(array_remove(is_valid, false)) AS real_slots",
            "size(array_remove(is_positive, false)) AS positives",
        )
        eval_counts = self.eval_batches().selectExpr(
            f"'{EVAL_FOLDER}'",
            "shard",
            "size(is_duplicate)",
            f"real_lists * {LIST_LENGTH}",
            "real_lists",
        )
        return (
            train_counts.union(eval_counts)
            .groupBy("folder", "shard")
            .agg(
                count("*").alias("batches"),
                F.sum("real_slots").alias("real_slots"),
                F.sum(col("slots") - col("real_slots")).alias("padding_slots"),
                F.sum("positives").alias("positives"),
            )
        )

    def _read(self, folder_names: Sequence[str], schema: str) -> DataFrame:
        if not self.metadata["num_users"]:
            return small_table(self.spark, [], schema)
        paths = [posixpath.join(self.folder, name) for name in folder_names]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def write_dataset(
    ratings: Ratings,
    data_folder: str,
    metadata_path: str,
    settings: DatasetSettings = DatasetSettings(),
) -> Dataset:
    """Write one folder of sharded batches per training cycle, one of evaluation batches, and both index maps.

    Each folder is moved to its final path only when complete, and the metadata file is written last. Cycles are
    published sequentially, so a rerun after an interruption writes only the missing ones; cycles are grouped only when
    too small to justify separate jobs. A data folder initialized with different ratings or settings is rejected.
    """
    spark = ratings.table.sparkSession
    sampler = create_negative_sampler(PositivePages.of(ratings), settings.strategy)
    metadata = _build_metadata(ratings, sampler.pages.positive_count, settings)
    _write_metadata_if_absent(
        spark, posixpath.join(data_folder, _CONFIG_FILE), metadata
    )
    existing_names = set(files.list_directory(spark, data_folder))
    missing_cycles = [
        cycle
        for cycle in range(settings.cycles)
        if f"{CYCLE_FOLDER_PREFIX}{cycle}" not in existing_names
    ]
    jobs = [
        partial(_publish, index_map.withColumn("folder", lit(name)), data_folder)
        for name, index_map in {
            "user_map": ratings.user_map,
            "item_map": ratings.items,
        }.items()
        if name not in existing_names
    ]
    if EVAL_FOLDER not in existing_names:
        batches = _build_eval_batches(sampler, ratings.holdouts, settings)
        jobs.append(
            partial(_publish_batches, batches, data_folder, settings.eval_batch_size)
        )

    def write_cycles() -> None:
        cycles_per_job = max(
            _TASKS_PER_JOB
            * ResourceLimits.of(spark).group_rows
            // max(metadata["num_train_elements"], 1),
            1,
        )
        for start in range(0, len(missing_cycles), cycles_per_job):
            job_cycles = missing_cycles[start : start + cycles_per_job]
            batches = _build_training_batches(
                sampler, job_cycles, settings, metadata["num_train_steps"]
            )
            _publish_batches(batches, data_folder, settings.train_batch_size)

    run_concurrently(spark, write_cycles, *jobs)
    _write_metadata_if_absent(spark, metadata_path, metadata)
    return Dataset(spark, data_folder, metadata)


def _build_metadata(
    ratings: Ratings, positive_count: int, settings: DatasetSettings
) -> dict:
    train_elements = epoch_size(positive_count, settings.negatives)
    eval_elements = ratings.user_count * LIST_LENGTH
    return {
        "num_users": ratings.user_count,
        "num_items": ratings.item_count,
        "num_train_elements": train_elements,
        "num_eval_elements": eval_elements,
        "num_train_epochs": settings.cycles,
        "num_train_steps": ceil_div(train_elements, settings.train_batch_size),
        "num_eval_steps": ceil_div(eval_elements, settings.eval_batch_size),
        "ratings_fingerprint": ratings.fingerprint,
        **asdict(settings),
    }


def _write_metadata_if_absent(spark: SparkSession, path: str, metadata: dict) -> None:
    if not files.exists(spark, path):
        files.write_json_lines(spark, path, [metadata])
    elif files.read_json(spark, path) != metadata:
        raise FileExistsError(
            f"{path} describes a data set with other ratings or settings"
        )


def _build_training_batches(
    sampler: NegativeSampler,
    cycles: Sequence[int],
    settings: DatasetSettings,
    steps_per_cycle: int,
) -> DataFrame:
    slots = batching.batch_examples(
        shuffled_epochs(sampler, cycles, settings.negatives, settings.seed),
        cycles,
        examples_per_epoch=epoch_size(sampler.pages.positive_count, settings.negatives),
        batch_size=settings.train_batch_size,
        user_count=sampler.pages.user_count,
        item_count=sampler.pages.item_count,
    )
    return batching.pack_examples(
        slots,
        steps_per_cycle,
        len(cycles) * steps_per_cycle * settings.train_batch_size,
    ).selectExpr(
        f"concat('{CYCLE_FOLDER_PREFIX}', record_id DIV {steps_per_cycle}) AS folder",
        "record_id",
        f"int(record_id DIV {steps_per_cycle}) AS cycle",
        f"int(record_id % {steps_per_cycle} % {settings.shards}) AS shard",
        *RECORD_ARRAY_COLUMNS,
    )


def _build_eval_batches(
    sampler: NegativeSampler, holdouts: DataFrame, settings: DatasetSettings
) -> DataFrame:
    user_count = sampler.pages.user_count
    eval_lists = sample_eval_lists(sampler, holdouts, settings.seed)
    batched_lists = batching.batch_eval_lists(
        eval_lists, user_count, settings.eval_batch_size
    )
    batches = batching.pack_eval_lists(batched_lists, user_count * LIST_LENGTH)
    return batches.selectExpr(
        f"'{EVAL_FOLDER}' AS folder", f"int(batch_id % {settings.shards}) AS shard", "*"
    )


def _publish_batches(batches: DataFrame, data_folder: str, batch_size: int) -> None:
    # Partition by a copy of the shard column so it stays in the data files and all cycles can be read as one table.
    with_partition_key = batches.withColumn("shard_no", col("shard"))
    _publish(
        with_partition_key,
        data_folder,
        ["shard_no"],
        rows_per_file=max(_SLOTS_PER_FILE // batch_size, 1),
    )


def _publish(
    rows: DataFrame,
    data_folder: str,
    subfolders: Sequence[str] = (),
    rows_per_file: int = 0,
) -> None:
    """Write rows to a staging directory in one job, then move each ``folder`` partition into the data folder."""
    spark = rows.sparkSession
    staging_dir = files.ManagedDirectory(spark, data_folder, "_draft")
    try:
        writer = rows.write.partitionBy("folder", *subfolders).option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(staging_dir.path, compression="zstd")
        for name in files.list_directory(spark, staging_dir.path):
            if name.startswith("folder="):
                target_path = posixpath.join(data_folder, name.removeprefix("folder="))
                files.publish(
                    spark, posixpath.join(staging_dir.path, name), target_path
                )
    finally:
        staging_dir.remove()
