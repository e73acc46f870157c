"""Shared CLI option definitions and their mapping onto settings dataclasses."""

from __future__ import annotations

from argparse import BooleanOptionalAction, Namespace
from dataclasses import fields, is_dataclass, replace
from typing import TypeVar

from tacitrec.functions.measures import TOP_K
from tacitrec.model.network import SIDES, USER
from tacitrec.model.optimizer import PRECISIONS
from tacitrec.operators.events import PurchaseRule
from tacitrec.operators.negatives import STRATEGIES
from tacitrec.plans.preparation import MIN_FILE_RATINGS
from tacitrec.plans.run_records import RUN_REPORTS

Settings = TypeVar("Settings")


def _parse_ints(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def _parse_floats(text: str) -> tuple[float, ...]:
    return tuple(map(float, text.split(",")))


def _required_arg(help_text: str, **kwargs: object) -> dict:
    return {"required": True, "help": help_text, **kwargs}


def _optional_arg(arg_type: object, help_text: str, **kwargs: object) -> dict:
    return {"type": arg_type, "help": help_text, **kwargs}


def _boolean_flag(help_text: str) -> dict:
    return {"action": BooleanOptionalAction, "help": help_text}


PURCHASE_OPTIONS = {
    "--events": _required_arg("Parquet files of events"),
    "--app": _required_arg("the app whose events count"),
    "--event-name": _optional_arg(
        str, "the event that means a purchase", default=PurchaseRule.event_name
    ),
}
SAMPLING_OPTIONS = {
    "--negatives": _optional_arg(int, "negatives drawn per positive"),
    "--strategy": _optional_arg(
        str, "how negatives are found", choices=sorted(STRATEGIES)
    ),
    "--seed": _optional_arg(int, "the random seed"),
}
DATASET_OPTIONS = {
    "--cycles": _optional_arg(int, "training cycles to write"),
    "--train-batch-size": _optional_arg(int, "slots per training batch"),
    "--eval-batch-size": _optional_arg(
        int, "slots per evaluation batch, a multiple of 1000"
    ),
    "--shards": _optional_arg(int, "shards per folder"),
}
MODEL_SHAPE_OPTIONS = {
    "--factors": _optional_arg(int, "how many numbers of two vectors are multiplied"),
    "--layers": _optional_arg(
        _parse_ints, "the hidden branch's input and layer sizes, such as 16,8,4,2"
    ),
}
TRAINING_OPTIONS = {
    "--epochs": _optional_arg(
        int, "the most epochs to sample; stored cycles are all used"
    ),
    "--hr-threshold": _optional_arg(float, "stop at this hit rate"),
    "--early-stopping": _boolean_flag("whether that hit rate ends the run"),
    "--resume": _boolean_flag("whether to go on from an earlier run's checkpoint"),
    "--epochs-between-evals": _optional_arg(int, "evaluate after every so many epochs"),
    "--drop-duplicates": _boolean_flag("count each drawn negative once"),
    "--batch-size": _optional_arg(int, "examples per step"),
    "--in-order": _boolean_flag(
        "make one update after the other, instead of training blocks of users side by side"
    ),
    "--block-batches": _optional_arg(int, "batches per block of users"),
    "--syncs-per-epoch": _optional_arg(int, "how often the blocks are averaged"),
    "--learning-rate": _optional_arg(float, "Adam's step size"),
    "--beta1": _optional_arg(float, "Adam's decay of the first moment"),
    "--beta2": _optional_arg(float, "Adam's decay of the second moment"),
    "--epsilon": _optional_arg(float, "Adam's epsilon"),
    "--vector-penalty": _optional_arg(
        float, "the L2 factor of all vectors", dest="vectors"
    ),
    "--layer-penalties": _optional_arg(
        _parse_floats, "one L2 factor per hidden layer", dest="hidden_layers"
    ),
    "--precision": _optional_arg(
        str, "the type in which tasks compute", choices=PRECISIONS
    ),
    "--log-every": _optional_arg(
        int, "steps between entries of loss and throughput in the metric log"
    ),
    "--warm-up-steps": _optional_arg(int, "steps before throughput is measured"),
    "--compliance-marks": _boolean_flag(
        "whether to log the marks from which a run can be audited"
    ),
}
FILTER_OPTIONS = {
    "--channel": _optional_arg(str, "only this channel"),
    "--start": _optional_arg(str, "the first event time, such as 2025-02-14T18:00"),
    "--until": _optional_arg(str, "the event time at which to stop"),
    "--entity-type": _optional_arg(str, "only this type of entity"),
    "--entity-id": _optional_arg(str, "only this entity"),
    "--event-names": _optional_arg(str, "only these events", nargs="+"),
    "--target-entity-type": _optional_arg(str, "only this type of target"),
    "--target-entity-id": _optional_arg(str, "only this target"),
}
STREAMING_OPTIONS = {
    "--interval": _optional_arg(
        str, "such as '10 seconds'; without it the stream ends with its input"
    ),
    "--files-per-batch": _optional_arg(int, "the most input files of one micro-batch"),
}
OPTIONS = {
    **PURCHASE_OPTIONS,
    **SAMPLING_OPTIONS,
    **DATASET_OPTIONS,
    **MODEL_SHAPE_OPTIONS,
    **TRAINING_OPTIONS,
    **STREAMING_OPTIONS,
    **FILTER_OPTIONS,
    "--landed": _required_arg("the output folder of stream-events events"),
    "--try-factors": _optional_arg(
        _parse_ints, "the numbers of factors to compare", default=(8, 64)
    ),
    "--try-negatives": _optional_arg(
        _parse_ints, "the negatives per positive to compare", default=(4, 8)
    ),
    "--records": _required_arg("Parquet files of pre-batched training records"),
    "--record-size": _required_arg("the slots per record", type=int),
    "--every-steps": _optional_arg(int, "measure after every so many steps"),
    "--every-seconds": _optional_arg(float, "measure after every so many seconds"),
    "--output": _required_arg("the folder to write to"),
    "--files": _required_arg("text files, or folders of them", nargs="+"),
    "--min-ratings": _optional_arg(
        int, "keep users with this many valid lines", default=MIN_FILE_RATINGS
    ),
    "--ratings": _required_arg("the output folder of prepare-events or prepare-files"),
    "--dataset": _required_arg("the folder of an offline data set"),
    "--metadata": _required_arg("the data set's metadata file"),
    "--model-folder": _required_arg("the folder of models, checkpoints and run logs"),
    "--tables": _required_arg(
        "Parquet files of a model", nargs=3, metavar=("USERS", "ITEMS", "LAYERS")
    ),
    "--size": _required_arg(
        "the size of the load", nargs=3, type=int, metavar=("USERS", "ITEMS", "BATCHES")
    ),
    "--lists": _required_arg("Parquet files of evaluation lists"),
    "--requests": _required_arg("Parquet files of requests"),
    "--subjects": _optional_arg(
        str,
        "rank items for every user, or users for every item",
        choices=SIDES,
        default=USER,
    ),
    "--num": _optional_arg(int, "how many targets to keep", default=TOP_K),
    "--recall": _optional_arg(
        float, "search a user's items approximately, to find this share of the best"
    ),
    "--reports": _required_arg(
        "Parquet files of steps, metrics or status changes, as the table needs"
    ),
    "--data-dir": _required_arg("the folder that holds the shop's tables"),
    "event_table": {
        "choices": ["events", "holdouts", "properties"],
        "help": "the table to keep",
    },
    "run_table": {
        "choices": ["throughput", "alerts", "status"],
        "help": "the table to keep",
    },
    "report": {"choices": list(RUN_REPORTS), "help": "the report to make"},
    "name": {"help": "a function of tacitrec.queries, such as serving.answer_requests"},
}


def apply_cli_overrides(settings: Settings, options: Namespace) -> Settings:
    """Return a copy of ``settings``, recursively overriding each field with the CLI option of the same name, if set."""
    overrides = {}
    for field in fields(settings):
        current_value = getattr(settings, field.name)
        cli_value = getattr(options, field.name, None)
        if is_dataclass(current_value):
            overrides[field.name] = apply_cli_overrides(current_value, options)
        elif cli_value is not None:
            overrides[field.name] = cli_value
    return replace(settings, **overrides)
