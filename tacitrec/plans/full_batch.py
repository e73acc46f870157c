"""Deterministic full-batch training on stored records, with one exact Adam step per cycle."""

from __future__ import annotations

from dataclasses import asdict
from itertools import product

from tacitrec.model.optimizer import UpdateRule
from tacitrec.model.trainer import Trainer, start_trainer
from tacitrec.model.weights import Model
from tacitrec.operators.records import StoredCycles
from tacitrec.sources.checkpoints import Checkpoint, Checkpoints

STEP_REPORT_SCHEMA = (
    "global_step int, cycle int, resumed boolean, examples bigint, loss_before double, loss_after double, "
    "penalty_after double"
)


def train_one_pass(model: Model, cycles: StoredCycles, rule: UpdateRule) -> Trainer:
    """Run one step per cycle, in ascending order, and return the trainer with the updated weights."""
    trainer = start_trainer(model.weights(), model.size, rule)
    for cycle in cycles.sizes:
        trainer.step(*cycles.batch(cycle))
    return trainer


def run_passes(
    model: Model,
    cycles: StoredCycles,
    rule: UpdateRule,
    model_folder: str,
    passes: int = 1,
) -> list[dict]:
    """Train the run in ``model_folder`` up to ``passes`` passes over the cycles, and return one report per step.

    A checkpoint is saved after every step. A later call resumes from the latest one, produces the same result as an
    uninterrupted run, and flags its own steps as ``resumed``. Cycles with no valid examples are skipped.
    """
    run_config = {
        "records": cycles.fingerprint,
        "model": model.fingerprint(),
        "rule": asdict(rule),
    }
    checkpoints = Checkpoints(model.spark, model_folder, run_config)
    checkpoint = checkpoints.furthest(lambda steps: steps[-1]["pass_no"] < passes)
    state, step_count, history = checkpoint or Checkpoint(model.weights(), 0, [])
    trainer = start_trainer(state, model.size, rule, step_count)
    last_completed = (history[-1]["pass_no"], history[-1]["cycle"]) if history else None
    for pass_no, cycle in product(range(passes), cycles.sizes):
        if last_completed is not None and (pass_no, cycle) <= last_completed:
            continue
        loss_before = trainer.step(*cycles.batch(cycle))
        if not loss_before.examples:
            continue
        with checkpoints.saving(trainer, history):
            history.append(
                {
                    "global_step": trainer.step_count,
                    "pass_no": pass_no,
                    "cycle": cycle,
                    "resumed": last_completed is not None,
                    "examples": loss_before.examples,
                    "loss_before": loss_before.mean,
                    "loss_after": trainer.loss(*cycles.batch(cycle)).mean,
                    "penalty_after": trainer.penalty(),
                }
            )
    return history
