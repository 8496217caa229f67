"""End-to-end tests for CLI pipeline runs, jobs that use the trained model, and restarts."""

import re

import pytest

from finecast.cli import EXIT_FAILURE, main
from finecast.model import metrics
from finecast.plans import frames
from tests.support import column

SMALL_MODEL_ARGS = ["--trees", "3", "--depth", "4", "--learning-rate", "0.3"]


@pytest.fixture(scope="module")
def finished_run(small_source, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("run"))
    assert (
        main(["run", "--source", small_source, "--output", output, *SMALL_MODEL_ARGS])
        == 0
    )
    return output


def test_run_below_auc_threshold_publishes_nothing(
    small_source, output, workspace, monkeypatch
):
    monkeypatch.setattr(metrics, "AUC_GATE", 1.0)
    args = [
        "run",
        "--source",
        small_source,
        "--output",
        output,
        "--no-synthetic-labels",
        "--trees",
        "1",
    ]
    assert main(args) == EXIT_FAILURE
    assert workspace.has(frames.TRAINING) and not workspace.has(
        frames.SYNTHETIC_TRAINING
    )
    assert not {"published", frames.MODEL_FOLDER, frames.SCORED_ORDERS.name} & set(
        workspace.root.names()
    )
