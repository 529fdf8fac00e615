"""Command line: run the project's file-based jobs with spark-submit.

    python -m gradeflow train-and-validate TRAIN.csv VALIDATION.csv MODEL_DIR
    python -m gradeflow train-and-test TRAIN.csv TEST.csv MODEL_DIR
    python -m gradeflow grade-with-forest TRAIN.csv TEST.csv MODEL_DIR
    python -m gradeflow score-saved-model MODEL_DIR TEST.csv

On a cluster, zip the package and submit this file:
``spark-submit --py-files gradeflow.zip gradeflow/__main__.py train-and-test ...``.
The master and settings come from the submit command or the Spark defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gradeflow.plans.delimited_workflows import (
    grade_with_forest_regressor_delimited,
    score_saved_forest_delimited,
    train_and_test_delimited,
    train_and_validate_delimited,
)

TRAINING_JOBS = {
    "train-and-validate": (train_and_validate_delimited, "fit and save both models, report both on a validation file"),
    "train-and-test": (train_and_test_delimited, "fit and save both models, report the linear model on a test file"),
    "grade-with-forest": (grade_with_forest_regressor_delimited, "fit and save the regression forest, report its grades"),
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show its report."""
    parser = argparse.ArgumentParser(prog="gradeflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, purpose) in TRAINING_JOBS.items():
        t = sub.add_parser(name, help=purpose)
        t.add_argument("train")
        t.add_argument("held_out")
        t.add_argument("model_dir", help="folder for the saved models; a later run's replace them")
    s = sub.add_parser("score-saved-model", help="score a labelled file with the saved forest classifier")
    s.add_argument("model_dir")
    s.add_argument("test")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("gradeflow").getOrCreate()
    if args.job in TRAINING_JOBS:
        result = TRAINING_JOBS[args.job][0](spark, args.train, args.held_out, args.model_dir)
    else:
        result = score_saved_forest_delimited(spark, args.model_dir, args.test)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
