"""Commands for evaluating scorers and training the sentiment model."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from moodwire import schemas
from moodwire.cli import options
from moodwire.cli.options import register_command, scorer_option, warehouse_option
from moodwire.frames import cached
from moodwire.jobs.accuracy import report_accuracy, score_labelled_file
from moodwire.jobs.models import ModelTrainer, label_with_model
from moodwire.learning.forest import ForestSettings, important_features
from moodwire.learning.tuning import DEPTHS, TREES
from moodwire.operators import evaluation
from moodwire.operators.generators import generate_labelled_corpus
from moodwire.sources.jsonl import read_labelled, write_labelled
from moodwire.sources.starter import STARTER_POOLS


def add_commands(subparsers) -> None:
    parser = register_command(subparsers, corpus)
    parser.add_argument("--output", required=True, help="folder of the export")
    parser.add_argument("--size", type=int, default=100_000, help="number of posts")
    parser.add_argument(
        "--seed", type=int, default=0, help="the same seed draws the same posts"
    )

    parser = register_command(subparsers, validate, scorer_option)
    parser.add_argument("--input", required=True, help="labelled posts as JSON lines")
    parser.add_argument(
        "--sample",
        type=int,
        default=evaluation.DEFAULT_SAMPLE_SIZE,
        help="number of posts to check, from the lowest id; 0 for all",
    )
    parser.add_argument(
        "--detail", action="store_true", help="add class figures and thresholds"
    )

    parser = register_command(subparsers, train, _training_option)
    parser.add_argument(
        "--trees", type=int, default=ForestSettings.trees, help="forest size"
    )
    parser.add_argument(
        "--depth", type=int, default=ForestSettings.max_depth, help="tree depth"
    )

    parser = register_command(subparsers, tune, _training_option)
    parser.add_argument(
        "--trees", type=int, nargs="+", default=TREES, help="forest sizes to try"
    )
    parser.add_argument(
        "--depth", type=int, nargs="+", default=DEPTHS, help="tree depths to try"
    )

    parser = register_command(subparsers, label, warehouse_option)
    parser.add_argument("--model", required=True, help="folder of the trained model")
    parser.add_argument("--target", required=True, help="folder of the table to write")


def corpus(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic labelled posts as JSON lines."""
    print(
        write_labelled(
            generate_labelled_corpus(spark, args.size, STARTER_POOLS, args.seed),
            args.output,
        )
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a scorer against the accuracy target and show the first misclassified posts."""
    scorer = options.load_scorer(spark, args)
    with cached(score_labelled_file(spark, args.input, scorer, args.sample)) as scored:
        report_accuracy(scored, args.input).show()
        evaluation.first_misclassified(scored).show(truncate=120)
        if args.detail:
            evaluation.confusion_matrix(scored).orderBy(
                "expected_class", "label"
            ).show()
            evaluation.class_metrics(scored).orderBy("label").show()
            evaluation.threshold_sweep(scored).filter("best").show()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the random forest, then show its held-out accuracy and top features."""
    trainer = _build_trainer(spark, args)
    model = trainer.train(
        _build_forest_settings(args, trees=args.trees, max_depth=args.depth)
    )
    trainer.measure(model).show()
    important_features(model, trainer.training, size=20).orderBy("place").show(
        truncate=80
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the tree count and depth with cross-validation and save the best model."""
    _build_trainer(spark, args).tune(
        args.trees, args.depth, _build_forest_settings(args)
    ).show()


def label(spark: SparkSession, args: Namespace) -> None:
    """Write each stored post's predicted label alongside its existing label."""
    label_with_model(
        options.warehouse(spark, args).posts.read(), args.model, args.target
    )


def _training_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="labelled posts: *.parquet, or JSON lines"
    )
    parser.add_argument("--model", required=True, help="folder to save the model in")
    parser.add_argument(
        "--seed", type=int, default=ForestSettings.seed, help="of the forest"
    )
    parser.add_argument(
        "--feature-share",
        type=float,
        default=ForestSettings.feature_share,
        help="share of the features to try at each node",
    )
    parser.add_argument(
        "--min-leaf-posts",
        type=int,
        default=ForestSettings.min_leaf_posts,
        help="training posts that a leaf must hold",
    )
    parser.add_argument(
        "--max-fit-posts",
        type=int,
        default=ForestSettings.max_fit_posts,
        help="training posts to grow the trees on; each takes 40 kB of the executors' memory",
    )


def _build_forest_settings(args: Namespace, **tree_params: int) -> ForestSettings:
    return ForestSettings(
        feature_share=args.feature_share,
        min_leaf_posts=args.min_leaf_posts,
        max_fit_posts=args.max_fit_posts,
        seed=args.seed,
        **tree_params,
    )


def _build_trainer(spark: SparkSession, args: Namespace) -> ModelTrainer:
    if args.input.rstrip("/").endswith(".parquet"):
        labelled = options.read_table(spark, args.input, schemas.LABELLED_POST_SCHEMA)
    else:
        labelled = read_labelled(spark, args.input)
    return ModelTrainer(labelled, args.model)
