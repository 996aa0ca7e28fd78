"""Command-line interface: ``python -m corpusmill <command> --<parameter> <value> ...``.

Each command's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery

from corpusmill.core.runtime import get_session
from corpusmill.jobs import (
    event_tables,
    folder_topics,
    message_categories,
    message_classifier,
    message_topics,
    movie_annotations,
    movie_search,
    online_topics,
    plot_phrases,
    plot_store,
    plot_tagger,
    release_events,
    review_cross_validation,
    review_helpfulness,
    review_sentiment,
    review_tuning,
    table_import,
    targeted_graphs,
    text_vectorizing,
    topic_corpus,
    topic_inference,
    topic_model,
    topic_pipeline,
    word_vectors,
)
from corpusmill.plans import catalog
from corpusmill.streaming import scoring, search, topics
from corpusmill.streaming.arrivals import FileStreamSource

COMMANDS: dict[str, Callable] = {
    "import": table_import.run,
    "query": catalog.run,
    "review-sentiment": review_sentiment.run,
    "review-tuning": review_tuning.run,
    "review-cross-validation": review_cross_validation.run,
    "review-helpfulness": review_helpfulness.run,
    "text-vectorizing": text_vectorizing.run,
    "text-encoding": text_vectorizing.encode,
    "word-vectors": word_vectors.run,
    "release-events": release_events.run,
    "targeted-graphs": targeted_graphs.run,
    "event-tables": event_tables.run,
    "movie-search": movie_search.run,
    "movie-annotations": movie_annotations.run,
    "plot-phrases": plot_phrases.run,
    "plot-store": plot_store.run,
    "plot-tagger": plot_tagger.run,
    "message-categories": message_categories.run,
    "message-classifier": message_classifier.run,
    "message-topics": message_topics.run,
    "folder-topics": folder_topics.run,
    "topic-corpus": topic_corpus.run,
    "topic-model": topic_model.run,
    "online-topics": online_topics.run,
    "topic-inference": topic_inference.run,
    "topic-pipeline": topic_pipeline.run,
    "stream-polarity": scoring.score_by_polarity,
    "stream-classifier": scoring.score_by_classifier,
    "stream-pipeline": scoring.score_by_pipeline,
    "stream-vectors": scoring.embed_plots,
    "stream-topics": scoring.infer_plot_topics,
    "stream-topic-training": topics.learn_topics,
    "stream-topic-loss": topics.validate,
    "stream-message-topics": scoring.infer_message_topics,
    "stream-documents": search.index_deliveries,
    "stream-facets": search.refresh_facets,
    "load-plots": search.load_plots,
    "filter-dashboard": search.filter_dashboard,
}
_NUMERIC_TYPES = (int, float)
_LIST_TYPES = (Sequence[str], Sequence[str] | None)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a batch job and print its output directory, or run a streaming query until it terminates."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("corpusmill").setLevel(logging.INFO)
    for parameter in _get_cli_parameters(COMMANDS[name]):
        if parameter.annotation is FileStreamSource:
            input_dir = options[parameter.name]
            options[parameter.name] = FileStreamSource(
                input_dir, options.pop("files_per_batch"), options.pop("continuous")
            )
    result = COMMANDS[name](get_session(f"corpusmill {name}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="corpusmill", description="Text analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        summary = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in _get_cli_parameters(function):
            flag = f"--{parameter.name.replace('_', '-')}"
            default_kwargs = {
                "default": parameter.default,
                "help": "default %(default)s",
            }
            if parameter.annotation in _NUMERIC_TYPES:
                subparser.add_argument(
                    flag, type=parameter.annotation, metavar="N", **default_kwargs
                )
            elif parameter.annotation in _LIST_TYPES:
                subparser.add_argument(
                    flag, nargs="*", metavar="NAME", **default_kwargs
                )
            else:
                subparser.add_argument(
                    flag, required=parameter.annotation != str | None
                )
            if parameter.annotation is FileStreamSource:
                subparser.add_argument(
                    "--files-per-batch",
                    type=int,
                    default=FileStreamSource.files_per_batch,
                    metavar="N",
                )
                subparser.add_argument(
                    "--continuous",
                    action="store_true",
                    help="keep waiting for new files",
                )
    return parser


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters whose types are supported as command-line options."""
    supported_types = (str, str | None, FileStreamSource, *_NUMERIC_TYPES, *_LIST_TYPES)
    return [
        p
        for p in inspect.signature(function).parameters.values()
        if p.annotation in supported_types
    ]
