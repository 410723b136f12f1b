"""Run one corpus job: ``python -m claimdesk.llm JOB --corpus FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimdesk.llm.bpe import tokenize_documents
from claimdesk.llm.decontamination import audit_contamination
from claimdesk.llm.exact_dedup import find_exact_copies
from claimdesk.llm.jaccard_join import join_similar_documents
from claimdesk.llm.language_model import score_fluency
from claimdesk.llm.line_dedup import dedup_lines
from claimdesk.llm.quality import score_quality
from claimdesk.llm.secret_scan import scan_secrets
from claimdesk.llm.sharding import shard_documents
from claimdesk.llm.toxicity import score_toxicity
from claimdesk.session import create_session

JOBS = (
    find_exact_copies,
    dedup_lines,
    join_similar_documents,
    audit_contamination,
    scan_secrets,
    score_toxicity,
    score_quality,
    score_fluency,
    tokenize_documents,
    shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a corpus folder, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="claimdesk.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--corpus",
            dest="corpus_dir",
            required=True,
            help="folder of the corpus tables",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = int if param.annotation is int else str
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=arg_type,
                default=param.default,
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    job(SparkSession.getActiveSession() or create_session(), **options).write.parquet(
        output_dir
    )


if __name__ == "__main__":
    main()
