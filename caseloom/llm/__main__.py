"""Command-line entry point for the corpus jobs: ``python -m caseloom.llm JOB INPUT_FOLDER OUTPUT_FOLDER``."""

import argparse
from collections.abc import Sequence

from caseloom.llm import jobs
from caseloom.session import build_session

JOBS = (
    *(
        jobs.pseudonymized_documents,
        jobs.url_verdicts,
        jobs.quality_verdicts,
        jobs.toxicity_scores,
        jobs.file_licenses,
    ),
    *(
        jobs.documents_without_boilerplate,
        jobs.document_classes,
        jobs.contamination_flags,
    ),
    *(jobs.shard_layout, jobs.packed_documents, jobs.training_sequences),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its full result as Parquet to a new folder."""
    parser = argparse.ArgumentParser(
        prog="caseloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("input_folder")
        job_parser.add_argument("output_folder")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.input_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
