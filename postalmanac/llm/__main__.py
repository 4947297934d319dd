"""Run a corpus job on a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from postalmanac.llm import jobs
from postalmanac.session import build_session
from postalmanac.sinks.scratch import tidy_scratch

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.url_verdicts,
        jobs.document_fingerprints,
        jobs.benchmark_overlap,
        jobs.near_duplicate_classes,
        jobs.repeated_passages,
        jobs.token_counts,
        jobs.packed_sequences,
        jobs.shuffled_shards,
        jobs.document_languages,
    )
}


@tidy_scratch
def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="postalmanac.llm",
        description=__doc__,
        epilog="\n".join(f"{name:24}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(arguments)
    JOBS[options.job](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
