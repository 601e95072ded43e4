"""Run a corpus job over a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from waylake.llm import jobs
from waylake.session import build_session
from waylake.sources.tables import write_folder

JOBS = {
    job.__name__: job
    for job in (
        jobs.benchmark_leaks,
        jobs.chat_transcripts,
        jobs.document_languages,
        jobs.embedding_duplicates,
        jobs.near_duplicate_documents,
        jobs.personal_data,
        jobs.repeated_passages,
        jobs.sentence_pieces,
        jobs.token_id_files,
        jobs.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m waylake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:26}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--input", required=True, help="the folder with the <name>.parquet tables"
    )
    parser.add_argument("--output", required=True, help="the folder to write under")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    job = JOBS[args.job]
    options = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    write_folder(job(spark, args.input, **options), f"{args.output}/{args.job}").show(
        truncate=40
    )


if __name__ == "__main__":
    main()
