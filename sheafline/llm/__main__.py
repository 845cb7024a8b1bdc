"""Command-line entry point for corpus reports: ``python -m sheafline.llm JOB --input FOLDER``."""

from sheafline.cli import main
from sheafline.llm import jobs

REPORTS = (
    jobs.archive_pages,
    jobs.contamination_report,
    jobs.conversation_report,
    jobs.license_report,
    jobs.near_duplicate_groups,
    jobs.piece_report,
    jobs.quality_report,
    jobs.repeated_passage_report,
    jobs.search_report,
    jobs.secret_report,
    jobs.shard_documents,
    jobs.token_report,
    jobs.toxicity_report,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in REPORTS})
