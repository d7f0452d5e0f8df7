"""Command-line entry point for the corpus jobs: ``python -m tillhouse.llm JOB CORPUS_DIR [options]``."""

from tillhouse.cli import main
from tillhouse.jobs import discover_jobs
from tillhouse.llm import queries

if __name__ == "__main__":
    raise SystemExit(main(jobs=discover_jobs(queries)))
