"""CLI entry point: ``python -m statmart.llm <job> --source <folder> [options]``."""

from statmart.cli import main
from statmart.jobs import discover_jobs
from statmart.llm import queries

if __name__ == "__main__":
    raise SystemExit(main(jobs=discover_jobs(queries)))
