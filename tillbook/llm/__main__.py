"""Run a corpus job from the command line: ``python -m tillbook.llm JOB DATA_DIR [options]``."""

from tillbook.cli import main
from tillbook.jobs import discover_jobs
from tillbook.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
