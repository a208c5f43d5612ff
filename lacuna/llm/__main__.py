"""Command-line entry point for the corpus jobs: ``python -m lacuna.llm``."""

from lacuna.cli import main
from lacuna.jobs import get_module_jobs
from lacuna.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
