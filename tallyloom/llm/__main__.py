"""Run a corpus job: ``python -m tallyloom.llm JOB DATA_DIR --output-dir DIR``."""

from tallyloom.cli import main
from tallyloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(commands=JOBS)
